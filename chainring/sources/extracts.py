"""Read and write CSV extracts with a header row.

Fields map to an entity's columns by position; the header is skipped without validation. Missing,
empty and malformed fields become null, extra fields are ignored, and a bad field never drops a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.streaming import DataStreamReader

from chainring.entities import Entity
from chainring.functions.parsing import parse_cell
from chainring.sources.folders import SUCCESS_MARKER_OPTIONS

Options = Mapping[str, str | bool | int]

# Multiline CSV files are not splittable, so cap the size of each output file.
ROWS_PER_FILE = 1_000_000
_ROW_IDS_PER_TASK = 2**33


def string_schema(entity: Entity) -> str:
    """Return a DDL schema that declares all of the entity's columns as strings."""
    # Spark's built-in parsing is too lenient for monetary values: it reads "9,50" as 950.
    return ", ".join(f"{name} string" for name in entity.columns)


def _csv_options(options: Options | None) -> dict[str, str]:
    return {"header": "true"} | {
        key.lower(): str(value) for key, value in (options or {}).items()
    }


def _scan_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    entity: Entity,
    options: Options | None,
) -> DataFrame:
    return (
        reader.schema(string_schema(entity)).options(**_csv_options(options)).csv(path)
    )


def _lines(
    spark: SparkSession, path: str | list[str], options: dict[str, str]
) -> DataFrame:
    """Read each line's ``file_path`` and ``text``, flagging a file's first line with ``is_first``.

    Spark can identify the first row of a task but not of a file, so each split gets its own task.
    The config this requires is set on a separate session so that it does not affect other reads.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    is_first_in_task = monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    is_first_in_file = is_first_in_task & (col("_metadata.file_block_start") == 0)
    lines = scan_session.read.options(**options).text(path)
    caller_session_df = spark.sql(
        "SELECT '' AS file_path, '' AS text, false AS is_first LIMIT 0"
    )
    return caller_session_df.union(
        lines.select("_metadata.file_path", "value", is_first_in_file)
    )


def read_cells(
    spark: SparkSession,
    path: str | list[str],
    entity: Entity,
    options: Options | None = None,
) -> DataFrame:
    """Parse CSV files line by line into ``file_path`` and the entity's columns as strings.

    Spark's CSV reader would skip tab-only lines and treat line 2 as the header if line 1 is blank.
    """
    csv_options = _csv_options(options)
    text = col("text")
    has_header = csv_options["header"].lower() == "true"
    if charset := csv_options.get("encoding") or csv_options.get("charset"):
        text = decode(text.cast("binary"), charset)
    should_skip = (col("is_first") & lit(has_header)) | (trim(text) == "")
    if "comment" in csv_options:
        should_skip |= text.startswith(csv_options["comment"])
    fields = inline(array(from_csv(text, string_schema(entity), csv_options)))
    return (
        _lines(spark, path, csv_options)
        .filter(~should_skip)
        .select("file_path", fields)
    )


def cast_cells(entity: Entity) -> Column:
    """Return an expression that casts the entity's string columns to their declared types."""
    fields = [
        parse_cell(col(name), sql_type).alias(name)
        for name, sql_type in entity.columns.items()
    ]
    # With a plain projection, predicate pushdown would make Spark parse each field twice.
    return inline(array(struct(*fields)))


def read_extract(
    spark: SparkSession,
    path: str,
    entity: Entity,
    options: Options | None = None,
    with_file_path: bool = False,
    regular: bool = False,
) -> DataFrame:
    """Read a CSV file or directory into the entity's declared schema.

    Line 1 is the header, and every other line produces a row unless it is empty or all spaces.
    Set ``regular`` for a faster read if the files are known to have no blank first line and no
    tab-only lines. Multiline CSV files are always treated as regular.

    ``options`` are passed to Spark's CSV parser. ``with_file_path`` adds each row's source file.
    """
    csv_options = _csv_options(options)
    if regular or csv_options.get("multiline", "").lower() == "true":
        df = _scan_csv(spark.read, path, entity, options).select(
            "_metadata.file_path", "*"
        )
    else:
        df = read_cells(spark, path, entity, options)
    return df.select(*(["file_path"] if with_file_path else []), cast_cells(entity))


def read_extract_stream(
    spark: SparkSession, directory: str, entity: Entity, options: Options | None = None
) -> DataFrame:
    """Stream the CSV files arriving in ``directory``. They must be regular (see ``read_extract``)."""
    return _scan_csv(spark.readStream, directory, entity, options).select(
        cast_cells(entity)
    )


def write_extract(df: DataFrame, path: str, entity: Entity) -> Options:
    """Write ``df`` as a CSV directory and return the read options for a lossless round trip."""
    (
        df.select(*entity.columns)
        .write.mode("overwrite")
        .options(maxRecordsPerFile=ROWS_PER_FILE, **SUCCESS_MARKER_OPTIONS)
        .csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    return extract_read_options(entity)


def extract_read_options(entity: Entity) -> Options:
    """Return the options for reading files written by ``write_extract``."""
    return {"multiLine": "string" in entity.columns.values()}
