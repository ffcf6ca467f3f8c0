"""Directory operations using the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Writer options that make Spark add a _SUCCESS marker when a write completes.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


class TemporaryFolder:
    """A randomly named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._file_system, self._own_folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.deleteOnExit(self._own_folder)

    def release(self) -> None:
        """Delete the directory now instead of on exit."""
        self._file_system.delete(self._own_folder, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the file and subdirectory names in ``directory``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def partition_values(spark: SparkSession, parent: str, column: str) -> set[str]:
    """Return the values of the ``<column>=<value>`` partition directories under ``parent``."""
    split_names = (name.partition("=") for name in list_entry_names(spark, parent))
    return {value for name, _, value in split_names if name == column}


def numeric_partition_values(
    spark: SparkSession, parent: str, column: str
) -> list[int]:
    """Return ``partition_values`` as integers in ascending order."""
    return sorted(map(int, partition_values(spark, parent, column)))


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in ``directory`` that end in ``old_suffix`` to end in ``new_suffix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if name.endswith(old_suffix):
            _, new_path = _resolve_hadoop_path(
                spark, f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(entry.getPath(), new_path):
                raise OSError(f"cannot rename {name} in {directory}")


def move_data_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move Spark part files from ``source_dir`` to ``target_dir``. Their names are unique."""
    for name in list_entry_names(spark, source_dir):
        if name.startswith("part-"):
            fs, source_path = _resolve_hadoop_path(spark, f"{source_dir}/{name}")
            if not fs.rename(
                source_path, _resolve_hadoop_path(spark, f"{target_dir}/{name}")[1]
            ):
                raise OSError(f"cannot move {name} from {source_dir} to {target_dir}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path under ``directory`` matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return bool(fs.globStatus(hadoop_path))
