"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import data_folder, create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row count salt score spans fingerprint component_id doc version block words factors start "
    "end kind token lot size target pattern payload identity original shard dimension token_ids"
).split()

_SYLLABLES = (
    "ba do fen gri ha jo kel lu mor nä os pri qu ra sil ton ur vé wa yz".split()
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    rng = Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(
            [synthetic_word] * 3 + [rng.choice(["the", "of", "and", "to", "in"])]
        )

    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit("extra") for name in CLASHING_COLUMNS} | {
        "odd.name": create_map()
    }
    return df.select("*", *[value.alias(name) for name, value in extra_cols.items()])


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns to test for name collisions."""
    return with_clashing_columns(create_df(spark, "doc_id long, text string", rows))


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


# Null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id.
EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "Ünï 😀 中文\0\x1f WORD\xa0word"),
    (905, generate_prose(905, 180_000)),
    (906, "z" * 5000),
    *[(907, generate_prose(907, 40))] * 2,
    (908, generate_prose(908, 40)),
    (908, generate_prose(909, 40)),
    (None, generate_prose(910, 40)),
]
