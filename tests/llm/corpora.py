"""Helpers for building small synthetic test corpora from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vu", "ze", "dé", "ñu")
EDGE_CASE_TEXTS = (None, "", " \n\t ", "x", "ü€😀  ", "a b\r\n\r\nc\x0bd\x00e")


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, as maps Spark cannot hash or compare."""
    return df.withColumns(
        {name: F.create_map(F.lit("was"), F.lit(name)) for name in names}
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
