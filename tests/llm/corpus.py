"""Small test corpora. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Texts
from tests.tables import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "two words ",
    "ÉCOLE école İ ß",
    "no\xa0break  em \n line\x85 \x1c\x1f  x 　 y᠎  z \t  ",
    "it's they'RE 'll we've'd 12,345.6 ٣٤ x́",
    "汉字没有空格 🙂🙂👩‍👩‍👧 𝐀 \x00 ￿",
    "before <|endoftext|> after",
    "\n\n  indented\r\n\ttabbed   \n\n",
    "ha " * 70,
    "x" * 3000,
]


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample `count` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def assign_doc_ids(texts: list[str | None]) -> Texts:
    """Assign each text a unique random id, which may be negative."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    return dict(zip(ids, texts))


def documents(
    spark: SparkSession, texts: Texts | list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame from a dict or a list of (doc_id, text) pairs."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    rows = pa.array(pairs, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(pa.Table.from_struct_array(rows)).repartition(
        partitions
    )


def by_id(df: DataFrame, column: str) -> dict:
    """Collect `column` into a dict keyed by `doc_id`, asserting one row per document."""
    rows = collect_rows(df.select("doc_id", column))
    values = {row["doc_id"]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values
