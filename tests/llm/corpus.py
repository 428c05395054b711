"""Helpers for building small test corpora. All texts are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import read_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    " \t lone \r\n",
    "naïve 日本語 🙂   end",
    "nul\0inside \0",
    "a" * 3000,
]
# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "tie",
    "row",
    "added",
    "spans",
    "start",
    "lines",
    "found",
    "digest",
    "node",
    "KEPT",
    "n_words",
    "a.b",
]


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    syllables = ["ka", "lo", "mi", "ne", "su", "tö", "Ra", "vi", "do", "pe"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def assign_doc_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    doc_ids, texts = ([row[column] for row in rows] for column in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(3)
    return (
        df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))
        if add_conflicting_columns
        else df
    )


def load_sample_documents(folder: str) -> list[tuple]:
    return [(row.doc_id, row.text) for row in read_table(folder, "documents")]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()
