"""Helpers for building test documents. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept row rest cut spans seats text_key node root label tile rank range run key content "
    "counts vector group sketch n_words n_tokens token_ids start"
).split()

LONG_TEXT = " ".join(f"w{i * 7919 % 100_003}" for i in range(120_000))

# Null, empty, blank and very long texts, a duplicate text, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "the same few words"),
    (6, "the same few words"),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (None, "a row without an id"),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, plus conflicting columns."""
    columns = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    df = spark.createDataFrame(table).coalesce(num_partitions)
    return df.withColumn("n_chars", length("text").cast("long")).withColumns(
        extra_columns
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count, syllables="ka lo mi nu pe ra so ti vu ze".split()):
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]
