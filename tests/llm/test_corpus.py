"""Tests that a corpus is repartitioned only when its file layout would leave most tasks idle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from featuretide.llm.corpus import read_documents
from tests.support.results import multiset, rows_of


def stored(spark, folder, count, rows_per_group):
    """Write incompressible 10 kB texts to one Parquet file; return the rows and their DataFrame."""
    rng = random.Random(1)
    rows = [
        (doc_id or None, rng.randbytes(5000).hex(), "own") for doc_id in range(count)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "_metadata": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / "documents.parquet", rows_per_group)
    return rows, read_documents(spark, folder)


def test_single_large_row_group_is_repartitioned(spark, tmp_path):
    rows, docs = stored(spark, tmp_path, 700, 700)
    assert rows_of(docs) == multiset(*rows)
    assert len(rows_of(docs, spark_partition_id())) == 4


@pytest.mark.parametrize(("count", "rows_per_group"), [(0, 1), (100, 100), (2000, 100)])
def test_small_or_well_partitioned_tables_are_not_shuffled(
    spark, tmp_path, capsys, count, rows_per_group
):
    _, docs = stored(spark, tmp_path, count, rows_per_group)
    docs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert docs.count() == count
