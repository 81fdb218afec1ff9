"""Helpers for reading a corpus, splitting it into folds and checkpointing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

from featuretide.session import checkpointed, session_settings

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Below this on-disk size, task startup overhead outweighs the gain in parallelism.
_LEAST_TASK_BYTES = 3 << 19
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_documents(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a document table, repartitioning by id if its file layout would leave most cores idle.

    Parquet splits only at row group boundaries, so a file with one row group is read by one task.
    A table with enough files or row groups is read without a shuffle.
    """
    docs = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > parallelism:
        return docs
    metadata = docs.metadataColumn("_metadata")
    splits = docs.select(
        *(metadata[f"file_{field}"] for field in ("path", "size", "block_start"))
    )
    files = (
        splits.toDF("path", "size", "start").distinct().groupBy("path", "size").count()
    )
    total_bytes, num_splits = files.agg(F.sum("size"), F.sum("count")).first()
    num_partitions = min(parallelism, (total_bytes or 0) // _LEAST_TASK_BYTES)
    return (
        docs.repartition(num_partitions, "doc_id")
        if num_splits and num_partitions >= 2 * num_splits
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(lit("draw"), *columns), lit(1 << 53)) / (1 << 53)


def materialised(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and let Spark clean up its upstream shuffle files.

    A multi-step job then only needs enough disk space for its largest step.
    """
    with session_settings(df.sparkSession, _RELEASE_SHUFFLES):
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return checkpointed(df.select("*"))
