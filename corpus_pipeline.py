"""Process raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory, which also contains the ``labels`` table. All stages but the
last preserve the input schema. Every stage processes the full text, returns empty output for empty
input, and is unaffected by the names or nulls of columns other than ``doc_id`` and ``text``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from featuretide.llm.corpus import in_fold, read_documents, read_table
from featuretide.llm.exact_dedup import drop_exact_duplicates
from featuretide.llm.near_dedup import drop_near_duplicates
from featuretide.llm.queries import TOXICITY_FOLD, training_pieces
from featuretide.llm.substring_dedup import drop_repeated_passages
from featuretide.llm.toxicity import drop_toxic, fit_toxicity_model
from featuretide.session import build_session, new_work_folder
from featuretide.sources.folders import Folder

logger = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    Null and empty texts are kept. Duplicate rows and rows with a null ID are scored individually.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest text, breaking ties by lowest ID (nulls last). Null and blank texts form a
    single group.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and blank texts form a single cluster. Rows with the same ID are kept or dropped together;
    rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents with no remaining text.

    Recomputes ``n_chars`` if present. Null and empty texts and rows with a null ID pass through
    unchanged. Rows with the same ID are not deduplicated against each other.
    """
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence segment with its token IDs.

    A null or empty text yields only the end token. Duplicate rows and rows with a null ID are
    packed individually.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the final output.

    Each stage is written as Parquet under ``output`` and read back by the next. ``output``
    defaults to a new directory under ``spark.checkpoint.dir``. A table is committed to its final
    path only when complete and is never overwritten. With ``resume``, completed tables from an
    earlier run on the same corpus are reused; otherwise an existing table raises an error.
    """
    output_dir = Folder(spark, output or new_work_folder(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        table = f"{name}.parquet"
        if not output_dir.holds(table):
            logger.info("Running the stage %s.", name)
            output_dir.create(table, stage(spark, docs, sf_dir).write.parquet, None)
            # Any existing downstream table is stale because it was built from different input.
            resume = False
        elif not resume:
            raise FileExistsError(f"{output_dir.path_of(table)} already exists.")
        docs = read_table(spark, output_dir.path, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)

    spark = build_session("corpus pipeline")
    run(spark, args.corpus, args.output, resume=args.resume)
    for folder, name in [
        (args.corpus, "documents"),
        *((args.output, name) for name, _ in STAGES),
    ]:
        print(f"{name}: {read_table(spark, folder, name).count()} rows")


if __name__ == "__main__":
    main()
