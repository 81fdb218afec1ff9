"""Queries that run each operator with production settings on the tables in a corpus folder.

Texts and token ids are reported as hashes, which keeps results small and easy to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from featuretide.llm.bpe import encode_documents
from featuretide.llm.chat import expand_conversations, parse_examples
from featuretide.llm.corpus import (
    WHITE_SPACE,
    in_fold,
    read_documents,
    read_table,
    text_or_empty,
)
from featuretide.llm.exact_dedup import find_exact_duplicates
from featuretide.llm.language_id import fit_language_model, identify_languages
from featuretide.llm.near_dedup import find_near_duplicates
from featuretide.llm.packing import pack_documents
from featuretide.llm.pretokens import tokenizer_path
from featuretide.llm.quality import evaluate_quality
from featuretide.llm.substring_dedup import remove_repeated_passages
from featuretide.llm.token_counts import count_tokens
from featuretide.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

# (held-out fold, number of folds) used to evaluate each model.
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 4)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    docs = read_documents(spark, corpus)
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs, read_table(spark, corpus, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the context limit."""
    docs = read_table(spark, corpus, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the one to keep."""
    return find_exact_duplicates(read_table(spark, corpus, "documents"))


def repeated_passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and hash the remaining text."""
    remaining_text = trim(regexp_replace(text_or_empty(), f"{WHITE_SPACE}+", " "))
    return remove_repeated_passages(read_documents(spark, corpus)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign every document to its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, corpus))


def packed_sequences(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and list the pieces with their checksums."""
    return training_pieces(read_documents(spark, corpus), tokenizer_dir).drop(
        "token_ids"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces of the training sequences, with their token ids and CRC-32 checksums."""
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        docs, tokenizer_file, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, parse them back and hash the turns and loss text."""
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return parse_examples(expand_conversations(turns, keep_unanswered=True)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "examples",
    )


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out."""
    docs = read_documents(spark, corpus)
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded text."""
    docs = read_documents(spark, corpus)
    encoded = encode_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Evaluate every document's quality using the base rules and per-group outlier detection."""
    results = evaluate_quality(read_documents(spark, corpus))
    detail_cols = ["distance", "n_lines", "n_capitals"]
    return results.select(*results.drop(*detail_cols).columns, *detail_cols)
