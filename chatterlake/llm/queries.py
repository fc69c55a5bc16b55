"""Queries that run the corpus operators with production settings on full tables from an input directory."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm import quality
from chatterlake.llm.columns import text_or_empty
from chatterlake.llm.decontamination import find_contamination
from chatterlake.llm.language import identify_language, train_language_model
from chatterlake.llm.near_duplicates import cluster_near_duplicates
from chatterlake.llm.packing import tokenize_and_split, pack_pieces
from chatterlake.llm.secret_examples import generate_synthetic_findings
from chatterlake.llm.secret_scan import scan_secrets, train_secret_model
from chatterlake.llm.sharding import assign_shards, add_sharding_columns
from chatterlake.llm.toxicity import score_toxicity, train_toxicity
from chatterlake.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from chatterlake.sources.inputs import get_input_location

TOXIC_SCORE = 0.5
SHARDS = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "byte_bpe_50k.json"

QUALITY_REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Gambling, pharma spam, pornography and advertising hosts, plus paths with no prose. Site rules take precedence.
SPAM_PATTERNS = (
    *(
        f"*^{word}^*"
        for word in (
            "ads",
            "adserver",
            "bets",
            "betting",
            "casino",
            "pills",
            "poker",
            "porn",
            "xxx",
        )
    ),
    "*/cart^",
    "*/checkout^",
    "*/wp-admin/",
    "*/wp-login.php",
    "*/*.exe^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_input_location(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the production tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.8
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "offending",
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes, tokens and rows.

    `law` is always `bytes`: assignments depend on the whole corpus, so `grown_shard` (the assignment after adding
    one shard) is null.
    """
    with_loads = add_sharding_columns(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return assign_shards(
        with_loads.withColumn("text_crc32", F.crc32(text_or_empty("text"))).drop(
            "text"
        ),
        SHARDS,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token IDs."""
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures, a too-short-or-repetitive flag, and whether it passes all rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality.apply_cascade(
        documents,
        quality.plan_cascade(documents, report=QUALITY_REPORT),
        QUALITY_REPORT,
    )
    measures = quality.TextMeasures(F.col("text"), QUALITY_REPORT)
    base_failed = quality.TOO_SHORT.rejects(measures) | quality.REPETITIVE.rejects(
        measures
    )
    return evaluated.select(
        "doc_id", *QUALITY_REPORT, base_failed.alias("base_failed"), "kept"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate credentials, their classifications, and its text with secrets redacted."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return scan_secrets(
        documents, train_secret_model(generate_synthetic_findings(spark))
    ).select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        "findings",
        "redacted",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and whether it covers at least 5% of the document's words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "spans",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is accepted, holding out 25% from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(documents.filter(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "accepted",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on the matching site `rule`, falling back to a `spam_pattern`."""
    rules = [
        {"pattern": pattern, "verdict": verdict, "priority": 1}
        for pattern, verdict in SITE_RULES.items()
    ]
    rules += [
        {"pattern": pattern, "verdict": BLOCK, "priority": 0}
        for pattern in SPAM_PATTERNS
    ]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin(*SITE_RULES)
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(rules))
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("spam_pattern"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document hashes to `fold`, where `of` is the number of folds. A null `doc_id` is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
