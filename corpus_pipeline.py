"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and reads any labels or benchmark from the input directory.
Null, empty and very long texts, null ids and empty tables are all handled as documented by each operator.
Rows are deduplicated by id. Extra columns are preserved, regardless of their names, until the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm.columns import unwrap_rows, wrap_rows
from chatterlake.llm.decontamination import find_contamination
from chatterlake.llm.near_duplicates import keep_one_per_class, cluster_near_duplicates
from chatterlake.llm.packing import tokenize_and_split, pack_pieces
from chatterlake.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOXIC_SCORE,
    default_tokenizer_file,
    read_table,
)
from chatterlake.llm.secret_examples import generate_synthetic_findings
from chatterlake.llm.secret_scan import scan_secrets, train_secret_model
from chatterlake.llm.toxicity import score_toxicity, train_toxicity
from chatterlake.session import build_session
from chatterlake.sources.scratch import new_scratch_folder
from chatterlake.sources.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents' `labels` and drop those that are more likely toxic than not."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return unwrap_rows(
        score_toxicity(wrap_rows(docs), model, text="row.text").filter(
            F.col("score") < TOXIC_SCORE
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return keep_one_per_class(
        docs, cluster_near_duplicates(docs, shingle_words=5, similarity=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    flagged_df = find_contamination(
        wrap_rows(docs), read_table(spark, data_dir, "benchmark"), text="row.text"
    )
    return unwrap_rows(flagged_df.filter(~F.col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` where the text changed. No documents are dropped."""
    model = train_secret_model(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(
        wrap_rows(docs), model, text="row.text", path="row.source"
    )
    n_chars = F.when(
        F.col("redacted") != F.col("row.text"), F.length("redacted")
    ).otherwise(F.col("row.n_chars"))
    redacted_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return unwrap_rows(scanned_df.withColumn("row", redacted_row))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token `ids`, checksum and sequence position."""
    pieces_df = tokenize_and_split(
        docs, default_tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Outputs go to shared scratch space, or persist in `stages_dir` if given. Rerunning with the same `stages_dir`
    resumes after the last completed stage, so use a separate directory for each corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    base_dir = stages_dir or new_scratch_folder(spark)
    for name, stage in STAGES:
        stage_table = Table(spark, f"{base_dir}/{name}")
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.replace(stage(spark, docs, data_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.stages).write.parquet(options.output)
