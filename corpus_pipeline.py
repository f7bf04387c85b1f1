"""Convert raw documents to training tokens in five stages, each reading the previous stage's stored output."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct, when

from basketflow.llm.bpe import BytePairCodec
from basketflow.llm.minhash_dedup import drop_near_duplicates
from basketflow.llm.mixing import sample_mixture, word_count
from basketflow.llm.queries import toxicity_labels
from basketflow.llm.secret_scan import redact_secrets
from basketflow.llm.tasks import unpack_row_struct
from basketflow.llm.toxicity import ToxicityModel
from basketflow.session import start_session
from basketflow.sources.scratch import short_lived_tables
from basketflow.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labels and drop documents with a toxicity probability above 0.5. Keep null and empty texts."""
    return ToxicityModel.fit(docs, toxicity_labels(spark, sf_dir)).drop_toxic(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster. Keep all null texts."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` where the text changed. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(struct("*").alias("row"), "text"))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    return unpack_row_struct(redacted_df, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    packed_df = docs.select(struct("*").alias("document"), "source")
    return sample_mixture(
        packed_df,
        word_count("document.text"),
        identity=["document.doc_id", "document.text"],
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and add SHA-256 digests of the ids and the decoded text."""
    encoded_df = BytePairCodec.load(spark).encode(docs, round_trip=True)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean, mix and tokenise the `documents` table in `sf_dir`, and return the tokenised rows.

    Each stage writes a Parquet table with its name to the store at `output_dir` (a new store by default). Stages whose
    output already exists are skipped, so an interrupted run resumes; use a different `output_dir` for different input.
    Every stage passes extra columns through unchanged and returns an empty result for empty input.
    """
    docs = Store(spark, sf_dir).read("documents")
    store = Store.at(spark, output_dir)
    for name, stage in STAGES:
        if not store.has(name):
            with short_lived_tables(spark):
                store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("target", help="the folder to store each stage's result in")
    options = parser.parse_args()
    run(start_session(), options.tables, options.target)
