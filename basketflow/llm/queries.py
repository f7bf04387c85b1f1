"""Table-level corpus queries. Each takes a SparkSession and the directory that holds the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from basketflow.llm.bpe import BytePairCodec
from basketflow.llm.embedding_dedup import find_embedding_duplicates
from basketflow.llm.language_id import LanguageModel
from basketflow.llm.minhash_dedup import find_duplicate_clusters
from basketflow.llm.mixing import sample_mixture, word_count
from basketflow.llm.nearest_neighbours import find_nearest_neighbours
from basketflow.llm.secret_scan import BASE_RULES, find_secrets
from basketflow.llm.sharding import HashTree, assign_shards, with_shard
from basketflow.llm.substring_dedup import remove_repeated_passages
from basketflow.llm.toxicity import ToxicityModel
from basketflow.sources.scratch import scratch_table
from basketflow.sources.store import Store

RECORD_OVERHEAD_BYTES = 16


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's number of near-duplicates by cosine similarity, and the vector retained for its group."""
    return find_embedding_duplicates(
        Store(spark, data_dir).read("embeddings"), threshold
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is classified as toxic."""
    docs = _read_documents(spark, data_dir)
    return ToxicityModel.fit(docs, toxicity_labels(spark, data_dir)).score(
        docs, keep=["doc_id"]
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    encoded = BytePairCodec.load(spark, tokenizer).encode(docs, round_trip=True)
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster of exact and near-duplicates that each document belongs to."""
    return find_duplicate_clusters(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(1).alias("held_out")
    )
    return LanguageModel.fit(docs.where(fold != 1)).predict(
        docs, keep=["doc_id", "held_out"]
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the `k` nearest neighbours, among all vectors, of each vector whose id is divisible by `query_stride`."""
    embeddings = Store(spark, data_dir).read("embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % query_stride == 0), k
    )


def repeated_passages(spark: SparkSession, data_dir: str, width: int = 35) -> DataFrame:
    """Return each document's number of words in repeated passages and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), width)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the positions of the secrets in each document. With a `ledger_dir`, later runs scan incrementally."""
    findings = find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        Store.at(spark, ledger_dir),
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture that is more balanced across sources, returning one row per document draw."""
    token_counts = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return sample_mixture(scratch_table(token_counts), col("n_tokens"))


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned with `shard_count + 1` shards."""
    text = coalesce("text", lit(""))
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(records, HashTree.even(shard_count))
    return with_shard(sharded, HashTree.even(shard_count + 1), name="grown_shard")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` and `grade` of each labelled document."""
    return (
        Store(spark, data_dir)
        .read("labels")
        .select("doc_id", col("toxic").alias("grade"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("documents")
