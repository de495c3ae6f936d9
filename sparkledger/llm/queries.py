"""Report queries that run the operators with production settings on the tables in a folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.classify.language import fit_languages, identify_language
from sparkledger.llm.classify.toxicity import fit_toxicity, score_toxicity
from sparkledger.llm.clustering import cluster_vectors
from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.common.vectors import quantise
from sparkledger.llm.common.words import WORD_PATTERN
from sparkledger.llm.dedup.near_duplicates import near_duplicate_groups
from sparkledger.llm.dedup.passages import remove_repeated_passages
from sparkledger.llm.dedup.suffixes import remove_repeated_bytes
from sparkledger.llm.mixing import plan_mixture
from sparkledger.llm.packing import pack_documents
from sparkledger.llm.pii.candidates import BASE_KINDS
from sparkledger.llm.pii.redaction import fit_span_model, redact_personal_data
from sparkledger.llm.quality.outliers import assess_quality
from sparkledger.llm.search import top_k
from sparkledger.llm.tokens import vocabulary_path
from sparkledger.operators.ordering import number_rows

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by integer inner product."""
    vectors = _read_quantised_embeddings(spark, folder)
    return top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters and report the inertias and centroid hash."""
    vectors = _read_quantised_embeddings(spark, folder)
    clustering = cluster_vectors(
        vectors, clusters=40, dimensions=64, iterations=5, seed=2
    )
    digests = [
        sha256(",".join(map(str, c)).encode()).hexdigest() for c in clustering.centroids
    ]
    cluster = F.col("cluster")
    return clustering.assigned.select(
        "vec_id",
        cluster,
        "distance",
        F.lit(clustering.inertias)
        .cast("array<bigint>")[cluster]
        .alias("cluster_inertia"),
        F.lit(sum(clustering.inertias)).cast("bigint").alias("inertia"),
        F.lit(digests).cast("array<string>")[cluster].alias("centroid_sha256"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's strict PII match counts and hash, and all spans as `kind:start:end`."""

    def format_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return redact_personal_data(read_table(spark, folder), fit_span_model()).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% `held_out` fold are not used in training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_table(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mixture the size of the corpus."""
    docs = read_table(spark, folder).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan = plan_mixture(docs, rotating_weights(docs), F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's checksum and position in the packed 4,096-token sequences."""
    return pack_with_checksums(read_table(spark, folder)).drop("ids")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% `held_out` fold is not used in training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report bytes removed per document by deduplicating 100-byte substrings, keeping the first."""
    return remove_repeated_bytes(read_table(spark, folder), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report words removed per document by dropping all occurrences of repeated 35-word windows."""
    cleaned = remove_repeated_passages(read_table(spark, folder), window=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and its base rule and per-group outlier results."""
    docs = read_table(spark, folder).select("doc_id", "text", "lang", "source")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(docs, keep_text=False)
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign cyclic weights 1, 2, 3, 1, 2, ... to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    order_by = [F.asc_nulls_last("source")]
    numbered = number_rows(sources, order_by, "place", Workspace(docs.sparkSession))
    return numbered.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def pack_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    chunks = pack_documents(
        docs, vocabulary_path(VOCABULARY_FILE, tokenizer_folder), END_OF_DOCUMENT
    )
    position_cols = "doc_tokens", "sequence_id", "offset", "doc_offset"
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, *position_cols, "ids")


def _read_quantised_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    embeddings = read_table(spark, folder, "embeddings")
    return embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by a stable CRC32 hash of the `doc_id` string. Nulls match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
