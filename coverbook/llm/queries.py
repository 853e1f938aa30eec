"""Queries that run each operator with its production settings on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm import language, mixing, packing, quality, search
from coverbook.llm.near_duplicates import find_duplicate_clusters
from coverbook.llm.personal_data import BASE_DETECTORS
from coverbook.llm.repeats import remove_repeats
from coverbook.llm.sanitising import sanitise
from coverbook.llm.token_counts import count_tokens
from coverbook.llm.tokenizing import resolve_tokenizer_path
from coverbook.sources import files

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
QUANTISATION_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20


def _read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return files.read_table(spark, corpus_dir, f"{table_name}.parquet")


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter.

    Documents labelled as high quality and not flagged as toxic form the model's trusted set.
    """
    documents = _read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    labels = _read_corpus_table(spark, corpus_dir, "labels")
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    model = quality.fit_quality_model(documents, trusted_labels)
    return quality.score_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = _read_corpus_table(spark, corpus_dir, "documents")
    counts = count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in a data mix that downweights the largest sources."""
    documents = _read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "source"
    )
    return mixing.mix_sources(documents, mixing.compute_damped_weights(documents))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's substring deduplication metrics and a hash of the remaining bytes."""
    deduplicated = remove_repeats(_read_corpus_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = find_duplicate_clusters(
        _read_corpus_table(spark, corpus_dir, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = _read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans that sanitisation would change."""
    pii_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return sanitise(
        _read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(serialise_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = _read_corpus_table(spark, corpus_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        search.quantise("embedding", QUANTISATION_SCALE).alias("vector"),
    )
    queries = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    return search.top_inner_products(queries, vectors, NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    documents = _read_corpus_table(spark, corpus_dir, "documents")
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    )
    return packing.build_manifest(pieces)
