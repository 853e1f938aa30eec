"""Quality filtering with heuristic counts and a trusted-to-raw log-likelihood ratio.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by text length and compared with a fixed threshold.
Only built-in Spark functions are used, and text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import bind, empty_if_null

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

HASH_BUCKETS = 2**16
PSEUDO_COUNT = 10.0
MAX_TRUSTED_DOCUMENTS = 100_000
MIN_LOG_RATIO = -0.1


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to raw probability for each hash bucket, stored as a JSON array."""

    log_ratios: str

    def score(self, words: Column) -> Column:
        """Return the mean log ratio over the n-grams of ``words``, or 0 if there are none."""
        log_ratios = F.from_json(F.lit(self.log_ratios), "array<double>")
        total = F.aggregate(
            _hash_ngrams(words),
            F.lit(0.0),
            lambda acc, ngram_hash: acc + log_ratios[_bucket(ngram_hash)],
        )
        return total / F.greatest(2 * F.size(words), F.lit(1))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def _hash_ngrams(words: Column) -> Column:
    """Return a unigram and a bigram hash per word, pairing the last word with the end of text."""

    def append_bigrams(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        return F.concat(
            hashes, F.zip_with(hashes, next_hashes, lambda a, b: F.xxhash64(a, b))
        )

    return bind(F.transform(words, lambda word: F.xxhash64(word)), append_bigrams)


def _bucket(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(HASH_BUCKETS - 1)


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> QualityModel:
    """Estimate the raw and trusted n-gram multinomial distributions in one pass.

    The raw distribution uses every document. The trusted one uses those whose ``doc_id`` is in
    ``trusted``, deterministically sampled down to ``max_trusted`` to bound the broadcast size.
    Raw counts are scaled to the trusted total before both are smoothed, so that low-count buckets
    are neutral. Without trusted text, every bucket is neutral.
    """
    trusted_sample = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    ngrams = (
        documents.select("doc_id", "text")
        .join(
            F.broadcast(trusted_sample.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select(
            "trusted",
            F.explode(_hash_ngrams(_split_words(empty_if_null("text")))).alias("gram"),
        )
    )
    observed_counts = ngrams.groupBy(_bucket(F.col("gram")).alias("id")).agg(
        F.count("*").alias("raw"), F.count("trusted").alias("trusted")
    )
    bucket_counts = (
        documents.sparkSession.range(HASH_BUCKETS)
        .join(observed_counts, "id", "left")
        .fillna(0)
    )
    summary = bucket_counts.agg(
        F.sort_array(F.collect_list(F.struct("id", "raw", "trusted"))).alias("buckets"),
        (F.sum("trusted") / F.greatest(F.sum("raw"), F.lit(1))).alias("scale"),
    )

    def compute_log_ratio(bucket: Column) -> Column:
        expected = bucket["raw"] * F.col("scale")
        return F.round(
            F.ln((bucket["trusted"] + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)), 4
        )

    return QualityModel(
        summary.select(F.to_json(F.transform("buckets", compute_log_ratio))).first()[0]
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_duplicate_lines(text: Column) -> Column:
    return bind(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)),
        _count_duplicates,
    )


def _find_repeated_window_starts(window_hashes: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["hash"] == F.get(sorted_entries, i - 1)["hash"])
            | (entry["hash"] == F.get(sorted_entries, i + 1)["hash"]),
        )

    entries = F.transform(
        window_hashes, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("start"))
    )
    return F.sort_array(bind(F.sort_array(entries), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    strides = F.zip_with(
        starts,
        F.slice(starts, 2, F.size(starts)),
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(strides, F.lit(0), lambda acc, stride: acc + stride)


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(window_hashes: Column) -> Column:
        num_covered = bind(
            _find_repeated_window_starts(window_hashes), _count_covered_words
        )
        return F.when(_count_duplicates(window_hashes) > 0, num_covered).otherwise(0)

    num_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    shifted = (
        F.slice(words, offset + 1, num_windows) for offset in range(REPEAT_WINDOW)
    )
    return bind(
        F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window)),
        count_from_hashes,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics, ``log_ratio`` and the ``kept`` flag to each row.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and markup
    symbols. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words inside any five-word window that occurs more than once.
    ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words. Any other
    text is kept if its log ratio is at least ``min_log_ratio``.

    A null text is treated as empty: all its metrics are 0 and it fails. Rows are scored
    independently, so duplicate rows and null ids are preserved. Existing columns with the same
    names are replaced.
    """
    text = empty_if_null("text")

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_columns, model.score(words).alias("log_ratio"))

    # The generator blocks predicate pushdown, which would make later filters recompute the metrics.
    metrics = F.inline(F.transform(F.array(_split_words(text)), compute_metrics))
    with_metrics = documents.drop(*documents.select(metrics).columns).select(
        "*", metrics
    )
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )
