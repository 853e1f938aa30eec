"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language is clustered into a few centroids, and a text is assigned the language of the centroid with
the highest cosine similarity. A text that scores far below that language's texts of the same length
is rejected, as it is either in an unknown language or not prose.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm.arrays import sizes_to_offsets, to_python_strings
from coverbook.llm.workers import Batches, map_batches, ship_library_to_executors

UNDETERMINED = "und"

MAX_NGRAM = 3
DIMENSION_BITS = 16
CENTROIDS = 4
MAX_LANGUAGES = 256
MAX_SAMPLE_PER_LANGUAGE = 1000
MIN_CLUSTER_SHARE = 0.05
MIN_RELATIVE_COSINE = 0.7
# Multiplier on the expected sampling noise, which relaxes the rejection threshold for short texts.
NOISE_ALLOWANCE = 4

_DIMENSIONS = 2**DIMENSION_BITS
_HASH_MULTIPLIER = 0x9E3779B1
_SPACE = ord(" ")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, np.uint32(_SPACE))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's n-gram feature indices and counts, both empty if it has no letters."""
    codes = _build_letter_table()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ]
    is_letter = codes != _SPACE
    codes = np.append(codes[:1], codes[1:][is_letter[1:] | is_letter[:-1]])
    ngrams = [codes * _HASH_MULTIPLIER]
    for size in range(1, MAX_NGRAM):
        ngrams.append((ngrams[-1][:-1] ^ codes[size:]) * _HASH_MULTIPLIER)
    ngrams[0] = ngrams[0][codes != _SPACE]
    return np.unique(
        np.concatenate(ngrams) >> (32 - DIMENSION_BITS), return_counts=True
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _fit_spherical_kmeans(
    vectors: Sequence[tuple], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors and return the centroids and each vector's best cosine.

    Clusters that shrink to a few outliers or mislabelled texts are dropped.
    """
    sizes = [len(indices) for indices, _ in vectors]
    indices, weights = (np.concatenate(part) for part in zip(*vectors))
    starts = sizes_to_offsets(sizes)[:-1]
    assignments = np.arange(len(vectors)) % count
    seen = set()
    while assignments.tobytes() not in seen:
        seen.add(assignments.tobytes())
        flat_indices = np.repeat(assignments, sizes) * _DIMENSIONS + indices
        sums = np.bincount(flat_indices, weights, count * _DIMENSIONS).reshape(
            count, _DIMENSIONS
        )
        cluster_sizes = np.bincount(assignments, minlength=count)
        centroids = _l2_normalize(
            sums[
                cluster_sizes
                >= min(MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max())
            ]
        )
        cosines = np.array(
            [np.add.reduceat(c[indices] * weights, starts) for c in centroids]
        )
        assignments = cosines.argmax(axis=0)
    return centroids, cosines.max(axis=0)


def _fit_cosine_spread(cosines: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Fit (a, b) such that a text with n n-grams typically has 1 / cosine^2 = a + b / n.

    The second term is sampling noise, which keeps short texts far from every centroid. All
    deviation in the shorter half of the texts is attributed to it. Medians make both estimates
    robust to outliers.
    """
    excess = 1 / np.maximum(cosines, 1e-6) ** 2 - 1
    noise = np.median((excess * lengths)[lengths <= np.median(lengths)])
    return 1 + max(0.0, float(np.median(excess - noise / lengths))), max(
        0.0, float(noise)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, plus the language, unit vector and spread of each centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: list[list[float]]

    def classify(
        self, text: str, min_relative_cosine: float
    ) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        indices, counts = count_ngrams(text)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _l2_normalize(counts * self.idf[indices]) @ self.centroids.take(
            indices, axis=0
        )
        nearest = int(cosines.argmax())
        cosine, (baseline, noise) = (
            min(float(cosines[nearest]), 1.0),
            self.spreads[nearest],
        )
        expected_cosine = (
            baseline + NOISE_ALLOWANCE * noise / int(counts.sum())
        ) ** -0.5
        return (
            self.languages[nearest],
            cosine,
            cosine < min_relative_cosine * expected_cosine,
        )


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freq = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for text in to_python_strings(batch["text"]):
            doc_freq[count_ngrams(text)[0]] += 1
    yield pa.record_batch(
        {"dimension": np.flatnonzero(doc_freq), "documents": doc_freq[doc_freq > 0]}
    )


def _compute_idf(rows: DataFrame, num_documents: int) -> np.ndarray:
    partial_counts = map_batches(
        rows.select("text"),
        _count_document_frequencies,
        "dimension long, documents long",
    )
    indices, doc_counts = (
        partial_counts.groupBy("dimension").sum("documents").toArrow().columns
    )
    doc_freq = np.bincount(indices.to_numpy(), doc_counts.to_numpy(), _DIMENSIONS)
    return 1 + np.log((1 + num_documents) / (1 + doc_freq))


def _sample_per_language(
    rows: DataFrame, distinct_counts: dict[str, int], max_sample: int
) -> DataFrame:
    """Deterministically sample at most ``max_sample`` distinct texts per language.

    The sampling rate uses distinct counts, since all duplicates of a text are selected or skipped
    together.
    """
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    num_texts = F.map_from_arrays(
        F.lit(list(distinct_counts)), F.lit(list(distinct_counts.values()))
    )[F.col("lang")]
    sampled = rows.filter(sample_key * num_texts < max_sample).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return sampled.withColumn("rank", rank).filter(F.col("rank") <= max_sample)


def fit_language_model(
    labelled: DataFrame,
    num_centroids: int = CENTROIDS,
    max_sample: int = MAX_SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all of those rows. Centroids and spreads are fitted in one task per
    language, on at most ``max_sample`` of its texts. The model has a fixed size per language.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    rows = (
        labelled.select("lang", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    language_stats = (
        rows.groupBy("lang")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts"))
        .take(MAX_LANGUAGES + 1)
    )
    distinct_counts = {stats.lang: stats.texts for stats in language_stats}
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not distinct_counts:
        return LanguageModel(np.ones(_DIMENSIONS), [], np.zeros((_DIMENSIONS, 0)), [])
    idf = _compute_idf(rows, sum(stats.rows for stats in language_stats))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = to_python_strings(sample.sort_by("rank")["text"].combine_chunks())
        ngram_counts = [count_ngrams(text) for text in texts]
        vectors = [
            (indices, _l2_normalize(counts * idf[indices]))
            for indices, counts in ngram_counts
        ]
        centroids, cosines = _fit_spherical_kmeans(vectors, num_centroids)
        spread = _fit_cosine_spread(
            cosines, np.array([counts.sum() for _, counts in ngram_counts])
        )
        return pa.table(
            {
                "lang": pa.repeat(sample["lang"][0], len(centroids)),
                "centroid": list(centroids.astype(np.float32)),
                "spread": [spread] * len(centroids),
            }
        )

    schema = "lang string, centroid array<float>, spread array<double>"
    fitted = (
        _sample_per_language(rows, distinct_counts, max_sample)
        .groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
    )
    languages, centroid_vectors, spreads = fitted.sort_by("lang").columns
    matrix = (
        centroid_vectors.combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    return LanguageModel(
        idf, languages.to_pylist(), matrix.T.copy(), spreads.to_pylist()
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_cosine: float = MIN_RELATIVE_COSINE,
) -> DataFrame:
    """Add ``lang_pred``, the cosine ``score`` and ``rejected`` to each row, using only its text.

    A text is rejected if its score is below ``min_relative_cosine`` times the expected score for
    its length; ``lang_pred`` is still the nearest language. Ties are broken by language name. A
    text that is null or has no letters is rejected as ``und`` with score 0, as is every text if
    the model is empty. Duplicate rows and null ids are preserved, and existing columns with the
    same names are replaced.
    """
    ship_library_to_executors(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    fields = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify_texts(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.classify(text, min_relative_cosine)
            for text in to_python_strings(texts)
        ]
        return pa.array(predictions, pa.struct(fields))

    # The generator blocks predicate pushdown, which would make later filters re-evaluate the UDF.
    return documents.drop(*fields).select(
        "*", F.inline(F.array(classify_texts("text")))
    )
