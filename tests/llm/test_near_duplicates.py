import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coverbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from coverbook.llm.shingles import (
    Shingles,
    probability_jaccard,
    compute_minhash_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column, collect_tuples


def weighted(text):
    words = (text or "").lower().encode().split()
    shingle_counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def reference_similarity(x, y):
    keys = list(x | y)
    left, right = (
        np.array([weights.get(key, 0) for key in keys]) for weights in (x, y)
    )
    shared = (left * right).nonzero()[0]
    ratios = np.maximum(left / left[shared, None], right / right[shared, None])
    return (1 / ratios.sum(axis=1)).sum()


def reference_clusters(texts):
    shingles = [weighted(text) for text in texts]
    cluster_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        is_candidate = 2 * len(shingles[i].keys() & shingles[j].keys()) >= max(
            len(shingles[i]), len(shingles[j])
        )
        if (
            is_candidate
            and cluster_ids[i] != cluster_ids[j]
            and reference_similarity(shingles[i], shingles[j]) >= 0.8 - 1e-9
        ):
            cluster_ids[cluster_ids == max(cluster_ids[[i, j]])] = min(
                cluster_ids[[i, j]]
            )
    return list(enumerate(cluster_ids.tolist()))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_texts():
    original = generate_text("original", 120)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 100)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [apply_random_edits(original, seed, seed % 5) for seed in range(100)]
    texts += [f"{passage} {generate_text(seed // 2, seed)}" for seed in range(60)]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        original.upper(),
        f"{original}\n{original[:60]}",
        "a b",
        "a  B",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("repeats", [0, 3, 40])
def test_minhash_signatures_estimate_probability_jaccard(repeats):
    texts = [
        generate_text(0, 80) + " la la la" * repeats,
        apply_random_edits(generate_text(0, 80), 0, 3) + " la" * 6,
    ]
    expected = reference_similarity(*map(weighted, texts))
    shingles = [Shingles.of(text, 5) for text in texts]
    assert probability_jaccard(*shingles) == pytest.approx(expected)
    left, right = compute_minhash_signatures(shingles, 20_000)
    assert np.mean(left == right) == pytest.approx(expected, abs=0.015)
    assert np.array_equal(compute_minhash_signatures(shingles[:1], 20_000)[0], left)


@pytest.mark.parametrize("block_load", [SimilarityConfig.block_load, 12_000])
def test_clusters_match_brute_force_even_when_groups_are_split(spark, block_load):
    texts = make_near_duplicate_texts()
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(block_load=block_load)
    )
    assert sorted(collect_tuples(clusters_df)) == reference_clusters(texts)


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        long_text,
        long_text,
        apply_random_edits(long_text, 0, 50),
        long_text[: len(long_text) // 2] + generate_text(1, 50_000),
        None,
        "",
        "x",
    ]
    df = with_conflicting_columns(
        documents(spark, texts, [-1, -1, 2, 3, 4, 5, None]), "class_id", "label"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "class_id")) == [
        (-1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).isEmpty()


def test_id_with_multiple_texts_does_not_cause_data_loss(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    df = documents(spark, [first, first, second, second], [1, 5, 5, 9])
    cluster_ids = dict(collect_tuples(find_duplicate_clusters(df)))
    assert all(
        cluster_ids[cluster_id] == cluster_id for cluster_id in cluster_ids.values()
    )
    assert sorted(column(drop_near_duplicates(df), "text")) == sorted([first, second])


def test_deduplication_is_independent_of_row_order(spark):
    texts = [generate_text(seed // 2, 50) for seed in range(12)]
    sources = list("ab" * 6)
    forward_df, reversed_df = (
        documents(spark, texts[::step], [7] * 12, source=sources[::step])
        for step in (1, -1)
    )
    (retained_row,) = collect_tuples(drop_near_duplicates(forward_df))
    assert collect_tuples(drop_near_duplicates(reversed_df)) == [retained_row]
