import math
from collections import Counter
from fractions import Fraction

import pytest

from coverbook.llm import mixing, scheduling
from coverbook.llm.mixing import compute_damped_weights, mix_sources
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, column, get_physical_plan, collect_tuples


def make_corpus(spark, sizes):
    sources = list(Counter(sizes).elements())
    return documents(spark, [None] * len(sources), source=sources)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 0.5, "b": 0.3, None: 0.2},
        {"a": 6, **dict.fromkeys("bcdefg", 1)},
        {"a": 97, "b": 2, "c": 1},
    ],
)
def test_every_prefix_is_within_one_block_of_target_proportions(spark, weights):
    mixed_df = mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 240)), weights, block_size=2
    )
    block_sizes = Counter(
        collect_tuples(
            mixed_df.filter("in_mix"), "slot", "source", "block", "release", "deadline"
        )
    )
    assert set(block_sizes.values()) == {2}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    scheduled = Counter()
    for position, (slot, source, block, release, deadline) in enumerate(
        sorted(block_sizes)
    ):
        assert release <= slot == position < deadline and block == scheduled[source]
        scheduled[source] += 1
        assert all(
            abs(
                scheduled[s]
                - (position + 1) * exact_weights[s] / sum(exact_weights.values())
            )
            < 1
            for s in exact_weights
        )
    assert max(scheduled.values()) == 120
    assert "Python" not in get_physical_plan(mixed_df)


def test_slots_depend_on_seed_but_not_partitioning(spark):
    corpus = make_corpus(spark, {"a": 300, "b": 100})
    weights = {"a": 2, "b": 1}
    slots = sorted(collect_tuples(mix_sources(corpus, weights), "doc_id", "slot"))
    assert (
        sorted(
            collect_tuples(
                mix_sources(corpus.repartition(5), weights), "doc_id", "slot"
            )
        )
        == slots
    )
    assert (
        sorted(collect_tuples(mix_sources(corpus, weights, seed=1), "doc_id", "slot"))
        != slots
    )


def test_preserves_edge_case_rows_and_ignores_missing_sources(spark):
    df = documents(
        spark,
        ["", "", None, "x" * 10**6],
        [1, 1, None, 2],
        source=["a", "a", "z", None],
    )
    mixed_df = mix_sources(
        with_conflicting_columns(df, "slot", "row", "stream"),
        {"a": 1, "z": 0, "gone": 5},
        1,
    )
    assert_same_rows(
        collect_tuples(mixed_df, "doc_id", "slot", "in_mix", "stream"),
        [
            (1, 0, True, "mine"),
            (1, 1, True, "mine"),
            (None, None, False, "mine"),
            (2, None, False, "mine"),
        ],
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        make_corpus(spark, {}), compute_damped_weights(make_corpus(spark, {}))
    ).isEmpty()


def test_damping_downsamples_only_large_sources(spark):
    sites = {f"site{n}": 1 for n in range(100)}
    corpus = make_corpus(spark, {"hot": 900, "small": 200, **sites})
    weights_df = compute_damped_weights(corpus)
    assert dict(collect_tuples(weights_df)) == {"hot": 28, "small": 13, **sites}
    excluded_df = mix_sources(corpus, weights_df).filter("NOT in_mix")
    # After their 28 and 13 blocks, both get one more block before another source is exhausted.
    assert_same_rows(
        collect_tuples(excluded_df.groupBy("source").count()),
        [("hot", 900 - 4 * 29), ("small", 200 - 4 * 14)],
    )


def reference_mix_order(weights, block_counts):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled, order = Counter(), []
    while True:
        _, source = min(
            (math.ceil((scheduled[source] + 1) / share), source)
            for source, share in shares.items()
            if scheduled[source] // share <= len(order)
        )
        if scheduled[source] == block_counts[source]:
            return order
        order.append((len(order), source, scheduled[source]))
        scheduled[source] += 1


def test_many_sources_are_scheduled_earliest_deadline_first(spark, monkeypatch):
    monkeypatch.setattr(scheduling, "JOBS_PER_ROW", 8)
    weights = {"hot": 401, "warm": 97, **{f"site{n}": 1 + n % 5 for n in range(300)}}
    sizes = weights | {"hot": 700, "warm": 150}
    rows = mix_sources(make_corpus(spark, sizes), weights, block_size=1).collect()
    in_mix = sorted((row.slot, row.source, row.block) for row in rows if row.in_mix)
    assert in_mix == reference_mix_order(weights, sizes)
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_preserves_fractional_weight_ratios_exactly(spark):
    assert mixing._to_integer_ratio([0.25, 0.75, 1e-9]) == [250_000_000, 750_000_000, 1]
    weights = {"a": 1 / 3, "b": 2 / 3, "c": 1e-9}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    for row in mix_sources(
        make_corpus(spark, {"a": 1_000, "b": 20, "c": 2}), weights, 1
    ).collect():
        share = exact_weights[row.source] / sum(exact_weights.values())
        assert row.release == row.block // share <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / share) > row.slot


@pytest.mark.parametrize("tiny", [1e-30, 1e-60])
def test_rejects_ratios_that_would_overflow_slots(spark, tiny):
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(make_corpus(spark, {"a": 1, "b": 1}), {"a": 1, "b": tiny})


def test_small_sources_are_not_downsampled_in_large_mix(spark):
    sizes = {"hot": 30_000, **{f"site{n}": 401 + 37 * n for n in range(40)}}
    corpus = make_corpus(spark, sizes)
    mean_size = sum(sizes.values()) / len(sizes)
    excluded_df = mix_sources(corpus, compute_damped_weights(corpus)).filter(
        "NOT in_mix"
    )
    assert set(column(excluded_df, "source")) == {
        source for source in sizes if sizes[source] > mean_size
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="none negative"):
        mix_sources(make_corpus(spark, {"a": 1}), {"a": -1})


def test_rare_sources_are_weighted_and_scheduled(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id = 0 THEN 'rare' WHEN id > 9000 THEN 'web' WHEN id > 1 THEN 'code' END source",
    )
    weights_df = compute_damped_weights(df)
    assert set(dict(collect_tuples(weights_df))) == {"web", "code", "rare", None}
    assert mix_sources(df, weights_df).filter("slot IS NULL").isEmpty()
