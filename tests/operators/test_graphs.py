import random

from coverbook.operators.graphs import connected_components, resolve_roots
from coverbook.operators.near_texts import single_edit_edges
from tests.brute_force import lowest_connected, single_edit_pairs
from tests.support import assert_same_rows, collect_tuples


def test_resolve_roots_handles_long_branching_chain(spark):
    chain = [(node, node - 1 if node else None, 1, node) for node in range(70)]
    branches = [(node, 40, 1, node) for node in range(100, 400)]
    nodes_df = spark.createDataFrame(
        [*chain, *branches, (-5, None, 1, -5)],
        "node long, link long, length long, origin long",
    )
    expected = [(n, n + 1, 0) for n in range(70)] + [
        (n, 42, 0) for n in range(100, 400)
    ]
    resolved_df = resolve_roots(nodes_df, summed=["length"], inherited=["origin"])
    assert_same_rows(
        collect_tuples(resolved_df, "node", "length", "origin"),
        [*expected, (-5, 1, -5)],
    )


def test_connected_components_on_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    pairs = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        *(rng.sample(range(2_000, 2_200), 2) for _ in range(120)),
    ]
    edges_df = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, lower long"
    )
    assert_same_rows(
        collect_tuples(connected_components(edges_df)),
        list(lowest_connected(pairs).items()),
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng, texts = random.Random(5), set()
    for length in [*range(12), 26, 27, 28, 63, 64, 65, 3_000]:
        original = "".join(rng.choices("ab", k=length))
        for _ in range(12):
            pos = rng.choice([0, length, rng.randrange(length + 1)])
            edit = rng.choice(["", "a", "c", "cc"])
            edited = original[:pos] + edit + original[pos + rng.randrange(2) :]
            texts.add((rng.choice("xxy"), edited))
    rows = [(node, *text) for node, text in enumerate(sorted(texts))]

    df = spark.createDataFrame(rows, "node long, block string, text string")
    edges = collect_tuples(single_edit_edges(df))
    expected_pairs = single_edit_pairs(rows)
    assert {(lower, node) for node, lower in edges} <= set(expected_pairs)
    assert lowest_connected(edges) == lowest_connected(expected_pairs)
