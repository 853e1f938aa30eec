import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverbook.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from coverbook.llm.queries import PACKING_TOKENIZER
from coverbook.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples

QUADRATIC_COST = AttentionCost(linear=1, quadratic=1)


@pytest.fixture
def path(tokenizers):
    return resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)


def reference_packing(sizes, capacity):
    pending = [
        (-min(capacity, n - s), d, s)
        for d, n in enumerate(sizes)
        for s in range(0, n, capacity)
    ]
    sequences = [[] for _ in range(-(-sum(sizes) // capacity))]
    pieces = []
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            i
            for i, lengths in enumerate(sequences)
            if sum(lengths) - neg_length <= capacity
        ]
        cheapest = min(
            candidates,
            key=lambda i: sum(map(QUADRATIC_COST, sequences[i])),
            default=None,
        )
        target = (
            cheapest
            if candidates
            else int(np.argmin([sum(lengths) for lengths in sequences]))
        )
        length = min(-neg_length, capacity - sum(sequences[target]))
        pieces.append((target, sum(sequences[target]), doc_index, start, length))
        sequences[target].append(length)
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )
    return sorted(pieces)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(sizes):
    assert assign_to_sequences(sizes, 16, QUADRATIC_COST) == reference_packing(
        sizes, 16
    )


def test_balances_costs_better_than_sequential_packing():
    sizes = random.Random(0).choices([8, 16, 32, 400], [30, 20, 10, 3], k=3_000)
    costs = Counter()
    for sequence, *_, length in assign_to_sequences(sizes, 1024, QUADRATIC_COST):
        costs[sequence] += QUADRATIC_COST(length)
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sum(sizes), 1024))
    sequential_costs = np.bincount(
        boundaries[:-1] // 1024, QUADRATIC_COST(np.diff(boundaries))
    )
    assert np.ptp(list(costs.values())) < np.ptp(sequential_costs) / 2


def test_sequences_are_contiguous_and_documents_round_trip(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(100)),
    ]
    corpus = with_conflicting_columns(documents(spark, texts), "start", "ids").coalesce(
        3
    )
    pieces_df = pack_documents(corpus, path, capacity=64, pool_tokens=2_000)
    sequence_lengths = Counter()
    reconstructed = defaultdict(dict)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        reconstructed[piece.doc_id, piece.doc_tokens].update(
            enumerate(token_ids, piece.start)
        )

    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert reconstructed == {
        (doc_id, len(e) + 1): dict(enumerate([*e.ids, 0]))
        for doc_id, e in enumerate(encodings)
    }
    assert sequence_lengths.total() == sum(size for _, size in reconstructed)
    assert max(
        sequence_lengths.values()
    ) == 64 and sequence_lengths.total() > 0.99 * 64 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(pieces_df)


@pytest.mark.parametrize("ids", [[], [None, 3, 3]])
def test_every_row_is_packed(spark, path, ids):
    pieces_df = pack_documents(
        documents(spark, [None] * len(ids), ids).coalesce(1), path
    )
    assert collect_tuples(pieces_df, "offset", "doc_id") == list(enumerate(ids))


@pytest.mark.parametrize(("count", "ids"), [(3, [7, 7, 7, 9, 9, 9]), (4, [7, 7, 7, 7])])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, path, count, ids):
    pieces_df = pack_documents(
        documents(spark, [""] * count).coalesce(1), path, capacity=6, end_id=7
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=6, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids
    assert (sequence.doc_ids, sequence.lengths) == (list(range(count)), [1] * count)
