import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm import bwt, repeats
from coverbook.llm.anchors import Anchoring
from coverbook.llm.arrays import to_utf8_buffers
from coverbook.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def reference_repeats(texts, length):
    seen, results = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def make_overlapping_texts():
    rng = random.Random(0)
    passage = generate_text("shared", 150, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        "a" * 5_000,
        "ab" * 300,
        "ba" * 51,
        "xyz " * 20_000,
    ]
    for seed in range(150):
        start = rng.randrange(len(passage))
        texts.append(
            generate_text(seed, seed % 30)
            + passage[start : start + rng.randrange(300)]
            + generate_text(-seed, 9)
        )
    long_text = generate_text("long", 30_000)
    return [
        *texts,
        long_text,
        long_text[70_000:70_099],
        long_text[80_000:80_100],
        long_text[:50],
        long_text[50:100],
    ]


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=30), min_size=1, max_size=4
    )
)
def test_bwt_merge_sorts_rotations_and_computes_common_prefix_lengths(shards):
    depth = 12
    transformed = [bwt.transform(np.array(shard, np.uint16)) for shard in shards]
    rotations = [
        np.resize(np.roll(shard, -start), depth).tolist()
        for shard, (_, suffix_array) in zip(shards, transformed)
        for start in suffix_array
    ]
    merged = bwt.merge([last_column for last_column, _ in transformed], depth)
    ordered = [rotations[row] for row in merged.interleave]
    assert ordered == sorted(rotations)
    prefix_lengths = merged.common_prefixes(
        merged.interleave[:-1], merged.interleave[1:]
    )
    expected = [len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])]
    assert np.minimum(prefix_lengths, depth).tolist() == expected


@pytest.mark.parametrize(
    ("length", "block_bytes", "excerpts"),
    [(100, repeats.BLOCK_BYTES, 2048), (100, 600, 0), (9, 5_000, 20)],
)
def test_removal_matches_brute_force_even_when_anchors_overflow_blocks(
    spark, monkeypatch, length, block_bytes, excerpts
):
    monkeypatch.setattr(repeats, "SAMPLED_EXCERPTS", excerpts)
    texts = make_overlapping_texts()
    cleaned_df = remove_repeats(documents(spark, texts), length, block_bytes).orderBy(
        "doc_id"
    )
    assert collect_tuples(cleaned_df.drop("text")) == reference_repeats(texts, length)


def test_shared_header_does_not_cause_anchor_skew():
    texts = pa.array(
        [
            f"{generate_text('header', 14)}\n{generate_text(seed, 40)}"
            for seed in range(2_000)
        ]
    )
    segments = Anchoring.tuned_on(texts, 100).segments(*to_utf8_buffers(texts))
    assert np.unique(segments.anchor, return_counts=True)[1].max() < 20


def test_keeps_first_occurrence_by_doc_id_and_deduplicates_rows(spark):
    text = "é" + generate_text(0, 40)
    df = documents(spark, [text, text, "©" + text[1:], text], [-5, -5, 2**63 - 1, None])
    cleaned_df = remove_repeats(with_conflicting_columns(df, "kept", "candidates"))
    assert sorted(collect_tuples(cleaned_df, "doc_id", "text")) == [
        (-5, text),
        (2**63 - 1, "�"),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_tuples(remove_repeats(documents(spark, texts))) == [
        (0, 0, [], b"", "")
    ] * len(texts)
