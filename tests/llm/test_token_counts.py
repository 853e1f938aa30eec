from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from coverbook.llm import queries, tokenizing
from coverbook.llm.token_counts import LengthTable, count_tokens
from coverbook.llm.tokenizing import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

TEXT_FRAGMENTS = [
    *"aB1'.é \n\t\r\x1c\x85\u00a0\u2003́Σ漢🚗",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "text|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=8,
)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def path(request, tokenizers):
    return resolve_tokenizer_path(request.param, tokenizers)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return CachingEncoder(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=300)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer_when_cache_overflows(
    encoder, library, monkeypatch, texts
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 200)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_length_table_lookup_requires_exact_pre_token_match(encoder, library):
    longest = " abcdefghijklmn"
    table = LengthTable.of_frequent(
        pa.array([f" the{longest}{longest}o"] * 2 + [" once"]), encoder
    )
    pre_tokens = pa.array([" the", longest, f"{longest}o", " once", " the\x00"])
    expected_lengths = [
        len(library.encode(word, add_special_tokens=False))
        for word in (" the", longest)
    ]
    assert np.array_equal(table.find(pre_tokens), [*expected_lengths, -1, -1, -1])


def test_counts_match_reference_tokenizer_without_shuffle(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        generate_text(0, 40_000, "bb"),
        "same",
        "same",
    ]
    ids = [None, *range(len(texts) - 3), 7, 7]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts, ids), "n_tokens"), path
    )
    texts = [text or "" for text in texts]
    expected_counts = map(len, library.encode_batch(texts, add_special_tokens=False))
    assert_same_rows(
        collect_tuples(counts_df),
        list(zip(ids, (len(text.encode()) for text in texts), expected_counts)),
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_counts(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_tokenizer_that_merges_across_words(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    with pytest.raises(ValueError, match="independently"):
        CachingEncoder(tokenizer.to_str())
