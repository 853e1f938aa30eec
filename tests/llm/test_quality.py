import random
import re
from collections import Counter

import pytest

from coverbook.llm import queries
from coverbook.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, get_physical_plan, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def shouting(seed):
    return generate_text(seed, 200).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark,
        [*(generate_text(seed, 200) for seed in range(200)), *map(shouting, range(60))],
    )
    return fit_quality_model(corpus, corpus.filter("doc_id < 150"), max_trusted=100)


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "x\n \nx\n \nx\r\nx",
        generate_text(0, 100_000),
    ]
    texts += [
        "".join(rng.choices(["a", "b", " ", " ", "\n", "é#"], k=size))
        for size in range(150)
    ]
    assert_same_rows(
        collect_tuples(
            score_quality(documents(spark, texts), model), "doc_id", *METRIC_COLUMNS
        ),
        [
            (doc_id, *reference_quality_metrics(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_keeps_unseen_prose_and_rejects_junk_regardless_of_length(spark, model):
    texts = [
        generate_text("new", 50),
        generate_text("new", 2_000),
        shouting("new"),
        "too few words",
        None,
    ]
    scored_df = score_quality(documents(spark, texts), model).orderBy("doc_id")
    assert column(scored_df, "base_failed") == [False, False, False, True, True]
    assert column(scored_df, "kept") == [True, True, False, False, False]
    assert column(scored_df, "log_ratio")[-1] == 0


def test_preserves_rows_and_columns_without_shuffle(spark, model):
    df = with_conflicting_columns(
        documents(spark, ["a", "a", None], [1, 1, None]), "kept", "N_WORDS", "gram"
    )
    scored_df = score_quality(df, model)
    assert_same_rows(
        collect_tuples(scored_df, "doc_id", "n_words", "kept", "gram"),
        [(1, 1, False, "mine"), (1, 1, False, "mine"), (None, 0, False, "mine")],
    )
    assert not re.search("Exchange|Python", get_physical_plan(scored_df))


@pytest.mark.parametrize("texts", [[], [generate_text(0, 20)]])
def test_falls_back_to_base_rules_without_trusted_text(spark, texts):
    corpus = documents(spark, texts)
    scored_df = score_quality(
        corpus, fit_quality_model(corpus, documents(spark, [None], [None]))
    )
    assert collect_tuples(scored_df, "log_ratio", "kept") == [(0, True)] * len(texts)


def test_predictions_match_held_out_labels(spark, sample_book):
    corpus, labels_df = (
        spark.read.parquet(f"{sample_book}/{t}.parquet")
        for t in ("documents", "labels")
    )
    model = fit_quality_model(
        corpus, labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = score_quality(corpus, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    predictions = collect_tuples(
        held_out_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert sum(predicted == label for predicted, label in predictions) >= 0.97 * len(
        predictions
    )
    assert queries.quality_rules(spark, sample_book).count() == corpus.count()
