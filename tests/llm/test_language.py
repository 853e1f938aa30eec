import numpy as np
import pytest

from coverbook.llm import language, queries
from coverbook.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    """Return training data in which language ``two`` uses two scripts and a few rows are unusable."""
    styles = [("one", "aa"), ("two", "bb"), ("two", "dd")] * 40
    rows = [
        (lang, generate_text(seed, 20 + 3 * seed, style))
        for seed, (lang, style) in enumerate(styles)
    ]
    labels, texts = zip(
        *rows, (None, generate_text(0, 99, "cc")), ("blank", None), ("digits", "123")
    )
    return documents(spark, texts, lang=labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_sample=60)


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, texts), model)
    return collect_tuples(
        predictions_df.orderBy("doc_id"), "lang_pred", "score", "rejected"
    )


def test_fits_a_centroid_for_each_script_of_a_language(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text("new", 500, style) for style in ("aa", "bb", "dd")]
    )
    assert [lang for lang, _, _ in predictions] == ["one", "two", "two"]
    assert all(0.9 < score <= 1 and not rejected for _, score, rejected in predictions)
    assert set(model.languages) == {"one", "two"}


def test_rejects_unknown_language_and_junk_but_accepts_short_text(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text(1, 300, "cc"), "ha " * 500, generate_text(1, 3)]
    )
    assert [rejected for _, _, rejected in predictions] == [True, True, False]
    assert all(lang in model.languages for lang, _, _ in predictions)


def test_classifies_long_text_without_truncation(spark, model):
    assert (
        predict_languages(
            spark,
            model,
            [f"{generate_text(0, 20_000)} {generate_text(0, 100_000, 'bb')}"],
        )[0][0]
        == "two"
    )


def test_texts_without_letters_are_undetermined_and_rows_are_preserved(spark, model):
    df = documents(spark, [None, None, "", "12 ?! 🚗"], [1, 1, None, 2])
    predictions_df = identify_languages(
        with_conflicting_columns(df, "score", "rank"), model
    )
    assert_same_rows(
        collect_tuples(
            predictions_df, "doc_id", "rank", "lang_pred", "score", "rejected"
        ),
        [(doc_id, "mine", UNDETERMINED, 0.0, True) for doc_id in (1, 1, None, 2)],
    )


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(
        with_conflicting_columns(labelled, "rank").repartition(5), max_sample=60
    )
    assert np.array_equal(refitted.centroids, model.centroids)


def test_breaks_ties_by_language_name(spark):
    model = fit_language_model(documents(spark, ["same", "same"], lang=["y", "x"]))
    assert predict_languages(spark, model, ["same"]) == [("x", pytest.approx(1), False)]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], lang=[]))
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, model, ["words"]) == [(UNDETERMINED, 0, True)]


def test_rejects_too_many_labels(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(labelled)


def test_held_out_documents_are_identified(spark, sample_book):
    labels_df = spark.read.parquet(f"{sample_book}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, sample_book)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in collect_tuples(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.99
    )


def test_learns_language_whose_documents_are_all_duplicates(spark):
    texts = [generate_text(seed, 80) for seed in range(20)] + [
        generate_text(0, 80, "bb")
    ] * 2000
    df = documents(spark, texts, lang=["aa"] * 20 + ["bb"] * 2000)
    assert set(fit_language_model(df, max_sample=20).languages) == {"aa", "bb"}
