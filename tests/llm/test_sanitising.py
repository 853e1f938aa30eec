"""Sanitisation tests. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from coverbook.llm.personal_data import BASE_DETECTORS, make_phrase_detector
from coverbook.llm.sanitising import SanitisationPolicy, find_disclosing_terms, sanitise
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, column, get_physical_plan, collect_tuples

DETECTORS_ONLY_POLICY = SanitisationPolicy(generalise_from=2)


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(text)[::-1])
    )
    return 12 <= len(digits(text)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def sanitise_texts(spark, texts, policy, column_name="text"):
    return column(
        sanitise(documents(spark, texts), policy).orderBy("doc_id"), column_name
    )


def test_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"0128..-+ @_(é🚗",
        "a@b.c",
        "255.",
        "256.",
        "0000",
        "+1 555 ",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        "+000000000000",
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    expected = [reference_spans(text) for text in texts]
    assert {span["kind"] for spans in expected for span in spans} == set(
        REFERENCE_RULES
    )
    assert sanitise_texts(spark, texts, DETECTORS_ONLY_POLICY, "spans") == expected


def test_replaces_entities_with_placeholders_and_preserves_other_text(spark):
    texts = ["🚗 a@b.org\ufeff, +000000000000!", *EDGE_CASE_TEXTS]
    assert sanitise_texts(spark, texts, SanitisationPolicy()) == [
        "🚗 [EMAIL]\ufeff, [PHONE][CARD]!",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_character_runs_and_many_entities(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "é 10.0.0.1 " * 10_000,
    ]
    assert sanitise_texts(spark, texts, SanitisationPolicy()) == [
        *texts[:3],
        " [IP] " * 10_000,
    ]


def test_removes_or_generalises_terms_by_disclosure_score(spark):
    pii_texts = [
        f"dear Zuleica Prado of room 77 at zp@post.org, note {word}" for word in "abc"
    ]
    other_texts = [
        "dear Prado of room 77 at home, note",
        *["dear sir of room at home, note a b c"] * 96,
    ]
    corpus = documents(spark, pii_texts + other_texts)
    disclosures = dict(
        collect_tuples(find_disclosing_terms(corpus), "term", "disclosure")
    )
    partial_disclosure = math.log(100 / 4) / math.log(100 / 3)
    assert disclosures == pytest.approx(
        dict.fromkeys(["zuleica", "zp", "post", "org"], 1)
        | {"prado": partial_disclosure, "77": partial_disclosure}
    )

    sanitised_df = sanitise(corpus).orderBy("doc_id")
    with_entity, _, _, without_entity, *clean_rows = collect_tuples(
        sanitised_df, "text", "spans"
    )
    assert with_entity[0] == "dear  [NAME] of room [NUMBER] at [EMAIL], note a"
    assert [span["kind"] for span in with_entity[1]] == [
        "removed",
        "generalised",
        "generalised",
        "email",
    ]
    assert without_entity[0] == "dear [NAME] of room [NUMBER] at home, note"
    assert clean_rows == [(text, []) for text in other_texts[1:]]
    assert "Python" not in get_physical_plan(sanitised_df)


def test_duplicates_of_one_text_do_not_affect_documents_without_pii(spark):
    gap = "." * 100
    texts = [f"Distant{gap}Zuleica Prado a@b.org"] * 3 + ["Prado", *["filler"] * 2_000]
    assert (
        sanitise_texts(spark, texts, SanitisationPolicy())
        == [f"{gap} [NAME] [EMAIL]"] * 3 + texts[3:]
    )


def test_disclosure_is_independent_of_distance_from_entity(spark):
    body = " filler" * 100
    pii_texts = [f"Zuleica{body} Prado a@b.org"]
    pii_texts += [f"Zuleica Prado{body * repeats} a@b.org" for repeats in (1, 2)]
    corpus = documents(spark, pii_texts + ["filler"] * 50)
    disclosures = dict(
        collect_tuples(find_disclosing_terms(corpus), "term", "disclosure")
    )
    assert disclosures == dict.fromkeys(["zuleica", "prado", "a", "b", "org"], 1)


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_disclosure_scores_match_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = [
        " ".join(f"word{int(2_000 ** rng.random())}" for _ in range(40))
        + "".join(f" user{int(60 ** rng.random())}@post.org" for _ in range(num_emails))
        for num_emails in rng.choices([0, 0, 1, 4], k=200)
    ]
    texts += rng.choices(texts[:20], k=100)
    terms = {text: set(re.findall(r"\w+", text)) for text in texts}
    doc_freq = Counter(term for text in texts for term in terms[text])
    expected, established = {}, set()
    for entity in {word for text in texts for word in text.split() if "@" in word}:
        entity_texts = [text for text in texts if entity in text.split()]
        information_content = math.log(len(texts) / len(set(entity_texts)))
        entity_doc_freq = Counter(term for text in entity_texts for term in terms[text])
        for term, cooccurrences in Counter(
            term for text in set(entity_texts) for term in terms[text]
        ).items():
            disclosure = (
                1
                + math.log(
                    cooccurrences
                    / (cooccurrences + doc_freq[term] - entity_doc_freq[term])
                )
                / information_content
            )
            if disclosure >= threshold:
                expected[term] = max(disclosure, expected.get(term, 0))
                established |= (
                    {term}
                    if cooccurrences >= SanitisationPolicy.established_by
                    else set()
                )

    actual = find_disclosing_terms(
        documents(spark, texts), SanitisationPolicy(generalise_from=threshold)
    ).collect()
    assert {row.term: row.disclosure for row in actual} == pytest.approx(expected)
    assert {row.term for row in actual if row.established} == established


def test_custom_phrases_are_sanitised_like_other_entities(spark):
    texts = ["Quorvex for Blue Fever", "blue fever, Quorvex", "for blue feverish skies"]
    policy = SanitisationPolicy(
        detectors=(*BASE_DETECTORS, make_phrase_detector("illness", ["blue fever"]))
    )
    assert sanitise_texts(spark, texts, policy) == [
        " for [ILLNESS]",
        "[ILLNESS], ",
        texts[2],
    ]


def test_preserves_rows_and_columns(spark):
    texts = ["Zuleica a@b.org", "Zuleica a@b.org", "a@b.org Zuleica", None]
    df = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, None]), "spans", "row", "key", "hits"
    )
    assert_same_rows(
        collect_tuples(sanitise(df), "doc_id", "text", "hits"),
        [(1, " [EMAIL]", "mine")] * 2
        + [(None, "[EMAIL] ", "mine"), (None, None, "mine")],
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise_texts(spark, [], SanitisationPolicy()) == []
