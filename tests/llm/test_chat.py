"""Tests for building chat training examples. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest

from coverbook.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, column, get_physical_plan, collect_tuples


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_context_and_loss_on_reply_only(spark):
    messages = [
        ("user", "hi 🚗"),
        ("assistant", "a</s>"),
        ("user", "more"),
        ("assistant", "b"),
        ("user", "?"),
    ]
    examples = expand_replies(
        turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1])
    )
    first = "<s>user<sep>hi 🚗</s><s>assistant<sep>a<\\/s></s>"
    second = first + "<s>user<sep>more</s><s>assistant<sep>b</s>"
    actual = sorted(
        collect_tuples(examples, "n_turns", "text", "loss_start", "loss_end")
    )
    assert [(n, text, text[start:end]) for n, text, start, end in actual] == [
        (2, first, "a<\\/s>"),
        (4, second, "b"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>", ())]
)
def test_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.separator,
        template.end,
        "[INST]",
        *"<\\\\/$\n",
        "s>",
        "|end|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 10**6,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, template.separator]
    rows = [
        (rng.randrange(90), n, rng.choice(roles), text) for n, text in enumerate(texts)
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        messages = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )

    audit = audit_examples(
        expand_replies(turns(spark, rows), template, keep_unanswered=True), template
    )
    assert get_physical_plan(audit).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(audit)
    assert_same_rows(collect_tuples(audit, *audit.columns[:5]), expected)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "assistant", None),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (1, 0, "u", "a"),
    ]
    df = with_conflicting_columns(
        turns(spark, [*rows, (None, 0, "assistant", "x")]), "turns", "n_turns"
    )
    assert column(expand_replies(df), "text") == [
        "<s>u<sep>a</s><s>u<sep>a</s><s>u<sep>b</s><s>assistant<sep></s>"
    ]


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_replies(turns(spark, []))).isEmpty()


def test_rejects_ambiguous_template_markers():
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate(start="<<s>")


def test_long_conversation_is_expanded_without_truncation(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"é {n}") for n in range(3000)]
    audit = audit_examples(expand_replies(turns(spark, rows)))
    replies = "".join(text for *_, text in rows[1::2])
    assert collect_tuples(audit, "n_turns", "n_examples", "loss_sha256") == [
        (3000, 1500, digest(replies))
    ]
