"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes one training example: all turns up to it, with the loss mask covering
only that reply. A conversation is formatted once and its examples are prefixes of that text, so the
turns are shuffled once and the much larger examples are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import bind, empty_if_null, prefix_sums

ASSISTANT_ROLE = "assistant"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``start``, role, ``separator``, text, ``end``.

    Any of these special tokens or the ``reserved`` ones in a role or text is escaped by inserting a
    backslash after its first character. A token that already has backslashes there gets another, so
    escaping is reversible. All other text is unchanged.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls:
            prefix_matches = sum(other.startswith(token) for other in self._controls)
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or prefix_matches > 1
            ):
                raise ValueError(
                    f"{token!r} could not be told apart from the text around it."
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in the text."""
        patterns = (
            rf"{_quote_regex(t[0])}(?=\\*+{_quote_regex(t[1:])})"
            for t in self._controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by :meth:`escape`."""
        patterns = (
            rf"(?<={_quote_regex(t[0])}\\)(?=\\*+{_quote_regex(t[1:])})"
            for t in self._controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def turns_of(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            text = F.substring_index(parts[1], self.end, 1)
            return F.struct(
                self.unescape(parts[0]).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, _quote_regex(self.start)), "")
        return F.transform(
            turns,
            lambda turn: bind(F.split(turn, _quote_regex(self.separator)), parse_turn),
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build an example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    An example has ``conv_id``, ``n_turns``, the formatted ``text`` and a loss mask covering the
    last reply without its special tokens. The mask runs from ``loss_start`` to ``loss_end``
    (exclusive), in zero-based code points. ``is_whole`` flags an example that contains its entire
    conversation. With ``keep_unanswered``, every conversation has such an example, and its mask is
    empty if the last turn is not from the assistant.

    A null text or role is treated as empty. Turns are sorted by number, nulls last, then by role
    and text, and are not deduplicated. Rows with a null ``conv_id`` are dropped. Texts are never
    truncated, so a conversation must fit in one row, as its last example does. Other columns are
    ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )

    def format_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        header = F.concat(F.lit(template.start), role, F.lit(template.separator))
        return F.struct(
            F.concat(header, template.escape(turn["text"]), F.lit(template.end)).alias(
                "text"
            ),
            F.length(header).alias("header_chars"),
            (turn["role"] == ASSISTANT_ROLE).alias("is_reply"),
        )

    def build_prefix(size: Column, index: Column) -> Column:
        last_turn = F.col("turns")[index]
        body_start = (
            size["chars"] - F.length(last_turn["text"]) + last_turn["header_chars"]
        )
        return F.struct(
            (index + 1).alias("n_turns"),
            F.when(last_turn["is_reply"], body_start).alias("reply_start"),
            size.alias("size"),
            (index + 1 == F.size("turns")).alias("is_whole"),
        )

    def is_example(prefix: Column) -> Column:
        return prefix["reply_start"].isNotNull() | (
            prefix["is_whole"] & F.lit(keep_unanswered)
        )

    conversations = (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(
            F.transform(F.sort_array(F.collect_list(turn)), format_turn).alias("turns")
        )
    )
    prefix_sizes = F.arrays_zip(
        prefix_sums(F.transform("turns.text", lambda text: F.length(text))).alias(
            "chars"
        ),
        prefix_sums(F.transform("turns.text", lambda text: F.octet_length(text))).alias(
            "bytes"
        ),
    )
    # Slice prefixes as binary, since slicing a string would rescan its characters every time.
    transcripts = conversations.select(
        "conv_id",
        F.concat_ws("", F.col("turns.text")).cast("binary").alias("transcript"),
        F.filter(F.transform(prefix_sizes, build_prefix), is_example).alias("prefixes"),
    )
    loss_end = F.col("size.chars") - len(template.end)
    return transcripts.select("conv_id", "transcript", F.inline("prefixes")).select(
        "conv_id",
        "n_turns",
        F.substring("transcript", 1, F.col("size.bytes")).cast("string").alias("text"),
        F.coalesce("reply_start", loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums per conversation, using only its examples.

    ``n_turns`` and ``turns_sha256`` (each turn's role and text, each followed by a newline) come
    from the ``is_whole`` example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of
    all loss masks in order, and ``formatted_chars`` is the total length of all ``n_examples``.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    target_text = template.unescape(F.substring("text", start + 1, end - start))
    parsed_df = examples.select(
        "conv_id",
        F.struct("n_turns", target_text.alias("text")).alias("target"),
        F.when(F.col("is_whole"), template.turns_of(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("target"))["text"]).alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return aggregated_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
