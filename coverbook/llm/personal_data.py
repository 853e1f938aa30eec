"""Detect PII (email and IP addresses, card and phone numbers) with built-in Spark functions.

The patterns use possessive quantifiers and start only where a match can begin, which avoids
catastrophic backtracking and stack overflows on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.llm.columns import bind, extract_match_spans, extract_matches


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping regex matches and keeps those that pass ``check``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    clue: str = ""
    """Substring present in every match, used as a prefilter that is far cheaper than the regex."""

    def find(self, text: Column) -> Column:
        """Return the ``start``, ``end`` and ``value`` of each valid match."""
        matches = extract_match_spans(text, self.pattern)
        valid_matches = F.filter(matches, lambda match: self.check(match["value"]))
        return F.when(text.contains(self.clue), valid_matches).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, "[0-9]").cast("array<long>")


def _has_valid_octets(address: Column) -> Column:
    octets = F.split(address, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.reverse(digits), luhn_term)
        checksum = F.aggregate(
            terms, F.lit(0).cast("long"), lambda acc, term: acc + term
        )
        return F.size(digits).between(12, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(9, 15)


BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, clue="+"),
)


def make_phrase_detector(kind: str, phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for a short list of phrases, such as names or diagnoses."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    return Detector(
        kind,
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation or '(?!)'})(?![\p{{L}}\p{{N}}])",
    )
