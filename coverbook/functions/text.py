"""Text normalization for case- and accent-insensitive comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No code point at or above this limit decomposes to an ASCII character.
_FOLD_CODE_POINT_LIMIT = 0x2300


def fold_case_and_accents(text: str) -> str:
    """Apply NFD normalization, strip combining marks and convert to lowercase."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    fold_pairs = (
        (c, fold_case_and_accents(c)) for c in map(chr, range(_FOLD_CODE_POINT_LIMIT))
    )
    return {
        c: folded
        for c, folded in fold_pairs
        if folded not in ("", c) and folded.isascii()
    }


def _fold_to_ascii(text: Column | str) -> Column:
    # Spark lacks Unicode normalization, but one translate covers all characters that fold to ASCII.
    fold_map = _build_ascii_fold_map()
    return F.translate(text, "".join(fold_map), "".join(fold_map.values()))


def folded_label(text: Column | str) -> Column:
    """Trim and fold a label, matching :func:`fold_case_and_accents` where its result is ASCII."""
    return F.regexp_replace(_fold_to_ascii(F.trim(text)), r"\p{M}+", "")


def folded_name(text: Column | str) -> Column:
    """Fold a name like :func:`fold_case_and_accents`, then keep only a-z and 0-9."""
    return F.regexp_replace(_fold_to_ascii(text), "[^a-z0-9]+", "")
