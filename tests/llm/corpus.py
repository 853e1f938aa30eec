"""Small test corpora. All words and languages are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en".split(),
    "bb": "eau oi é è que ment ier aux vi pa ç tre".split(),
    "cc": "sch ung keit ö ü pf tz ver ge zu lich ß".split(),
    "dd": "ка ло ми ну же ры ст во ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "\x00 nul \x00",
    "\ufeffmark 🚗🔥 é ΟΔΟΣ İstanbul 漢字かな",
    "a\u00a0 b \u2003c\u0085 d\u3000\n\n e\x1c f",
    "it's we'LL 's' ''t don't  <|endoftext|> x<|endoftext|>y  <|startoftext|>\n\nz  ",
    "12345 3.14 a1b2 -- ### $$$ <tag> a|b",
]


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark, texts, ids=None, **columns):
    """Build a documents DataFrame with optional extra string columns. Ids default to 0, 1, ..."""
    texts = list(texts)
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))
