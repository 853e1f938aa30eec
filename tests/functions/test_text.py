import re
import sys
import unicodedata

from coverbook.functions.text import folded_label, folded_name
from tests.support import column


def folded(spark, normalize, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return column(df.select(normalize("text").alias("folded")), "folded")


def test_folded_name_matches_nfd_reference_for_all_characters(spark):
    characters = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    texts = [
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    ]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", t).lower()) for t in texts
    ]
    assert folded(spark, folded_name, texts) == expected


def test_folded_label_only_lowercases_strips_accents_and_trims_spaces(spark):
    texts = ["  EM ANÁLISE ", "Saúde", "\tPago", "Em  recurso", "P.F.", None]
    expected = ["em analise", "saude", "\tpago", "em  recurso", "p.f.", None]
    assert folded(spark, folded_label, texts) == expected
