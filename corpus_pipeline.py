"""Five-stage pipeline from raw documents to training sequences, materializing each stage's output.

Run it as ``spark-submit corpus_pipeline.py <corpus folder> <output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm import language, mixing, packing
from coverbook.llm.near_duplicates import drop_near_duplicates
from coverbook.llm.queries import PACKING_TOKENIZER
from coverbook.llm.sanitising import sanitise
from coverbook.llm.tokenizing import resolve_tokenizer_path
from coverbook.session import build_session
from coverbook.sources import files
from coverbook.sources.scratch import staged


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Pack all but ``input_cols`` into a struct to avoid collisions with an operator's output."""
    passthrough_cols = (
        docs[_quote_identifier(name)] for name in docs.drop(*input_cols).columns
    )
    return docs.select(*input_cols, F.struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, *input_cols: str
) -> DataFrame:
    return packed_df.select(*input_cols, "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language and fill missing labels with predictions."""
    model = language.fit_language_model(docs)
    accepted_df = language.identify_languages(
        _pack_passthrough_columns(docs, "text", "lang"), model
    ).filter("NOT rejected")
    return _unpack_passthrough_columns(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")),
        docs,
        "text",
        "lang",
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data (PII) and the terms that disclose it from each document."""
    redacted_df = _unpack_passthrough_columns(
        sanitise(_pack_passthrough_columns(docs, "doc_id", "text")),
        docs,
        "doc_id",
        "text",
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, downsampling those that are overrepresented."""
    mixed_df = mixing.mix_sources(
        _pack_passthrough_columns(docs, "doc_id", "source"),
        mixing.compute_damped_weights(docs),
    )
    return _unpack_passthrough_columns(
        mixed_df.filter("in_mix").orderBy("slot", "doc_id"), docs, "doc_id", "source"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks and assign each a position in a training sequence."""
    return packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = files.read_table(spark, sf_dir, "documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a corpus as the table ``sequences``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder or URI that holds documents.parquet")
    parser.add_argument("output", help="output folder or URI")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.corpus)
    files.write_table(packing.assemble_sequences(chunks_df), args.output, "sequences")


if __name__ == "__main__":
    main()
