"""Corpus pipeline tests. All documents and personal data are synthetic."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from coverbook.sources.scratch import staged
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import column, collect_tuples

FOREIGN, EMPTY, COPY, NEAR_COPY, PRIVATE, UNLABELLED, LONG = range(200, 207)


def corpus(spark):
    texts = [generate_text(seed, 150) for seed in range(200)]
    texts += [generate_text(0, 150, "dd"), None, texts[0], f"{texts[1]} the"]
    texts += [
        f"{generate_text('private', 150)} ana@post.org",
        generate_text("unlabelled", 150),
        generate_text("long", 30_000),
    ]
    ids = [*range(len(texts)), 5, None]
    return documents(
        spark,
        [*texts, texts[5], generate_text("no id", 150)],
        ids,
        lang=[None if doc_id in (FOREIGN, UNLABELLED) else "aa" for doc_id in ids],
        source=["hot" if doc_id in range(180) else None for doc_id in ids],
    ).withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_transforms_previous_stage_output(spark, tokenizers):
    df = input_df = with_conflicting_columns(
        corpus(spark), "score", "rejected", "spans", "slot", "class_id"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(df := staged(stage(spark, df, "")))
    identified_df, deduplicated_df, sanitised_df, mixed_df, pieces_df = results

    def get_doc_ids(stage_df):
        return set(column(stage_df, "doc_id"))

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert set(
        collect_tuples(mixed_df, "score", "rejected", "spans", "slot", "class_id")
    ) == {("mine",) * 5}
    assert get_doc_ids(input_df) - get_doc_ids(identified_df) == {
        FOREIGN,
        EMPTY,
    } and set(column(identified_df, "lang")) == {"aa"}
    assert get_doc_ids(identified_df) - get_doc_ids(deduplicated_df) == {
        COPY,
        NEAR_COPY,
        None,
    }
    assert deduplicated_df.count() == len(get_doc_ids(deduplicated_df))
    ((changed_id, text, n_chars),) = collect_tuples(
        sanitised_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    )
    assert (changed_id, text[-8:], n_chars) == (PRIVATE, " [EMAIL]", len(text))
    assert set(column(sanitised_df.exceptAll(mixed_df), "source")) == {"hot"}
    assert get_doc_ids(pieces_df) == get_doc_ids(mixed_df)


def test_empty_corpus_returns_no_pieces(spark, tokenizers, tmp_path):
    pq.write_table(corpus(spark).toArrow()[:0], tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
