"""Information-theoretic sanitisation: redact personal data and the terms that disclose it.

Every detector match is a protected entity. Following Sánchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization" (2016), a term discloses the fraction
PMI(entity; term) / IC(entity) of an entity's information. This score is 1 for a term that occurs
only in documents containing the entity, at any distance from it, and 0 for a term independent of
the entity. All probabilities are relative document frequencies in the corpus. The implementation
uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import (
    bind,
    excerpts,
    extract_match_spans,
    extract_matches,
    empty_if_null,
    prefix_scan,
)
from coverbook.llm.personal_data import BASE_DETECTORS, Detector
from coverbook.operators.skew import salted_join
from coverbook.sources.scratch import staged

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_PREFILTER_SLOTS = 2**22


@dataclass(frozen=True)
class SanitisationPolicy:
    """Entity detectors and disclosure thresholds that control redaction."""

    detectors: Sequence[Detector] = BASE_DETECTORS
    generalise_from: float = 0.9
    remove_from: float = 0.999
    established_by: int = 3
    """Minimum number of distinct texts a term must share with an entity to be redacted everywhere.

    Other disclosing terms are redacted only in documents that contain personal data.
    """


def _detect_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    def detect_spans(rank: int, detector: Detector) -> Column:
        placeholder = F.lit(f"[{detector.kind.upper()}]")
        return F.transform(
            detector.find(text),
            lambda match: _build_span(match, rank, F.lit(detector.kind), placeholder),
        )

    return F.concat(
        *(detect_spans(rank, detector) for rank, detector in enumerate(detectors))
    )


def _build_span(match: Column, rank: int, kind: Column, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        match["value"].alias("value"),
        replacement.alias("replacement"),
    )


def _span_metadata(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _extract_terms(text: Column) -> Column:
    return extract_matches(F.lower(text), _TERM_PATTERN)


def _texts_with_entities(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the ``entities`` and ``terms`` of each distinct text that contains an entity.

    ``copies`` is the number of duplicates of the text, excluding the first occurrence.
    """
    text = empty_if_null("text")

    def extract_features(entity_spans: Column) -> Column:
        entities = F.transform(
            entity_spans, lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
        )
        features = F.struct(
            F.xxhash64(text).alias("digest"),
            F.array_distinct(entities).alias("entities"),
            F.array_distinct(_extract_terms(text)).alias("terms"),
        )
        return F.when(F.size(entity_spans) > 0, F.array(features))

    return (
        documents.select(
            F.inline(bind(_detect_entities(text, policy.detectors), extract_features))
        )
        .groupBy("digest")
        .agg(
            (F.count("*") - 1).alias("copies"),
            *(F.first(name).alias(name) for name in ("entities", "terms")),
        )
    )


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return each text's entities with their text count ``with_entity`` and ``entity_copies``.

    Entities that occur in exactly the same texts give every term the same score, so only one
    representative is kept. A list of addresses found nowhere else thus costs the same as one.
    """
    mentions = texts.select("digest", "copies", F.explode("entities").alias("entity"))
    entity_counts = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.sum("copies").alias("entity_copies"),
            F.bit_xor("digest").alias("digests"),
        )
        .groupBy("with_entity", "entity_copies", "digests")
        .agg(F.min("entity").alias("entity"))
    )
    return salted_join(mentions, entity_counts.drop("digests"), "entity")


def _prefilter_terms(occurrences: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Drop most non-target terms before any shuffle, using a bounded broadcast of hash buckets."""
    bucket = F.pmod(F.xxhash64("term"), F.lit(_PREFILTER_SLOTS))
    target_buckets = target_terms.select(bucket.alias("slot")).distinct()
    return occurrences.join(
        F.broadcast(target_buckets), bucket == F.col("slot"), "left_semi"
    )


def find_disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each lowercase ``term`` to redact, its max ``disclosure`` and ``established`` flag.

    A term co-occurs with an entity if a document contains both. Duplicates of a text containing an
    entity add no evidence and are counted once.
    """
    texts = staged(_texts_with_entities(documents, policy))
    terms = texts.select("digest", F.explode("terms").alias("term"))
    occurrences = documents.select(
        F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    )
    doc_frequencies = (
        _prefilter_terms(occurrences, terms)
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    terms_by_text = (
        salted_join(terms, doc_frequencies, "term")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("term", "with_term")).alias("terms"))
    )

    information_content = F.ln(F.lit(documents.count()) / F.col("with_entity"))
    # A term above this frequency cannot reach the threshold even if it occurs in every text with
    # the entity, so the pair is pruned. The + 1 guards against rounding errors at the boundary.
    max_doc_frequency = F.col("with_entity") * F.exp(
        (1 - policy.generalise_from) * information_content
    )
    mentions = _extract_entity_mentions(texts).withColumn(
        "ceiling", max_doc_frequency + F.col("entity_copies") + 1
    )
    candidate_terms = F.filter(
        "terms", lambda term: term["with_term"] <= F.col("ceiling")
    )
    cooccurrences = (
        terms_by_text.join(mentions, "digest")
        .select("entity", "with_entity", "copies", F.inline(candidate_terms))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.count("*").alias("with_both"), F.sum("copies").alias("copies"))
    )

    joint_count = F.col("with_both")
    term_count = F.col("with_term") - F.col("copies")
    mutual_information = information_content + F.ln(
        joint_count / F.greatest(term_count, joint_count)
    )
    return (
        cooccurrences.withColumn(
            "disclosure", F.try_divide(mutual_information, information_content)
        )
        .filter(F.col("disclosure") >= policy.generalise_from)
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.bool_or(joint_count >= policy.established_by).alias("established"),
        )
    )


def _find_term_spans(text: Column, hits: Column, policy: SanitisationPolicy) -> Column:
    def build_term_span(term: Column, disclosure: Column) -> Column:
        should_remove = disclosure >= policy.remove_from
        replacement = (
            F.when(should_remove, "")
            .when(term["value"].rlike(r"\p{N}"), "[NUMBER]")
            .when(term["value"].rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        kind = F.when(should_remove, REMOVED).otherwise(GENERALISED)
        return _build_span(term, len(policy.detectors), kind, replacement)

    def build_hit_spans(terms: Column) -> Column:
        valid_hits = F.filter(hits, lambda hit: hit["index"] < F.size(terms))
        return F.transform(
            valid_hits,
            lambda hit: build_term_span(terms[hit["index"]], hit["disclosure"]),
        )

    return F.when(
        F.size(hits) > 0,
        bind(extract_match_spans(text, _TERM_PATTERN), build_hit_spans),
    ).otherwise(F.array())


def _running_max_span_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_nested_term_spans(spans: Column, policy: SanitisationPolicy) -> Column:
    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(policy.detectors))
            | (span["end"] > max_ends[i]),
        )

    return bind(_running_max_span_ends(spans), drop_nested)


def _replace_spans(text: Column, spans: Column) -> Column:
    next_starts = F.concat(spans["start"], F.array(F.length(text)))
    gaps = excerpts(text, _running_max_span_ends(spans), next_starts)
    parts = F.zip_with(
        gaps,
        spans["replacement"],
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.when(F.size(spans) > 0, F.concat_ws("", parts)).otherwise(text)


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise each row's ``text`` and add the ``spans`` of the original text that were changed.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    start, then by detector order. Entities are replaced with a placeholder such as ``[EMAIL]``. A
    term is ``removed`` if it fully discloses an entity, or ``generalised`` to ``[NAME]``,
    ``[NUMBER]`` or ``[WORD]`` if it mostly does. The policy determines which documents this affects.

    Null or empty text is unchanged and has no spans. Duplicate rows and null ids are preserved, and
    an existing ``spans`` column is overwritten.
    """
    disclosing_terms = staged(find_disclosing_terms(documents, policy))
    # Using a struct as the join key lets rows with a null id match.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    occurrences = documents.select(join_key, "text").select(
        "key", F.posexplode(_extract_terms(F.col("text"))).alias("index", "term")
    )
    hits = (
        _prefilter_terms(occurrences, disclosing_terms)
        .join(disclosing_terms, "term")
        .select("key", F.struct("index", "disclosure", "established").alias("hit"))
        .groupBy("key")
        .agg(F.collect_set("hit").alias("hits"))
    )
    # Hits grow with the corpus, so they are not broadcast. A hash join avoids sorting the texts.
    keyed_documents = documents.select(join_key, F.struct("*").alias("row"))
    documents_with_hits = keyed_documents.join(
        staged(hits).hint("shuffle_hash"), "key", "left"
    )

    text = empty_if_null("row.text")

    def add_term_spans(entity_spans: Column) -> Column:
        hits_to_redact = F.filter(
            "hits", lambda hit: hit["established"] | (F.size(entity_spans) > 0)
        )
        all_spans = F.sort_array(
            F.concat(entity_spans, _find_term_spans(text, hits_to_redact, policy))
        )
        return bind(
            all_spans,
            lambda sorted_spans: _drop_nested_term_spans(sorted_spans, policy),
        )

    spans = bind(_detect_entities(text, policy.detectors), add_term_spans)
    output_columns = {
        name: F.col("row")[name] for name in documents.drop("spans").columns
    }
    output_columns["text"] = _replace_spans(F.col("row.text"), F.col("found"))
    output_columns["spans"] = F.transform("found", _span_metadata)
    documents_with_spans = documents_with_hits.select(
        "row", F.explode(F.array(spans)).alias("found")
    )
    return documents_with_spans.select(
        *(column.alias(name) for name, column in output_columns.items())
    )
