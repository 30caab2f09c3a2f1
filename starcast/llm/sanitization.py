"""Mask personal data and the terms that could disclose it (Sánchez and Batet 2016).

Masking an address is not enough if a nearby rare word only ever occurs with that address. The
disclosure risk of a term ``t`` for an entity ``e`` is estimated from the corpus as their pointwise
mutual information, ``ln(p(e | t) / p(e))``, divided by the entity's information content,
``-ln p(e)``. A risk of 1 means that the term implies the entity.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    greatest,
    isnull,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from starcast.llm.frames import pack_rows, salted_join, unpack_rows
from starcast.llm.identifiers import DETECTORS, Detector, find_pattern_matches
from starcast.staging import stage

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[removed]"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def first_letters(term: Column) -> Column:
    """Generalize a term to its two-character prefix: ``94110`` becomes ``94*``."""
    return concat(left(term, lit(2)), lit("*"))


@dataclass(frozen=True)
class SanitizationPolicy:
    """Settings for which entities to protect and how much a term may disclose about them.

    A term is masked in texts that mention an entity if its disclosure risk is at least
    ``max_disclosure`` and they co-occur in at least ``min_support`` documents, counting duplicates.
    A single document is insufficient evidence, since all its rare words would imply the entity.
    The term is replaced by the output of ``generalize``, or redacted if that is also too risky.

    An entity found in fewer than ``min_support`` documents is evaluated through its groups instead:
    all entities of the same domain, and all entities of the same kind. A term that discloses either
    group is masked in that entity's texts.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_support: int = 2
    generalize: Callable[[Column], Column] = first_letters


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``replacement``) and the ``sanitized`` text.

    Spans are ordered by start, then by detector, with terms last. Offsets are in code points, and
    spans of different kinds may overlap. Every input row, including duplicates and null ids, is
    returned once and counts toward the probabilities. Texts without entities, such as null or empty
    ones, have no spans, are returned unchanged and are never shuffled. Identical texts are scanned
    once, and long texts are scanned in full in linear time. Other columns are preserved unless an
    output column has the same name. Empty input gives empty output.
    """
    text = col("row.text")
    may_match = reduce(or_, (detector.may_match(text) for detector in policy.detectors))
    is_candidate = coalesce(may_match, lit(False))
    packed = pack_rows(docs)
    candidates = stage(
        packed.filter(is_candidate).withColumn("digest", unhex(sha2(text, 256)))
    )
    texts = stage(candidates.groupBy("digest", text).agg(count("*").alias("copies")))

    mentions = stage(_find_entity_mentions(texts, policy.detectors))
    disclosing_terms = stage(
        _find_disclosing_terms(docs.select("text"), texts, mentions, policy)
    )
    entity_spans = mentions.withColumn(
        "replacement", format_string("[%s]", "kind")
    ).drop("entity")
    edits = _collect_edits(
        entity_spans.unionByName(_find_term_spans(texts, disclosing_terms, policy)),
        policy,
    )

    with_edits = salted_join(candidates, edits, "digest", col("row.doc_id"))
    spans = coalesce(col("edits.span"), array()).cast(_SPANS_SCHEMA)
    sanitized = when(isnull("edits"), text).otherwise(_apply_edits(text, col("edits")))
    unchanged = packed.filter(~is_candidate).select(
        "row", array().cast(_SPANS_SCHEMA), text
    )
    result = with_edits.select(
        "row", spans.alias("spans"), sanitized.alias("sanitized")
    )
    return unpack_rows(result.union(unchanged), "spans", "sanitized")


def _find_entity_mentions(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the valid detector matches, each with its canonical value in ``entity``."""
    value = col("value")
    canonical_values = (
        when(
            (col("kind") == detector.kind) & detector.is_valid(value),
            detector.canonical(value),
        )
        for detector in detectors
    )
    matches = find_pattern_matches(
        texts, {detector.kind: detector.pattern for detector in detectors}
    )
    return (
        matches.withColumn("entity", coalesce(*canonical_values))
        .dropna(subset="entity")
        .drop("value")
    )


def _find_disclosing_terms(
    corpus: DataFrame, texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return each text's terms and generalizations that disclose too much about its entities."""
    n_docs = corpus.count()
    text_entities = stage(_holders(texts, mentions, policy))
    # Merge entities that occur in exactly the same texts (e.g. a mirrored list) into one subject.
    entities = (
        text_entities.groupBy("entity")
        .agg(
            bit_xor(xxhash64("digest")).alias("subject"),
            F.sum("copies").alias("n_entity"),
        )
        .filter(col("n_entity").between(policy.min_support, n_docs - 1))
    )
    text_subjects = salted_join(
        text_entities, entities, "entity", col("digest")
    ).dropna(subset="subject")
    text_subjects = stage(
        text_subjects.groupBy("digest", "subject", "n_entity").agg(
            _any_true("protects")
        )
    )

    doc_freqs = (
        corpus.select(_explode_terms(policy))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    text_terms = texts.join(text_subjects, "digest", "left_semi").select(
        "digest", "copies", _explode_terms(policy)
    )
    frequent_terms = doc_freqs.filter(col("n_term") >= policy.min_support)
    text_terms = salted_join(text_terms, frequent_terms, "term", col("digest"))

    # Express the disclosure threshold as a minimum co-occurrence count. The actual count cannot
    # exceed n_entity, so pairs of common terms and rare entities are pruned in the join.
    min_cooccurrences = col("n_term") * F.pow(
        col("n_entity") / max(n_docs, 1), 1 - policy.max_disclosure
    )
    pairs = text_terms.join(text_subjects, "digest").filter(
        min_cooccurrences <= col("n_entity")
    )
    pair_key = struct("subject", "term").alias("pair")
    pairs = stage(
        pairs.select(
            "digest", "copies", "protects", pair_key, min_cooccurrences.alias("needed")
        )
    )
    is_disclosing = F.sum("copies") >= greatest(
        F.max("needed"), lit(policy.min_support)
    )
    disclosing_pairs = (
        pairs.groupBy("pair").agg(is_disclosing.alias("tells")).filter("tells")
    )
    matches = salted_join(
        pairs.filter("protects"), disclosing_pairs, "pair", col("digest")
    ).filter("tells")
    return matches.select("digest", "pair.term").distinct()


def _holders(
    texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return one row per text and ``entity``, including domain-level and kind-level groups.

    All texts in a group count toward its statistics, but the group's ``protects`` flag is true only
    for texts that mention one of its rare entities.
    """
    text_entities = mentions.select(
        "digest", struct("kind", "entity").alias("own")
    ).distinct()
    text_entities = text_entities.join(texts.select("digest", "copies"), "digest")
    rarity_flags = text_entities.groupBy("own").agg(
        (F.sum("copies") < policy.min_support).alias("is_rare")
    )
    kind = col("own.kind")
    value = col("own.entity")
    domain_detectors = (detector for detector in policy.detectors if detector.domain)
    domains = (
        when(kind == detector.kind, detector.domain(value))
        for detector in domain_detectors
    )
    hierarchy = array(value, coalesce(*domains, lit(None)), kind)
    exploded = salted_join(text_entities, rarity_flags, "own", col("digest")).select(
        "*", posexplode(hierarchy).alias("width", "name")
    )
    return (
        exploded.dropna(subset="name")
        .withColumn("protects", (col("width") == 0) | col("is_rare"))
        .groupBy("digest", "copies", struct(kind, "width", "name").alias("entity"))
        .agg(_any_true("protects"))
    )


def _any_true(col_name: str) -> Column:
    return bool_or(col_name).alias(col_name)


def _explode_terms(policy: SanitizationPolicy) -> Column:
    """Explode ``text`` into its distinct lowercase words and their distinct generalizations."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    all_terms = _evaluate_once(
        words, lambda terms: array_union(terms, transform(terms, policy.generalize))
    )
    return explode(all_terms).alias("term")


def _find_term_spans(
    texts: DataFrame, disclosing_terms: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    generalized = disclosing_terms.withColumn("broader", policy.generalize(col("term")))
    redactions = disclosing_terms.select(
        "digest", col("term").alias("broader"), lit(REDACTION_PLACEHOLDER).alias("gone")
    )
    replacement = coalesce("gone", "broader", lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    term_replacements = generalized.join(redactions, ["digest", "broader"], "left")
    term_replacements = term_replacements.select("digest", "term", replacement)
    words = find_pattern_matches(
        texts.join(disclosing_terms, "digest", "left_semi"), {TERM_KIND: _WORD_PATTERN}
    )
    spans = words.withColumn("term", lower("value")).join(
        term_replacements, ["digest", "term"]
    )
    return spans.drop("term", "value")


def _collect_edits(spans: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Collect each text's spans in order, with the maximum end of earlier spans in ``reached``.

    Term spans contained in an identifier are dropped, since masking the identifier covers them.
    """
    kind_order = lit([*(detector.kind for detector in policy.detectors), TERM_KIND])
    window = Window.partitionBy("digest").orderBy(
        "start", array_position(kind_order, col("kind"))
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = struct("kind", "start", "end", "replacement").alias("span")
    edit = struct("place", "reached", span)
    return (
        spans.withColumn("place", row_number().over(window))
        .withColumn("reached", coalesce(prev_max_end, lit(0)))
        .filter((col("kind") != TERM_KIND) | (col("end") > col("reached")))
        .groupBy("digest")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply edits by slicing a character array, which unlike substring is O(slice length)."""

    def build_segments(characters: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            prefix_length = greatest(edit.span.start - edit.reached, lit(0))
            prefix = array_join(
                F.slice(characters, edit.reached + 1, prefix_length), ""
            )
            return when(
                edit.span.end > edit.reached, concat(prefix, edit.span.replacement)
            )

        return transform(edits, render_edit)

    suffix = substr(text, array_max(edits.span.end) + 1)
    return concat_ws("", _evaluate_once(split(text, ""), build_segments), suffix)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
