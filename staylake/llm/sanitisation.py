"""Redact PII from text, along with the terms that could re-identify it.

Based on Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). An entity ``c`` has information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses
``PMI(c, t) = log p(c | t) - log p(c)``. Both are estimated from document frequencies over the whole corpus.
For example, a surname that only occurs with one address fully discloses it, while "the" discloses nothing.

Implemented entirely with DataFrame expressions. Only texts that contain an entity are shuffled,
and duplicates of a frequent text are distributed across tasks to avoid skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    md5,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    upper,
    when,
)

from staylake.llm.expressions import bind_once, text_or_empty, with_struct_fields
from staylake.llm.personal_data import (
    PII_ENTITY_TYPES,
    EntityType,
    find_spans,
    has_span,
    running_max_end,
    replace_spans,
)
from staylake.names import unique_column_name
from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir, materialize

TERM = EntityType("term", r"[\p{L}\p{M}\p{N}]++")
REMOVED_PLACEHOLDER = "[REMOVED]"
# (pattern, placeholder) pairs used to generalise a term. The first matching pattern wins.
TERM_PLACEHOLDERS = ((r"^\p{N}+$", "[NUMBER]"), (r"\p{N}", "[CODE]"), ("", "[WORD]"))
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity types to protect and the disclosure thresholds for related terms.

    A term is a candidate for an entity if it appears within ``context`` tokens (terms or entities) of it
    in any text. The pair then co-occurs in every text that contains both, regardless of distance.
    A term whose disclosure score reaches ``generalise_at`` is replaced with a placeholder for its class,
    and one that reaches ``remove_at`` with ``[REMOVED]``. A pair found in fewer than ``min_texts_to_remove``
    distinct texts may be coincidental, so its term is generalised rather than removed.
    """

    protected: tuple[EntityType, ...] = PII_ENTITY_TYPES
    context: int = 12
    min_texts_to_remove: int = 2
    generalise_at: float = 0.9
    remove_at: float = 1.0


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the redacted ``clean_text`` and its ``spans`` (``kind, start, end, replacement``) to ``documents``.

    Each protected entity is replaced with a placeholder for its kind, e.g. ``[EMAIL]``. In texts where
    a term co-occurs with an entity it discloses, every occurrence becomes a span of kind ``term``.
    Span offsets are in code points, and spans are sorted by start, then kind. Texts without entities
    are unchanged. Duplicate rows count towards document frequencies but not as distinct texts.
    An entity present in every document has zero information content, so no term can disclose it.
    """
    text = text_or_empty()
    key_col = unique_column_name(documents, "_text_key")
    terms_col = unique_column_name(documents, "_terms")
    disclosing_terms = _find_disclosing_terms(
        documents.select(text.alias("text")), policy
    ).toDF(key_col, terms_col)

    keyed_docs = documents.withColumn(key_col, _text_key(text))
    pii_docs = keyed_docs.filter(has_span(text, policy.protected))
    docs_with_terms = lookup_join(
        pii_docs, disclosing_terms, [key_col], "left", distributed_like=keyed_docs
    )
    redaction = bind_once(
        _spans_to_replace(text, col(terms_col), policy),
        lambda spans: struct(
            spans.alias("spans"), replace_spans(text, spans).alias("clean_text")
        ),
    )
    redacted_docs = with_struct_fields(docs_with_terms, redaction).drop(
        key_col, terms_col
    )
    unchanged_docs = documents.filter(~has_span(text, policy.protected))
    return unchanged_docs.withColumns(
        {"spans": array().cast(_SPANS_SCHEMA), "clean_text": text}
    ).union(redacted_docs)


def disclosure_score(
    joint_count: Column, term_count: Column, entity_count: Column, total_docs: int
) -> Column:
    """Compute ``PMI / IC`` from document counts: 1 if the term implies the entity, 0 if they are independent."""
    return 1 + try_divide(
        log(joint_count / term_count), log(lit(total_docs) / entity_count)
    )


def _text_key(text: Column) -> Column:
    return unhex(md5(text))


def _is_term(span: Column) -> Column:
    return span["kind"] == TERM.name


def _find_entity_and_term_spans(text: Column, policy: SanitisationPolicy) -> Column:
    """Return the sorted spans of all entities and of the terms not contained in an entity."""

    def drop_nested_terms(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: ~_is_term(span)
                | (span["end"] > get(max_ends, index)),
            )

        return bind_once(running_max_end(spans), filter_by_max_end)

    return bind_once(find_spans(text, [*policy.protected, TERM]), drop_nested_terms)


def _distinct_terms(text: Column) -> Column:
    """Return the distinct terms in a text. Used for both joint and marginal counts."""
    return array_distinct(
        transform(regexp_extract_all(text, lit(TERM.pattern), 0), TERM.identity)
    )


def _extract_entity_contexts(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``text_key, copies, terms, n_terms`` and ``contexts`` (``entity, near``) per distinct text with an entity."""

    def build_contexts(spans: Column) -> Column:
        def build_context(span: Column, index: Column) -> Column:
            start = greatest(index - policy.context, lit(0))
            nearby_terms = F.filter(
                F.slice(spans, start + 1, index + policy.context - start + 1), _is_term
            )["value"]
            entity = concat_ws(":", span["kind"], span["value"])
            return when(
                ~_is_term(span),
                struct(entity.alias("entity"), nearby_terms.alias("near")),
            )

        return array_compact(transform(spans, build_context))

    text = col("text")
    pii_texts = (
        texts.filter(has_span(text, policy.protected))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    return pii_texts.select(
        _text_key(text).alias("text_key"),
        "copies",
        _distinct_terms(text).alias("terms"),
        bind_once(_find_entity_and_term_spans(text, policy), build_contexts).alias(
            "contexts"
        ),
    ).withColumn("n_terms", size("terms"))


def _find_cooccurrences(pii_texts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``text_key, copies, entity, with_entity, term`` per candidate pair and text that contains both.

    Explodes whichever is shorter, the entity's candidate terms or the text's terms, and semi-joins it to the
    other. This avoids a row explosion when one address is in every footer or one text lists many addresses.
    """
    entity = explode(array_distinct("contexts.entity")).alias("entity")
    term = explode("terms").alias("term")
    text_entities = pii_texts.select("text_key", "copies", "n_terms", entity)
    candidates = scratch.keep(
        pii_texts.select(inline("contexts"))
        .select("entity", explode("near").alias("term"))
        .distinct()
    )
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity")
    )
    candidate_counts = candidates.groupBy("entity").agg(count("*").alias("n_proposed"))
    entity_stats = scratch.keep(
        entity_counts.join(candidate_counts.hint("merge"), "entity")
    )
    with_stats = scratch.keep(lookup_join(text_entities, entity_stats, ["entity"]))
    few_candidates = with_stats.filter("n_proposed <= n_terms")
    many_candidates = with_stats.filter("n_proposed > n_terms")
    columns = ["text_key", "copies", "entity", "with_entity", term]

    needed_candidates = lookup_join(
        candidates,
        scratch.keep(few_candidates.select("entity").distinct()),
        ["entity"],
        "left_semi",
    )
    candidate_lists = scratch.keep(
        needed_candidates.groupBy("entity").agg(collect_list("term").alias("terms"))
    )
    entity_pairs = lookup_join(few_candidates, candidate_lists, ["entity"]).select(
        columns
    )
    matched_pairs = entity_pairs.join(
        pii_texts.select("text_key", term).hint("merge"),
        ["text_key", "term"],
        "left_semi",
    )

    text_pairs = many_candidates.join(
        pii_texts.select("text_key", "terms").hint("merge"), "text_key"
    ).select(columns)
    return matched_pairs.unionByName(
        lookup_join(text_pairs, candidates, ["entity", "term"], "left_semi")
    )


def _score_disclosures(
    texts: DataFrame, cooccurrences: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the disclosure score (``share``) and distinct text count (``texts``) per ``entity, term`` pair."""
    terms = texts.select(explode(_distinct_terms(col("text"))).alias("term"))
    term_counts = scratch.keep(terms.groupBy("term").agg(count("*").alias("with_term")))
    joint_counts = [F.sum("copies").alias("together"), count("*").alias("texts")]
    pairs = scratch.keep(
        cooccurrences.groupBy("entity", "with_entity", "term").agg(*joint_counts)
    )
    score = disclosure_score(
        col("together"), col("with_term"), col("with_entity"), texts.count()
    )
    return lookup_join(pairs, term_counts, ["term"]).select(
        "entity", "term", score.alias("share"), "texts"
    )


def _find_disclosing_terms(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return a map of term to replacement for each ``text_key`` that has disclosing terms."""
    placeholder = coalesce(
        *(when(col("term").rlike(pattern), name) for pattern, name in TERM_PLACEHOLDERS)
    )
    should_remove = (col("share") >= policy.remove_at) & (
        col("texts") >= policy.min_texts_to_remove
    )
    replacement = when(bool_or(should_remove), REMOVED_PLACEHOLDER).otherwise(
        placeholder
    )
    with ScratchDir(texts.sparkSession) as scratch:
        cooccurrences = scratch.keep(
            _find_cooccurrences(
                scratch.keep(_extract_entity_contexts(texts, policy)), scratch
            )
        )
        disclosures = _score_disclosures(texts, cooccurrences, scratch)
        disclosing_pairs = scratch.keep(
            disclosures.filter(col("share") >= policy.generalise_at)
        )
        return materialize(
            lookup_join(cooccurrences, disclosing_pairs, ["entity", "term"])
            .groupBy("text_key", "term")
            .agg(replacement.alias("replacement"))
            .groupBy("text_key")
            .agg(
                map_from_entries(collect_list(struct("term", "replacement"))).alias(
                    "terms"
                )
            )
        )


def _spans_to_replace(
    text: Column, term_replacements: Column, policy: SanitisationPolicy
) -> Column:
    def with_replacement(span: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        replacement = when(
            _is_term(span), try_element_at(term_replacements, span["value"])
        ).otherwise(placeholder)
        span_fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return when(
            replacement.isNotNull(),
            struct(*span_fields, replacement.alias("replacement")),
        )

    entity_spans = find_spans(text, policy.protected)
    spans = when(term_replacements.isNull(), entity_spans).otherwise(
        _find_entity_and_term_spans(text, policy)
    )
    return array_compact(transform(spans, with_replacement))
