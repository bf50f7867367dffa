"""Queries that run each operator on a full table of an extract and replace output texts with digests.

An extract is a directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as Parquet. The digests let two runs be compared without storing their texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from staylake.llm.chat import format_conversations, extract_loss_texts, parse_turns
from staylake.llm.decontamination import find_contamination
from staylake.llm.expressions import with_struct_fields
from staylake.llm.minhash import SimilarityConfig
from staylake.llm.near_duplicates import group_near_duplicates
from staylake.llm.personal_data import PII_ENTITY_TYPES
from staylake.llm.quality_model import fit_quality_model, score_quality
from staylake.llm.quality_rules import apply_quality_rules
from staylake.llm.repeated_passages import remove_repeated_passages
from staylake.llm.sanitisation import TERM, sanitise
from staylake.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from staylake.llm.training import in_fold
from staylake.llm.url_rules import apply_url_rules
from staylake.scratch import materialize
from staylake.sources.scans import create_local_df, read_extract

QUALITY_THRESHOLD = 0.7
# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        documents, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(QUALITY_THRESHOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag it using the threshold for its language.

    One of five folds is held out from both training and threshold calibration.
    """
    documents = read_extract(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = _read_labels(spark, data_dir, "toxic").filter(~held_out)
    model = fit_toxicity_model(documents, labels)
    scored = materialize(
        score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(DEFAULT_THRESHOLD),
        "threshold",
        "flagged",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, and its spans with and without the terms that disclose PII."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in PII_ENTITY_TYPES),
        _sha256(
            format_spans(F.filter("spans", lambda span: span.kind != TERM.name))
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM.name),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, line removal metrics and ``kept`` flag."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        *(
            "kept",
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "lost_chars",
        ),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes per document, and a digest of the rest."""
    normalized_text = trim(
        regexp_replace("clean_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark passages, and a digest of the item ids."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_extract(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the matching crawl policy rule, and its verdict."""
    pages = read_extract(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict", "canonical_rule"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, parse the text back, and hash each conversation's turns and loss text.

    SHA-256 cannot be combined from partial digests, so the last step collects each conversation into one row.
    """
    parsed = struct(
        parse_turns(col("text")).alias("turns"),
        array_join(extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part = struct(isnull("part"), "part", array_join(lines, "").alias("turns"), "loss")
    conversations = (
        with_struct_fields(format_conversations(turns), parsed)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _sha256(array_join("parts.turns", "")).alias("turns_sha256"),
        "loss_chars",
        _sha256(array_join("parts.loss", "")).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_extract(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
