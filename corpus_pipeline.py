"""Convert raw documents to token ids: clean, deduplicate, decontaminate, sanitise and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves the input columns and keeps ``n_chars``
in sync with the text. Empty input produces empty output, and extra columns pass through regardless
of their names.

When run as a script, it takes the input directory and an output directory that must not exist yet.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, when

from staylake.llm.decontamination import find_contamination
from staylake.llm.expressions import text_or_empty
from staylake.llm.near_duplicates import drop_near_duplicates
from staylake.llm.pieces import default_model_path, round_trip_pieces
from staylake.llm.quality_rules import apply_quality_rules
from staylake.llm.sanitisation import sanitise
from staylake.scratch import ScratchDir, materialize
from staylake.session import build_session
from staylake.sources.scans import read_extract


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, such as empty ones."""
    return _replace_text(
        apply_quality_rules(_alias_passthrough_columns(docs)).filter("kept"),
        docs,
        col("clean_text"),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping one row per cluster: the smallest id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Rows with null text are kept."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_extract(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it. No rows are dropped, and null text stays null."""
    return _replace_text(
        sanitise(_alias_passthrough_columns(docs)),
        docs,
        when(isnotnull("text"), col("clean_text")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the text, adding ``n_tokens``, ``token_bytes`` (the ids) and a ``lossless`` round-trip flag.

    Null text is encoded as an empty string. Existing columns with these names are overwritten.
    """
    encoded_df = round_trip_pieces(docs, default_model_path())
    return encoded_df.withColumn("lossless", col("decoded") == text_or_empty()).drop(
        "decoded"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", clean_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_extract(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline in its own Spark session and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias every column except ``text`` to avoid name collisions with operator output columns."""
    return docs.toDF(
        *(
            name if name == "text" else f"_given_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def _replace_text(result_df: DataFrame, docs: DataFrame, new_text: Column) -> DataFrame:
    updated_df = _restore_columns(result_df.withColumn("text", new_text), docs)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
