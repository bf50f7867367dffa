"""Score documents for toxicity and flag them using per-language thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from staylake.llm.batches import with_arrow_columns, broadcast
from staylake.llm.convnet import ConvNet
from staylake.llm.expressions import text_or_empty
from staylake.llm.training import TrainingBudget, sample_examples, clean_labels
from staylake.operators.joins import lookup_join
from staylake.scratch import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, budget: TrainingBudget = TrainingBudget()
) -> ConvNet:
    """Train on a sample, limited by ``budget``, of the documents with a ``doc_id, label`` row in ``labels``.

    Null labels are ignored and documents are deduplicated. With no labels, the model treats all text as non-toxic.
    """
    model = ConvNet()
    model.fit(sample_examples(documents, labels, budget))
    return model


def score_toxicity(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on each document's full text."""
    broadcast_model = broadcast(documents.sparkSession, model)
    return with_arrow_columns(
        documents,
        "score double",
        lambda texts: [broadcast_model.value.predict(texts)],
        text_or_empty(),
    )


def calibrate_thresholds(
    scored_docs: DataFrame, labels: DataFrame, min_per_label: int = 10
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, that maximises F1 over all labelled documents.

    Ties go to the threshold closest to the default. A null language forms its own group.
    Languages with fewer than ``min_per_label`` documents of either label are omitted.
    """
    labelled = (
        scored_docs.select("doc_id", "lang", "score")
        .dropna(subset="score")
        .join(clean_labels(labels), "doc_id")
    )
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = labelled.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    is_flagged = col("step") >= col("cut")
    confusion_counts = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(when(is_flagged, col("toxic")).otherwise(0)).alias("caught"),
            F.sum(when(is_flagged, col("clean")).otherwise(0)).alias("wronged"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(min_per_label, 1))
    )
    f1 = 2 * col("caught") / (col("caught") + col("wronged") + col("toxic"))
    f1_window = Window.partitionBy("lang").orderBy(
        f1.desc(), F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "cut"
    )
    best_thresholds = confusion_counts.withColumn(
        "place", row_number().over(f1_window)
    ).filter(col("place") == 1)
    return materialize(
        best_thresholds.select(
            "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
        )
    )


def flag_toxic(scored_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each document's ``lang`` (or the default) and a boolean ``flagged`` column."""
    joined = lookup_join(
        scored_docs.drop("threshold"), thresholds, ["lang"], "left", nulls_match=True
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )
