"""A multiplicative rating model: a base value times one relativity per factor.

This is the standard approach in insurance pricing. It needs only aggregations and joins, supports
high-cardinality factors, and each relativity is interpretable on its own.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from staylake import files
from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir
from staylake.sources.scans import read_storage_table

Factor = Sequence[str]


@dataclass(frozen=True)
class RatingModel:
    """A base value and, for each factor, a lookup table from level to ``relativity``."""

    base: float
    relativities: list[tuple[Factor, DataFrame]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        factors: Sequence[Factor],
        half_credible_at: float,
        default: float,
    ) -> "RatingModel":
        """Fit the factors sequentially, each on the residuals of the previous ones.

        Each level's observed-to-expected ratio is shrunk towards 1 by a credibility weight that grows with
        its row count and is 0.5 at ``half_credible_at`` rows. If ``df`` is empty, the model predicts ``default``.
        """
        scratch = ScratchDir(df.sparkSession)
        factor_columns = list(
            dict.fromkeys(column for factor in factors for column in factor)
        )
        aggregated, stats = scratch.keep_measured(
            df.groupBy(factor_columns).agg(
                count("*").alias("rows"), F.sum(target).alias("observed")
            ),
            mean=try_divide(F.sum("observed"), F.sum("rows")),
        )
        model = cls(default if stats["mean"] is None else stats["mean"], [])
        credibility = F.sum("rows") / (F.sum("rows") + half_credible_at)
        ratio = try_divide(F.sum("observed"), F.sum(col("rows") * col("expected")))
        for factor in factors:
            by_level = model.predict(aggregated, "expected").groupBy(*factor)
            relativity = (1 + credibility * (ratio - 1)).alias("relativity")
            model.relativities.append((factor, scratch.keep(by_level.agg(relativity))))
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction to ``df`` as ``output_col``. Unseen levels get a relativity of 1."""
        predictions = df.withColumn(output_col, lit(self.base))
        scaled = col(output_col) * coalesce("relativity", lit(1.0))
        for factor, levels in self.relativities:
            predictions = lookup_join(
                predictions,
                levels,
                factor,
                "left",
                nulls_match=True,
                distributed_like=df,
            )
            predictions = predictions.withColumn(output_col, scaled).drop("relativity")
        return predictions


def load_or_fit_model(
    spark: SparkSession, model_dir: str, fit: Callable[[], RatingModel]
) -> RatingModel:
    """Load the model from ``model_dir``, first calling ``fit`` and saving the result if none exists.

    This lets new bookings be scored without rereading historical data. The metadata file is written
    last, so an interrupted run never leaves a partial model that could be loaded.
    """
    metadata_path = files.join(model_dir, "model.json")
    if not files.exists(spark, metadata_path):
        model, tables = fit(), []
        for factor, levels in model.relativities:
            table_name = uuid.uuid4().hex
            levels.write.parquet(files.join(model_dir, table_name))
            tables.append({"factor": factor, "name": table_name})
        files.create_text_file(
            spark, metadata_path, json.dumps({"base": model.base, "tables": tables})
        )
    metadata = json.loads(files.read_text(spark, metadata_path))
    relativities = [
        (table["factor"], read_storage_table(spark, model_dir, table["name"]))
        for table in metadata["tables"]
    ]
    return RatingModel(metadata["base"], relativities)
