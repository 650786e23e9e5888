"""An additive model over categorical features, fitted using only aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from tallyward.operators.skew import lookup_join, sample_for_skew
from tallyward.sources.folders import materialize

# Shrinkage pseudo-count: each level is fitted as if it had this many extra rows with zero effect.
_PRIOR_ROWS = 1.0
_BACKFIT_ITERATIONS = 2


@dataclass(frozen=True)
class AdditiveModel:
    """Model that predicts ``mean`` plus one effect per feature. Unseen levels contribute zero.

    ``spread`` is the standard deviation of the training targets around their predictions (RMSE).
    """

    mean: float
    spread: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target_column: str, features: Sequence[str]
    ) -> AdditiveModel:
        """Fit the model by backfitting each feature in turn to its partial residuals.

        A single pass aggregates the rows per combination of levels. All iterations run on those
        aggregates, so their cost depends on the number of levels rather than the row count.
        """
        stats_df = materialize(
            df.groupBy(*features).agg(
                count(target_column).alias("n"),
                avg(target_column).alias("rest"),
                var_pop(target_column).alias("var"),
            )
        )
        residual_sum = F.sum(col("n") * col("rest"))
        mean = stats_df.agg(try_divide(residual_sum, F.sum("n"))).first()[0] or 0.0
        stats_df = stats_df.withColumns(
            {
                "rest": col("rest") - mean,
                **{_effect_column_name(f): lit(0.0) for f in features},
            }
        )
        for feature in list(features) * _BACKFIT_ITERATIONS:
            level_window = Window.partitionBy(feature)
            effect_column = _effect_column_name(feature)
            updated_effect = residual_sum.over(level_window) / (
                F.sum("n").over(level_window) + _PRIOR_ROWS
            )
            stats_df = (
                stats_df.withColumn("rest", col("rest") + col(effect_column))
                .withColumn(effect_column, updated_effect)
                .withColumn("rest", col("rest") - col(effect_column))
            )
        stats_df = materialize(stats_df)
        variance = expr("try_divide(sum(n * (var + rest * rest)), sum(n))")
        effects = {
            f: stats_df.groupBy(f).agg(
                F.max(_effect_column_name(f)).alias(_effect_column_name(f))
            )
            for f in features
        }
        return cls(mean, stats_df.agg(sqrt(variance)).first()[0] or 0.0, effects)

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Append the prediction as ``output_column``, which is never null."""
        scored_df, prediction = df, lit(self.mean)
        for feature, effects_df in self.effects.items():
            scored_df = lookup_join(
                scored_df, effects_df, [feature], "left", sample_for_skew(df)
            )
            prediction += coalesce(_effect_column_name(feature), lit(0.0))
        return scored_df.select(*df.columns, prediction.alias(output_column))


def _effect_column_name(feature: str) -> str:
    return f"_effect_of_{feature}"
