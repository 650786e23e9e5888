"""Visit cost prediction and anomaly scoring based on models of typical visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    nullif,
    struct,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.functions.dates import to_calendar_date, start_of_day
from tallyward.operators.effects import AdditiveModel
from tallyward.operators.numbering import add_row_number
from tallyward.operators.skew import lookup_join, sample_for_skew
from tallyward.plans.layers import (
    FACILITIES,
    PATIENTS,
    Layer,
    normalized_layer,
    with_attributes,
)
from tallyward.schemas import COST_RANGE, DURATION_RANGE, UNKNOWN_BIRTH_DATE
from tallyward.session import run_concurrently
from tallyward.sources.folders import materialize

FIRST_PREDICTED_DAY = date(2001, 4, 1)

COST_FEATURES = ("facility_type", "duration_band", "facility_id", "age_band")
DURATION_FEATURES = ("facility_type", "facility_id")

_MINUTES_PER_BAND = 3
_DAYS_PER_AGE_BAND = 20 * 365
_MIN_SPREAD = 0.01


def build_visit_features(layer: Layer) -> DataFrame:
    """Return all visits, including orphans, with the model feature columns added."""
    visits = with_attributes(
        layer.visits, layer, FACILITIES, "facility_type", how="left"
    )
    birth_date = nullif(col("date_of_birth"), lit(UNKNOWN_BIRTH_DATE)).alias("born")
    visits = with_attributes(visits, layer, PATIENTS, birth_date, how="left")
    return visits.withColumns(
        {
            "duration_band": floor(
                _clamp("duration_minutes", DURATION_RANGE) / _MINUTES_PER_BAND
            ),
            "age_band": floor(
                datediff(to_calendar_date("visit_timestamp"), "born")
                / _DAYS_PER_AGE_BAND
            ),
            # Cost effects are multiplicative, so a log transform makes them additive.
            "log_cost": log(greatest("treatment_cost", lit(1))),
        }
    ).drop("born")


def fit_cost_model(features: DataFrame) -> AdditiveModel:
    """Fit a log-cost model on visits whose cost is within the valid range."""
    training_df = features.filter(col("treatment_cost").between(*COST_RANGE))
    return AdditiveModel.fit(training_df, "log_cost", COST_FEATURES)


def fit_duration_model(features: DataFrame) -> AdditiveModel:
    """Fit a duration model on visits whose duration is within the valid range."""
    training_df = features.filter(col("duration_minutes").between(*DURATION_RANGE))
    return AdditiveModel.fit(training_df, "duration_minutes", DURATION_FEATURES)


def predict_costs(layer: Layer, first_day: date) -> DataFrame:
    """Predict costs for visits on or after ``first_day``, using a model trained on earlier visits."""
    is_training = col("visit_timestamp") < start_of_day(first_day)
    training_df, scoring_df = (
        build_visit_features(layer.with_visits(layer.visits.filter(split)))
        for split in (is_training, ~is_training)
    )
    scored = fit_cost_model(training_df).predict(scoring_df, "expected")
    return scored.select(
        "id",
        "treatment_cost",
        F.round(_clamp(exp("expected"), COST_RANGE), 2).alias("predicted_cost"),
    )


def rank_anomalies(layer: Layer) -> DataFrame:
    """Rank all visits by anomaly score and report each component's contribution.

    Each component is a natural log-likelihood ratio of the most likely value to the observed one:

    * ``cost``: conditional on the facility, duration and patient age;
    * ``duration``: conditional on the facility;
    * ``hour``: conditional on the facility type;
    * ``history``: the frequency of this facility in the patient's visit history.
    """
    features = materialize(
        build_visit_features(layer).withColumn("hour", hour("visit_timestamp"))
    )
    cost_model, duration_model = run_concurrently(
        features.sparkSession,
        [lambda: fit_cost_model(features), lambda: fit_duration_model(features)],
    )
    scored = duration_model.predict(
        cost_model.predict(features, "usual_log_cost"), "usual_duration"
    )
    scored = scored.withColumns(
        {
            "cost_surprise": _deviation_score("log_cost", "usual_log_cost", cost_model),
            "duration_surprise": _deviation_score(
                "duration_minutes", "usual_duration", duration_model
            ),
        }
    )
    rarity_keys = {
        "hour_surprise": ("facility_type", "hour"),
        "history_surprise": ("patient_id", "facility_id"),
    }
    for name, keys in rarity_keys.items():
        scored = lookup_join(
            scored,
            _compute_rarity_scores(features, *keys, name),
            keys,
            "left",
            sample_for_skew(features),
        )

    components = {
        component: F.round(coalesce(f"{component}_surprise", lit(0.0)), 4)
        for component in ("cost", "duration", "hour", "history")
    }
    score_structs = (
        struct(score.alias("value"), lit(c).alias("aspect"))
        for c, score in components.items()
    )
    score_breakdown = scored.select(
        "id",
        F.round(sum(components.values()), 4).alias("anomaly_score"),
        greatest(*score_structs)["aspect"].alias("main_cause"),
        *(
            score.alias(f"{component}_surprise")
            for component, score in components.items()
        ),
    )
    # Materialize because a global sort reads its input twice, first to sample range partition bounds.
    return add_row_number(
        materialize(score_breakdown), [desc("anomaly_score"), "id"], "anomaly_rank"
    )


def predict_treatment_cost(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict treatment costs for visits on or after ``first_day`` so outliers can be flagged."""
    return predict_costs(normalized_layer(spark, data_dir), first_day)


def score_visit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored visits by an anomaly score based on cost, duration, hour and facility."""
    return rank_anomalies(normalized_layer(spark, data_dir))


def _clamp(value: ColumnOrName, bounds: tuple[int, int]) -> Column:
    return least(greatest(column(value), lit(bounds[0])), lit(bounds[1]))


def _deviation_score(
    actual_col: str, predicted_col: str, model: AdditiveModel
) -> Column:
    """Return half the squared z-score of the residual, i.e. its Gaussian log-likelihood ratio."""
    return (
        F.pow(
            (col(actual_col) - col(predicted_col)) / max(model.spread, _MIN_SPREAD), 2
        )
        / 2
    )


def _compute_rarity_scores(
    visits: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Score each value within its group as ``log(count of the group's mode / count of the value)``."""
    max_count = F.max("count").over(Window.partitionBy(group_col))
    counts = visits.groupBy(group_col, value_col).count()
    return counts.select(
        group_col, value_col, log(max_count / col("count")).alias(output_col)
    )
