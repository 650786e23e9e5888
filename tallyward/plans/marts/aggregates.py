"""Aggregations that compute the three marts from a normalized layer.

Visits whose facility or patient is missing are excluded; the foreign key check reports them. ``by``
lists extra visit columns to group by, such as the owner, giving a separate mart for each value.
``days`` accepts the layer's precomputed :func:`aggregate_by_facility_day` result, if available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyward.functions.columns import ColumnOrName
from tallyward.functions.numbers import rounded_mean
from tallyward.functions.text import full_name
from tallyward.plans.layers import FACILITIES, Layer, visit_date, with_attributes

MONEY_TOTAL_TYPE = "decimal(20,2)"


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts, cast to the cost mart's decimal type."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def aggregate_by_facility_day(layer: Layer) -> DataFrame:
    """Compute the visit count, total duration and minimum duration per facility and day.

    Both daily marts can be derived from this result, so jobs that compute both can scan visits once.
    """
    return _merge_partial_aggregates(
        _visits_as_partial_aggregates(layer), "facility_id"
    )


def aggregate_time_totals(
    layer: Layer, by: Sequence[str] = (), days: DataFrame | None = None
) -> DataFrame:
    """Visits and minutes per facility type and day. Unlike averages, these can be added up."""
    return _aggregate_by_day(layer, "facility_type", by, days).drop("min_time_spent")


def average_time(
    layer: Layer, by: Sequence[str] = (), days: DataFrame | None = None
) -> DataFrame:
    """The mean visit length per facility type and day, to two places."""
    avg_duration = rounded_mean("total_minutes", "visit_count").alias("avg_time_spent")
    return aggregate_time_totals(layer, by, days).select(
        *by, "facility_type", "visit_date", avg_duration
    )


def minimum_time(
    layer: Layer, by: Sequence[str] = (), days: DataFrame | None = None
) -> DataFrame:
    """Compute the minimum visit duration per facility name and day, combining same-name facilities."""
    return _aggregate_by_day(layer, "facility_name", by, days).drop(
        "visit_count", "total_minutes"
    )


def patient_name() -> Column:
    """Return the patient's full name as formatted in the cost mart."""
    return full_name("first_name", "last_name").alias("full_name")


def aggregate_patient_costs(
    layer: Layer, *attributes: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """The ``cost`` per facility type and patient row, with attributes of that patient.

    Visits are summed before they meet the patients. The join then gets one row per patient and
    type, so it is small next to the visits and no patient is hot in it.
    """
    visits = with_attributes(layer.visits, layer, FACILITIES, "facility_type")
    totals_df = visits.groupBy(*by, "facility_type", col("patient_id").alias("id")).agg(
        F.sum("treatment_cost").alias("cost")
    )
    return totals_df.join(layer.patients.select("id", *attributes), "id")


def total_cost(layer: Layer, by: Sequence[str] = ()) -> DataFrame:
    """The total cost per facility type and full name; namesakes are added together."""
    name_groups = aggregate_patient_costs(layer, patient_name(), by=by).groupBy(
        *by, "facility_type", "full_name"
    )
    return name_groups.agg(sum_money("cost").alias("sum_treatment_cost"))


def _visits_as_partial_aggregates(layer: Layer, by: Sequence[str] = ()) -> DataFrame:
    duration_cols = (
        col("duration_minutes").alias(name)
        for name in ("total_minutes", "min_time_spent")
    )
    return layer.visits.select(
        *by, "facility_id", visit_date(), lit(1).alias("visit_count"), *duration_cols
    )


def _aggregate_by_day(
    layer: Layer, attribute: str, by: Sequence[str], days: DataFrame | None
) -> DataFrame:
    partials_df = _visits_as_partial_aggregates(layer, by) if days is None else days
    return _merge_partial_aggregates(
        with_attributes(partials_df, layer, FACILITIES, attribute), *by, attribute
    )


def _merge_partial_aggregates(partials_df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("visit_count", "total_minutes"))
    return partials_df.groupBy(*keys, "visit_date").agg(
        *sums, F.min("min_time_spent").alias("min_time_spent")
    )
