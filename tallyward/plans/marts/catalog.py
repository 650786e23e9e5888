"""Catalog of each mart's table spec, compute function and data contract."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyward.plans.layers import Layer
from tallyward.plans.marts import aggregates, shipped
from tallyward.quality.checks import (
    AllowedValues,
    Check,
    InExpectedPartition,
    NotEmpty,
    NotNull,
    Unique,
    ValueRange,
)
from tallyward.schemas import BY_MONTH, FACILITY_TYPES
from tallyward.sources.folders import materialize
from tallyward.sources.specs import Partitioning, TableSpec


@dataclass(frozen=True)
class Mart:
    """A published aggregate. Its last column is the measure and the others are its key."""

    spec: TableSpec
    compute: Callable[..., DataFrame]
    value_checks: Sequence[Check] = ()

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return list(self.spec.columns)[:-1]

    @property
    def measure(self) -> str:
        """The aggregated column."""
        return list(self.spec.columns)[-1]

    @property
    def row_contract(self) -> list[Check]:
        """The checks that rows in any copy of the mart must pass."""
        return [
            NotNull(list(self.spec.columns)),
            Unique(self.keys),
            *self.value_checks,
            InExpectedPartition(self.spec.partitioning),
        ]

    @property
    def contract(self) -> list[Check]:
        """The checks that a published mart must pass, excluding reconciliation against the layer."""
        return [NotEmpty(), *self.row_contract]


AVG_MART = Mart(
    TableSpec(
        "avg_time_by_type_day",
        {"facility_type": "string", "visit_date": "date", "avg_time_spent": "double"},
        partitioning=BY_MONTH,
    ),
    aggregates.average_time,
    [AllowedValues("facility_type", FACILITY_TYPES)],
)
COST_MART = Mart(
    TableSpec(
        "cost_by_type_patient",
        {
            "facility_type": "string",
            "full_name": "string",
            "sum_treatment_cost": aggregates.MONEY_TOTAL_TYPE,
        },
        partitioning=Partitioning(
            "facility_type_partition", "facility_type", "underscore"
        ),
    ),
    aggregates.total_cost,
    [ValueRange("sum_treatment_cost", low=0)],
)
MIN_MART = Mart(
    TableSpec(
        "min_time_by_facility_day",
        {"facility_name": "string", "visit_date": "date", "min_time_spent": "int"},
        partitioning=BY_MONTH,
    ),
    aggregates.minimum_time,
)
MARTS = (AVG_MART, COST_MART, MIN_MART)
# Suite names that identify the marts in audit reports.
MART_SUITES = {"avg_mart": AVG_MART, "cost_mart": COST_MART, "min_mart": MIN_MART}

# The as-shipped variants use separate directories. In a shared directory, month partitions missing
# from their output would retain the correct mart's rows and mask the defect.
SHIPPED_AVG_MART = Mart(
    replace(AVG_MART.spec, name="avg_time_as_shipped"),
    shipped.shipped_average_time,
    [AllowedValues("facility_type", shipped.SHIPPED_TYPES)],
)
SHIPPED_COST_MART = Mart(
    replace(COST_MART.spec, name="cost_as_shipped"),
    shipped.shipped_total_cost,
    COST_MART.value_checks,
)
SHIPPED_MIN_MART = Mart(
    replace(MIN_MART.spec, name="min_time_as_shipped"), shipped.shipped_minimum_time
)
SHIPPED_MARTS = (SHIPPED_AVG_MART, SHIPPED_COST_MART, SHIPPED_MIN_MART)


def compute_marts(layer: Layer, marts: Sequence[Mart]) -> list[DataFrame]:
    """Compute each mart. If both daily marts are requested, they share one scan of the visits."""
    daily_marts = [mart for mart in marts if mart in (AVG_MART, MIN_MART)]
    daily_df = (
        materialize(aggregates.aggregate_by_facility_day(layer))
        if len(daily_marts) > 1
        else None
    )
    return [
        (
            mart.compute(layer, days=daily_df)
            if mart in daily_marts
            else mart.compute(layer)
        )
        for mart in marts
    ]
