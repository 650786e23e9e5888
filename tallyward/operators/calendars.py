"""Calendar operators: date spines, date filters, rolling windows, and gap and overlap detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    sequence,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tallyward.functions.columns import column
from tallyward.functions.dates import to_calendar_date, to_utc_ntz
from tallyward.sources.folders import materialize


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, slots_per_day: int = 1
) -> DataFrame:
    """Generate one row per ``day`` and zero-based ``slot`` over an inclusive date range.

    ``id`` is the row index. Rows come from a single range, so even one day is split across tasks.
    """
    num_days = max((end_date - start_date).days + 1, 0)
    day_offset = call_function("div", col("id"), lit(slots_per_day)).cast("int")
    return spark.range(num_days * slots_per_day).select(
        "id",
        date_add(lit(start_date), day_offset).alias("day"),
        (col("id") % slots_per_day).alias("slot"),
    )


def get_date_range(df: DataFrame, date_column: str) -> tuple[date, date] | None:
    """Return the minimum and maximum date in a column, or None if it has no non-null values."""
    min_date, max_date = df.agg(
        F.min(to_calendar_date(date_column)), F.max(to_calendar_date(date_column))
    ).first()
    return None if min_date is None else (min_date, max_date)


def filter_trailing_days(
    df: DataFrame, date_column: str, days: int, month_column: str | None = None
) -> DataFrame:
    """Filter to the last ``days`` calendar days, ending at the latest date in the data.

    Pass the ``yyyy-MM`` partition column as ``month_column`` to enable partition pruning.
    """
    date_range = get_date_range(df, date_column)
    if date_range is None:
        return df.filter(lit(False))
    start_date = date_range[1] - timedelta(days=days - 1)
    recent_df = df.filter(to_calendar_date(date_column) >= start_date)
    return (
        recent_df.filter(column(month_column) >= start_date.isoformat()[:7])
        if month_column
        else recent_df
    )


def filter_by_day(
    df: DataFrame, day: date, date_column: str | None = None
) -> DataFrame:
    """Filter to one day by ``date_column``, falling back to the first column with "date" in its name.

    Dates and timestamps match regardless of time of day; other types must cast to a ``yyyy-MM-dd`` string.
    """
    if date_column not in df.columns:
        date_column = next(
            (candidate for candidate in df.columns if "date" in candidate.lower()), None
        )
    if date_column is None:
        raise ValueError(f"None of the columns {df.columns} is a date column.")
    data_type = df.schema[date_column].dataType
    if isinstance(data_type, TimestampType):
        return df.filter(to_calendar_date(to_utc_ntz(date_column)) == day)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return df.filter(to_calendar_date(date_column) == day)
    return df.filter(column(date_column).cast("string") == day.isoformat())


def find_calendar_gaps(
    events_df: DataFrame, entities_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Find each entity's runs of days without events, within the date range of all events.

    Events are first deduplicated by day, so each window partition is bounded by the date range.
    A sentinel date on either side of the range turns leading and trailing gaps into interior ones.
    """
    active_days_df = materialize(
        events_df.select(key, to_calendar_date(time_column).alias("day")).distinct()
    )
    date_range = get_date_range(active_days_df, "day")
    sentinel_days = (
        [date_sub(lit(date_range[0]), 1), date_add(lit(date_range[1]), 1)]
        if date_range
        else []
    )
    entities_df = entities_df.select(key)
    sentinels_df = entities_df.withColumn(
        "day", explode(array(*sentinel_days).cast("array<date>"))
    )
    padded_df = active_days_df.join(entities_df, key, "left_semi").unionByName(
        sentinels_df
    )
    previous_day = lag("day").over(Window.partitionBy(key).orderBy("day"))
    return padded_df.select(
        key,
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("gap_days"),
    ).filter(col("gap_days") > 0)


def explode_trailing_windows(
    df: DataFrame, date_column: str, days: int, end_as: str
) -> DataFrame:
    """Repeat each row for every ``days``-day window that contains it and ends by the latest date.

    ``end_as`` names the output column for the window's end date. Grouping by it gives a rolling
    aggregate that also covers dates with no input rows.
    """
    date_range = get_date_range(df, date_column)
    max_date = lit(date_range[1] if date_range else None).cast("date")
    window_end = date_add(to_calendar_date(date_column), col("_ahead"))
    exploded_df = df.withColumn("_ahead", explode(sequence(lit(0), lit(days - 1))))
    return (
        exploded_df.withColumn(end_as, window_end)
        .filter(col(end_as) <= max_date)
        .drop("_ahead")
    )


def find_overlapping_starts(
    intervals_df: DataFrame, key: str, start_column: str, end_column: str
) -> DataFrame:
    """Find distinct (key, start) pairs that fall inside an earlier-starting interval of the same key.

    ``busy_until`` is the latest end of those earlier intervals, and ``row_count`` is the number of
    rows with that key and start. The running maximum of end times is computed in two levels: within
    each day, and across daily maxima. Each window partition is therefore bounded by one day's
    distinct starts or by the number of days, and cost is independent of interval length.
    """
    grouped_df = intervals_df.groupBy(key, start_column).agg(
        F.max(end_column).alias(end_column), count("*").alias("row_count")
    )
    starts_df = materialize(
        grouped_df.withColumn("_day", to_calendar_date(start_column))
    )

    def max_preceding_end(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max(end_column).over(window)

    daily_max_df = starts_df.groupBy(key, "_day").agg(
        F.max(end_column).alias(end_column)
    )
    carryover_df = daily_max_df.select(
        key, "_day", max_preceding_end("_day", key).alias("_carried")
    )
    return (
        starts_df.join(
            carryover_df.filter(to_calendar_date("_carried") >= col("_day")),
            [key, "_day"],
            "left",
        )
        .withColumn(
            "busy_until",
            greatest(max_preceding_end(start_column, key, "_day"), "_carried"),
        )
        .filter(col("busy_until") > col(start_column))
        .select(key, start_column, "busy_until", "row_count")
    )
