"""Cross-table key operations: insert-only merges, id remapping, orphan detection and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyward.functions.columns import column
from tallyward.operators.skew import lookup_join, sample_for_skew

_REPLACEMENT_COLUMN = "_replacement"


def find_rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return source rows whose key is not in the target, keeping duplicates as an insert-only merge does."""
    return lookup_join(source_df, target_df, keys, "left_anti", sample)


def replace_ids(
    df: DataFrame,
    id_mappings: Mapping[str, DataFrame],
    how: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Remap each id column using its two-column mapping table of (old, new) ids.

    An ``inner`` join drops rows with unmapped ids, and a ``left`` join sets those ids to null. An
    id that maps to several new ids produces one row for each.
    """
    sample = sample_for_skew(df) if sample is None else sample
    remapped_df = df
    for id_column, mapping_df in id_mappings.items():
        joined_df = lookup_join(
            remapped_df,
            mapping_df.toDF(id_column, _REPLACEMENT_COLUMN),
            [id_column],
            how,
            sample,
        )
        remapped_df = joined_df.drop(id_column).withColumnRenamed(
            _REPLACEMENT_COLUMN, id_column
        )
    return remapped_df.select(*map(column, df.columns))


def find_orphan_ids(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no parent as ``orphan_id``, with its child ``row_count``.

    Child rows are aggregated by id first, so hot keys cannot skew the join.
    """
    child_counts_df = child_df.groupBy(column(foreign_key).alias("orphan_id")).agg(
        count("*").alias("row_count")
    )
    parent_ids_df = parent_df.select(column(parent_key).alias("orphan_id")).distinct()
    return child_counts_df.filter(col("orphan_id").isNotNull()).join(
        parent_ids_df, "orphan_id", "left_anti"
    )


def apply_cascade_delete(
    child_df: DataFrame, deleted_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop child rows of deleted parents. ``deleted_ids`` maps each foreign key to the deleted parent ids."""
    sample = sample_for_skew(child_df)
    remaining_df = child_df
    for foreign_key, ids_df in deleted_ids.items():
        remaining_df = lookup_join(
            remaining_df, ids_df.toDF(foreign_key), [foreign_key], "left_anti", sample
        )
    return remaining_df.select(*map(column, child_df.columns))
