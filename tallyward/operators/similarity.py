"""Similarity join for texts within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)

from tallyward.operators.skew import pair_balanced_join
from tallyward.sources.folders import materialize

_RIGHT_OWNER_KEY = ("block", "text_b", "owner_b")


def find_pairs_within_one_edit(
    df: DataFrame, id_column: str, block: str, text: str, owner: str
) -> DataFrame:
    """Find row pairs (``id_a`` < ``id_b``) with the same block, different owners and texts within one edit.

    ``distance`` is the Levenshtein distance in code points, either 0 or 1.

    Uses symmetric deletion: matching texts become equal after deleting at most one character from
    each. Every text is indexed by the hashes of itself and its deletion variants, and compared only
    with texts that share a hash. This finds every pair at a cost that scales with the number of near
    matches rather than block size. Only distinct texts are matched. Skew-aware joins then map them
    back to ids, joining through owners so that one owner's duplicates are never paired together.
    """
    records_df = materialize(
        df.select(id_column, block, text, owner).toDF("id", "block", "text", "owner")
    )
    left_df, right_df = (
        records_df.toDF(f"id_{side}", "block", f"text_{side}", f"owner_{side}")
        for side in ("a", "b")
    )
    left_matches_df = materialize(
        pair_balanced_join(
            left_df,
            materialize(_find_similar_text_pairs(records_df)),
            ["block", "text_a"],
        )
    )
    owners_df = right_df.groupBy(*_RIGHT_OWNER_KEY).agg(
        F.min("id_b").alias("id_b"), count("*").alias("copies")
    )

    def join_owners(condition: str) -> DataFrame:
        joined_df = pair_balanced_join(
            left_matches_df,
            owners_df.filter(condition).drop("copies"),
            ["block", "text_b"],
        )
        return joined_df.filter(
            "owner_a < owner_b OR (owner_a > owner_b AND distance > 0)"
        )

    # Most owners have a single id, so their pairs need no further shuffle.
    duplicate_pairs_df = pair_balanced_join(
        join_owners("copies > 1").drop("id_b"), right_df, _RIGHT_OWNER_KEY
    )
    pairs_df = join_owners("copies = 1").unionByName(duplicate_pairs_df)
    return pairs_df.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "distance",
    )


def _find_similar_text_pairs(records_df: DataFrame) -> DataFrame:
    """Find each block's text pairs at edit distance 1, plus self-pairs for texts with multiple owners."""
    texts_df = records_df.groupBy("block", "text").agg(
        (F.min("owner") < F.max("owner")).alias("is_shared")
    )
    exact_matches_df = texts_df.filter("is_shared").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    # Deleting one position past the end yields the original text.
    positions = explode(sequence(lit(1), length("text") + 1))
    deletion_variant = overlay("text", lit(""), "position", lit(1))
    variants_df = texts_df.withColumn("position", positions).select(
        xxhash64(deletion_variant), "block", "text"
    )
    left_df, right_df = (
        variants_df.toDF("variant", "block", f"text_{side}") for side in ("a", "b")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    candidates_df = left_df.join(right_df.hint("merge"), ["variant", "block"]).filter(
        "text_a < text_b"
    )
    scored_df = candidates_df.withColumn(
        "distance", levenshtein("text_a", "text_b", threshold=1)
    )
    return exact_matches_df.unionByName(
        scored_df.filter(col("distance") == 1).drop("variant").distinct()
    )
