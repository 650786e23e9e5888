"""Find duplicate patient records using entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
)

from tallyward.functions.text import fold
from tallyward.operators.components import connected_components, link_by_shared_key
from tallyward.operators.similarity import find_pairs_within_one_edit
from tallyward.operators.skew import lookup_join
from tallyward.schemas import NF3_PATIENTS, SRC_PATIENTS, UNKNOWN_BIRTH_DATE

# Two records are the same person if they match on date of birth and on any one of these field sets.
MATCHING_FIELDS = (("first_name", "last_name"), ("address",))


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Cluster transitively matching records; return each patient id with its cluster's lowest id and size."""
    patients = patients.filter(col("patient_id").isNotNull())
    match_keys = array(*(array(*map(fold, fields)) for fields in MATCHING_FIELDS))
    records = (
        _filter_known_birth_dates(patients).select(
            "patient_id", "date_of_birth", explode(match_keys).alias("evidence")
        )
        # A null field makes this predicate null, so match keys containing nulls are dropped too.
        .filter(~array_contains("evidence", ""))
    )
    edges = link_by_shared_key(records, "patient_id", ["date_of_birth", "evidence"])
    non_root_nodes = connected_components(edges, locality="date_of_birth").toDF(
        "patient_id", "cluster_id"
    )

    cluster_sizes = non_root_nodes.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    root_nodes = cluster_sizes.withColumn("patient_id", col("cluster_id"))
    cluster_members = lookup_join(
        non_root_nodes, cluster_sizes, ["cluster_id"]
    ).unionByName(root_nodes)
    return (
        patients.select("patient_id")
        .distinct()
        .join(cluster_members, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("cluster_id", "patient_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def near_duplicates(patients: DataFrame) -> DataFrame:
    """Find patient pairs with the same date of birth, different natural keys and names within one edit."""
    full_name = concat_ws(" ", fold("first_name"), fold("last_name"))
    candidates = _filter_known_birth_dates(patients).withColumn("name", full_name)
    return find_pairs_within_one_edit(
        candidates, "id", block="date_of_birth", text="name", owner="external_id"
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster source patient ids that share a date of birth and either a name or an address."""
    return cluster_identities(SRC_PATIENTS.read(spark, data_dir))


def find_near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates among stored patients, allowing a name edit distance of at most one."""
    return near_duplicates(NF3_PATIENTS.read(spark, data_dir))


def _filter_known_birth_dates(patients: DataFrame) -> DataFrame:
    return patients.filter(col("date_of_birth") != UNKNOWN_BIRTH_DATE)
