from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyward.llm.queries import document_shards
from tallyward.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tallyward.llm.tables import DOCUMENTS
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS
from tests.support.tables import assert_rows_equal, get_physical_plan, to_tuples


def compute_reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_tuples(df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(frame, shards):
    rng = random.Random(0)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    actual_df = frame("key bigint", *([key] for key in keys)).select(
        "key", jump_hash(col("key"), shards)
    )
    assert_rows_equal(
        actual_df, [(key, compute_reference_shard(key, shards)) for key in keys]
    )


def test_adding_shard_rebalances_evenly_and_only_moves_keys_to_new_shard(spark):
    transition_counts = Counter(
        to_tuples(
            spark.range(90_000).select(shard_for_key("id", 8), shard_for_key("id", 9))
        )
    )
    assert set(transition_counts) == {
        (old, new) for old in range(8) for new in (old, 8)
    }
    assert all(
        transition_counts[old, old] == pytest.approx(10_000, rel=0.05)
        for old in range(8)
    )


def test_slots_are_independent_of_partitioning_and_use_no_python_udfs(
    spark, shuffling_spark
):
    sharded_df = assign_shards(spark.range(5000), "id", 3)
    assert_contiguous_positions(sharded_df)
    assert_rows_equal(
        assign_shards(shuffling_spark.range(5000).repartition(7), "id", 3),
        to_tuples(sharded_df),
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_skewed_key_maps_to_one_shard_but_spreads_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS source"
    )
    sharded_df = assign_shards(skewed_df, "source", 4, row_id="id")
    assert_contiguous_positions(sharded_df)
    assert sharded_df.filter("source = 0").select("shard").distinct().count() == 1
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in to_tuples(
                    sharded_df.select(spark_partition_id(), "slot")
                )
            ).values()
        )
        < 7_500
    )


def test_write_shards_preserves_edge_case_rows(frame, tmp_path):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), *[(3, "one")] * 5]
    docs_df = frame(DOCS_DDL, *docs).selectExpr(
        "*", "'mine' AS place", "'old' AS shard", "'old' AS slot"
    )
    written_df = write_shards(docs_df, "doc_id", 4, str(tmp_path / "odd"))
    assert_contiguous_positions(written_df)
    assert_rows_equal(
        written_df.drop("shard", "slot"), [(*row, "mine") for row in docs]
    )
    assert write_shards(frame(DOCS_DDL), "doc_id", 4, str(tmp_path / "empty")).isEmpty()


def test_document_shards_contain_every_document(spark, tiny_dir):
    shards_df = document_shards(spark, tiny_dir)
    encoded_docs = [
        (row.doc_id, row.text.encode())
        for row in DOCUMENTS.read(spark, tiny_dir).collect()
    ]
    assert_rows_equal(
        shards_df.select(shards_df.columns[:4]),
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "key")
            for doc_id, data in encoded_docs
        ],
    )
    assert_contiguous_positions(shards_df)
    assert shards_df.filter("grown_shard NOT IN (shard, 8)").isEmpty()
