from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from tallyward.llm.arrays import (
    to_structured_array,
    serialize_by_row,
    flatten_lists,
    from_bytes,
    offsets_to_segment_ids,
)
from tallyward.llm.key_totals import KeyAggregator, lookup_totals
from tallyward.session import create_small_df
from tests.support.tables import assert_rows_equal

RECORD_DTYPE = np.dtype([("key", "<u8"), ("first", "<i8"), ("count", "<i4")])


def test_record_serialization_round_trips_by_row():
    records = to_structured_array(
        RECORD_DTYPE,
        key=np.array([0, 2**64 - 1, 7], np.uint64),
        first=[-(2**63), 0, 5],
        count=[1, 2, 3],
    )
    rows = serialize_by_row(np.array([0, 2, 2]), 4, records)
    values, offsets = from_bytes(
        pa.chunked_array([rows[1:], pa.nulls(1, pa.binary()), rows[:1]]), RECORD_DTYPE
    )
    assert values.tolist() == [(2**64 - 1, 0, 2), (7, 5, 3), (0, -(2**63), 1)]
    assert offsets.tolist() == [0, 0, 2, 2, 2, 3]


@pytest.mark.parametrize("keys_per_group", [1 << 18, 40])
@pytest.mark.parametrize("least", [2, 10_000])
def test_totals_match_brute_force_regardless_of_partitioning(
    shuffling_spark, keys_per_group, least
):
    rng = random.Random(0)
    doc_ids_by_key = defaultdict(list)
    keys = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(600))]
    docs = [
        (n - 50, rng.choices(keys, k=n % 9) + keys[:3] * (n % 2)) for n in range(200)
    ]
    docs += docs[:10]
    for doc_id, doc_keys in docs:
        for key in doc_keys:
            doc_ids_by_key[key].append(doc_id)

    def extract_records(block):
        block_keys, offsets = flatten_lists(block["keys"].combine_chunks())
        return to_structured_array(
            RECORD_DTYPE,
            key=block_keys,
            first=block["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)],
            count=np.ones_like(block_keys),
        )

    def join_totals(block, totals):
        records = extract_records(block)
        matched, totals = lookup_totals(records["key"], totals)
        id_columns = {
            "doc_id": records["first"][matched],
            "key": totals["key"].astype(np.int64),
        }
        return pa.table(
            {**id_columns, "first": totals["first"], "count": totals["count"]}
        )

    aggregator = KeyAggregator(
        RECORD_DTYPE,
        {"first": np.minimum, "count": np.add},
        extract_records,
        lambda _, total: total["count"] >= least,
    )
    docs_df = create_small_df(
        shuffling_spark, docs, "doc_id bigint, keys array<bigint>"
    )
    with patch("tallyward.llm.key_totals._KEYS_PER_GROUP", keys_per_group):
        result_df = aggregator.apply(
            docs_df,
            size("keys"),
            join_totals,
            "doc_id bigint, key bigint, first bigint, count int",
        )
    frequent_keys = {
        key: ids for key, ids in doc_ids_by_key.items() if len(ids) >= least
    }
    assert_rows_equal(
        result_df,
        [
            (doc_id, key, min(ids), len(ids))
            for key, ids in frequent_keys.items()
            for doc_id in ids
        ],
    )
