from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tallyward.llm import bk_trees
from tallyward.llm.bk_trees import BKForest, hamming
from tallyward.llm.queries import simhash_components
from tallyward.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    build_key_masks,
)
from tallyward.llm.tables import DOCUMENTS
from tallyward.session import create_small_df
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import assert_rows_equal, to_tuples

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def plain_simhash(body: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), body or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(fingerprints: list[int], radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = hamming(values[:, None], values) <= radius
    labels = np.arange(len(values))
    while (
        labels != (labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        pass
    return labels.tolist()


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 5)) for _ in range(500)
    ]
    for _ in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 5]))
        )
    rng.shuffle(fingerprints)
    return [value - 2**63 for value in fingerprints]


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(to_tuples(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))),
        strict=True,
    )
    fingerprints = list(map(plain_simhash, texts))
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        (doc_ids[i] for i in find_connected_components(fingerprints, 4)),
        strict=True,
    )
    assert_rows_equal(simhash_components(spark, sample_dir), expected)


def test_edge_case_fingerprints_match_reference_implementation(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "so " * 140_000 + text(generate_words(0, 70_000)),
        None,
    ]
    actual_df = (
        frame(DOCS_DDL, *enumerate(texts)).coalesce(1).select(fingerprint("text"))
    )
    assert [value % 2**64 for (value,) in to_tuples(actual_df)] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    "session, shard_size", [("spark", 10_000), ("shuffling_spark", 64)]
)
def test_dense_clusters_and_chains_stay_connected_when_shards_are_split(
    request, session, shard_size
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_small_df(
        request.getfixturevalue(session), enumerate(fingerprints), FINGERPRINT_SCHEMA
    )
    expected = zip(
        range(len(fingerprints)),
        fingerprints,
        find_connected_components(fingerprints, 4),
        strict=True,
    )
    assert_rows_equal(group_fingerprints(fingerprints_df, 4, shard_size), expected)


def test_bk_tree_finds_all_matches_without_visiting_every_node(monkeypatch):
    fingerprints = np.unique(
        [
            *make_clustered_fingerprints(),
            *np.random.default_rng(0).integers(-(2**63), 2**63, 2000),
        ]
    )
    keys = np.zeros(len(fingerprints), int)
    comparison_counts = []
    forest = BKForest.grow(keys, fingerprints)
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    matches = np.hstack(list(forest.search(keys, fingerprints, 4))).T.tolist()
    assert (
        sorted(matches)
        == np.argwhere(hamming(fingerprints[:, None], fingerprints) <= 4).tolist()
    )
    assert sum(comparison_counts) < 0.5 * len(fingerprints) ** 2


@pytest.mark.parametrize(
    "count, tables", [(1000, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_key_masks_scale_with_corpus_size_without_false_negatives(count, tables):
    masks = build_key_masks(4, count)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_rows_with_same_id_merge_components(frame):
    rows = [(1, 0), (2, -1), (3, 0), (3, -1), (None, 255), (4, 255)]
    expected = [
        (*row, component)
        for row, component in zip(rows, [1, 1, 1, 1, None, 4], strict=True)
    ]
    assert_rows_equal(
        group_fingerprints(frame(FINGERPRINT_SCHEMA, *rows), 4, 64), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(frame):
    body = generate_words(1, 3000)
    retained_rows = [
        (1, text(body)),
        (2, None),
        (5, text(generate_words(2, 50))),
        (None, text(body)),
        (None, text(body)),
    ]
    duplicate_rows = [
        (1, text(body)),
        (3, ""),
        (4, text(body).upper()),
        (6, text(body, ["more"])),
    ]
    docs_df = frame(DOCS_DDL, *retained_rows, *duplicate_rows).selectExpr(
        "7 AS copy_no", "*", "8 AS component_id"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(7, *row, 8) for row in retained_rows]
    )
    assert drop_near_duplicates(frame(DOCS_DDL)).isEmpty()
