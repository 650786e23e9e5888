"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Searching a single tree of all fingerprints would take nearly linear time, so they are sharded
first. Fingerprints within Hamming distance r match in at least m of r + m bit blocks. Each
combination of m blocks forms a blocking key with its own small tree, so no match is missed.

Fingerprints are deduplicated before the search, oversized shards are split, and tasks emit only
enough edges to keep their components connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.columns import ColumnOrName, column, unique_column_name
from tallyward.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from tallyward.llm.bk_trees import BKForest
from tallyward.llm.scratch import write_checkpoint
from tallyward.llm.tasks import apply_to_arrays, apply_to_partitions, apply_to_texts
from tallyward.operators.components import connected_components
from tallyward.operators.skew import lookup_join

_SEED = 42
_EVERY_16TH_BIT = np.uint64(0x0001_0001_0001_0001)
# Keys use enough blocks to limit each tree to about this many unrelated fingerprints.
_TREE_SIZE = 512
_MAX_KEY_BLOCKS = 4


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the text's shingles, counting duplicates. A text with fewer
    than ``shingle_words`` words is one shingle. Null texts and texts without words hash to 0.
    """
    return apply_to_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 16_384,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; texts
    without words are linked like any others. Rows that share an id are treated as one document with
    all their links. A row with a null id gets a fingerprint, but no links and a null component.
    Empty input returns an empty result.
    """
    doc_id = col("doc_id").cast("bigint")
    fingerprints = write_checkpoint(
        docs.select(doc_id, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, shard_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Like :func:`find_simhash_groups`, for rows that already have a ``doc_id`` and a ``fingerprint``.

    A task holds two shards at a time, each with at most about ``shard_size`` fingerprints. The
    shards' trees are broadcast if their total size is within the session's broadcast threshold;
    otherwise they are joined to their probes with a shuffle.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(
            "Unrelated fingerprints differ in 32 bits; the distance must be below that."
        )
    nodes = write_checkpoint(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    trees = write_checkpoint(_build_shard_trees(nodes, max_distance, shard_size))
    parts_to_probe = explode(sequence(lit(0), "part")).alias("part")
    probes = trees.select("shard", parts_to_probe, col("members").alias("probes"))
    joined = lookup_join(probes, trees, ["shard", "part"]).select(
        "members", "parents", "probes"
    )
    links = apply_to_partitions(
        joined, partial(_find_spanning_links, max_distance), "node bigint, root bigint"
    )

    doc_nodes = write_checkpoint(
        lookup_join(fingerprints, nodes, ["fingerprint"], "left")
    )
    edges = links.union(_link_fingerprints_by_id(doc_nodes))
    components = lookup_join(
        doc_nodes, connected_components(edges, "root"), ["node"], "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    return components.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_simhash_groups` group, breaking ties by text.

    All rows with a null id are kept.
    """
    groups = find_simhash_groups(docs, **options)
    duplicate_ids = write_checkpoint(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    rank_col = unique_column_name(docs, "copy_no")
    candidates = docs.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    candidates = candidates.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    deduplicated = candidates.filter(col(rank_col) == 1).select(
        *map(column, docs.columns)
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def build_key_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + key_blocks
        if num_fingerprints >> (64 * key_blocks // num_blocks) <= _TREE_SIZE:
            break
    blocks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * n // num_blocks for n in range(num_blocks + 1))
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build the BK-trees as one row per ``shard`` and ``part``, with its ``members`` and their ``parents``."""
    num_fingerprints = nodes.count()
    masks = build_key_masks(max_distance, num_fingerprints)
    num_shards = max(math.ceil(2 * num_fingerprints * len(masks) / shard_size), 1)
    keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = nodes.withColumn("key", explode(keys)).withColumn(
        "shard", pmod("key", lit(num_shards))
    )
    part_counts = entries.groupBy("shard").agg(
        ceil(count("*") / shard_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).cast("int")
    oversized_shards = write_checkpoint(part_counts.filter("parts > 1"))
    grouped = lookup_join(entries, oversized_shards, ["shard"], "left").groupBy(
        "shard", part.alias("part")
    )
    members = grouped.agg(
        sort_array(collect_list(struct("key", "fingerprint", "node"))).alias("members")
    )
    return members.withColumn(
        "parents", apply_to_arrays(_compute_tree_parents, "array<bigint>", "members")
    )


def _link_fingerprints_by_id(doc_nodes: DataFrame) -> DataFrame:
    """Return edges between the different fingerprints of rows that share an id."""
    nodes = doc_nodes.dropna().select("doc_id", "node")
    node_bounds = nodes.groupBy("doc_id").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    return (
        nodes.join(node_bounds.filter("root < last"), "doc_id")
        .filter("node <> root")
        .select("node", "root")
    )


def _compute_tree_parents(shards: pa.ListArray) -> pa.ListArray:
    parents = [
        BKForest.grow(*_unpack_member_fields(members)[:2]).parents for members in shards
    ]
    return to_list_array(
        np.concatenate(parents), lengths_to_offsets(list(map(len, parents)))
    )


def _find_spanning_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's trees and use union-find to link each matched node to the smallest in its component."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        (*tree, tree_nodes), (*probes, probe_nodes) = _unpack_member_fields(
            row["members"]
        ), _unpack_member_fields(row["probes"])
        nodes, node_indices = np.unique(
            np.append(probe_nodes, tree_nodes), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for probe, match in BKForest(*tree, row["parents"].values.to_numpy()).search(
            *probes, radius
        ):
            edges = node_indices[np.stack([probe, len(probe_nodes) + match])]
            while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        non_root = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _unpack_member_fields(members: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in members.values.flatten()]


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    tokenized = [text.lower().split() for text in texts.cast(pa.binary()).to_pylist()]
    normalized = b"".join(b" ".join(words) + b" " for words in tokenized if words)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")) + 1
    )
    word_counts = np.array(list(map(len, tokenized)))
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)

    first_words = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1
    shingles = map(normalized.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    # Count bits 16 positions apart in parallel 16-bit lanes, in runs short enough that no lane overflows.
    run_starts = np.union1d(
        lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0],
        np.arange(0, len(hashes), 0xFFFF),
    )
    lanes = [
        np.add.reduceat(hashes >> np.uint64(bit) & _EVERY_16TH_BIT, run_starts)
        for bit in range(16)
    ]
    run_bit_counts = np.stack(
        [lane.view("<u2").reshape(-1, 4) for lane in lanes], axis=2
    ).reshape(-1, 64)
    bit_counts = np.zeros((len(shingle_counts), 64), np.int32)
    np.add.at(
        bit_counts,
        np.searchsorted(lengths_to_offsets(shingle_counts), run_starts, "right") - 1,
        run_bit_counts,
    )
    return pa.array(
        np.packbits(
            bit_counts > shingle_counts[:, None] // 2, axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
