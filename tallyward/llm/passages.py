"""Passage-level deduplication: remove exact and near-duplicate passages across documents.

1. For each of a few hash functions, convert a text's shingles to compact windows, which encode the
   min-hash of every minimum-length passage.
2. Link each window to the first document with the same min-hash. A passage that occurs in a million
   documents therefore produces a million links instead of all pairs.
3. Use an interval join to find ranges where enough hash functions point to the same document, then
   compare the two documents' shingles in full to find passages of any length.
4. A passage can share all its min-hashes and still fail step 3 when earlier documents contain only
   parts of it. Verify these passages against all others at once by grouping on a fingerprint, so
   that step 2 never loses an exact duplicate.
5. Near duplicates can be missed in the same way. Index the shingles wherever enough min-hashes are
   shared with any documents. Compare unmatched words in regions with enough known shingles against
   the documents containing the rarest of those shingles: the first document, then all if needed.
6. In that final search, deduplicate sources with identical regions, keeping the earliest. Texts that
   share a passage form a candidate group (``crowd``), which is split into blocks. A block's sources
   are indexed and filtered together, so no pairs are shuffled. Each word is attributed to its
   earliest source.

There are about as many min-hashes, fingerprints and shingles as words, so they stay packed per text,
and :mod:`tallyward.llm.key_totals` finds the documents that contain them. Texts are shuffled only in
the last step, and only if they may have something to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lead,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.columns import column, unique_column_name
from tallyward.llm.arrays import (
    to_structured_array,
    serialize_by_row,
    from_bytes,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    group_records_by_row,
    runs,
)
from tallyward.llm.compact_windows import (
    compact_windows,
    coverage_mask,
    find_dense_spans,
    find_similar_spans,
)
from tallyward.llm.holders import ShingleIndex, filter_candidate_positions
from tallyward.llm.key_totals import KeyAggregator, lookup_totals
from tallyward.llm.scratch import CheckpointFn, write_checkpoint, working_tables
from tallyward.llm.tasks import (
    apply_to_arrays,
    apply_to_groups,
    apply_to_texts,
    text_or_empty,
)
from tallyward.llm.words import NON_SPACE, Characters, mix64, shingle
from tallyward.operators.skew import (
    salted_join,
    find_hot_keys,
    lookup_join,
    sample_for_skew,
)

_CHUNK_BYTES = 1 << 19
_BLOCK_BYTES = 4 << 20
_BITMAP_WORDS = 1 << 18
_SKETCH_SCHEMA = "shingles binary, windows binary"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_LINKS_SCHEMA = "doc_id bigint, source_id bigint, first int, last int, windows bigint"
_SEARCH_QUERY_SCHEMA = "demands binary, probes array<struct<shingle: int, source_id: bigint, crowd: bigint>>"
_SOURCE_CANDIDATES_SCHEMA = "doc_id bigint, digest binary, probes array<int>"
_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, source_id bigint"
)

_SHINGLE_DTYPE = np.dtype("<u4")
# ``first`` and ``last`` bound the start positions of the passages that have the window's min-hash.
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("first", "<i4"), ("last", "<i4")])
_FINGERPRINT_DTYPE = np.dtype([("key", "<u8"), ("place", "<i4")])
_REGION_DTYPE = np.dtype([("start", "<i4"), ("size", "<i4"), ("unsettled", "?")])
_KNOWN_SHINGLE_DTYPE = np.dtype(
    [("place", "<i4"), ("holders", "<i8"), ("shingle", "<i4"), ("source_id", "<i8")]
)
_KEY_DOC_RANGE_DTYPE = np.dtype(
    [("key", "<u8"), ("source_id", "<i8"), ("last_id", "<i8")]
)
_SHINGLE_STATS_DTYPE = np.dtype(
    [("key", "<u4"), ("source_id", "<i8"), ("last_asker", "<i8"), ("holders", "<i8")]
)
_SHINGLE_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("sought", "?"), ("probe", "?")])


@dataclass(frozen=True)
class PassageMatchConfig:
    """Matching thresholds and min-hash settings for duplicate passage detection.

    A passage has at least ``min_words`` whitespace-separated words, compared case-insensitively. Two
    passages are duplicates if their ``shingle_words``-word shingles reach the Jaccard ``similarity``.
    Passages are compared if ``agreeing`` of their ``hashes`` min-hashes match, regardless of which
    other documents share them. With the defaults, recall is 97% for pairs at the threshold and
    higher for longer or more similar pairs.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and no more hashes can agree than there are."
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller id.

    Each result has a ``doc_id``, the document's ``text_hash``, zero-based ``start`` and ``end`` word
    offsets, and the ``source_id`` of the earlier document. Passages in a document may overlap. When
    documents share a run of ``min_words`` words, it is reported in all but at most one of them.

    Duplicates within a document are ignored, and rows with the same id count as one document. Rows
    with a null id or a null, empty or short text yield no passages. Empty input gives empty output.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketch = apply_to_texts(
        lambda texts: _build_sketches(texts, rule), _SKETCH_SCHEMA, "text"
    ).alias("sketch")
    sketched = docs.select("doc_id", _text_hash(), sketch).select(
        "doc_id", "text_hash", "sketch.*"
    )
    with working_tables(docs.sparkSession) as checkpoint:
        with working_tables(docs.sparkSession) as temp_checkpoint:
            sketches = temp_checkpoint(sketched)
            windows = sketches.selectExpr("doc_id", "windows AS keys")
            links = checkpoint(
                _link_to_first_document(
                    windows, _WINDOW_DTYPE, _link_shared_windows, _LINKS_SCHEMA
                )
            )
            window_counts = links.groupBy("doc_id").agg(
                F.sum("windows").alias("windows")
            )
            candidate_docs = window_counts.filter(col("windows") >= rule.agreeing)
            candidate_sketches = sketches.drop("windows").join(
                candidate_docs.hint("merge"), "doc_id", "left_semi"
            )
            doc_shingles = checkpoint(
                candidate_sketches.distinct(), bucketed_by="doc_id"
            )
        near_matches = checkpoint(
            _verify_with_source(links, doc_shingles, rule, checkpoint)
        )
        matches = near_matches.unionByName(
            checkpoint(
                _verify_by_fingerprint(
                    links, doc_shingles, near_matches, rule, checkpoint
                )
            )
        )
        return write_checkpoint(
            _add_missed_repeats(links, doc_shingles, matches, rule, checkpoint)
        )


def cut_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig(), name: str = "cut"
) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages` from each row's ``text``.

    The struct column ``name`` reports what was removed: the number of ``words``, their ``spans`` as
    character offsets in the original text, and the ``source_ids``. Whitespace after a passage is also
    removed; the rest of the text is unchanged. A fully removed text becomes empty, and null stays
    null. An existing column called ``name`` is overwritten.
    """
    match_col_name = unique_column_name(docs, f"{name}_found")
    by_text = repeated_passages(docs, rule).groupBy("doc_id", "text_hash")
    aggregated = by_text.agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    matches = write_checkpoint(aggregated.select(struct("*").alias(match_col_name)))
    match_col = col(match_col_name)
    candidates, unmatched = _split_by_ids(
        docs, matches.select(match_col.doc_id.alias("doc_id"))
    )
    joined = candidates.join(
        matches,
        (col("doc_id") == match_col.doc_id) & (_text_hash() == match_col.text_hash),
        "left",
    )
    # Send only texts with passages to remove to the Python workers.
    matched_text = when(match_col.isNotNull(), text_or_empty("text")).otherwise("")
    removal = apply_to_arrays(
        _remove_passages,
        f"text string, words bigint, spans {_SPANS_SCHEMA}",
        matched_text,
        match_col.spans,
    )
    source_ids = coalesce(match_col.source_ids, array().cast("array<bigint>"))
    processed = joined.withColumn(
        match_col_name, struct(removal.alias("cut"), source_ids.alias("source_ids"))
    )
    report = struct(
        match_col.cut.words.alias("words"),
        match_col.cut.spans.alias("spans"),
        match_col.source_ids.alias("source_ids"),
    )
    text = when(match_col.cut.words > 0, match_col.cut.text).otherwise(column("text"))
    empty_struct = struct(lit(0), array(), array())
    empty_report = empty_struct.cast(
        f"struct<words: bigint, spans: {_SPANS_SCHEMA}, source_ids: array<bigint>>"
    )
    return (
        processed.withColumns({"text": text, name: report})
        .drop(match_col_name)
        .union(unmatched.withColumn(name, empty_report))
    )


def _split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``ids`` and definite non-matches, using a bounded-size bitmap."""
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    bitmap_col_name = unique_column_name(docs, "entry")
    word_index = pmod(shiftright(id_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap_words = ids.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    bitmap = broadcast(
        bitmap_words.select(struct("word", "bits").alias(bitmap_col_name))
    )
    is_set = (word_index == col(bitmap_col_name).word) & (
        col(bitmap_col_name).bits.bitwiseAND(bit_mask) != 0
    )
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _link_to_first_document(
    texts: DataFrame,
    record_dtype: np.dtype,
    build_links: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build_links`` to the records in ``keys`` whose key occurs in multiple documents.

    The callback receives a block of texts, those records, their row indices and each key's first document id.
    """

    def extract_keys(block: pa.Table) -> np.ndarray:
        records, offsets = from_bytes(block["keys"], record_dtype)
        doc_ids = block["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        return to_structured_array(
            _KEY_DOC_RANGE_DTYPE, key=records["key"], source_id=doc_ids, last_id=doc_ids
        )

    def link_block(block: pa.Table, totals: np.ndarray) -> pa.Table:
        records, offsets = from_bytes(block["keys"], record_dtype)
        shared_indices, totals = lookup_totals(records["key"], totals)
        return build_links(
            block,
            records.take(shared_indices),
            offsets_to_segment_ids(offsets)[shared_indices],
            totals["source_id"],
        )

    reducers = {"source_id": np.minimum, "last_id": np.maximum}
    aggregator = KeyAggregator(
        _KEY_DOC_RANGE_DTYPE,
        reducers,
        extract_keys,
        lambda _, total: total["source_id"] < total["last_id"],
    )
    return aggregator.apply(
        texts, length("keys") / record_dtype.itemsize, link_block, schema
    )


def _find_window_overlaps(
    windows: DataFrame, keys: Sequence[str], min_depth: int
) -> DataFrame:
    """Find the intervals (``first`` to ``last``) where at least ``min_depth`` windows overlap per key.

    The windows of one hash function are disjoint, so the depth counts hash functions. This interval
    join uses a sweep line over window endpoints to avoid generating pairs. The keys include the
    document id, which bounds the size of each sweep.
    """
    endpoints = windows.selectExpr(
        *keys, "stack(2, first, 1, last + 1, -1) AS (first, step)"
    )
    sweep_window = Window.partitionBy(*keys).orderBy("first", "step")
    cumulative_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = endpoints.select(
        *keys,
        "first",
        (lead("first").over(sweep_window) - 1).alias("last"),
        F.sum("step").over(cumulative_window).alias("depth"),
    )
    return intervals.filter((col("depth") >= min_depth) & (col("first") <= col("last")))


def _verify_with_source(
    links: DataFrame,
    doc_shingles: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find similar passages in document pairs linked by enough matching min-hashes."""
    candidates = _find_window_overlaps(
        links.filter("doc_id <> source_id"), ["doc_id", "source_id"], rule.agreeing
    )
    return _verify_candidates(candidates, doc_shingles, rule, checkpoint)


def _verify_candidates(
    candidates: DataFrame,
    doc_shingles: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return all passages in each ``doc_id`` that are similar to a passage in its ``source_id``."""
    pairs = checkpoint(candidates.select("doc_id", "source_id").distinct())
    sources = _with_source_shingles(pairs, doc_shingles).withColumnRenamed(
        "shingles", "source"
    )
    similar_spans = apply_to_arrays(
        lambda *columns: _find_similar_passages(*columns, rule),
        _SPANS_SCHEMA,
        "shingles",
        "source",
    )
    return doc_shingles.join(sources.hint("merge"), "doc_id").select(
        "doc_id", "text_hash", inline(similar_spans), "source_id"
    )


def _with_source_shingles(candidates: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Join each candidate to its source's shingles, salting only hot keys so other rows stay bucketed."""
    sources = doc_shingles.select(col("doc_id").alias("source_id"), "shingles")
    hot_keys = find_hot_keys(sample_for_skew(candidates), ["source_id"])
    if not hot_keys:
        return candidates.join(sources, "source_id")
    is_hot = hot_keys.pieces() > 1
    salted = lookup_join(
        candidates.filter(is_hot),
        sources.filter(is_hot),
        ["source_id"],
        sample=sample_for_skew(candidates),
    )
    return candidates.filter(~is_hot).join(sources, "source_id").unionByName(salted)


def _verify_by_fingerprint(
    links: DataFrame,
    doc_shingles: DataFrame,
    near_matches: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find exact duplicates among passages outside ``near_matches`` whose min-hashes are all shared."""
    start_range = struct(col("first").alias("start"), (col("last") + 1).alias("end"))
    candidates = (
        _find_window_overlaps(links, ["doc_id"], rule.hashes)
        .groupBy("doc_id")
        .agg(collect_list(start_range).alias("open"))
    )
    matched_starts = near_matches.withColumn("end", col("end") - rule.min_words + 1)
    candidate_docs = _with_passage_spans(
        doc_shingles.join(candidates, "doc_id"), matched_starts
    )
    fingerprints = apply_to_arrays(
        lambda *columns: _fingerprint_passages(*columns, rule),
        "binary",
        "shingles",
        "open",
        "settled",
    )
    passages = checkpoint(
        candidate_docs.select("doc_id", "text_hash", fingerprints.alias("keys"))
    )
    return _link_to_first_document(
        passages,
        _FINGERPRINT_DTYPE,
        partial(_find_exact_repeats, rule=rule),
        _PASSAGES_SCHEMA,
    )


def _add_missed_repeats(
    links: DataFrame,
    doc_shingles: DataFrame,
    matches: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Extend ``matches`` with passages whose source is not the first document with their min-hashes.

    The first document containing each probe is checked separately, because that resolves most
    members of a candidate group without pairwise comparisons.
    """
    index = checkpoint(_index_shingles(links, doc_shingles, matches, rule))
    texts = checkpoint(_find_known_shingles(index, rule))

    def build_queries(query_docs: DataFrame, passages: DataFrame) -> DataFrame:
        query = apply_to_arrays(
            lambda *columns: _build_search_queries(*columns, rule),
            _SEARCH_QUERY_SCHEMA,
            "known",
            "settled",
        )
        return (
            _with_passage_spans(query_docs, passages)
            .select("doc_id", query.alias("sought"))
            .select("doc_id", "sought.*")
        )

    initial_queries = checkpoint(build_queries(texts, matches))
    verified = _with_passage_spans(
        _verify_candidates(
            initial_queries.select("doc_id", inline("probes")),
            doc_shingles,
            rule,
            checkpoint,
        ),
        matches,
    )
    new_matches = verified.filter(
        "settled IS NULL OR NOT exists(settled, span -> span.start <= start AND end <= span.end)"
    )
    new_matches = checkpoint(new_matches.drop("settled"))
    matches = matches.unionByName(new_matches)
    # Rebuild queries only for texts with new matches; the others cannot have changed.
    changed_ids = new_matches.select("doc_id").distinct()
    updated_queries = build_queries(
        texts.join(changed_ids, "doc_id", "left_semi"), matches
    )
    queries = checkpoint(
        initial_queries.join(changed_ids, "doc_id", "left_anti").unionByName(
            updated_queries
        )
    )
    members = checkpoint(_build_candidate_groups(queries, index, rule, checkpoint))
    return matches.unionByName(
        _search_candidate_groups(members, doc_shingles, matches, rule, checkpoint)
    )


def _find_known_shingles(index: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find texts whose unresolved regions share enough shingles (returned as ``known``) with earlier documents."""
    reducers = {"source_id": np.minimum, "last_asker": np.maximum, "holders": np.add}
    aggregator = KeyAggregator(
        _SHINGLE_STATS_DTYPE,
        reducers,
        _build_shingle_stats,
        lambda local, total: total["source_id"] < local["last_asker"],
    )
    schema = "doc_id bigint, text_hash bigint, known binary"
    return aggregator.apply(
        index,
        length("shingles") / _SHINGLE_DTYPE.itemsize,
        partial(_select_known_shingles, rule=rule),
        schema,
    )


def _build_candidate_groups(
    queries: DataFrame,
    index: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """For each group (``crowd``), return a row per query document, with its ``probes``, and per candidate source.

    A candidate source contains a probe within a dense span of requested shingles. Later documents
    with an identical span cannot add matches, so they are dropped.
    """
    texts = index.unionByName(
        queries.select("doc_id", "demands"), allowMissingColumns=True
    )
    reducers = {"sought": np.logical_or, "probe": np.logical_or}
    aggregator = KeyAggregator(
        _SHINGLE_REQUEST_DTYPE,
        reducers,
        _build_shingle_requests,
        lambda _, total: total["sought"],
    )
    key_count = coalesce(
        length("shingles") / _SHINGLE_DTYPE.itemsize,
        length("demands") / _SHINGLE_REQUEST_DTYPE.itemsize,
    )
    candidates = aggregator.apply(
        texts,
        key_count,
        partial(_find_source_candidates, rule=rule),
        _SOURCE_CANDIDATES_SCHEMA,
    )
    earliest_sources = candidates.groupBy("digest", "probes").agg(
        F.min("doc_id").alias("doc_id")
    )
    source_probes = checkpoint(
        earliest_sources.select("doc_id", explode("probes").alias("shingle"))
    )
    query_probes = queries.select("doc_id", inline("probes"))
    source_docs = salted_join(
        source_probes,
        checkpoint(query_probes.select("crowd", "shingle").distinct()),
        ["shingle"],
    )
    query_docs = query_probes.groupBy("crowd", "doc_id").agg(
        collect_set("shingle").alias("probes")
    )
    return query_docs.unionByName(
        source_docs.select("crowd", "doc_id").distinct(), allowMissingColumns=True
    )


def _search_candidate_groups(
    members: DataFrame,
    doc_shingles: DataFrame,
    matches: DataFrame,
    rule: PassageMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find passages that cover words missing from ``matches``, attributed to their earliest sources.

    In a large group, both queries and sources are partitioned, and each pair of a query partition
    and a source partition forms a block.
    """
    is_query = col("probes").isNotNull()
    size_bytes = length("shingles")
    sides = {"asker_parts": is_query, "holder_parts": ~is_query}
    count_exprs = (
        ceil(F.sum(when(side, size_bytes)) / _BLOCK_BYTES).alias(name)
        for name, side in sides.items()
    )
    partition_counts = checkpoint(
        doc_shingles.join(members.hint("merge"), "doc_id")
        .groupBy("crowd")
        .agg(*count_exprs)
    )
    texts = _with_passage_spans(
        doc_shingles.join(
            lookup_join(members, partition_counts, ["crowd"]).hint("merge"), "doc_id"
        ),
        matches,
    )
    for name, side in sides.items():
        hash_partition = array(pmod(xxhash64("doc_id"), name))
        all_partitions = sequence(lit(0), col(name) - 1)
        texts = texts.withColumn(
            name, explode(when(side, hash_partition).otherwise(all_partitions))
        )
    # An explicit partition count stops Spark from coalescing partitions based on their small input size.
    blocks = texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "crowd",
        *sides,
    )
    new_matches = apply_to_groups(
        blocks,
        ["crowd", *sides],
        lambda block: _search_block(block, rule),
        _PASSAGES_SCHEMA,
    )
    sorted_matches = sort_array(collect_set(struct("source_id", "start", "end"))).alias(
        "added"
    )
    by_text = _with_passage_spans(
        new_matches.groupBy("doc_id", "text_hash").agg(sorted_matches), matches
    )
    earliest = apply_to_arrays(
        _select_earliest_sources,
        by_text.schema["added"].dataType.simpleString(),
        "added",
        "settled",
    )
    return by_text.select("doc_id", "text_hash", inline(earliest))


def _index_shingles(
    links: DataFrame,
    doc_shingles: DataFrame,
    matches: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Index each text's ``regions`` and their ``shingles`` around passages that share enough min-hashes.

    Already matched passages are included because they can be the source of other passages.
    """
    # Pad both sides to include neighbouring passages whose min-hashes happen to differ.
    padded_span = struct(
        (col("first") - rule.width).alias("start"),
        (col("last") + 2 * rule.width).alias("end"),
    )
    regions = (
        _find_window_overlaps(links, ["doc_id"], rule.agreeing)
        .groupBy("doc_id")
        .agg(collect_list(padded_span).alias("around"))
    )
    entries = apply_to_arrays(
        lambda *columns: _entries(*columns, rule),
        "shingles binary, regions binary",
        "shingles",
        "around",
        "settled",
    )
    texts = _with_passage_spans(
        doc_shingles.join(regions.hint("merge"), "doc_id"), matches
    )
    return texts.select("doc_id", "text_hash", entries.alias("entries")).select(
        "doc_id", "text_hash", "entries.*"
    )


def _with_passage_spans(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each text's passage spans as ``settled``, joining on ``doc_id`` alone to preserve bucketing."""
    spans = collect_set(
        struct("text_hash", struct("start", "end").alias("span"))
    ).alias("settled")
    text_passages = F.filter(
        "settled", lambda passage: passage.text_hash == col("text_hash")
    )
    return texts.join(
        passages.groupBy("doc_id").agg(spans), "doc_id", "left"
    ).withColumn("settled", text_passages.span)


def _build_sketches(texts: pa.StringArray, rule: PassageMatchConfig) -> pa.StructArray:
    """Compute each text's shingles, as nonzero 32-bit hashes, and its compact windows."""
    shingles, offsets = (
        Characters.of(texts).words(NON_SPACE).shingles(rule.shingle_words)
    )
    windows_by_hash, keys = [], []
    for multiplier in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | np.uint64(
        1
    ):
        hashes = shingles * multiplier
        hash_windows = compact_windows(hashes, offsets, rule.width)
        windows_by_hash.append(hash_windows[:, np.argsort(hash_windows[1])])
        # Min-hashes skew small, so mix them to distribute the keys across all shards.
        keys.append(mix64(hashes[windows_by_hash[-1][1]]))
    starts, min_positions, ends = np.hstack(windows_by_hash)
    rows = np.searchsorted(offsets, min_positions, "right") - 1
    first = np.maximum(starts, min_positions - rule.width + 1)
    last = np.minimum(min_positions, ends - rule.width)
    records = to_structured_array(
        _WINDOW_DTYPE,
        key=np.concatenate(keys),
        first=first - offsets[rows],
        last=last - offsets[rows],
    )
    order = np.argsort(rows, kind="stable")
    windows = serialize_by_row(rows[order], len(texts), records.take(order))
    shingles_u32 = np.maximum(shingles.astype("<u4"), 1)
    packed_shingles = pa.array(
        [
            row_shingles.tobytes()
            for row_shingles in np.split(shingles_u32, offsets[1:-1])
        ],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [packed_shingles, windows], ["shingles", "windows"]
    )


def _link_shared_windows(
    block: pa.Table, windows: np.ndarray, rows: np.ndarray, sources: np.ndarray
) -> pa.Table:
    """Merge each run of consecutive ``windows`` with the same source into a single link."""
    continues_run = np.zeros(len(rows) + 1, bool)
    continues_run[1:-1] = (rows[1:] == rows[:-1]) & (sources[1:] == sources[:-1])
    continues_run[1:-1] &= windows["first"][1:] == windows["last"][:-1] + 1
    run_bounds = np.flatnonzero(~continues_run)
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    ids = {"doc_id": block["doc_id"].take(rows[first]), "source_id": sources[first]}
    start_ranges = {"first": windows["first"][first], "last": windows["last"][last]}
    return pa.table({**ids, **start_ranges, "windows": np.diff(run_bounds)})


def _find_similar_passages(
    packed_shingles: pa.BinaryArray, sources: pa.BinaryArray, rule: PassageMatchConfig
) -> pa.ListArray:
    """Return the word spans in each text that are similar to a passage in its source."""
    spans_by_row = [
        find_similar_spans(
            *(np.frombuffer(side.as_py(), "<u4") for side in pair),
            rule.width,
            rule.similarity,
        )
        for pair in zip(packed_shingles, sources, strict=True)
    ]
    start, end = np.vstack(spans_by_row).astype(np.int32).T
    rows = offsets_to_segment_ids(lengths_to_offsets([*map(len, spans_by_row)]))
    return group_records_by_row(
        rows, len(spans_by_row), start=start, end=end + rule.shingle_words - 1
    )


def _fingerprint_passages(
    packed_shingles: pa.BinaryArray,
    candidate_spans: pa.ListArray,
    settled: pa.ListArray,
    rule: PassageMatchConfig,
) -> pa.BinaryArray:
    """Return the hash and position of each minimum-length passage starting in a candidate span outside ``settled``."""
    results = []
    for chunk in chunk_by_size(
        pc.binary_length(packed_shingles).to_numpy(), _CHUNK_BYTES
    ):
        shingles, offsets = _shingles(packed_shingles[chunk])
        passage_counts = np.maximum(np.diff(offsets) - rule.width + 1, 0)
        is_candidate = np.zeros(len(shingles), bool)
        for spans, value in ((candidate_spans[chunk], True), (settled[chunk], False)):
            row, start, end = _flatten_and_merge_spans(spans)
            is_candidate[
                concat_ranges(
                    offsets[row] + start,
                    np.maximum(np.minimum(end, passage_counts[row]) - start, 0),
                )
            ] = value
        positions = np.flatnonzero(is_candidate)
        _, first, last = merge_spans(np.zeros_like(positions), positions, positions + 1)
        sizes = last - first + rule.width - 1
        hashes, _ = shingle(
            shingles[concat_ranges(first, sizes)], lengths_to_offsets(sizes), rule.width
        )
        row = np.searchsorted(offsets, positions, "right") - 1
        results.append(
            serialize_by_row(
                row,
                len(passage_counts),
                to_structured_array(
                    _FINGERPRINT_DTYPE, key=hashes, place=positions - offsets[row]
                ),
            )
        )
    return pa.concat_arrays(results)


def _find_exact_repeats(
    block: pa.Table,
    passages: np.ndarray,
    rows: np.ndarray,
    sources: np.ndarray,
    rule: PassageMatchConfig,
) -> pa.Table:
    """Return the minimum-length passages whose fingerprint occurs in an earlier document."""
    is_duplicate = sources < block["doc_id"].to_numpy()[rows]
    keys = {
        name: block[name].take(rows[is_duplicate]) for name in ("doc_id", "text_hash")
    }
    start = passages["place"][is_duplicate]
    return pa.table(
        {
            **keys,
            "start": start,
            "end": start + rule.min_words,
            "source_id": sources[is_duplicate],
        }
    )


def _entries(
    packed_shingles: pa.BinaryArray,
    regions: pa.ListArray,
    settled: pa.ListArray,
    rule: PassageMatchConfig,
) -> pa.StructArray:
    """Merge each text's regions and extract their shingles, flagging regions with unmatched words as ``unsettled``."""
    results = []
    for chunk in chunk_by_size(
        pc.binary_length(packed_shingles).to_numpy(), _CHUNK_BYTES
    ):
        shingles, offsets = _shingles(packed_shingles[chunk])
        row, start, end = _flatten_and_merge_spans(settled[chunk])
        unmatched_cumsum = lengths_to_offsets(
            ~coverage_mask(
                offsets[row] + start,
                offsets[row] + end - rule.shingle_words,
                len(shingles),
            )
        )
        row = _list_parent_indices(regions[chunk])
        bounds = (
            field.to_numpy().clip(0, np.diff(offsets)[row])
            for field in regions[chunk].flatten().flatten()
        )
        row, start, end = merge_spans(row, *bounds)
        first, sizes = offsets[row] + start, end - start
        region_shingles = serialize_by_row(
            np.repeat(row, sizes),
            len(offsets) - 1,
            shingles[concat_ranges(first, sizes)],
        )
        merged_regions = to_structured_array(
            _REGION_DTYPE,
            start=start,
            size=sizes,
            unsettled=unmatched_cumsum[first + sizes] > unmatched_cumsum[first],
        )
        fields = [
            region_shingles,
            serialize_by_row(row, len(offsets) - 1, merged_regions),
        ]
        results.append(pa.StructArray.from_arrays(fields, ["shingles", "regions"]))
    return pa.concat_arrays(results)


def _unpack_index_block(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return an index block's shingles with their row indices, positions and ``unsettled`` flags."""
    (shingles, offsets), (regions, _) = _shingles(block["shingles"]), from_bytes(
        block["regions"], _REGION_DTYPE
    )
    positions = concat_ranges(regions["start"], regions["size"])
    return (
        shingles,
        offsets_to_segment_ids(offsets),
        positions,
        np.repeat(regions["unsettled"], regions["size"]),
    )


def _build_shingle_stats(block: pa.Table) -> np.ndarray:
    """Build one record per distinct shingle in each text of a block.

    A text counts once towards a shingle's document frequency (``holders``), and its id is recorded
    as ``last_asker`` if the shingle is in an unresolved region.
    """
    shingles, rows, _, is_unresolved = _unpack_index_block(block)
    entries = np.sort(shingles.astype(np.int64) << 31 | rows << 1 | is_unresolved)
    # Deduplicate shingles per text, keeping the last entry, which is unresolved if any duplicate is.
    entries = entries[np.diff(entries >> 1, append=-1) != 0]
    doc_ids = block["doc_id"].to_numpy()[(entries & (1 << 31) - 1) >> 1]
    query_ids = np.where(entries & 1, doc_ids, np.iinfo(np.int64).min)
    return to_structured_array(
        _SHINGLE_STATS_DTYPE,
        key=entries >> 31,
        source_id=doc_ids,
        last_asker=query_ids,
        holders=np.ones_like(entries),
    )


def _select_known_shingles(
    block: pa.Table, totals: np.ndarray, rule: PassageMatchConfig
) -> pa.Table:
    """Return each text's unresolved shingles seen in earlier documents, in order, dropping texts with too few."""
    shingles, rows, positions, is_unresolved = _unpack_index_block(block)
    hits, totals = lookup_totals(shingles, totals)
    is_known = is_unresolved[hits] & (
        totals["source_id"] < block["doc_id"].to_numpy()[rows[hits]]
    )
    hits = hits[is_known]
    doc_freqs = totals["holders"][is_known]
    sources = totals["source_id"][is_known]
    records = to_structured_array(
        _KNOWN_SHINGLE_DTYPE,
        place=positions[hits],
        holders=doc_freqs,
        shingle=shingles[hits],
        source_id=sources,
    )
    texts = block.select(["doc_id", "text_hash"]).append_column(
        "known", serialize_by_row(rows[hits], len(block), records)
    )
    return texts.filter(
        np.bincount(rows[hits], minlength=len(block))
        >= max(int(rule.similarity * rule.width), 1)
    )


def _build_search_queries(
    known_shingles: pa.BinaryArray, settled: pa.ListArray, rule: PassageMatchConfig
) -> pa.StructArray:
    """Build each text's shingle requests (``demands``) and ``probes``.

    Requests are the known shingles that could belong to a duplicate passage with an unmatched word.
    Every such duplicate must match a probe, because probes are selected rarest first until the
    remaining shingles are too sparse. A shingle's candidate group (``crowd``) is the most common
    first source among nearby shingles, which tends to be the same for all copies of a passage.
    """
    entries, offsets = from_bytes(known_shingles, _KNOWN_SHINGLE_DTYPE)
    rows, (positions, doc_freqs, shingles, sources) = offsets_to_segment_ids(offsets), (
        entries[name].copy() for name in _KNOWN_SHINGLE_DTYPE.names
    )
    # Among shingles of similar document frequency, try every fourth one first; that is usually enough.
    ranks = np.log2(doc_freqs).astype(int) * 4 + positions % 4
    span_rows, starts, ends = _flatten_and_merge_spans(settled)
    (is_requested, is_probe), group_ids = np.zeros((2, len(rows)), bool), np.zeros(
        len(rows), np.int64
    )
    for row_slice in runs(rows):
        span_slice = slice(
            *span_rows.searchsorted([rows[row_slice.start], rows[row_slice.start] + 1])
        )
        size = max(positions[row_slice.stop - 1] + 1, ends[span_slice].max(initial=0))
        unmatched_cumsum = lengths_to_offsets(
            ~coverage_mask(
                starts[span_slice], ends[span_slice] - rule.shingle_words, size
            )
        )
        remaining = row_slice.start + np.flatnonzero(
            filter_candidate_positions(
                positions[row_slice], unmatched_cumsum, rule.width, rule.similarity
            )
        )
        is_requested[remaining] = True
        if len(remaining):
            for cluster in np.split(
                remaining,
                np.flatnonzero(np.diff(positions[remaining]) > rule.width) + 1,
            ):
                source_ids, counts = np.unique(sources[cluster], return_counts=True)
                group_ids[cluster] = source_ids[counts.argmax()]
        while len(remaining):
            is_probe[remaining] = ranks[remaining] == ranks[remaining].min()
            remaining = remaining[~is_probe[remaining]]
            remaining = remaining[
                filter_candidate_positions(
                    positions[remaining], unmatched_cumsum, rule.width, rule.similarity
                )
            ]
    requests = to_structured_array(
        _SHINGLE_REQUEST_DTYPE, key=shingles, sought=is_requested, probe=is_probe
    ).compress(is_requested)
    fields = {"shingle": shingles, "source_id": sources, "crowd": group_ids}
    probes = group_records_by_row(
        rows[is_probe],
        len(known_shingles),
        **{name: values[is_probe] for name, values in fields.items()},
    )
    return pa.StructArray.from_arrays(
        [serialize_by_row(rows[is_requested], len(known_shingles), requests), probes],
        ["demands", "probes"],
    )


def _build_shingle_requests(block: pa.Table) -> np.ndarray:
    """Return a block's shingle requests, plus a record with both flags unset for each indexed shingle."""
    (shingles, _), (requests, _) = _shingles(block["shingles"]), from_bytes(
        block["demands"], _SHINGLE_REQUEST_DTYPE
    )
    all_false = np.zeros(len(shingles), bool)
    return np.concatenate(
        [
            requests,
            to_structured_array(
                _SHINGLE_REQUEST_DTYPE, key=shingles, sought=all_false, probe=all_false
            ),
        ]
    )


def _find_source_candidates(
    block: pa.Table, demands: np.ndarray, rule: PassageMatchConfig
) -> pa.Table:
    """Return the digest and probes of each span whose requested shingles are dense enough to make it a source."""
    shingles, rows, positions, _ = _unpack_index_block(block)
    hits, demands = lookup_totals(shingles, demands)
    shingles = shingles[hits].view(np.int32)
    rows = rows[hits]
    positions = positions[hits]
    is_probe = demands["probe"]
    min_hits = int(rule.similarity * rule.width)
    source_rows = []
    digests = []
    probe_lists = []
    for row_slice in runs(rows):
        if row_slice.stop - row_slice.start < min_hits or not is_probe[row_slice].any():
            continue
        first, last = find_dense_spans(positions[row_slice], min_hits, rule.similarity)
        for start, end in (
            row_slice.start
            + merge_spans(np.zeros_like(first), first, last)[1:].T
            + [0, 1]
        ):
            if len(probes := np.unique(shingles[start:end][is_probe[start:end]])):
                content = np.stack(
                    [positions[start:end] - positions[start], shingles[start:end]]
                )
                source_rows.append(rows[start])
                digests.append(xxhash.xxh3_128_digest(content.tobytes()))
                probe_lists.append(probes)
    return pa.table(
        {
            "doc_id": block["doc_id"].take(np.array(source_rows, np.int64)),
            "digest": pa.array(digests, pa.binary()),
            "probes": pa.array(probe_lists, pa.list_(pa.int32())),
        }
    )


def _search_block(block: pa.Table, rule: PassageMatchConfig) -> pa.Table:
    """Find passages with unmatched words that query documents share with earlier sources containing their probes."""
    is_query = block["probes"].is_valid()
    query_docs = block.filter(is_query)
    source_docs = block.filter(pc.invert(is_query)).sort_by("doc_id")
    source_ids = source_docs["doc_id"].to_numpy()
    new_matches = []
    index = ShingleIndex(
        *_shingles(source_docs["shingles"].combine_chunks()),
        rule.width,
        rule.similarity,
    )
    for row, doc_id in enumerate(query_docs["doc_id"].to_pylist()):
        query_shingles = np.frombuffer(query_docs["shingles"][row].as_py(), "<u4")
        probes = query_docs["probes"][row].values.to_numpy().view(np.uint32)
        candidates = index.holding(probes, before=source_ids.searchsorted(doc_id))
        removed_mask = _removed_word_mask(
            query_docs["settled"][row].as_py(),
            len(query_shingles) + rule.shingle_words - 1,
        )
        new_matches += [
            (row, *passage)
            for passage in index.new_passages(query_shingles, removed_mask, candidates)
        ]
    rows, source_rows, start, end = np.array(new_matches, np.int32).reshape(-1, 4).T
    keys = {name: query_docs[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.table(
        {**keys, "start": start, "end": end, "source_id": source_ids[source_rows]}
    )


def _select_earliest_sources(
    added: pa.ListArray, settled: pa.ListArray
) -> pa.ListArray:
    """Deduplicate each text's passages across blocks, dropping those covered by ``settled`` or earlier passages."""
    results = []
    for passages, spans in zip(added.to_pylist(), settled.to_pylist(), strict=True):
        removed_mask = _removed_word_mask(
            spans, max(passage["end"] for passage in passages)
        )
        results.append([])
        for passage in passages:
            if not (
                passage_mask := removed_mask[passage["start"] : passage["end"]]
            ).all():
                passage_mask[:] = True
                results[-1].append(passage)
    return pa.array(results, added.type)


def _removed_word_mask(
    spans: list[dict[str, int]] | None, num_words: int
) -> np.ndarray:
    mask = np.zeros(num_words, bool)
    for span in spans or []:
        mask[span["start"] : span["end"]] = True
    return mask


def _remove_passages(texts: pa.StringArray, passages: pa.ListArray) -> pa.StructArray:
    results = []
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        words = Characters.of(texts[chunk]).words(NON_SPACE)
        row, first, last = _flatten_and_merge_spans(passages[chunk])
        starts = words.starts[words.offsets[row] + first]
        ends = words.ends[words.offsets[row] + last - 1]
        num_texts = len(words.offsets) - 1
        spans = group_records_by_row(
            row, num_texts, start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        cleaned_texts = pa.array(
            map(_remove_spans, texts[chunk].to_pylist(), spans.to_pylist()), pa.string()
        )
        removed_counts = np.bincount(row, last - first, num_texts).astype(np.int64)
        results.append(
            pa.StructArray.from_arrays(
                [cleaned_texts, removed_counts, spans], ["text", "words", "spans"]
            )
        )
    return pa.concat_arrays(results)


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    starts = [span["start"] for span in spans]
    ends = [span["end"] for span in spans]
    head, *tail = (
        text[start:end] for start, end in zip([0, *ends], [*starts, None], strict=True)
    )
    cleaned = head + "".join(segment.lstrip() for segment in tail)
    return cleaned if tail and tail[-1].strip() else cleaned.rstrip()


def _flatten_and_merge_spans(span_lists: pa.ListArray) -> np.ndarray:
    """Merge overlapping or adjacent spans in each list and return their list indices, starts and ends."""
    return merge_spans(
        _list_parent_indices(span_lists),
        *(field.to_numpy() for field in span_lists.flatten().flatten()),
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    )


def _shingles(
    packed_shingles: pa.BinaryArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return from_bytes(packed_shingles, _SHINGLE_DTYPE)
