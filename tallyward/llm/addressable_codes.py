"""A token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are replaced by their frequency rank, and each rank is split into bytes. Level 0 holds
every token's first byte, level 1 the second byte of those that need one, and so on. Each level has
a continuation bitmap and a rank directory storing the cumulative popcount every 512 bits. A
token's index in the next level is the number of set bits before its own, so random access takes
a few small reads and no block decoding.

All numbers are little-endian. A file is laid out as::

    "DAC1", uint32 section count, uint64 end offset of each section
    int64 document ids (0 for null), uint8 null flags, int64 document offsets
    uint32 token ids in descending order of frequency
    for each level: uint8 chunks, bitmap (least significant bit first), uint32 rank directory
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import flatten_lists, lengths_to_offsets

_MAGIC = b"DAC1"
_BYTES_PER_RANK = 64
_DOC_IDS, _DOC_NULLS, _DOC_OFFSETS, _ALPHABET, _FIRST_LEVEL = range(5)
_CHUNKS, _BITMAP, _RANKS, _SECTIONS_PER_LEVEL = range(4)


def encode_file(doc_ids: pa.Int64Array, documents: pa.ListArray) -> bytes:
    """Serialize the documents to the token file format. Token ids must be non-negative."""
    token_ids, doc_offsets = flatten_lists(documents)
    token_counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-token_counts, kind="stable")
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.asarray(doc_ids.is_null()),
        doc_offsets.astype("<i8"),
        ids_by_frequency[: np.count_nonzero(token_counts)].astype("<u4"),
    ]
    codes = np.argsort(ids_by_frequency).astype(np.uint32)[token_ids]
    while len(codes):
        has_next_byte = codes > 0xFF
        bitmap = (
            np.packbits(has_next_byte, bitorder="little")
            if has_next_byte.any()
            else np.empty(0, np.uint8)
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[::_BYTES_PER_RANK]
        sections += [codes.astype(np.uint8), bitmap, ranks.astype("<u4")]
        codes = codes[has_next_byte] >> 8
    end_offsets = (
        8 + 8 * len(sections) + np.cumsum([section.nbytes for section in sections])
    )
    return b"".join(
        [
            _MAGIC,
            len(sections).to_bytes(4, "little"),
            end_offsets.astype("<u8"),
            *sections,
        ]
    )


class TokenFile:
    """Random-access reader for an open token file. Reads only the bytes each lookup needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        header = source.read_at(8, 0)
        if header[:4] != _MAGIC:
            raise ValueError("This is not a file of directly addressable codes.")
        section_count = int.from_bytes(header[4:], "little")
        self._source = source
        self._starts = [
            8 + 8 * section_count,
            *np.frombuffer(source.read_at(8 * section_count, 8), "<u8").tolist(),
        ]
        self._alphabet = self._read(_ALPHABET, "<u4")

    def doc_ids(self) -> pa.Int64Array:
        """Return the document ids in file order."""
        return pa.array(self._read(_DOC_IDS, "<i8"), mask=self._read(_DOC_NULLS, "?"))

    def doc_offsets(self) -> np.ndarray:
        """Return the offset of each document's first token, followed by the total token count."""
        return self._read(_DOC_OFFSETS, "<i8")

    def tokens(self, start: int, count: int = 1) -> np.ndarray:
        """Read ``count`` token ids from offset ``start``, or fewer if the file ends first."""
        return self._alphabet[self._codes(_FIRST_LEVEL, start, count)]

    def _codes(self, level: int, start: int, count: int) -> np.ndarray:
        if level + 1 == len(self._starts):
            return np.empty(0, np.uint32)
        codes = self._read(level + _CHUNKS, "u1", start, count).astype(np.uint32)
        block_index, bit_offset = divmod(start, 8 * _BYTES_PER_RANK)
        bitmap = self._read(
            level + _BITMAP,
            "u1",
            block_index * _BYTES_PER_RANK,
            (bit_offset + len(codes) + 7) // 8,
        )
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        continuation_indices = np.flatnonzero(
            bits[bit_offset : bit_offset + len(codes)]
        )
        if len(continuation_indices):
            rank = int(
                self._read(level + _RANKS, "<u4", block_index, 1)[0]
            ) + np.count_nonzero(bits[:bit_offset])
            codes[continuation_indices] |= (
                self._codes(
                    level + _SECTIONS_PER_LEVEL, rank, len(continuation_indices)
                )
                << 8
            )
        return codes

    def _read(
        self, section: int, dtype: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        section_end = self._starts[section + 1]
        offset = min(self._starts[section] + start * item_size, section_end)
        num_bytes = (
            section_end - offset
            if count is None
            else min(count * item_size, section_end - offset)
        )
        return np.frombuffer(self._source.read_at(num_bytes, offset), dtype)
