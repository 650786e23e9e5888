"""Word-level encoding for tokenizers that discard whitespace, where words encode independently."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tallyward.llm.arrays import to_list_array, chunk_by_size

WORD_BPE_FILE = "word_bpe_49k.json"
# Matches ASCII whitespace between words. Other whitespace is handled by the tokenizer.
WORD_DELIMITER_PATTERN = r"[ \t-\r]+"

_SEPARATOR = "\n"
_BYTES_PER_CALL = 1 << 13
_MAX_CACHE_BYTES = 16 << 20


def resolve_tokenizer_path(
    filename: str = WORD_BPE_FILE, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the tokenizer's file, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(directory, filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition to the executors. Its size is bounded by the vocabulary.

    Raises ``ValueError`` if the token ids depend on the whitespace between words.
    """
    definition = Path(path).read_text(encoding="utf-8")
    probe = "one  two\nthree\tfour "
    expected_ids = (
        load_tokenizer(definition).encode(probe, add_special_tokens=False).ids
    )
    if (
        WordEncoder(definition).encode_texts(pa.array([probe]))[0].as_py()
        != expected_ids
    ):
        raise ValueError(
            f"{path} encodes white space, so its words cannot be encoded one by one."
        )
    return spark.sparkContext.broadcast(definition)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Caching word-level encoder that matches the tokenizer's output with ``add_special_tokens=False``."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = load_tokenizer(definition)
        # Words never contain a newline, so a newline token can delimit words encoded in one call.
        self._tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._splits_stops = _splits_stops(self._tokenizer)

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-null and contain no ASCII whitespace."""
        ids: list[int] = []
        for chunk in chunk_by_size(
            pc.binary_length(words).to_numpy() + 1, _BYTES_PER_CALL
        ):
            joined = _SEPARATOR.join([*words[chunk].to_pylist(), ""])
            ids += self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        tokens = np.array(ids, np.int32)
        word_ends = np.flatnonzero(tokens == self._separator_id)
        return to_list_array(
            np.delete(tokens, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text, reusing a size-limited word cache across calls."""
        return _encode_by_word(
            texts, self._recall_without_stops if self._splits_stops else self._recall
        )

    def _recall_without_stops(self, words: pa.StringArray) -> pa.ListArray:
        """Encode a trailing period or comma separately, so the bare word's cache entry is reused."""
        return _encode_by_word(
            pc.replace_substring_regex(words, r"([a-z])([.,])$", r"\1 \2"), self._recall
        )

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, passing only cache misses to :meth:`encode_words`."""
        input_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._known_words, words.take(misses)])
        all_ids = pa.concat_arrays(
            [self._known_ids, self.encode_words(words.take(misses))]
        )
        if all_words.nbytes + all_ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = all_words, all_ids
        return all_ids.take(cache_indices)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """Return the cached encoder for a tokenizer, shared by all tasks in this process."""
    return WordEncoder(definition)


def _splits_stops(tokenizer: Tokenizer) -> bool:
    """Return whether a period or comma after a letter is tokenized as if preceded by a space."""
    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or "." in added_text or "," in added_text:
        return False
    unspaced, spaced = map(
        tokenizer.pre_tokenizer.pre_tokenize_str, ("one, two.", "one , two .")
    )
    return [piece for piece, _ in unspaced] == [piece for piece, _ in spaced]


def _encode_by_word(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode the distinct words, and reassemble each text's token ids."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.values.dictionary_encode()
    tokens = encode(words.dictionary).take(words.indices)
    return to_list_array(
        tokens.values, tokens.offsets.take(word_lists.offsets).to_numpy()
    )
