"""Encode text with a `tokenizers` vocabulary file, caching the token IDs of each distinct word per worker."""

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convlab.llm import kernels
from convlab.llm.kernels import Ragged

BATCH_BYTES = 4 * 2**20

_CACHED_WORDS = 2_000_000
_CACHED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 64
# Bytes that never start a whitespace character. The rest may start a control character or a Unicode space.
_BEGINS_A_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def default_vocabulary_path() -> str:
    """Return the path of the byte-level vocabulary in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SharedTokenizer:
    """A tokenizer whose vocabulary file is read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocabulary_path = Path(path or default_vocabulary_path())
        definition = vocabulary_path.read_text("utf-8")
        self.version = f"{vocabulary_path.stem}-{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null texts as token IDs without adding special tokens. Call from within a task."""
        # Workers reuse broadcast values, so the word cache persists across tasks.
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"].encode(texts)

    def count(self, text: Column) -> Column:
        """Count the tokens in `text`, which must not be null."""

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = kernels.split_batches(
                    [pa.record_batch([texts], ["text"])], BATCH_BYTES
                )
                yield pa.array(
                    Ragged.of(
                        (self.encode(chunk["text"]).lengths for chunk in chunks),
                        np.int64,
                    ).values
                )

        return count_tokens(text)


class Encoder:
    """Encode and cache words independently, since byte-level BPE never merges across the space before a word.

    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words, self._ids = pa.array([], pa.binary()), Ragged.of([], self._id_type)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = kernels.to_utf8_buffer(texts)
        byte_values = np.frombuffer(data + b"\0", np.uint8)
        is_boundary = byte_values == 0x20
        space_positions = np.flatnonzero(is_boundary)
        is_boundary[space_positions] = _BEGINS_A_WORD[byte_values[space_positions + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = kernels.to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, offsets)])

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Cache the words and return their indices. Eviction keeps the older half, which holds the frequent words."""
        while len(self._words) > _CACHED_WORDS or self._words.nbytes > _CACHED_BYTES:
            self._words = self._words[: len(self._words) // 2]
            offsets = self._ids.offsets[: len(self._words) + 1]
            self._ids = Ragged(self._ids.values[: offsets[-1]], offsets)
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        data, offsets = kernels.to_utf8_buffer(new_words)
        # A word with a leading space never merges with the previous word, so both can be encoded in one call.
        byte_values = np.frombuffer(data + b"\0", np.uint8)
        first_pos = offsets[:-1]
        last_pos = offsets[1:] - 1
        can_concat = (
            (byte_values[first_pos] == 0x20)
            & (last_pos > first_pos)
            & _BEGINS_A_WORD[byte_values[first_pos + 1]]
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids = self._encode_whole(
            kernels.to_binary_array(data, np.append(first_pos[~can_concat], len(data)))
        ).values
        ends = np.searchsorted(
            kernels.lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged(
            np.append(self._ids.values, ids),
            np.append(self._ids.offsets, len(self._ids.values) + ends),
        )
        return cache_indices

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), self._id_type),
            kernels.lengths_to_offsets([len(seq) for seq in ids]),
        )


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not any(
            model.get(key)
            for key in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
