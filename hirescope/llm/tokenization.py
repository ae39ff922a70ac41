"""Cached tokenization that produces the same token ids as the ``tokenizers`` library at a fraction of the cost.

A byte-level tokenizer never merges the end of a word with the whitespace or punctuation after it. Texts are split
at those boundaries, each distinct segment is tokenized once, and its other occurrences are resolved by array lookup.
"""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hirescope.llm.batches import build_binary_array, get_buffers, lengths_to_offsets

_MAX_CACHE_BYTES = 48 * 1024**2
_ENCODE_BATCH_SIZE = 200
_SPLIT_DELIMITERS = " \n,."


def token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Return the narrowest little-endian integer dtype that fits every token id."""
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )


class Encoder:
    """Encodes batches of texts, caching the token ids of segments up to a fixed memory limit, without eviction."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._id_type = token_id_dtype(self._tokenizer, end_id)
        self._cuts_at_words = _can_split_at_word_boundaries(self._tokenizer)
        self._known = pa.array([], pa.binary())
        self._known_ids = self._encode(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with the end id after each text, and the text offsets."""
        content, text_offsets = get_buffers(texts)
        boundaries = (
            _word_boundary_mask(content)
            if self._cuts_at_words
            else np.zeros(len(content) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = build_binary_array(content, boundaries).dictionary_encode()
        id_lists = self._ids_of(segments.dictionary).take(segments.indices)

        ids, byte_offsets = get_buffers(id_lists)
        offsets = (
            byte_offsets[np.searchsorted(boundaries, text_offsets)]
            // self._id_type.itemsize
        )
        return np.insert(
            ids.view(self._id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each of the distinct ``segments``, encoding only cache misses."""
        # Probe the batch with the cache rather than the reverse, so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._known, segments)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_ids = self._encode(new_segments)
        segment_ids = pa.concat_arrays(
            [self._known_ids.filter(batch_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known, self._known_ids, new_segments, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_segments])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return segment_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_lists = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        return build_binary_array(
            ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: Broadcast, end_id: int) -> Encoder:
    """Return the encoder shared by all of a job's tasks in this Python worker process."""
    # Spark gives each task one core, so the library's own threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition.value, end_id)


def _can_split_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at word boundaries is guaranteed to preserve its token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or set(token.content) & set(_SPLIT_DELIMITERS)
            for token in added_tokens
        )
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the safe split points in UTF-8 bytes.

    These are spaces and line feeds after a character known not to be whitespace, and commas and periods after an
    ASCII letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((content[1:] == ord(" ")) | (content[1:] == ord("\n"))) & (
        content[:-1] > ord(" ")
    )
    # All non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    is_boundary[2:-1] &= content[:-2] != 0xC2
    is_boundary[3:-1] &= (content[:-3] < 0xE1) | (content[:-3] > 0xE3)
    after_letter = ((content[:-1] | 0x20) - np.uint8(ord("a"))) < 26
    is_boundary[1:-1] |= after_letter & (
        (content[1:] == ord(",")) | (content[1:] == ord("."))
    )
    return is_boundary
