"""Tokenization with the `tokenizers` library, caching token IDs to avoid re-encoding repeated words."""

import json
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatterlake.llm.arrays import lengths_to_bounds, byte_strings, string_bytes

TOKEN_ID = np.dtype("<u4")

# Limits the cache to about 50 MB per Python worker.
MAX_CACHED_SEGMENTS = 340_000

_SEGMENTS_PER_CALL = 500
# Covers the UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class SegmentEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` but is several times faster.

    A byte-level tokenizer always starts a new token at the last space or line feed before a word. Splitting at those
    positions yields segments that can be encoded independently and cached. Other tokenizers fall back to encoding
    each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._reuses_segments = _is_plain_byte_level_bpe(config)
        self._starts_word = np.ones(256, bool)
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word[[*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        if not self._reuses_segments:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_bounds(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = string_bytes(texts)
        is_boundary = self._is_cut(data)
        # Ignore a boundary at a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = byte_strings(data, boundaries, pa.string()).dictionary_encode()
        ids, bounds = string_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN_ID),
            bounds[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _is_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of valid segment starts, with one entry per byte plus one for the end offset."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & self._starts_word[data[1:]]
        return is_boundary

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token IDs of each distinct segment as bytes, encoding any cache misses."""
        keys = segments.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(ids, None))
        data, offsets = string_bytes(segments.take(misses))
        sizes = np.diff(offsets)
        # A text's first segment may not start with a boundary, so appending it to another segment is unsafe.
        can_batch = self._is_cut(data)[offsets[:-1]] & (sizes > 1)
        for i in misses[~can_batch]:
            ids[i] = self._ids(keys[i]).tobytes()
        ids[misses[can_batch]] = self._encode_joined(
            keys[misses[can_batch]], sizes[can_batch]
        )
        self._known.update(
            islice(
                zip(keys[misses], ids[misses]), MAX_CACHED_SEGMENTS - len(self._known)
            )
        )
        return pa.array(ids, pa.binary())

    def _encode_joined(self, segments: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode segments in concatenated batches, then split the IDs per segment using token byte lengths."""
        batches = (
            "".join(segments[i : i + _SEGMENTS_PER_CALL])
            for i in range(0, len(segments), _SEGMENTS_PER_CALL)
        )
        ids = np.concatenate([self._ids(text) for text in chain([""], batches)])
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), lengths_to_bounds(sizes)
        )
        return byte_strings(ids, bounds * TOKEN_ID.itemsize, pa.binary()).to_numpy(
            zero_copy_only=False
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> SegmentEncoder:
    """Return the encoder for a tokenizer's JSON definition, memoized per worker to keep its cache warm across tasks."""
    return SegmentEncoder(definition)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character maps to one input byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )
