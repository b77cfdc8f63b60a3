"""Batch encoding with a `tokenizers` model, caching the token ids of each distinct word."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tamis.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from tamis.llm.texts import TextBuffer, to_text_buffer

_REMEMBERED_PIECES = 1 << 20
_MAX_CACHE_BYTES = 32 << 20
_PIECES_PER_SEQUENCE = 256
_SEQUENCES_PER_CALL = 16
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = 0xC2, 0xE1, 0xE2, 0xE3
# Pieces that the pre-tokenizer regex never splits, so they can be passed directly to the model.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# A byte-level vocabulary maps these bytes to code points from U+0100 up, and the rest as Latin-1.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


class _RaggedArray:
    """A growable array of `count` variable-length lists, stored as flat values and offsets."""

    def __init__(self, kind: type) -> None:
        self.values = np.empty(0, kind)
        self.bounds = np.zeros(1, np.int32)
        self.count = 0

    def extend(self, values: np.ndarray, end_offsets: np.ndarray) -> None:
        n_values = int(self.bounds[self.count])
        self.values = _write_with_resize(self.values, n_values, values)
        self.bounds = _write_with_resize(
            self.bounds, self.count + 1, n_values + end_offsets
        )
        self.count += len(end_offsets)


class Encoder:
    """Produces the same ids as `Tokenizer.encode` with `add_special_tokens=False`.

    A plain byte-level model never merges across the start of a word, so texts are split there and
    the ids of recent pieces are cached. Any other model encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _supports_word_splitting(config) else None
        )
        self._pieces = _RaggedArray(np.uint8)
        self._ids = _RaggedArray(np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._token_bytes is None:
            id_lists = self._id_lists(column.fill_null("").to_pylist())
            return _flatten_lists(id_lists), sizes_to_offsets(
                np.array([len(ids) for ids in id_lists])
            )
        n_cached = self._pieces.count
        if (
            n_cached > _REMEMBERED_PIECES
            or self._pieces.bounds[n_cached] > _MAX_CACHE_BYTES
        ):
            self._pieces.count = self._ids.count = 0
        texts = to_text_buffer(column)
        split_points = _find_safe_split_points(texts)
        pieces = to_binary_array(texts.data, split_points).dictionary_encode()
        cache_indices = self._numbers(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._ids.bounds[cache_indices]
        ends = self._ids.bounds[cache_indices + 1]
        sizes = (ends - starts).take(piece_indices)
        ids = self._ids.values[concat_ranges(starts.take(piece_indices), sizes)]
        return ids, sizes_to_offsets(sizes)[np.searchsorted(split_points, texts.bounds)]

    def _numbers(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        cache = self._pieces
        buffers = [None, pa.py_buffer(cache.bounds), pa.py_buffer(cache.values)]
        matches = pc.index_in(
            pa.Array.from_buffers(pa.binary(), cache.count, buffers), distinct_pieces
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        new_pieces = distinct_pieces.take(misses).view(pa.string())
        is_plain = np.asarray(pc.match_substring_regex(new_pieces, _PLAIN_WORD_PATTERN))
        for mask, encode in ((is_plain, self._word_ids), (~is_plain, self._piece_ids)):
            selected = new_pieces.filter(mask)
            cache_indices[misses[mask]] = cache.count + np.arange(len(selected))
            self._remember(selected, encode(selected))
        return cache_indices

    def _id_lists(self, inputs: list, **options: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of plain words, bypassing the pre-tokenizer."""
        data, offsets = to_text_buffer(words)
        byte_to_char = np.arange(256, dtype="<u2")
        byte_to_char[_INVISIBLE_BYTES] = 256 + np.arange(len(_INVISIBLE_BYTES))
        mapped_text = byte_to_char[data].tobytes().decode("utf-16-le")
        model = self._tokenizer.model
        mapped_words = (
            mapped_text[start:end]
            for start, end in itertools.pairwise(offsets.tolist())
        )
        return np.fromiter(
            (token.id for word in mapped_words for token in model.tokenize(word)),
            np.uint32,
        )

    def _piece_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of arbitrary pieces, batched into long sequences."""
        sequences = itertools.batched(pieces.to_pylist(), _PIECES_PER_SEQUENCE)
        batches = itertools.batched(sequences, _SEQUENCES_PER_CALL)
        return _flatten_lists(
            ids
            for batch in batches
            for ids in self._id_lists(batch, is_pretokenized=True)
        )

    def _remember(self, pieces: pa.Array, ids: np.ndarray) -> None:
        """Cache new pieces, using token byte lengths to assign the concatenated ids to them."""
        data, offsets = to_text_buffer(pieces)
        self._pieces.extend(data, offsets[1:])
        token_end_offsets = np.cumsum(self._token_bytes[ids])
        self._ids.extend(ids, np.searchsorted(token_end_offsets, offsets[1:], "right"))


def _write_with_resize(
    buffer: np.ndarray, offset: int, values: np.ndarray
) -> np.ndarray:
    """Write `values` at `offset` and return the buffer.

    If they do not fit, the buffer is reallocated at twice the required size.
    """
    end = offset + len(values)
    if end > len(buffer):
        old_buffer = buffer
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:offset] = old_buffer[:offset]
    buffer[offset:end] = values
    return buffer


def _flatten_lists(lists) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(lists), np.uint32)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the model is byte-level BPE that can be split at `_find_safe_split_points`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    contents = to_text_buffer(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(token["content"].isalpha() for token in added_tokens)
        and not np.isin(contents.data, list(b" \n.,")).any()
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token id's byte length. A byte-level vocabulary has one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _find_safe_split_points(texts: TextBuffer) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of wider context.

    These are before a space and on both sides of a newline, when followed by a visible character,
    and between a lowercase ASCII letter and a period or comma.
    """
    current_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    next_is_visible = next_bytes > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        next_is_visible &= next_bytes != lead_byte
    inner_offsets = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(texts.data))]
    next_is_visible[inner_offsets - 1] = False
    is_newline = (current_bytes == ord("\n")) & next_is_visible
    is_word_end = (
        (current_bytes >= ord("a"))
        & (current_bytes <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[:-2] = (current_bytes == ord(" ")) & next_is_visible | is_newline
    is_split[1:-1] |= is_newline | is_word_end
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)
