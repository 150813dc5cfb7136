"""Subword ids of whole texts from a byte-level BPE file, by looking up parts of texts that were encoded before.

Texts are cut at places where such a file always begins a new piece, so joining the parts' ids gives what encoding the
whole text would. Parts are found and hashed in numpy; a table says where the ids of a known part lie.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketry.functions.numbers import WHITE_SPACE
from basketry.llm.hashing import EXACT_VALUES, hash_spans, text_bytes

TABLE_BITS = 21
# Ids kept of known parts; beyond that a process starts over with an empty table.
_MOST_IDS = 1 << 23

_WORD = re.compile(r" \S+")
_ASCII = np.arange(256) < 128
_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MARK = _ASCII & ~_LETTER & (np.arange(256) > 0x20)
_BEFORE_LETTER = _MARK & (np.arange(256) != ord("'"))  # "'s" is a piece
# White space beyond ASCII, by its last two bytes in UTF-8.
_ENDS_SPACE = np.zeros(1 << 16, bool)
_ENDS_SPACE[[int.from_bytes(c.encode()[-2:]) for c in WHITE_SPACE if ord(c) >= 0x80]] = True


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which a part begins: those of ``offsets``, and places where the tokenizer always begins a piece."""
    before, here = data[:-1], data[1:]
    gap = _SPACE[here] & (before > 0x20) & (before != 0x7F)
    wide = np.flatnonzero(gap & (before >= 0x80))
    wide = wide[wide > 0]
    gap[wide[_ENDS_SPACE[data[wide - 1].astype(np.int64) * 256 + data[wide]]]] = False
    starts = gap | (_LETTER[before] & _MARK[here]) | (_BEFORE_LETTER[before] & _LETTER[here])
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = starts
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class SubwordEncoder:
    """Encodes texts with a byte-level BPE file that adds no prefix space and normalizes nothing."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if self.size <= 1 << 16 else np.dtype("<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(ids.values()) + 1, bool)  # byte-level files write a space as \u0120
        self.after_space[[i for token, i in ids.items() if token[0] == "\u0120"]] = True
        self._forget()

    def _forget(self) -> None:
        """Empty the table: of each known part its hash, its number of ids and where they begin in ``ids``."""
        places = 1 << TABLE_BITS
        self.keys, self.lengths, self.begins = np.zeros(places, np.uint64), np.zeros(places, np.int32), np.zeros(places, np.int32)
        self.ids, self.used = np.empty(1 << 16, self.dtype), 0

    def encode_directly(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.dtype).tobytes()

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, joined, and the number of ids of each part.

        Words after a space are encoded in one call, as one text: each begins at a token that begins with a space.
        """
        is_word = np.fromiter(map(bool, map(_WORD.fullmatch, parts)), bool, len(parts))
        words = np.frombuffer(self.encode_directly("".join(compress(parts, is_word))), self.dtype)
        begins = np.flatnonzero(self.after_space[words])
        others = [e.ids for e in self.tokenizer.encode_batch_fast([*compress(parts, ~is_word)], add_special_tokens=False)]
        lengths = np.empty(len(parts), np.int32)
        lengths[is_word] = np.diff(begins, append=len(words))
        lengths[~is_word] = [*map(len, others)]
        ids, of_word = np.empty(lengths.sum(), self.dtype), np.repeat(is_word, lengths)
        ids[of_word], ids[~of_word] = words, [*chain.from_iterable(others)]
        return ids, lengths

    def _add(self, keys: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts, remember them, and return where their ids begin and how many they are."""
        ids, lengths = self._encode_parts(parts)
        ends = self.used + np.cumsum(lengths)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(2 * ends[-1] - self.used, self.dtype)])
        self.ids[self.used : ends[-1]] = ids
        self.used = int(ends[-1])
        begins, place = (ends - lengths).astype(np.int32), keys & np.uint64(len(self.keys) - 1)
        self.keys[place] = keys
        stays = self.keys[place] == keys  # one of the parts with the same place
        self.begins[place[stays]], self.lengths[place[stays]] = begins[stays], lengths[stays]
        return begins, lengths

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the number of ids of each text; none for null."""
        data, offsets = text_bytes(texts)
        if len(data) == 0:
            return np.empty(0, self.dtype), np.zeros(len(texts), np.int64)
        if self.used > _MOST_IDS:
            self._forget()
        begin = part_starts(data, offsets)
        end = np.append(begin[1:], len(data))
        keys = hash_spans(data, begin, end, EXACT_VALUES)
        place = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        lengths, begins = self.lengths[place], self.begins[place]
        missed = np.flatnonzero((self.keys[place] != keys) | (lengths == 0))
        joined = data.tobytes()
        if len(missed):
            new, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            at = missed[first]
            parts = [joined[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())]
            new_begins, new_lengths = self._add(new, parts)
            begins[missed], lengths[missed] = new_begins[which], new_lengths[which]
        ends = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1])]
        bounds = np.concatenate([[0], ends])[np.searchsorted(begin, offsets)]
        if any(mark.encode() in joined for mark in self.special):
            return self._with_special(texts, ids, bounds)
        return ids, np.diff(bounds)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with a special string anew: it is one token wherever it stands."""
        own = np.split(ids, bounds[1:-1])
        for i, text in enumerate(texts.to_pylist()):
            if text and any(mark in text for mark in self.special):
                own[i] = np.frombuffer(self.encode_directly(text), self.dtype)
        return np.concatenate(own), np.fromiter(map(len, own), np.int64, len(own))


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary array whose rows hold the next ``lengths`` of the values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.dtype.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


@lru_cache(maxsize=2)
def subword_encoder(path: str) -> SubwordEncoder:
    """The encoder of a tokenizer file, one per process."""
    return SubwordEncoder(path)


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
