"""Token ids of whole texts, with a cache of encoded words.

Encoding a text with the ``tokenizers`` library costs a few microseconds a
word, and most words of a corpus are repeats. Where a tokenizer treats white
space only as a separator, the ids of a text are the ids of its words in
order; such tokenizers encode each distinct word once per worker and gather
the rest with NumPy. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .textscan import Scan

#: Distinct words a worker remembers before it starts anew; bounds its memory.
CACHE_WORDS = 500_000
#: Longer words are encoded each time they occur, and their ids are dropped with the batch.
CACHE_BYTES = 64
#: Room for ids that an encoder always keeps.
MIN_IDS = 1 << 16
#: Punctuation that is encoded apart from the word it closes: comma, full stop, exclamation mark.
CLOSING = np.zeros(256, bool)
CLOSING[[0x2C, 0x2E, 0x21]] = True


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder for a tokenizer file; its word cache lives as long as the worker."""
    return Encoder(path, end_id)


class Encoder:
    """Encodes batches of texts, each followed by ``end_id``. A null text counts as empty."""

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.by_word = _separates_words(self.tokenizer)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x80, 0x100)) if c.isalpha()]
        self.byte_chars = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.first = np.zeros(MIN_IDS, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one more entry than texts)."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)
            ids = [np.append(np.asarray(x.ids, np.uint32), np.uint32(self.end_id)) for x in found]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])
        scan = Scan(texts, fold=True)
        raw = Scan(texts).data
        start, end, row = _split_closing(scan)
        keys = scan.hashes(start, end) ^ (end - start).astype(np.uint64)
        # Control strings such as <|endoftext|> are case-sensitive, so words that may hold one are never shared.
        marks = np.concatenate([[0], np.cumsum(raw == 0x3C)])
        alone = (end - start > CACHE_BYTES) | (marks[end] > marks[start])
        slot, kept = self._slots(raw, keys, start, end, alone)
        found = self._gather(slot, row, scan.rows)
        self._keep(kept)
        return found

    def _keep(self, slots: int) -> None:
        """Drop all but the first ``slots`` entries, and room that they no longer need."""
        self.first = self.first[: slots + 1].copy()
        used = int(self.first[-1])
        if len(self.flat) > 4 * max(MIN_IDS, used):
            self.flat = self.flat[: max(MIN_IDS, used)].copy()

    def _slots(self, raw: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, int]:
        """The slot of each word, after encoding the words not seen before, and how many slots later batches share.

        Words that are never shared take the slots behind those.
        """
        if len(self.keys) > CACHE_WORDS:
            self._forget()
        text = raw.tobytes()
        shared = np.flatnonzero(~alone)
        unique, at, back = np.unique(keys[shared], return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == unique[inside]
        own = np.empty(len(unique), np.int64)
        own[known] = self.slots[place[known]]
        new = np.flatnonzero(~known)
        own[new] = self._add([text[start[i] : end[i]].decode("utf-8") for i in shared[at[new]]])
        self.keys = np.insert(self.keys, place[new], unique[new])
        self.slots = np.insert(self.slots, place[new], own[new])
        slot = np.empty(len(keys), np.int64)
        slot[shared] = own[back]
        kept, odd = len(self.first) - 1, np.flatnonzero(alone)
        slot[odd] = self._add([text[start[i] : end[i]].decode("utf-8") for i in odd])
        return slot, kept

    def _add(self, words: list[str]) -> np.ndarray:
        """Encode words and store their ids; their slots."""
        ids = self._encode_words(words)
        ends = self.first[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        if len(ids):
            while ends[-1] > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
            self.flat[self.first[-1] : ends[-1]] = np.fromiter((i for x in ids for i in x), np.uint32)
        slots = np.arange(len(self.first) - 1, len(self.first) - 1 + len(ids))
        self.first = np.concatenate([self.first, ends])
        return slots

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Words of Latin letters only are one unit to the tokenizer and go straight to its model."""
        out: list[list[int]] = [[]] * len(words)
        rest = []
        tokenize, chars = self.tokenizer.model.tokenize, self.byte_chars
        for i, word in enumerate(words):
            if word.isalpha() and max(word) < "Ā":
                out[i] = [t.id for t in tokenize(word.lower().translate(chars))]
            else:
                rest.append(i)
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def _gather(self, slot: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        size = self.first[slot + 1] - self.first[slot]
        before = np.cumsum(size) - size
        steps = np.arange(int(size.sum()))
        ids = np.full(len(steps) + rows, self.end_id, np.uint32)
        ids[steps + np.repeat(row, size)] = self.flat[steps + np.repeat(self.first[slot] - before, size)]
        per_text = np.bincount(row, weights=size, minlength=rows).astype(np.int64) + 1
        return ids, np.concatenate([[0], np.cumsum(per_text)])


def _split_closing(scan: Scan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a closing run of ``,.!`` off the words that have a letter before it, so that ``end,`` and ``end`` share an entry."""
    data, end = scan.data, scan.end.copy()
    for _ in range(3):
        end -= CLOSING[data[end - 1]] & (end - scan.start > 1)
    last = data[end - 1]
    cut = (end < scan.end) & (last >= 0x61) & (last <= 0x7A)
    end[~cut] = scan.end[~cut]
    order = np.argsort(np.concatenate([scan.start, end[cut]]), kind="stable")
    pick = lambda a, b: np.concatenate([a, b])[order]
    return pick(scan.start, end[cut]), pick(end, scan.end[cut]), pick(scan.row, scan.row[cut])


def _separates_words(tokenizer) -> bool:
    """Whether white space only separates words and case is dropped, going by the tokenizer's own settings."""
    parts = json.loads(tokenizer.to_str())
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    normal = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    return (
        [x.get("type") for x in steps] == ["Split", "ByteLevel"]
        and steps[0]["behavior"] == "Removed"
        and steps[0]["invert"]
        and "[^\\s\\p{L}\\p{N}]+" in steps[0]["pattern"].get("Regex", "")
        and not steps[1]["add_prefix_space"]
        and normal == ["NFC", "Replace", "Lowercase"]
        and parts["post_processor"] is None
    )


def checksum(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
