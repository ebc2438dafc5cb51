"""Byte-pair encoding of whole columns of text by merging ragged arrays.

A slice of texts is cut into pre-tokens with array operations on character
classes.  Distinct pre-tokens are laid end to end in one array of symbols, and
each round applies every sequence's lowest-ranked pair at once, until no pair
of any sequence is in the merge table.  The surviving symbols are the token
ids that the ``tokenizers`` library gives for the same file.  Pre-tokens met in
earlier slices are remembered by a bounded table in each Python worker.

The file must hold a byte-level BPE without normalizer, as GPT-2 style
vocabularies do.  Its added special tokens are matched in texts as the library
does by default.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import from_columns, map_texts, span_hashes, utf8

# Pre-tokens that a worker remembers between slices before it starts anew.
REMEMBERED = 400_000

_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
_NONE = np.int32(2**31 - 1)
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _character_classes() -> np.ndarray:
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    classes = np.where(first == ord("L"), _LETTER, np.where(first == ord("N"), _NUMBER, _OTHER)).astype(np.uint8)
    classes[_WHITE] = _SPACE
    return classes


class PairTable:
    """Open-addressing table from a pair of token ids to the rank of its merge."""

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self.keys = np.full(1 << self.BITS, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.BITS, _NONE, np.int32)
        todo, slots = np.arange(len(keys)), self._slots(keys)
        while len(todo):
            free = self.ranks[slots] == _NONE
            _, one = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            one = one[free[one]]
            self.keys[slots[one]], self.ranks[slots[one]] = keys[todo[one]], todo[one]
            rest = np.ones(len(todo), bool)
            rest[one] = False
            todo, slots = todo[rest], (slots[rest] + 1) & ((1 << self.BITS) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slots(keys)
        ranks = self.ranks[slots]
        todo = np.flatnonzero((self.keys[slots] != keys) & (ranks != _NONE))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & ((1 << self.BITS) - 1)
            ranks[todo] = self.ranks[slots[todo]]
            todo = todo[(self.keys[slots[todo]] != keys[todo]) & (ranks[todo] != _NONE)]
        return ranks


class BytePairs:
    """A merge table read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab = file["model"]["vocab"]
        # A byte stands in the file as the character of its own code if that is printable, else as one from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in set(shown)]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int32)
        self.right = np.array([vocab[b] for _, b in merges], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.special = {t["content"].encode(): t["id"] for t in file.get("added_tokens", [])}
        self._forget()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("pairs", "seen", "spans", "ids")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.pairs = getattr(self, "pairs", None)
        self.seen: dict[int, int] = {}
        self.spans, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many byte sequences laid end to end, and how many each has."""
        if self.pairs is None:
            self.pairs = PairTable(self.left, self.right)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        ids = self.byte_ids[symbols]
        ranks = np.full(len(ids), _NONE, np.int32)
        together = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[together] = self.pairs(ids[together], ids[together + 1])
        done_ids, done_owner = [], []
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            over = np.repeat(lowest == _NONE, sizes)
            if over.any():
                done_ids.append(ids[over])
                done_owner.append(owner[over])
                ids, owner, ranks = ids[~over], owner[~over], ranks[~over]
                if not len(ids):
                    break
                lowest, sizes = lowest[lowest != _NONE], sizes[lowest != _NONE]
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run of overlapping equal pairs (a a a), every second one merges.
            joined = np.concatenate(([False], np.diff(at) == 1))
            if joined.any():
                run_start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            changed = np.concatenate((moved, moved[moved > 0] - 1))
            ranks[changed] = _NONE
            changed = changed[changed < len(ids) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.pairs(ids[changed], ids[changed + 1])
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(lengths))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokens of each text as entries of the table of remembered ones.

        Returns the entry of every pre-token, the n + 1 bounds of the texts in
        them, and the remembered spans and ids: entry ``e`` has the tokens
        ``ids[spans[e]:spans[e + 1]]``.
        """
        data, offsets = utf8(column)
        starts, ends, special = self._pretokens(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        bounds[-1] = len(starts)
        hashes = span_hashes(data, starts, ends)
        hashes[special >= 0] = special[special >= 0].astype(np.uint64)  # ids are far below any likely hash
        import pandas as pd

        codes, distinct = pd.factorize(hashes)
        if len(self.seen) > REMEMBERED:
            self._forget()
        entries = np.fromiter((self.seen.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(entries < 0)
        if len(new):
            where = np.zeros(len(distinct), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            at = where[new]
            lengths = np.where(special[at] >= 0, 0, ends[at] - starts[at])
            first = np.cumsum(lengths) - lengths
            symbols = data[np.arange(lengths.sum()) + np.repeat(starts[at] - first, lengths)]
            ids, counts = self.merge(symbols, lengths)
            for i in np.flatnonzero(special[at] >= 0):
                ids = np.insert(ids, counts[:i].sum(), special[at[i]])
                counts[i] = 1
            entries[new] = np.arange(len(new)) + len(self.spans) - 1
            self.seen.update(zip(distinct[new].tolist(), entries[new].tolist()))
            self.spans = np.concatenate((self.spans, self.spans[-1] + np.cumsum(counts)))
            self.ids = np.concatenate((self.ids, ids))
        return entries[codes], bounds, self.spans, self.ids

    def _pretokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends in bytes, and the id of a special token or -1.

        The split is that of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
        ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` on each text between special tokens.
        """
        cuts, special = offsets[:-1], {}
        if self.special:
            raw = data.tobytes()
            for m in re.finditer(b"|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)), raw):
                if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end() - 1, "right"):
                    special[m.start()] = (m.end(), self.special[m[0]])
            cuts = np.union1d(cuts, np.array([x for s, (e, _) in special.items() for x in (s, e)], np.int64))
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        n = len(lead)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        head = data[lead]
        codes = head.astype(np.int32)
        for least, mask, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
            some = np.flatnonzero((head >= least) & (head < (0xE0, 0xF0, 0x100)[more - 1]))
            code = (head[some] & mask).astype(np.int32)
            for k in range(1, more + 1):
                code = (code << 6) | (data[lead[some] + k] & 0x3F)
            codes[some] = code
        kind = _character_classes()[codes]
        opens = np.zeros(n + 1, bool)
        opens[np.searchsorted(lead, cuts)] = True
        opens[0] = opens[n] = True
        run = opens[:n].copy()
        run[1:] |= kind[1:] != kind[:-1]
        space = kind == _SPACE
        blank_before = np.zeros(n, bool)
        blank_before[1:] = (codes[:-1] == 0x20) & ~opens[1:n]
        last_space = space.copy()  # the last white space before a character of another kind
        last_space[:-1] &= ~space[1:]
        last_space &= ~opens[1:]
        start = np.where(space, run | last_space, run & ~blank_before)
        for i in np.flatnonzero((codes == 0x27) & start):
            end = i + 1
            while end < min(n, i + 3) and not opens[end]:
                end += 1
            after = codes[i + 1:end]
            size = 1 if len(after) and after[0] in _ONE else 2 if len(after) == 2 and tuple(after) in _TWO else 0
            if size:
                start[i + 1:i + 1 + size] = False
                if i + 1 + size < n:
                    start[i + 1 + size] |= kind[i + 1 + size] == _LETTER
        starts = lead[start]
        ends = np.append(starts[1:], len(data))
        found = np.full(len(starts), -1, np.int64)
        if special:
            inner = np.zeros(len(starts), bool)
            for s, (e, token) in special.items():
                a, b = np.searchsorted(starts, (s, e))
                found[a], ends[a] = token, e
                inner[a + 1:b] = True
            starts, ends, found = starts[~inner], ends[~inner], found[~inner]
        return starts, ends, found


_ONE = {ord(c) for c in "stmd"}
_TWO = {tuple(map(ord, c)) for c in ("re", "ve", "ll")}


def token_counts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of tokens and of UTF-8 bytes of each whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``.  A
    null or empty text has 0 of both; ids may be null or repeat.
    """
    pairs = BytePairs(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, offsets = utf8(batch.column(1))
        entries, bounds, spans, _ = pairs.encode(batch.column(1))
        totals = np.concatenate(([0], np.cumsum(np.diff(spans)[entries])))
        return from_columns(schema, doc_id=batch.column(0), n_bytes=np.diff(offsets), n_tokens=np.diff(totals[bounds]))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", "doc_id long, n_bytes long, n_tokens long", count)
