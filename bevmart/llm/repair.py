"""Re-Pair grammar compression of token ids.

Frequent pairs of neighbouring symbols are replaced by a new symbol each, again
and again, and the rules are kept. The length of every rule's expansion is
kept too, so any stretch of ids is decoded from the symbols that cover it.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

import numpy as np

MAGIC = b"RPR1"
ROUNDS = 4
SYMBOLS = 1 << 16  # a symbol takes two bytes; ids take the low numbers and rules the rest


def _frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the pairs that occur often enough to pay for their rule, the most frequent first."""
    ordered = np.sort(pairs)
    last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
    counts = np.diff(last, prepend=-1)
    often = np.flatnonzero(counts > 4)
    best = often[np.argsort(-counts[often], kind="stable")[:most]]
    return ordered[last[best]]


def _places(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a chosen pair stands, and which; of overlapping ones every other."""
    mixed = lambda x: x * np.uint32(2654435761)
    number = np.full(1 << 20, -1, dtype=np.int16)
    number[mixed(chosen[::-1]) >> np.uint32(12)] = np.arange(len(chosen), dtype=np.int16)[::-1]
    near = np.zeros(1 << 16, dtype=bool)  # small enough for the processor's cache; it rules out most pairs
    near[mixed(chosen) >> np.uint32(16)] = True
    hashes = mixed(pairs)
    at = np.flatnonzero(near[hashes >> np.uint32(16)])
    found = number[hashes[at] >> np.uint32(12)]
    right = (found >= 0) & (chosen[found] == pairs[at])
    at, found = at[right], found[right]
    if not len(at):
        return at, found
    begins = np.append(True, np.diff(at) != 1)
    every_other = (at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0
    return at[every_other], found[every_other]


@dataclass
class Packed:
    """Compressed ids of consecutive documents."""

    ids: int  # numbers below this are ids, others are rules
    rules: np.ndarray  # one row for each rule: the two symbols that it stands for
    lengths: np.ndarray  # ids in each rule's expansion
    symbols: np.ndarray
    doc_symbols: np.ndarray  # symbols of each document
    doc_ids: np.ndarray  # ids of each document

    def expand(self, first: int, last: int) -> np.ndarray:
        """The ids that symbols ``first`` to ``last`` - 1 stand for."""
        starts, sizes, flat = self._expansions()
        symbols = self.symbols[first:last]
        size = sizes[symbols]
        at = np.cumsum(size) - size
        return flat[np.repeat(starts[symbols] - at, size) + np.arange(int(size.sum()))]

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` - 1, decoded from the symbols that cover them."""
        size = np.concatenate((np.ones(self.ids, np.int64), self.lengths))[self.symbols]
        ends = np.cumsum(size)
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        begin = int(ends[first] - size[first])
        return self.expand(int(first), int(last) + 1)[start - begin:stop - begin]

    def _expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and content of every symbol's expansion, all in one array."""
        if not hasattr(self, "_made"):
            plain = np.arange(self.ids, dtype=np.uint16).tobytes()
            words = [plain[at:at + 2] for at in range(0, len(plain), 2)]
            for a, b in self.rules.tolist():
                words.append(words[a] + words[b])
            sizes = np.array(list(map(len, words)), dtype=np.int64) // 2
            self._made = np.cumsum(sizes) - sizes, sizes, np.frombuffer(b"".join(words), np.uint16)
        return self._made


def pack(tokens: np.ndarray, doc_ids: np.ndarray, ids: int, end: int) -> Packed:
    """Compress documents that stand one after another, each closed by the id ``end``.

    A pair never contains ``end``, so no rule reaches over two documents.
    """
    symbols = tokens.astype(np.uint16)
    last = np.cumsum(doc_ids) - 1
    rules, lengths = np.empty((0, 2), np.uint16), np.empty(0, np.int64)
    share = (SYMBOLS - ids) // ROUNDS
    for _ in range(ROUNDS if len(symbols) > 1 else 0):
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        closed = (symbols[:-1] == end) | (symbols[1:] == end)
        pairs[closed] = 0xFFFFFFFF
        chosen = _frequent_pairs(pairs, share + 1)
        chosen = chosen[chosen != 0xFFFFFFFF][:share]
        at, rule = _places(pairs, chosen)
        if not len(at):
            break
        # ids and earlier rules have lengths already
        size = np.concatenate((np.ones(ids, np.int64), lengths))
        new = np.stack((chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)), axis=1).astype(np.uint16)
        symbols[at] = (ids + len(rules) + rule.astype(np.int64)).astype(np.uint16)
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        last = np.cumsum(keep)[last] - 1
        symbols = symbols[keep]
        rules, lengths = np.concatenate((rules, new)), np.concatenate((lengths, size[new].sum(axis=1)))
    return Packed(ids, rules, lengths, symbols, np.diff(last, prepend=-1), doc_ids)


_ARRAYS = {"rules": "<u2", "lengths": "<u4", "symbols": "<u2", "doc_symbols": "<u4", "doc_ids": "<u4"}


def to_bytes(packed: Packed, head: dict) -> bytes:
    """A file's content: the arrays, a JSON head with ``head`` and their sizes, the head's size, and a mark at the end."""
    arrays = [getattr(packed, name).astype(kind).tobytes() for name, kind in _ARRAYS.items()]
    text = json.dumps({**head, "ids": packed.ids, "bytes": [len(a) for a in arrays]}).encode()
    return b"".join(arrays) + text + struct.pack("<I", len(text)) + MAGIC


def from_bytes(content: bytes) -> tuple[Packed, dict]:
    """What ``to_bytes`` was given."""
    if content[-4:] != MAGIC:
        raise ValueError("not a file of packed token ids")
    size, = struct.unpack("<I", content[-8:-4])
    head = json.loads(content[-8 - size:-8])
    arrays, at = {}, 0
    for (name, kind), length in zip(_ARRAYS.items(), head.pop("bytes")):
        arrays[name] = np.frombuffer(content, kind, length // np.dtype(kind).itemsize, at)
        at += length
    arrays["rules"] = arrays["rules"].reshape(-1, 2)
    for name in ("lengths", "doc_symbols", "doc_ids"):
        arrays[name] = arrays[name].astype(np.int64)
    return Packed(ids=head.pop("ids"), **arrays), head
