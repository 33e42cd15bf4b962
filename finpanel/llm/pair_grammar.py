"""Re-Pair grammar compression of id sequences, and a file segment that holds one.

Frequent neighbouring ids are replaced by a new symbol again and again. The rules say
what a symbol stands for, and each symbol's expanded length is kept, so any document
can be decoded without the others.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"IDGR"
HEADER = struct.Struct("<4sIIQQBI")
#: Slots of the pair table, which should fit in a core's cache; a pair that finds its slot taken waits for the next round.
SLOT_BITS = 19


def _apart(places: np.ndarray) -> np.ndarray:
    """Of places that follow each other, every other one from the run's start on."""
    starts = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
    return places[(places - starts) % 2 == 0]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int, separator: int, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, ends): the shorter sequence, pairs that symbols from `vocabulary` on stand for, documents' ends.

    Each round replaces all pairs found at least `least` times, until there are none: a
    rule for fewer takes more bytes than it saves. The separator, which ends a document,
    enters no rule, so no symbol spans two documents.
    """
    symbols, rules, ends = ids.astype(np.uint64), [np.empty((0, 2), np.uint32)], ends.copy()
    next_symbol, table, draw = vocabulary, np.zeros(1 << SLOT_BITS, np.uint64), np.random.default_rng(1)
    # Where a pair begins that may yet be frequent: others were counted, and only new symbols make new pairs.
    open_ = np.ones(len(symbols), bool)
    while True:
        open_[-1:] = False
        open_ &= symbols != separator
        open_[:-1] &= symbols[1:] != separator
        places = np.flatnonzero(open_)
        if len(places) < least:
            return symbols.astype(np.uint32), np.concatenate(rules), ends
        pairs = symbols[places] << np.uint64(32) | symbols[places + 1]
        factor = draw.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)
        slots = ((pairs * factor) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        table[slots] = pairs
        own = table[slots] == pairs
        counts = np.bincount(slots[own], minlength=len(table))
        frequent = own & (counts[slots] >= least)
        open_[places[own & ~frequent]] = False
        slot_of = np.zeros(len(symbols), np.int32)
        slot_of[places[frequent]] = slots[frequent]
        chosen = _apart(places[frequent])

        used = np.flatnonzero(np.bincount(slot_of[chosen], minlength=len(table)))
        number = np.zeros(len(table), np.uint64)
        number[used] = np.arange(next_symbol, next_symbol + len(used), dtype=np.uint64)
        rules.append(np.stack([table[used] >> np.uint64(32), table[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        next_symbol += len(used)
        symbols[chosen] = number[slot_of[chosen]]
        open_[chosen] = True
        open_[np.maximum(chosen - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        # The pair before a removed symbol begins with its new one, so it is open already.
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        symbols, open_ = symbols[kept], open_[kept]


def expanded_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule stands for; a rule only uses symbols older than its own."""
    lengths = np.zeros(len(rules), np.int64)
    while (todo := lengths == 0).any():
        parts = np.where(rules < vocabulary, 1, lengths[np.where(rules < vocabulary, 0, rules.astype(np.int64) - vocabulary)])
        ready = todo & (parts > 0).all(1)
        lengths[ready] = parts[ready].sum(1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that `symbols` stand for."""
    while (short := symbols >= vocabulary).any():
        wide = np.repeat(symbols, 1 + short)
        at = np.flatnonzero(short) + np.arange(short.sum())
        pairs = rules[symbols[short] - vocabulary]
        wide[at], wide[at + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wide
    return symbols


def pack(doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray, vocabulary: int, separator: int, **options: int) -> bytes:
    """A segment: header, rules, their expanded lengths, document ids and ends, symbols in as few bytes each as they need."""
    symbols, rules, ends = compress(ids, ends, vocabulary, separator, **options)
    width = (int(vocabulary + len(rules)).bit_length() + 7) // 8
    narrow = np.ascontiguousarray(symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width])
    header = HEADER.pack(MAGIC, vocabulary, len(rules), len(doc_ids), len(symbols), width, 0)
    arrays = rules.astype("<u4"), expanded_lengths(rules, vocabulary).astype("<u4"), doc_ids.astype("<i8"), ends.astype("<u8"), narrow
    return header + b"".join(a.tobytes() for a in arrays)


class Segment:
    """Reads documents out of a packed segment."""

    def __init__(self, data: bytes) -> None:
        magic, self.vocabulary, n_rules, n_docs, n_symbols, self.width, _ = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.rules, self.lengths = take("<u4", 2 * n_rules).reshape(-1, 2), take("<u4", n_rules)
        self.doc_ids, self.ends = take("<i8", n_docs), take("<u8", n_docs).astype(np.int64)
        self.packed = take("u1", n_symbols * self.width).reshape(-1, self.width)

    def symbols(self, number: int) -> np.ndarray:
        a, b = self.ends[number - 1] if number else 0, self.ends[number]
        wide = np.zeros((b - a, 4), np.uint8)
        wide[:, : self.width] = self.packed[a:b]
        return wide.view("<u4")[:, 0]

    def length(self, number: int) -> int:
        """A document's length in ids, told without decoding it."""
        symbols = self.symbols(number).astype(np.int64)
        rules = symbols[symbols >= self.vocabulary] - self.vocabulary
        return len(symbols) - len(rules) + int(self.lengths[rules].sum())

    def document(self, number: int) -> np.ndarray:
        return expand(self.symbols(number), self.rules, self.vocabulary)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in a row, and each document's length."""
        wide = np.zeros((len(self.packed), 4), np.uint8)
        wide[:, : self.width] = self.packed
        symbols = wide.view("<u4")[:, 0]
        plain = symbols < self.vocabulary
        lengths = np.where(plain, 1, np.append(self.lengths, 1)[np.where(plain, -1, symbols.astype(np.int64) - self.vocabulary)])
        ends = np.append(0, np.cumsum(lengths))[self.ends]
        return expand(symbols, self.rules, self.vocabulary), np.diff(ends, prepend=0)
