"""A bit-sliced index of words: for each position and letter, a bitset of the words that have it there."""

from __future__ import annotations

import numpy as np

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Numbers in one bitset table of the search; more words are looked up in several blocks.
BLOCK = 1 << 18


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit numbers, the first boolean in the lowest bit."""
    wide = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    wide[..., : -(-bits.shape[-1] // 8)] = np.packbits(bits, axis=-1, bitorder="little")
    return wide.view("<u8")


class PositionIndex:
    """Finds, among words of `size` or one letter less, pairs that differ by one letter.

    Two such words agree in their first `size // 2` letters, or else in all but those. The
    index finds the pairs of one kind only: with `front`, those that agree in front.
    """

    def __init__(self, words: np.ndarray, size: int, front: bool) -> None:
        letters = np.ascontiguousarray(words.astype(f"U{size}")).view(np.uint32).reshape(len(words), size)
        self.letters, codes = np.unique(letters, return_inverse=True)
        self.codes, self.size, self.front = codes.reshape(letters.shape), size, front
        self.long = letters[:, -1] != 0
        known = np.arange(len(self.letters))[:, None]
        self.has = np.stack([packed(known == self.codes[:, i]) for i in range(size)])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all pairs, each pair in both directions."""
        queries, found = np.flatnonzero(self.long), []
        step = max(1, BLOCK // self.has.shape[-1])
        for start in range(0, len(queries), step):
            found.append(self.near(queries[start : start + step]))
        a, b = (np.concatenate([np.empty(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))
        shorter = ~self.long[b]
        return np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for words that replace or lack one letter of a query.

        Reads all queries letter by letter. `same` has the words equal so far, `replaced` and
        `lacking` those with one error so far; behind a missing letter a word is compared one
        position earlier.
        """
        half = self.size // 2
        same = np.full((len(queries), self.has.shape[-1]), ALL)
        replaced, lacking = np.zeros_like(same), np.zeros_like(same)
        for i in range(self.size):
            letter = self.codes[queries, i]
            here = self.has[i, letter]
            replaced &= here
            if i:
                lacking &= self.has[i - 1, letter]
            if i == half and not self.front:
                lacking &= ~same
            if (i >= half) == self.front:
                replaced |= same & ~here
                lacking |= same
            same &= here
        hits = (replaced & packed(self.long)) | (lacking & packed(~self.long))
        row, column = np.nonzero(hits)
        at, bit = np.nonzero(np.unpackbits(hits[row, column].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return queries[row[at]], column[at] * 64 + bit
