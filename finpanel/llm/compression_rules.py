"""Quality rules on word counts, repeats and the compressibility of whole texts and chunks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

#: Accepted ratios of plain to compressed bytes: texts up to so many bytes, lowest, highest.
#: Prose compresses better the longer it is; very short texts can't be told from noise.
BANDS = (
    (128, 0.0, 2.0),
    (256, 0.0, 2.6),
    (1_024, 1.15, 3.0),
    (4_096, 1.35, 3.4),
    (16_384, 1.5, 4.0),
    (65_536, 1.6, 4.5),
    (float("inf"), 1.6, 5.0),
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; a text of fewer than `min_words` words fails."""

    min_words: int = 50
    #: Highest share of words in repeated three-word windows.
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = BANDS
    chunk_bytes: int = 4_096
    #: A text fails if more than this share of its chunks is out of band.
    max_bad_chunks: float = 0.25
    level: int = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.array(list(map(first.setdefault, words, range(n))))
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # three ids no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    repeated, covered = np.zeros(n - 2, bool), np.zeros(n, bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    for k in range(3):
        covered[k : n - 2 + k] |= repeated
    return int(covered.sum())


def in_band(size: int, packed: int, bands: tuple[tuple[float, float, float], ...]) -> bool:
    low, high = next((low, high) for most, low, high in bands if size <= most)
    return low <= size / packed <= high


def measure(text: bytes | None, rules: Rules, packer: zstandard.ZstdCompressor) -> dict:
    """The counts of one text and the verdict on it."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    inked = np.frombuffer(text.translate(None, WHITE_SPACE), np.int8)
    repeats = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    packed = len(packer.compress(text))
    # The last chunk takes up what is left, so that no chunk is short; a text of one chunk is judged whole.
    starts = range(0, max(1, len(text) // rules.chunk_bytes) * rules.chunk_bytes, rules.chunk_bytes)
    chunks = [text[a : a + rules.chunk_bytes] if a != starts[-1] else text[a:] for a in starts] if len(starts) > 1 else []
    bad = sum(not in_band(len(c), len(packer.compress(c)), rules.bands) for c in chunks)
    return {
        "n_words": len(words),
        "word_chars": int((inked > -65).sum()),  # all bytes but those that continue a character
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "ratio": len(text) / packed,
        "bad_chunks": bad,
        "kept": not failed and in_band(len(text), packed, rules.bands) and bad <= rules.max_bad_chunks * len(chunks),
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, bad_chunks long, kept boolean"
ARROW_MEASURES = pa.struct([(name, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind]) for name, kind in map(str.split, MEASURES.split(", "))])


def measures(text: Column, rules: Rules = Rules()) -> Column:
    """A struct of the counts and the verdict (`kept`) of each text.

    Null counts as an empty text, which has no words and fails. Texts of any length are
    measured whole.
    """

    @F.arrow_udf(MEASURES)
    def run(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=rules.level)
        return pa.array([measure(x.as_py(), rules, packer) for x in texts], ARROW_MEASURES)

    return run(text.cast("binary"))


def keep_passing(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of `docs` whose text passes the rules, all columns and repeats kept."""
    return docs.where(measures(docs[text_col], rules)["kept"])
