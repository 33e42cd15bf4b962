"""Exact copies, the audit of filter orders and spelling variants against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finpanel.llm.exact_dedup import exact_groups
from finpanel.llm.filter_audit import audit_documents, removal_intervals
from finpanel.llm.position_index import PositionIndex
from finpanel.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, hash string, id string, part string, n long"
LABELS = "doc_id long, quality int, toxic int"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_rows() -> list[tuple]:
    """Made-up texts with copies, other cases, nulls, a very long text, a repeated row and a null id."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Alpha", "beta", "É#t", "Ärger", "gamma1", "DELTA", "ok"], k=rng.choice([1, 3, 120, 150]))) for _ in range(30)]
    texts += [" ".join(f"word{rng.randint(0, 10_000)}" for _ in range(n)) for n in (99, 100, 130, 50_000)]
    texts += texts[:10] + texts[30:32] + [texts[0].upper(), "É", "é", None, "", " ", None]
    rows = [(i, t, rng.choice(["en", "de", "", None]), "x", "y", "z", 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[2], "en", None, None, None, None), (None, "alone", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(4)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hash_digits", [32, 1])
def test_copies_are_those_with_equal_text(docs, keep, hash_digits):
    """A hash of one digit makes many different texts collide."""
    groups = defaultdict(list)
    for i, text, *_ in made_rows():
        groups[lowered(text)].append(i)
    expected = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep_id = (min(known) if keep == "smallest" else max(known)) if known else None
        expected += [(i, keep_id, len(ids), i == keep_id, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_groups(docs, keep=keep, content_hash=lambda text: F.substring(F.md5(text), 1, hash_digits))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_groups(none).count() == 0
    assert audit_documents(none, spark.createDataFrame([], LABELS)).count() == 0
    assert spelling_variants(none).count() == 0


def plain_failures(rows: list[tuple]) -> list[set[str]]:
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(least.get(text or "", i), i)
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i != least.get(text),
        }
        found.append({k for k, v in tests.items() if v})
    return found


def test_audit_matches_running_every_order(spark, docs):
    rows = made_rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 3)] + [(3, 0, 1)]
    quality, toxic = defaultdict(int), defaultdict(int)
    for i, q, t in labels:
        quality[i], toxic[i] = max(quality[i], q), max(toxic[i], t)
    # The only text without an id is no copy of another.
    failures = [f - {"E"} if row[0] is None and row[1] == "alone" else f for row, f in zip(rows, plain_failures(rows), strict=True)]
    expected, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failures, strict=True) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                failing = [f for _, f in own if name in f]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), failing.count({name}), sum(quality[i] for i, _ in gone), sum(toxic[i] for i, _ in gone)]
    found = audit_documents(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(expected) == 600 * 3
    for r in found:
        assert list(r[3:9]) == expected[tuple(r[:3])], r
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]


def test_each_order_removes_a_row_once():
    for mask in range(1, 8):
        ranks = [rank for m, _, first, end in removal_intervals(3) if m == mask for rank in range(first, end)]
        assert sorted(ranks) == list(range(6))


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes `b` of `a`."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_index_finds_all_pairs_once():
    """Made-up words over two letters, so that runs of one letter can lose any of theirs."""
    rng = random.Random(1)
    for size in (2, 3, 6, 7, 9):
        words = sorted({"".join(rng.choices("ab" if size > 3 else "abc", k=size - rng.randint(0, 1))) for _ in range(150)})
        found = Counter()
        for front in (True, False):
            a, b = PositionIndex(np.array(words, object), size, front).pairs()
            found.update(zip((words[i] for i in a), (words[i] for i in b), strict=True))
        expected = {(a, b) for a in words for b in words if near(a, b) and max(len(a), len(b)) == size}
        assert found == Counter(expected)


def test_variants_match_comparing_all_words(spark):
    """Made-up words and misspellings of them; ties, chains of forms, accents and a null text."""
    rng = random.Random(9)
    counts = {"received": 700, "receivd": 100, "recevd": 7, "recieved": 5, "größere": 60, "grössere": 6, "größer": 12, "unrelated": 9, "tables": 30, "cables": 30, "fables": 6, "seldom": 4, "a" * 3_000: 6, "a" * 2_999 + "b": 40}
    words = [w for w, n in counts.items() for _ in range(n)] + ["short"] * 50
    rng.shuffle(words)
    texts = [" ".join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in words[i : i + 40]) for i in range(0, len(words), 40)]
    docs = spark.createDataFrame([(t, "w", 1) for t in [*texts, None, "", "123 -- 456"]], "text string, word string, n int")

    known = {w: n for w, n in counts.items() if n >= 5}
    expected = {}
    for word, n in known.items():
        around = sorted((-known[w], w) for w in known if near(w, word))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        expected[word] = [form, n, len(around), known.get(form)]
    for word in expected:
        root = word
        while expected[root][0]:
            root = expected[root][0]
        expected[word].insert(1, root)
    assert expected["recevd"][:2] == ["receivd", "received"]
    assert {r["word"]: list(r[1:]) for r in spelling_variants(docs).collect()} == expected
