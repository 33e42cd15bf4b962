"""The corpus pipeline over made-up documents, from quality rules to token files."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder is named")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def made_text(rng: random.Random, words: int = 200) -> str:
    """Sentences of made-up words, no two of them alike."""
    found = ["".join(rng.choices("abcdeghilmnoprstu", weights=[8, 2, 3, 4, 12, 2, 3, 7, 4, 3, 7, 8, 2, 6, 6, 9, 3], k=rng.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + 12]) + "." for i in range(0, words, 12))


def write(spark, folder, rows, items) -> str:
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(12)
    clean = [made_text(rng) for _ in range(12)]
    item = made_text(rng, 24).replace("\n", " ")
    rejected = {"short": "just a few words", "repeated": "the same line again\n" * 60, "leaked": clean[0][:600] + f" {item} " + made_text(rng), "empty": "", "null": None}
    texts = [*clean, *clean[:4], clean[5].upper(), *rejected.values()]
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, made_text(rng), None, "a", 7)]
    folder = write(spark, tmp_path, rows, [(1, item), (2, None), (3, "")])

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        left.append({r[0] for r in docs.select("doc_id").collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == DOCUMENTS.replace(",", "").split()[::2]
    passing, distinct, uncontaminated, mixed, written = left
    leaked = texts.index(rejected["leaked"])
    assert passing == {*range(17), leaked, None}
    assert distinct == {*range(12), leaked, None}
    assert uncontaminated == {*range(12), None}
    assert mixed <= uncontaminated and written == mixed and len(mixed) > 6

    found = corpus_pipeline.run(spark, folder).collect()
    assert max(Counter(r["doc_id"] for r in found).values()) <= 4  # three whole passes, and one in part
    starts = sorted((r["start"], r["n_tokens"]) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:], strict=False))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [(1, "an item")])).count() == 0
