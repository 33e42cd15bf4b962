"""Near-duplicate groups, quality rules, source mix, benchmark leaks and
language-model scores against plain versions over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from finpanel.llm.backoff_scores import backoff_scores
from finpanel.llm.compression_rules import keep_passing, measures
from finpanel.llm.decontamination import benchmark_matches, drop_contaminated
from finpanel.llm.simhash_dedup import drop_near_duplicates, near_duplicates, near_links
from finpanel.llm.source_mix import apportion, mix, mixed_documents

SCHEMA = "doc_id long, source string, text string, n_chars int, fingerprint string, size string"


def made_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(words))


def made_rows() -> list[tuple]:
    """Texts with copies, near copies, nulls, blanks, a repeated row and null ids."""
    rng = random.Random(5)
    texts = [made_text(rng, rng.randint(60, 300)) for _ in range(40)]
    texts += texts[:12] + [t + " end" for t in texts[:6]] + [texts[0].upper(), None, "", " \n\t", "one", "two words", texts[3] * 40]
    rows = [(i, "abc"[i * i % 3] if i % 7 else None, t, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "a", texts[5], 1, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points: list[tuple[int, int]], radius: int) -> dict[int, int]:
    group = {i: i for i, _ in points}
    changed = True
    while changed:
        changed = False
        for a, x in points:
            for b, y in points:
                if (x ^ y).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_comparing_all_pairs(docs):
    found = near_duplicates(docs).where("id is not null").collect()
    points = [(i, plain_fingerprint(t)) for i, _, t, *_ in made_rows() if i is not None]
    assert len(found) == len(points)
    assert {r["id"]: r["fingerprint"] & (1 << 64) - 1 for r in found} == dict(points)
    assert {r["id"]: r["component_id"] for r in found} == plain_groups(points, 2)


def test_links_hold_groups_together_over_many_shards(spark):
    """Clustered made-up fingerprints, dealt to shards of a few points each."""
    rng = random.Random(8)
    centres = [rng.getrandbits(63) for _ in range(30)]
    points = [(i, rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3)))) for i in range(400)]
    points = [(i, f) for f, i in {f: i for i, f in points}.items()]
    links = near_links(spark.createDataFrame(points, "id long, fingerprint long"), 2, shard_points=25).collect()
    group = {i: i for i, _ in points}
    for _ in range(len(points)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == plain_groups(points, 2)


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    points = [(i, plain_fingerprint(t)) for i, _, t, *_ in made_rows() if i is not None]
    assert {r["doc_id"] for r in kept.where("doc_id is not null").collect()} == set(plain_groups(points, 2).values())
    assert drop_near_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0


def test_quality_counts_and_verdicts(spark, docs, no_docs):
    texts = {
        "varied": made_text(random.Random(2), 200),
        "same line": "buy this very fine thing now\n" * 60,
        "short": "# a | b",
        "null": None,
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r["name"]: r["m"] for r in rows.select("name", measures(F.col("text")).alias("m")).collect()}
    assert {k: m["kept"] for k, m in found.items()} == {"varied": True, "same line": False, "short": False, "null": False}
    assert (found["same line"]["n_dup_lines"], found["same line"]["n_repeat_words"]) == (59, 360)
    assert (found["short"]["n_words"], found["short"]["word_chars"], found["short"]["n_symbols"]) == (4, 4, 2)
    assert found["null"]["n_words"] == 0 and found["null"]["base_failed"]
    assert keep_passing(docs).columns == docs.columns and keep_passing(no_docs).count() == 0


def test_apportionment_takes_the_highest_quotients():
    rng = random.Random(3)
    for _ in range(50):
        weights, seats = [rng.choice([0, 1, 2, 5, 7.5]) for _ in range(5)], rng.randint(0, 40)
        given = [0] * 5
        for _ in range(seats if sum(weights) else 0):
            best = max(range(5), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))
            given[best] += 1
        assert apportion(weights, seats) == given


def test_mix_comes_near_its_targets(docs, no_docs):
    found = mix(docs).select("source", "_mix.*").collect()
    assert len(found) == docs.count()
    taken, targets = Counter(), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in found))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + 1
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in rows.collect()) == sum(taken.values())
    assert mix(no_docs).count() == mixed_documents(no_docs).count() == 0


def test_leaked_items_are_found_and_their_documents_go(spark, docs, no_docs):
    rng = random.Random(9)
    items = [made_text(rng, 30) for _ in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    leaks = [(900 + i, "a", f"{made_text(rng, 80)} {t.upper()}, {made_text(rng, 50)}", 1, "", "") for i, t in enumerate(items)]
    both = docs.union(spark.createDataFrame(leaks, SCHEMA))
    found = benchmark_matches(both, benchmark).select("id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(900 + i, i) for i in range(5)]
    kept = drop_contaminated(both, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert benchmark_matches(no_docs, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_only_texts_that_may_hold_an_item_are_shuffled(spark, docs):
    """Also where nothing is small enough to be broadcast by itself."""
    benchmark = spark.createDataFrame([(1, made_text(random.Random(9), 30))], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = benchmark_matches(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search("BroadcastHashJoin .*LeftSemi", plan)


def plain_similarity(text: str, item: str) -> float:
    """The highest similarity with `item` of all windows as long as it."""

    def runs(words: list[str]) -> set[str]:
        return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    def weight(found: set[str]) -> int:
        return sum(map(len, found))

    words, wanted = text.split(), item.split()
    windows = [runs(words[i : i + len(wanted)]) for i in range(len(words))]
    return max(weight(w & runs(wanted)) / weight(w | runs(wanted)) for w in windows)


def test_items_cut_short_or_continued_differently_are_found(spark):
    """Made-up items in documents, with other words at their start, their end, both or in the middle."""
    rng = random.Random(12)
    items = [made_text(rng, rng.randint(25, 60)) for _ in range(40)]
    texts = []
    for item in items:
        words = item.split()
        for first, last in [(0, 3), (0, 5), (3, 0), (5, 0), (2, 2), (3, 3)]:
            kept = " ".join(words[first : len(words) - last])
            texts.append(f"{made_text(rng, 20 + first)} {kept} {made_text(rng, 20 + last)}")
        half = len(words) // 2
        texts.append(" ".join([*words[:half], "inserted", *words[half:]]))
        texts.append(" ".join([*words[half:], *words[:half], *words[half:]]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_matches(rows, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    best = {(i, i // 8): plain_similarity(t, items[i // 8]) for i, t in enumerate(texts)}
    expected = {k: s for k, s in best.items() if s >= 0.8}
    assert len(expected) > 150
    assert {(r["id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(expected)


def test_rows_without_an_id_go_by_their_own_text(spark):
    item = made_text(random.Random(3), 30)
    rows = spark.createDataFrame([(None, f"see {item} here"), (None, "other words"), (None, None), (1, item), (1, "shares the id"), (2, "stays")], "doc_id long, text string")
    kept = drop_contaminated(rows, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "other words"), (None, None), (2, "stays")}


def counted_score(bags: list[list[str]], own: int, order: int) -> float:
    """The score of one text, by counting the n-grams of all others."""
    others = Counter(tuple(b[i : i + n]) for j, b in enumerate(bags) if j != own for n in range(1, order + 1) for i in range(len(b) - n + 1))
    words, score = bags[own], 0.0
    for end in range(1, len(words) + 1):
        for n in range(min(order, end), 0, -1):
            gram = tuple(words[end - n : end])
            if n == 1:
                score += math.log(max(others[gram], 1) / sum(map(len, bags)))
            elif others[gram]:
                score += math.log(others[gram] / others[gram[:-1]])
                break
            else:
                score += math.log(0.4)
    return score


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_counting_all_other_documents(spark, no_docs, order):
    rng = random.Random(order)
    texts = ["a b a c", "A b d", "b a b a b", "zz", None, "", " \t\n", "a b a c", "\x0b a\x0cb  ", "\u00e9 \u00c9 a", "x" * 100_000]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 9, 60]))) for _ in range(40)] + [" ".join(rng.choices("abcdefgh", k=3000))]
    bags = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in backoff_scores(rows, order=order, block_bytes=20_000).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(bags):
        assert found[i]["n_words"] == len(words)
        assert found[i]["log_score"] == pytest.approx(counted_score(bags, i, order), abs=1e-6), texts[i]
    assert backoff_scores(no_docs, order=order).count() == 0


def test_measuring_the_mix_moves_no_text(spark):
    """What the shuffles carry when only the mix is asked for."""
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    carried, todo = [], [mix(docs).select("doc_id", "_mix.taken")._jdf.queryExecution().executedPlan().initialPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            carried.append(node.output().mkString(" "))
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert len(carried) >= 3 and not any("text#" in x for x in carried)
