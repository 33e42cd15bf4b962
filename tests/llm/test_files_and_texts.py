"""Token files, archives, conversations, page texts, surrogates and the whole
pipeline over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finpanel.llm import reply_trees
from finpanel.llm.main_text import main_text
from finpanel.llm.pair_grammar import Segment, pack
from finpanel.llm.queries import tokenizer_file
from finpanel.llm.surrogates import replace_personal_data
from finpanel.llm.token_files import WordEncoder, read_token_files, write_token_files
from finpanel.llm.warc_bundles import read_bundles, read_record, write_bundles

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder is named")


def test_segments_give_back_every_document():
    rng = np.random.default_rng(4)
    texts = [np.append(rng.integers(2, 9, n), 1) for n in [0, 1, 2, 700, 0, 60, 3]] + [np.array([5] * 999 + [1])]
    data = pack(np.arange(len(texts)), np.concatenate(texts), np.cumsum([len(t) for t in texts]), 10, 1)
    segment = Segment(data)
    assert len(segment.rules) and len(segment.packed) < sum(map(len, texts))
    for i in reversed(range(len(texts))):
        assert segment.document(i).tolist() == texts[i].tolist() and segment.length(i) == len(texts[i])


@needs_tokenizer
def test_repeated_words_are_looked_up_once():
    """Made-up texts with outer white space, without words, and with a byte that is no character."""

    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    texts = [b" so it goes\n", b"", None, b"\t \n", "Stra\u00dfe 12, it's  \u041c\u0438\u0440 \u4e16".encode(), b"so \xff it"] * 20
    encoder, plain = WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    encoder.words = Counted(encoder.words)
    ids, ends = encoder.encode(pa.array(texts, pa.binary()), 1)
    wanted = [[*plain.encode((t or b"").decode("utf-8", "replace"), add_special_tokens=False).ids, 1] for t in texts]
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == wanted
    assert encoder.words.lookups <= len(encoder.words)


@needs_tokenizer
def test_token_files_hold_what_the_tokenizer_gives(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["River", "stone,", "don't", "naïve", "42%", "x\ty", "\n"], k=rng.randint(0, 60))) for _ in range(30)] + [None, "", "  ", "long word " * 5000]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    found = read_token_files(write_token_files(docs, tokenizer_file(), 1, segment_ids=500)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    assert len(found) == len(rows)
    for r, (doc_id, text, _) in zip(found, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), tokenizer_file(), 1)).count() == 0


def test_archives_hold_every_page_once(spark):
    big = "<p>é" + "words and more " * 90
    rows = [(1, "u1", big), (2, "u2", "small"), (3, None, "small"), (4, "u4", None), (5, "u5", big), (6, "u6", big), (7, "u7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = write_bundles(pages, frame_bytes=2000)
    found = {r["page_id"]: r for r in read_bundles(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        refers_to = 6 if page_id in (1, 5) else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
    place = index.where("page_id = 6").first()
    assert big.encode() in read_record(place["path"], place["frame"], place["offset"], place["length"])
    assert read_bundles(write_bundles(pages.limit(0))).count() == 0


def test_formatted_turns_read_back_exactly():
    """Made-up chat turns full of control strings."""
    rng = random.Random(7)
    parts = ["\\", "#", "### ", "</turn>", "\n", ": ", "assistant", "<", "/", "é"]
    for _ in range(300):
        turns = [{"role": rng.choice(["user", "assistant", "a:b"]), "text": "".join(rng.choices(parts, k=rng.randint(0, 12)))} for _ in range(4)]
        made = reply_trees.format_turns(turns)
        assert reply_trees.parse_turns(made["formatted"]) == [(t["role"], t["text"]) for t in turns]
        spans = [reply_trees.unescape(made["formatted"][s["start"] : s["stop"]]) for s in made["loss_spans"]]
        assert spans == [t["text"] for t in turns if t["role"] == "assistant"]


def test_best_branches_of_a_reply_tree(spark):
    """A made-up tree of replies with two branches, a missing parent and a circle."""
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 1.0, "assistant", "a"), (1, 3, 1, 5.0, "assistant", "b"), (1, 4, 2, 9.0, "user", "c"),
            (1, 5, 99, None, "user", None), (1, 6, 7, 50.0, "user", "x"), (1, 7, 6, 50.0, "user", "y")]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double, role string, text string")
    found = [[t for _, t in reply_trees.parse_turns(r["formatted"])] for r in reply_trees.conversations(messages, most=9).collect()]
    assert sorted(found) == [[""], ["q", "a", "c"], ["q", "b"]]
    best = reply_trees.conversations(messages).collect()
    assert [[t for _, t in reply_trees.parse_turns(r["formatted"])] for r in best] == [["q", "a", "c"]]
    assert reply_trees.conversations(messages.limit(0)).count() == 0


def test_main_text_is_the_article_only():
    page = (
        "<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a href=/>Home</a> <a>News</a></nav>"
        "<div><article><h1>A &amp; B</h1><p>First  block\n of <b>text</b>.</p><ul><li>one item</li></ul></article></div>"
        "<div class='comments'><p>Nice read, I liked all of it very much indeed.</p></div><footer>Terms</footer></body></html>"
    )
    assert main_text(page, {}) == "A & B\n\nFirst block of text.\n\none item"
    assert main_text(None, {}) == main_text("", {}) == main_text("<p></p>", {}) == ""


def test_surrogates_keep_type_and_coreference(spark):
    """Made-up persons and addresses."""
    texts = ["Write to ann@firm.example or Mrs. Ann Bell.", "ann@firm.example, bob@firm.example", None, "", "nothing here", "Mrs. Ann Bell met Mr. Carl Dorn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("value", F.lit("clash"))
    found = [r for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    mails = [re.findall(r"[\w.+-]+@[\w.-]+\w", r["text"] or "") for r in found]
    assert mails[0][0] == mails[1][0] != mails[1][1] and not {"ann@firm.example", "bob@firm.example"} & {m for x in mails for m in x}
    name = re.search(r"or (Mrs\. \w+ \w+)\.", found[0]["text"])[1]
    assert found[5]["text"].startswith(name + " met Mr. ") and "Bell" not in name
    assert [r["text"] for r in found[2:5]] == texts[2:5] and [r["n_replaced"] for r in found[2:5]] == [0, 0, 0]
    again = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert again == found and replace_personal_data(docs.limit(0), "key").count() == 0


def test_phone_numbers_of_all_formats_are_replaced(spark):
    """Made-up phone numbers, and numbers that are none."""
    phones = ["+14155552671", "+49 30 12345678", "030 1234567", "+33 6 12 34 56 78", "+1 (017) 555-7713", "030/1234567", "+49 (0)30 1234567", "(030) 123 45 67", "0301234567", "415-555-2671", "555-1234"]
    others = ["100 200 300 400", "4000 1234 5678 9011", "0.123456789", "01/02/2024 10:30", "1234567", "12 34 56", "2024-01-15", "1.234.567"]
    docs = spark.createDataFrame(list(enumerate(f"Call {x}, now" for x in phones + others)), "doc_id long, text string")
    found = [r for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert [r["n_replaced"] for r in found] == [1] * len(phones) + [0] * len(others)
    for phone, r in zip(phones, found, strict=False):
        new = r["text"].removeprefix("Call ").removesuffix(", now")
        assert new != phone and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone)
    assert found[0]["text"].startswith("Call +1") and found[1]["text"].startswith("Call +49 ") and found[2]["text"].startswith("Call 0")


def test_card_numbers_keep_their_check_sum(spark):
    """Made-up card numbers; only those with a right check sum are taken for such."""
    docs = spark.createDataFrame([(1, "Paid by 4539 1488 0343 6467.", 5), (2, "Paid by 4539148803436467.", 5), (3, "Order 4539 1488 0343 6468.", 5)], "doc_id long, text string, n_replaced int")
    found = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in found] == [1, 1, 0] and found[0].asDict().keys() == {"doc_id", "text", "n_replaced"}
    for r in found[:2]:
        digits = [int(c) for c in r["text"] if c.isdigit()][::-1]
        assert len(digits) == 16 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        assert not r["text"].endswith("6467.") or "4539" not in r["text"]


def test_people_without_a_title_are_found_by_their_given_names(spark):
    """Made-up sentences about people with and without common given names."""
    given = "Anna Maria John Peter Jürgen Laura Thomas Elena Pierre Carlos Иван Ольга Susan Kevin Nancy Zyra Oberon".split()
    texts = [f"Yesterday {g} {'Ветров' if g[0] > 'z' else 'Holloway'} lived at the corner." for g in given] + ["Mr. Smith met Anna Smith", "Then Paris Hotels opened. Will Power helps."]
    found = [r["text"] for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    missed = [g for g, old, new in zip(given, texts, found) if old == new]
    assert missed == ["Zyra", "Oberon"]
    assert not re.search("Smith|Anna", found[-2]) and found[-1] == texts[-1]


def test_different_given_names_get_different_surrogates(spark):
    """Made-up persons with more given names than there are simple surrogates, some of them surrogates themselves."""
    given = "Ada Clara Elena Greta Ines Julia Laura Marta Nora Olivia Paula Rosa Sara Tessa Vera Zoe Anna Berta Doris Edith Frida Gerda Hilda Irma".split()
    docs = spark.createDataFrame([(i, f"Mrs. {g} Bell") for i, g in enumerate(given * 2)], "doc_id long, text string")
    found = [r["text"].split()[1] for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert found[: len(given)] == found[len(given) :] and len(set(found)) == len(given) and not set(found) & set(given)


def test_people_keep_their_surrogates_wherever_a_text_names_them(spark):
    """Made-up persons."""
    texts = ["Mr. John Smith called. Smith said that John Smith's car, not Smithson's, is Smith's.", "Dr. Ada Quill and Prof. Brandt met. Quill left.", "See you.\nBest regards,\nJane Doerr", "Frau Dr. Eva Lindt. Lindt!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    given, surname = re.match(r"Mr\. (\S+) (\S+) called", found[0]).groups()
    assert found[0] == texts[0].replace("Smithson", "@").replace("John", given).replace("Smith", surname).replace("@", "Smithson") and surname != "Smith"
    assert re.fullmatch(r"Dr\. \S+ (\S+) and Prof\. \S+ met\. \1 left\.", found[1]) and re.fullmatch(r"Frau Dr\. \S+ (\S+)\. \1!", found[3])
    assert found[2].startswith("See you.\nBest regards,\n")
    assert not re.search("Quill|Brandt|Jane|Doerr|Lindt", " ".join(found))
