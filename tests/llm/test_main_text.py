"""Main text of made-up pages, with and without an article element."""

from __future__ import annotations

import random
import time

import pytest

from finpanel.llm.main_text import best_stretch, extracted, main_text, tag_costs

STORY = " ".join(["The quick story goes on, with many words in it."] * 8)
TEASER = "<article><h2>Next</h2><p>Read this short teaser about something else that we wrote on another page of this site.</p></article>"


def test_stretch_is_the_best_of_all_stretches():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-4.0, -1.0, -0.5, 0.0, 1.0, 3.0]) for _ in range(rng.randint(0, 25))]
        first, end = best_stretch(scores)
        assert sum(scores[first:end]) == max([0.0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])


@pytest.mark.parametrize("costs", [{}, {"article": 3.0, "div": 2.0, "p": 0.5}])
@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<div class="menu"><a>Home</a></div><div class="post"><h1>Title</h1><p>{STORY}</p><p>{STORY}</p></div>{TEASER}', f"Title\n\n{STORY}\n\n{STORY}"),
        (f'{TEASER}<div class="post"><p>{STORY}</p><p>{STORY}</p></div>', f"{STORY}\n\n{STORY}"),
        (f'<article><p>{STORY}</p><div class="share-holders"><p>{STORY}</p></div><div class="share-buttons">Tweet</div></article>', f"{STORY}\n\n{STORY}"),
        (f'<article><p>{STORY}</p><div class="reader-comments"><p>{STORY}</p></div></article><p>{STORY[:40]}</p>', STORY),
        (f"<div class=page><ul class=nav><li>a<li>b</ul><h1>Title</h1><p>{STORY}</p><div class=foot>Call us by phone</div></div>", f"Title\n\n{STORY}"),
        (f"<p>{STORY}<br>caf&eacute; &amp;\n more</p>", f"{STORY} café & more"),
        ("", ""),
        ("<p> </p>", ""),
    ],
)
def test_pages(page, text, costs):
    assert main_text(f"<html><head><title>x</title></head><body>{page}</body></html>", costs) == text


def test_stray_end_tags_cost_linear_time():
    began = time.process_time()
    assert main_text("<div>" * 20_000 + STORY + "</span>" * 20_000, {}) == STORY
    assert time.process_time() - began < 10


def test_tables(spark):
    """A null page, an empty one, repeated rows and clashing columns; no page at all."""
    page = f"<body><nav>a</nav><article><p>{STORY}</p></article></body>"
    pages = spark.createDataFrame([(1, page, "x"), (1, page, "x"), (2, None, "y"), (3, "", "z")], "page_id long, html string, text string")
    costs = tag_costs(pages)
    assert costs["nav"] > costs["p"]
    found = pages.select("page_id", extracted(pages["html"], costs).alias("main")).collect()
    assert sorted((r["page_id"], r["main"]) for r in found) == [(1, STORY), (1, STORY), (2, ""), (3, "")]
    none = pages.limit(0)
    assert tag_costs(none) == {} and none.select(extracted(none["html"], {})).count() == 0
