"""Shards of near-equal size, and the main text of pages."""

from __future__ import annotations

import random
import time
import zlib

import pytest

from linkflow.llm.html_text import extract_main_text, inherit, main_text
from linkflow.llm.sharding import balanced_shards


def test_shards_are_contiguous_gapless_and_balanced(spark):
    # Made-up documents with null and repeated ids and texts; "size" and "part" clash on purpose.
    rows = [(k if k % 9 else None, "é" * (k % 50) if k % 7 else None, "x", -1) for k in range(600)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, size string, part int")
    out = balanced_shards(docs.repartition(5), 4).collect()
    assert len(out) == 620
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in out) == sorted(
        (k or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        for k, t, _, _ in rows + rows[:20])
    total = sum(r.size for r in out)
    for shard in range(4):
        own = sorted((r.slot, r.doc_id or -1, r.size) for r in out if r.shard == shard)
        assert [s for s, _, _ in own] == list(range(len(own)))
        assert [i for _, i, _ in own] == sorted(i for _, i, _ in own)
        assert abs(sum(s for _, _, s in own) - total / 4) <= 101


def test_shards_of_an_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


# Made-up pages.
LONG = "the house of the old man was on the hill and it had a view of the sea that he loved "


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p>a{{}}</style></head><body class="menu">
      <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie-notice">{LONG}</div>
      <article><header><h1>A &amp; B</h1></header><p>One.<p>{LONG}<br>and&nbsp;more
      <div class="ad"><div>Buy</div> now</div><script>var a = "</p>";</script><p>| x | y |</p></article>
      <section id="comments"><article><p>{LONG}</p></article></section>
      <aside>See also</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "\n".join(["A & B", "One.", LONG + "and more", "| x | y |"])


def test_main_text_without_an_article_element():
    page = f"""<div class="header">Site name</div><div id="sidebar">{LONG}</div>
      <div id="content"><h1>Title</h1><p>Short.</p><p>{LONG}</p><form><p>{LONG}</p></form></div>
      <div>{LONG}</div>"""
    assert main_text(page) == "\n".join(["Title", "Short.", LONG.strip()])


def test_short_blocks_follow_their_neighbours():
    page = f"<div>{LONG}</div><div>So it was.</div><div>{LONG}</div>" + "".join(
        f'<div><a href="/{k}">Link number {k}</a></div>' for k in range(5)) + "<div>Top</div>"
    assert main_text(page) == "\n".join([LONG.strip(), "So it was.", LONG.strip()])


def test_density_decides_inside_an_article():
    links = "".join(f'<a href="/{k}">Harbour {k}</a> ' for k in range(20))
    table = "north | south | east | west | " * 5
    page = f"""<article><h1>Sea</h1><p>{LONG}</p><p>{table}</p><p>{LONG}</p><p>Then he left.</p>
      <p>{LONG}<a href="/x">{LONG * 2}</a></p><p>{LONG}</p><p>Ports</p><div>{links}</div><p>All ports</p></article>"""
    kept = main_text(page).split("\n")
    assert kept == ["Sea", LONG.strip(), table.strip(), LONG.strip(), "Then he left.", (LONG * 3).strip(),
                    LONG.strip(), "Ports"]


def test_an_article_without_prose_gives_way_to_prose_outside():
    assert main_text(f"<article><h2>Teaser</h2></article><div>{LONG}</div>") == LONG.strip()
    assert main_text("<article><h2>Teaser</h2></article><div>Short.</div>") == "Teaser"


def test_open_labels_against_a_search_of_all_blocks():
    rng = random.Random(5)
    for _ in range(300):
        labels = rng.choices([True, False, None], [1, 1, 3], k=rng.randint(1, 12))
        decided = [k for k, label in enumerate(labels) if label is not None]
        expected = []
        for k in range(len(labels)):
            least = min((abs(k - other) for other in decided), default=None)
            expected.append(not decided or any(labels[other] for other in decided if abs(k - other) == least))
        assert inherit(labels) == expected


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<div>" * 100_000 + "</span>" * 70_000, "<svg>" * 200_000, "<p '>'" * 170_000,
    "<!x " * 260_000, '<div class="' * 87_000, "<p>&#" + "1" * 1_000_000])
def test_long_malformed_pages_take_little_time(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, "old"), (2, "", "old"), (None, "plain words", "old"), (4, "<p>open <b>tag &lt;", "old"),
         (4, "<p>open <b>tag &lt;", "old"), (5, "<!-- never closed", "old")],
        "page_id long, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "text", "n_chars"]
    assert [(r.text, r.n_chars) for r in out.collect()] == [
        ("", 0), ("", 0), ("plain words", 11), ("open tag <", 10), ("open tag <", 10), ("", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
