"""WARC archives, page text and vector search."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import page_text, vector_search, warc


def test_archives_read_back_as_one_ordered_history(spark, tmp_path):
    # Made-up pages, among them one whose text looks like the start of another record.
    pages = [(3, "http://b.example.org/x", "<p>é\r\n\r\nWARC/1.0\r\n"), (1, "http://a.example.com/y?q=1", "same"),
             (2, "http://a.example.com/Y", "same"), (9, None, None), (8, "http://a.example.com/ z", ""), (None, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "w"), records_per_file=2)
    rows = warc.read_capture_history(spark, str(tmp_path / "w"), str(tmp_path)).collect()
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    found = {r["page_id"]: r for r in rows}
    assert len(rows) == 6
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(data)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 9: 8}
    warc.write_archives(frame, str(tmp_path / "large"), min_revisit_bytes=5)
    rows = warc.read_capture_history(spark, str(tmp_path / "large"), str(tmp_path / "2")).collect()
    assert {r["record_type"] for r in rows} == {"response"}


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_loser_tree_merges(runs):
    assert list(warc.loser_tree_merge([sorted(r) for r in runs], lambda x: (x,))) == sorted(x for r in runs for x in r)


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><li>Menu</li></nav><div class='ad'>Buy"
              "</div><article><h1>Ti&amp;tle</h1><p><b>One\n two<br><p>Three</p><div class='comments'>Nice!</div></article>"
              "<footer>&copy;</footer>")
    plain = "<div>Site name</div><p>{}</p><div>All rights reserved</div>"
    pages = [(1, "http://h/a/1", marked), (2, "http://h/a/2", marked), (3, "http://g/1", plain.format("First story")),
             (4, "http://g/2", plain.format("Second story")), (5, None, None), (6, "http://single/", plain.format("Alone"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    rows = {r["page_id"]: r["text"] for r in page_text.extract_pages(frame.repartition(1)).collect()}
    assert rows[1] == rows[2] == "Ti&tle\nOne two\nThree"
    assert rows[5] == "" and rows[6] == "Site name\nAlone\nAll rights reserved"
    lines = [page_text.PageLines(pages[k][2]).lines for k in (2, 3)]
    assert page_text.main_text(lines[0], lines[1]) == "First story"


@pytest.mark.parametrize("page, text", [
    ("<main class='has-sidebar'><p>Story</p></main>", "Story"),
    ("<main class='sidebar'><p>Story</p></main>", "Story"),
    ("<article class='post ad-free'><p>Story</p></article>", "Story"),
    ("<div class='no-sidebar'><article><p>Story</p></article></div>", "Story"),
    ("<div class='wide sidebar'><p>Links</p><article><p>Story</p></article><p>Links</p></div>", "Story"),
    ("<form><header id='banner'><span class='ad'>Buy</span><main>Story</main></header></form>", "Story"),
    ("<article><p>Story</p><section id='related-work'><h2 id='notice'>Work</h2></section></article>", "Story\nWork"),
    ("<article><p>Story</p><section id='related'>Work</section><div class='big ad'>Buy</div></article>", "Story\nWork"),
    ("<article>Story <span class='ad'>Buy <b>now</b></span> goes on<form>Mail</form><div class='share'>Share", "Story\ngoes on"),
    ("<aside><article>Teaser</article></aside><div class='ad'>Buy</div><p>Story</p>", "Story"),
])
def test_layout_names_do_not_hide_articles(page, text):
    assert page_text.main_text(page_text.PageLines(page).lines, []) == text


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=12), st.lists(st.sampled_from("abc"), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    shared = [a[i] for i in sorted(page_text.shared_lines(a, b))]
    rest = iter(b)
    assert len(shared) == table[-1, -1] and all(x in rest for x in shared)


def test_top_k_equals_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 8)).round(1)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (0, [0.5] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame.filter("vec_id > 0"), frame.filter("vec_id % 50 = 0 and vec_id > 0"), str(tmp_path), k=4,
                                shard_vectors=120).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(50, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i not in (0, q)][:4]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert vector_search.top_k(frame.limit(0), frame.limit(0), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_pages_without_an_article_lose_what_their_neighbours_share(spark, monkeypatch, partitions):
    """Made-up pages of one host; the result doesn't depend on how Spark deals them out."""
    rows = [(i, f"http://h.example/p{i}", f"<body><div>Site name</div><p>Text {i}</p><p>All rights reserved</p></body>") for i in range(8)]
    rows += [(8, "http://h.example/p7x", rows[7][2])]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
        expected = {i: f"Text {min(i, 7)}" for i in range(9)}
        assert {r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()} == expected
        monkeypatch.setattr(page_text, "PAGES_PER_GROUP", 3)
        assert {r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()}.keys() == expected.keys()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_furniture_inside_an_article_goes_by_parts_of_its_class_names(spark):
    kept = '<section id="related-work"><h2>Related work</h2></section><div class="no-sidebar">Wide</div><header>Title</header>'
    gone = "".join(f'<div class="{c}">gone</div>' for c in ("ad-slot", "comment-list", "cookie-banner", "share_buttons", "related-posts x", "site-notice"))
    html = f'<body class="has-sidebar"><article class="post ad-free">{kept}{gone}<p>End</p><footer>gone</footer></article></body>'
    found = page_text.extract_pages(spark.createDataFrame([(1, None, html)], "page_id long, url string, html string")).first()
    assert found["text"] == "Related work\nWide\nTitle\nEnd"


def test_articles_are_compared_with_the_neighbours(spark):
    """Made-up pages that repeat a teaser in an element of its own, and an article that quotes its neighbour."""
    page = "<div>Site</div><article><h1>Story {}</h1><p>Quote</p></article><article><p>Read this next</p></article>"
    rows = [(i, f"http://h.example/{i}", page.format(max(i, 2))) for i in range(1, 5)]
    rows += [(5, "http://alone.example/", page.format(5))]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        1: "Story 2\nQuote", 2: "Story 2\nQuote", 3: "Story 3\nQuote", 4: "Story 4\nQuote", 5: "Story 5\nQuote\nRead this next"}
