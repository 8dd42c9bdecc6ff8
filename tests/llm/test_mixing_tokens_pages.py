"""Source mixing, tokenising and page texts."""

import os
import random

import pytest
from seqfunnel.llm import byte_bpe, mixing, page_text
from seqfunnel.llm.page_parts import Page
from tests.llm.tables import docs, odd_rows, sentence


def test_sources_reach_their_weights(spark):
    table = docs(spark, [(i, f"text {i}", "big" if i % 10 else "small") for i in range(20_000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(table, weights, copy_column="copy")
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(10_000, rel=0.05) and sizes["big"] == pytest.approx(10_000, rel=0.05)
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    assert mixed.exceptAll(mixing.mix_sources(table, weights, copy_column="copy")).count() == 0


@pytest.mark.parametrize("rows", [[], odd_rows()])
def test_mixing_bears_odd_rows(spark, rows):
    table = docs(spark, rows)
    assert mixing.mix_by_smoothed_size(spark, table).columns == table.columns
    mixing.mix_by_smoothed_size(spark, table).collect()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_tokens_equal_the_whole_text_encoded_at_once(spark):
    rng = random.Random(1)
    rows = [*odd_rows(), (7, "x" * 900), (8, sentence(rng, 400)), (9, "I'll  \n\n we're 123,456 ..." * 30)]
    ranks = byte_bpe.read_ranks()
    plain = byte_bpe.load_encoding(ranks)
    found = byte_bpe.encode_documents(spark, docs(spark, rows), ranks, chunk_chars=200, overlap_chars=50).collect()
    expected = sorted((" ".join(map(str, plain.encode_ordinary(t or ""))), (t or "").encode()) for _, t in rows)
    assert sorted((r.ids, bytes(r.decoded)) for r in found) == expected


def test_page_text(spark):
    """Unnamed boxes go once they recur on their host; the article stays whole."""
    def page(i: int) -> str:
        return (f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><div><a href='/'>Home</a>"
                f" day {i}</div><article><h1>Title &amp; {i}</h1><p>Same  <b>wo</b>rds<br>here<p>Only {i}"
                f"<form>Search</form><div class='comments'>Nice {i}</div></article><footer>&copy; us</footer>")
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(5)]
    rows += [(9, None, None), (9, "", ""), (None, "x", "<p>bare <!-- gone --> text</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_text.main_text(spark, table).collect()
    expected = [f"Title & {i} Same words here Only {i}" for i in range(5)] + ["", "", "bare text"]
    assert sorted(r.text for r in found) == sorted(expected)
    assert all(r.n_chars == len(r.text) for r in found)
    assert page_text.main_text(spark, table.limit(0)).count() == 0


@pytest.mark.parametrize("wrapped", [
    "<body class='has-sidebar'><article><p>The story</p></article>",
    "<body><div id='content-with-comments'><p>The story</p></div>",
    "<body><main class='with-sidebar'><p>The story</p></main>",
    "<body><form id='page'><div><p>The story</p></div></form>"])
def test_names_of_wrappers_do_not_drop_the_article(wrapped):
    page = Page(f"<html>{wrapped}<div class='comments'><p>A much longer comment</p></div><div class='related-posts'>"
                "<article><p>Another</p></article></div></body></html>")
    assert [text for text, _ in page.parts()] == ["The story"]


@pytest.mark.parametrize("body", [
    "<article><div class='entry-content has-sidebar'><p>The story</p></div></article>",
    "<article><section class='ad-hoc-report'><p>The</p></section><section id='related-work'><p>story</p></section></article>",
    "<article><div class='widget'><p>The story</p></div></article>",
    "<article><p>The story</p><div class='comment-list'><p>Much longer words of a reader</p></div></article>",
    "<header><p>Our shop</p></header><section><p>The</p></section><section><p>story</p></section><footer><p>us</p></footer>"])
def test_names_inside_the_article(body):
    assert " ".join(text for text, _ in Page(f"<html><body>{body}</body></html>").parts()) == "The story"


def test_only_boxes_beside_different_articles_are_template(spark):
    """Copies of one page keep their text; a menu on a tenth of the pages goes."""
    def page(i: int) -> str:
        menu = "<div><a href='/'>Home</a></div>" if i % 10 == 0 else ""
        return f"<body>{menu}<article><h1>Title {i}</h1><div><p>Story {i}.</p></div></article></body>"
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(100)]
    rows += [(i, f"https://b.example/{i}", page(1)) for i in range(100, 104)]
    rows += [(i, f"https://c.example/{i}", f"<body><section><p>One {i}.</p></section><section><p>Two {i}.</p></section>")
             for i in range(104, 110)]
    found = page_text.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = {i: f"Title {i} Story {i}." for i in range(100)} | {i: "Title 1 Story 1." for i in range(100, 104)}
    assert {r.page_id: r.text for r in found.collect()} == expected | {i: f"One {i}. Two {i}." for i in range(104, 110)}


def test_blocks_name_their_boxes_by_place():
    boxes, blocks = page_text._placed([("a", [70, 90]), ("b", [70, 90]), ("c", []), ("d", [90]), ("e", [70, 90])])
    assert boxes == [70, 90]
    assert blocks == [{"text": "a b", "boxes": [0, 1]}, {"text": "c", "boxes": []}, {"text": "d", "boxes": [1]},
                      {"text": "e", "boxes": [0, 1]}]
