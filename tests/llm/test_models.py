"""Learned scores on held-out labels, and page texts against the marked articles."""

from __future__ import annotations

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from easel.llm import main_text, quality, toxicity


def held_out_accuracy(scores, labels, label):
    rows = scores.where("held_out").join(labels.where(f"{label} is not null"), "doc_id")
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    assert held_out_accuracy(job(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), label) >= least


def test_segments_are_maximal():
    import numpy as np

    found = toxicity.segments(np.array([0, 2, 500, 501]), np.array([3.0, 2.0, 1.0, 4.0]))
    assert [(a, b) for a, b, _ in found] == [(0, 2), (500, 501)]


def test_scores_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert [r["toxicity"] for r in scored] == [0.5, 0.5]
    assert quality.with_statistics(docs).select(quality.fit(docs, labels).score).distinct().count() == 1


def test_page_texts_equal_the_marked_articles(spark, odd):
    texts = {r["page_id"]: r["text"] for r in main_text.page_texts(spark, odd).collect()}
    for r in spark.read.parquet(f"{odd}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", r["html"] or "", re.S)
        plain = re.sub("<[^>]*>", " ", re.sub("</?b>", "", article[1])) if article else ""
        assert texts[r["page_id"]] == " ".join(html.unescape(plain).split())


def test_surroundings_of_many_kinds_go(spark, odd):
    # A made-up page without an article element.
    model = main_text.fit(spark.read.parquet(f"{odd}/pages.parquet"))
    source = (
        "<body><header>Site</header><div class=menu><a>Home</a></div><div id='content'><h1>Title</h1><p>One &amp; two, a long text that goes on.<p>Short."
        "<form><p>Your mail</form><div class='comments'><p>Nice text, thanks.</div></div><aside>Side</aside><div class='cookie-notice'>We use cookies</div>"
    )
    pages = spark.createDataFrame([(1, source), (2, None), (3, "")], "page_id long, html string")
    texts = [r["text"] for r in main_text.main_text(pages, model).orderBy("page_id").collect()]
    assert texts[1:] == ["", ""]
    assert texts[0] == "Title One & two, a long text that goes on. Short."


@pytest.mark.parametrize(("source", "text"), [
    ("<p>One <svg viewBox='0'/> two</p><p>three</p>", "One two three"),
    ("<p>One <svg><title>icon</title></svg>two <svg-icon name=x></svg-icon>three</p>", "One two three"),
    ("<p>One</p><span class='ad'>Buy <span>this</span> now</span><p>two</p>", "One two"),
    ("<div><span class='ad'><div>Buy <b>this</b> <span>and</span> that</div> now</span> One</div>", "One"),
    ("<p>One <b>bo<i>ld</i></b>ly</i></p>two", "One boldly two"),
    ("<script-note>One</script-note> two", "One two"),
])
def test_tags_are_read_whole(source, text):
    page = main_text.Page(source)
    assert page.text(main_text.hints_only(page.features())) == text


def test_deep_pages_take_linear_time():
    page = main_text.Page("<div>" * 60_000 + "end" + "</section>" * 60_000)
    assert page.text(main_text.hints_only(page.features())) == "end"
