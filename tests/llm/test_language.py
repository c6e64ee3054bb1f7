"""Language detection: held-out accuracy, the order of fallbacks, and odd rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from easel.llm import language
from easel.llm.staging import Stages

TRAINING = [("the cat and the dog", "en"), ("the house", "en"), ("der hund und die katze", "de"), ("das haus", "de"), (None, "en"), ("?", None)]


def model(spark, rows=TRAINING):
    stages = Stages(spark, "language")
    return language.fit(spark.createDataFrame(rows, "text string, lang string"), stages), stages


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = language.document_languages(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    both = found.join(docs, "doc_id").cache()
    assert both.count() == docs.count()
    held_out = both.where("held_out AND lang IS NOT NULL")
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count() > 100
    assert both.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_known_words_count_by_frequency(spark):
    fitted, _ = model(spark)
    scores = {r.word: dict(zip(fitted.languages, r.scores, strict=True)) for r in fitted.words.collect()}
    assert math.isclose(scores["the"]["en"], math.log(3 / 7 + 1 / 14)) and math.isclose(scores["the"]["de"], math.log(1 / 14))


def test_unknown_words_fall_back_to_ngrams(spark):
    docs = spark.createDataFrame([(1, "hunde"), (2, "dogs"), (3, "the"), (4, "КОТ")], "doc_id long, text string")
    expected = None
    fitted, stages = model(spark)
    words = fitted.common
    for common in (0, 3, len(words)):  # the split into common and other words must not show
        fitted.common = words.slice(0, common)
        found = {r.doc_id: (r.language, round(r.score, 9)) for r in language.detect(docs, fitted, stages).collect()}
        assert {k: v[0] for k, v in found.items() if k < 4} == {1: "de", 2: "en", 3: "en"}
        assert found[4][0] in fitted.languages
        expected = expected or found
        assert found == expected


def test_odd_rows(spark):
    fitted, stages = model(spark)
    rows = [(1, None), (2, ""), (3, "12 _ ?"), (None, "das haus"), (5, "the cat"), (5, "the cat"), (6, "der " * 300_000)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, score int, words int")
    found = sorted(((r.doc_id, r.language) for r in language.detect(docs, fitted, stages).collect()), key=str)
    assert found == [(1, "und"), (2, "und"), (3, "und"), (5, "en"), (5, "en"), (6, "de"), (None, "de")]
    assert language.detect(docs.where("false"), fitted, stages).collect() == []


def test_nothing_to_learn_from(spark):
    fitted, stages = model(spark, [(None, "en"), ("text", None)])
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [tuple(r) for r in language.detect(docs, fitted, stages).collect()] == [(1, "und", 0.0)]
