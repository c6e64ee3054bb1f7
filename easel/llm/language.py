"""The language of a text, by its words first and by ever shorter character n-grams after.

A word that the training texts hold counts by the logarithm of its frequency in each language.
Any other word counts by its longest character n-grams that they hold.  A text's language is
the one in which its words are likeliest together.

Every word of every training text is counted.  Only the ``COMMON`` most frequent words and
n-grams travel to the tasks that read the texts; the words beyond them, few in any text, are
joined to their scores, so a vocabulary of any size serves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.staging import Stages
from easel.llm.words import by_size
from easel.session import table_path

COMMON = 1 << 18
#: Longer words stay out of the common ones, which bounds their size.
COMMON_LETTERS = 40
#: Longest n-gram; a word's edges count as characters.
LONGEST = 4
UNKNOWN = "und"
#: Bytes of text, and different n-grams, that a task holds at a time.
TEXT_BYTES = 1 << 23
HELD = 200_000


@dataclass
class Model:
    """Log frequencies in each of ``languages``: of all words, and of the common words and n-grams."""

    languages: list[str]
    words: DataFrame
    common: pa.Table
    grams: dict[str, np.ndarray]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of letters in lower case, and the text that each stands in."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    lists = pc.ascii_split_whitespace(spaced)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.not_equal(words, "")
    return words.filter(full), text.filter(full).to_numpy()


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in by_size([batch], limit=TEXT_BYTES):
            words, text = _words(piece["text"])
            table = pa.table({"word": words, "lang": piece["lang"].take(pa.array(text))})
            yield from table.group_by(["word", "lang"]).aggregate([([], "count_all")]).rename_columns(["word", "lang", "n"]).combine_chunks().to_batches()


def _grams(word: str, size: int) -> list[str]:
    edged = f" {word} "
    return [edged[i : i + size] for i in range(len(edged) - size + 1)] if size > 1 else list(word)


def _counted_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def out() -> pa.RecordBatch:
        grams, langs = zip(*counts, strict=True) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(langs, pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "lang", "n"])

    for batch in batches:
        for word, lang, n in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            for size in range(1, LONGEST + 1):
                for gram in _grams(word, size):
                    counts[gram, lang] += n
            if len(counts) > HELD:
                yield out()
                counts.clear()
    yield out()


def _frequencies(counts: DataFrame, key: str, totals: dict[str, float]) -> DataFrame:
    """Per key, the log of its share in each language, never below one in all that was counted."""
    least = 1.0 / max(1.0, sum(totals.values()))
    share = lambda lang, total: F.log(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) / F.lit(total) + F.lit(least))
    return counts.groupBy(key).agg(F.sum("n").alias("n"), F.array(*[share(k, v) for k, v in totals.items()]).cast("array<double>").alias("scores"))


def fit(docs: DataFrame, stages: Stages) -> Model:
    """Counts of all words and n-grams of ``docs`` (text, lang); rows with a null are left out."""
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = stages.save(known.mapInArrow(_counted_words, "word string, lang string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: float(r["n"]) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    words = stages.save(_frequencies(counts, "word", totals))
    grams = counts.mapInArrow(_counted_grams, "gram string, lang string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    most = lambda df, key: df.orderBy(F.desc("n"), key).limit(COMMON).select(key, "scores").toArrow()
    common = most(_frequencies(grams, "gram", totals), "gram")
    return Model(list(totals), words, most(words.where(F.length("word") <= COMMON_LETTERS), "word"),
                 dict(zip(common["gram"].to_pylist(), _matrix(common["scores"], len(totals)), strict=True)))


def _matrix(scores: pa.ChunkedArray | pa.Array, languages: int) -> np.ndarray:
    flat = pc.list_flatten(scores)
    return flat.to_numpy(**({} if isinstance(flat, pa.ChunkedArray) else {"zero_copy_only": False})).reshape(-1, max(languages, 1))


def _scored(common: pa.Table, languages: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the common words' scores of every text and lists its other words."""
    known, table = common["word"].combine_chunks(), _matrix(common["scores"], languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_size([batch], limit=TEXT_BYTES):
                words, text = _words(piece["text"])
                at = pc.fill_null(pc.index_in(words, known), -1).to_numpy()
                rare, size = at < 0, piece.num_rows
                sums = np.stack([np.bincount(text[~rare], table[at[~rare], i], size) for i in range(languages)], axis=1)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=size))])
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"], piece["_row"], pa.array(np.bincount(text, minlength=size)),
                    pa.array(list(sums), pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(rare)))],
                    ["doc_id", "row", "words", "sums", "rest"])

    return run


def _with_grams(grams: dict[str, np.ndarray], languages: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives words without scores those of their longest known n-grams, on average."""
    nothing = np.zeros(languages)

    def score(word: str) -> np.ndarray:
        for size in range(LONGEST, 0, -1):
            found = [grams[g] for g in _grams(word, size) if g in grams]
            if found:
                return sum(found) / len(found)
        return nothing

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, new = np.zeros((batch.num_rows, languages)), pc.is_null(batch["scores"]).to_numpy(zero_copy_only=False)
            scores[~new] = _matrix(batch["scores"].filter(pa.array(~new)), languages)
            for i in np.flatnonzero(new):
                scores[i] = score(batch["word"][i].as_py())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(list(scores), pa.list_(pa.float64()))], ["row", "scores"])

    return run


def _each(languages: int, of: Callable[[int], Column]) -> Column:
    return F.array(*[of(i) for i in range(languages)])


def detect(docs: DataFrame, model: Model, stages: Stages) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text), with its share of the likelihood.

    Returns doc_id, language and score (0 to 1), one row for every input row; other columns are
    ignored.  A null text, or one without a letter, is ``und`` with score 0, and so is every
    text if the model knows no language.  Of equally likely languages the one with more
    training words is taken.
    """
    n = len(model.languages)
    if not n:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    layout = "row long, words long, sums array<double>, rest array<string>"
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    read = stages.save(texts.mapInArrow(_scored(model.common, n), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {layout}"))

    rare = read.select("row", F.explode("rest").alias("word")).join(model.words.select("word", "scores"), "word", "left")
    more = rare.select("row", "word", "scores").mapInArrow(_with_grams(model.grams, n), "row long, scores array<double>").groupBy("row").agg(
        _each(n, lambda i: F.sum(F.col("scores")[i])).alias("more"))
    both = read.join(more, "row", "left")
    both = both.withColumn("sums", F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b)))
    best = F.array_max("sums")
    language = F.array(*map(F.lit, model.languages))[F.array_position("sums", best).cast("int") - 1]
    share = 1 / F.aggregate(F.transform("sums", lambda s: F.exp(s - best)), F.lit(0.0), lambda a, b: a + b)
    return both.select(
        "doc_id", F.when(F.col("words") > 0, language).otherwise(F.lit(UNKNOWN)).alias("language"),
        F.when(F.col("words") > 0, share).otherwise(F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    stages = Stages(spark, "language")
    found = detect(docs, fit(docs.where(~held_out), stages), stages)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
