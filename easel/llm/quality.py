"""Text quality as a sparse ensemble of rules, compiled into one Spark column.

A small random forest is grown over text statistics.  Every path from a root to a node is
a rule: a conjunction of thresholds.  Logistic regression with a lasso penalty then
weighs the rules and drops most of them.  The rest become a Spark expression, so scoring
needs nothing but the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.labelled import held_out, training_rows
from easel.llm.words import Words, by_size, distinct_sets, text_buffer
from easel.session import table_path

#: Each statistic of a text; shares are of its bytes or its words.
STATISTICS = ["log_words", "word_bytes", "upper", "digits", "other_letters", "symbols", "stops", "bars", "breaks", "distinct_words", "distinct_pairs", "long_words", "marked_words"]
_CLASSES = {
    "upper": range(65, 91), "digits": range(48, 58), "other_letters": range(128, 256), "symbols": b"#$%&*+/<=>@\\^_`{}~", "stops": b".,;:!?", "bars": b"|", "breaks": b"\n",
}
_MARKS = np.zeros(256, bool)
_MARKS[list(b"#$%&*+/<=>@\\^_`{}~|!?")] = True


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "_text"):
        texts = batch.column("_text")
        data, at = text_buffer(texts)
        words = Words(texts)
        size, n = np.maximum(np.diff(at), 1), np.maximum(np.diff(words.first), 1)
        per_row = lambda x, ends: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
        out = {"log_words": np.log(n), "word_bytes": per_row(words.end - words.start, words.first) / n}
        for name, members in _CLASSES.items():
            table = np.zeros(256, bool)
            table[list(members)] = True
            out[name] = per_row(table[data], at) / size
        out["distinct_words"] = np.diff(distinct_sets(words.hash, words.first)[1]) / n
        pairs, pairs_at = words.shingles(2)
        out["distinct_pairs"] = np.diff(distinct_sets(pairs, pairs_at)[1]) / np.maximum(np.diff(pairs_at), 1)
        out["long_words"] = per_row(words.end - words.start > 15, words.first) / n
        out["marked_words"] = per_row(_MARKS[words.data[words.end - 1]] if len(words.end) else words.end, words.first) / n
        values = np.stack([out[s] for s in STATISTICS], axis=1).astype(float)
        flat = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], flat], [*batch.schema.names[:-1], "statistics"])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``statistics``; a null text counts as empty."""
    rest = docs.drop("statistics")
    schema = rest.select("*", F.lit(None).cast("array<double>").alias("statistics")).schema
    return rest.withColumn("_text", F.col("text")).mapInArrow(_statistics, schema)


Rule = tuple[tuple[int, float, bool], ...]


def _paths(node, above: Rule = ()) -> Iterator[Rule]:
    """The conjunction (statistic, threshold, is_above) that leads to every node."""
    if above:
        yield above
    if node.subtreeDepth():
        split = node.split()
        test = (split.featureIndex(), split.threshold())
        yield from _paths(node.leftChild(), (*above, (*test, False)))
        yield from _paths(node.rightChild(), (*above, (*test, True)))


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for i, threshold, above in rule:
        value = F.col("statistics")[i]
        out &= (value > threshold) if above else (value <= threshold)
    return out


class RuleModel:
    """Weighted rules; ``score`` is their logistic sum as a Spark column of ``statistics``."""

    def __init__(self, intercept: float, rules: list[tuple[Rule, float]]):
        self.intercept, self.rules = intercept, rules

    @property
    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 10_000, trees: int = 12, depth: int = 3, lasso: float = 0.002) -> RuleModel:
    """Learn the rules from at most ``sample`` labelled texts.

    Without texts of both labels there is no rule, and the score is their common label,
    or one half without any.
    """
    rows = with_statistics(training_rows(docs, labels, label, sample)).select("label", "statistics")
    found = rows.toPandas()
    if found["label"].nunique() < 2:
        return RuleModel(0.0 if found.empty else (4.0 if found["label"][0] else -4.0), [])
    rows = docs.sparkSession.createDataFrame(found).repartition(4)
    forest = RandomForestClassifier(labelCol="label", featuresCol="x", numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird")
    grown = forest.fit(rows.select("label", array_to_vector("statistics").alias("x")))
    rules = sorted({rule for tree in grown.trees for rule in _paths(tree._call_java("rootNode"))})
    held = rows.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("x"))
    fitted = LogisticRegression(labelCol="label", featuresCol="x", regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    weights = fitted.coefficients.toArray()
    return RuleModel(fitted.intercept, [(r, float(w)) for r, w in zip(rules, weights, strict=True) if w])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels table."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    model = fit(docs, labels)
    scored = with_statistics(docs.select("doc_id", "text")).withColumn("score", model.score)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
