"""Category inference: a text classifier over medium and title, with Spark ML.

Each distinct id is represented by its lowest-seq row.  Labelled rows (a non-empty
category) are split by a hash of the id: a fifth is held out, the rest trains a
multinomial naive Bayes model over hashed word counts, which fits in one aggregation
pass over the training rows.  The fitted model is saved for reuse and the held-out
accuracy is written beside it.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions import blank_to_null

log = logging.getLogger(__name__)

HOLDOUT_BUCKETS = 5


def _words(df: DataFrame) -> DataFrame:
    def tagged(col: str, tag: str):
        runs = F.regexp_extract_all(F.lower(F.coalesce(F.col(col), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(runs, lambda w: F.concat(F.lit(tag), w))

    medium_phrase = F.array(F.concat(F.lit("M="), F.lower(F.coalesce(F.col("medium"), F.lit("")))))
    return df.withColumn("words", F.concat(tagged("medium", "m:"), tagged("title", "t:"), medium_phrase))


def category_estimator() -> Pipeline:
    indexer = StringIndexer(inputCol="category", outputCol="label")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14)
    bayes = NaiveBayes(modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[indexer, tf, bayes])


def infer_category(rep: DataFrame, model_dir: str) -> tuple[DataFrame, float]:
    """Fit on labelled ids, report held-out accuracy, predict unlabelled ids.

    Returns (id, predicted) rows and the accuracy; the model is saved to ``model_dir``.
    """
    rows = _words(rep.select("id", "title", "medium", blank_to_null(F.col("category")).alias("category")))
    labelled = rows.where(F.col("category").isNotNull())
    bucket = F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS))
    train, held = labelled.where(bucket != 0), labelled.where(bucket == 0)
    model = category_estimator().fit(train)
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    # Without the indexer, held-out rows of a category that training never saw count as missed.
    predictor = PipelineModel(stages=model.stages[1:])
    scored = back.transform(predictor.transform(held))
    acc_row = scored.agg(F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("acc")).first()
    accuracy = float(acc_row["acc"]) if acc_row["acc"] is not None else 0.0
    model.write().save(f"{model_dir}/model")
    spark = rep.sparkSession
    spark.createDataFrame([(accuracy,)], "heldout_accuracy double").write.json(f"{model_dir}/metrics")
    log.info("category model: %d labels, held-out accuracy %.4f", len(labels), accuracy)
    unlabelled = rows.where(F.col("category").isNull()).drop("category")
    predicted = back.transform(predictor.transform(unlabelled))
    return predicted.select("id", "predicted"), accuracy
