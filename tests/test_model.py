import os

import pandas as pd
from pyspark.sql import functions as F

from moodgauge.functions.model import apply_label_model, label_index, model_label_udf, train_label_model
from moodgauge.functions.polarity import LABELS


def test_pluggable_predictor_runs_in_arrow_batches(spark):
    def load():
        # a stand-in predictor: long bodies are positive
        return lambda bodies: pd.Series(["POSITIVE" if len(b) > 3 else "NEUTRAL" for b in bodies])

    udf = model_label_udf(load)
    df = spark.createDataFrame([("good day",), ("ok",), (None,)], "body string")
    got = [r["s"] for r in df.select(udf(F.col("body")).alias("s")).collect()]
    assert got == ["POSITIVE", "NEUTRAL", "NEUTRAL"]
    assert spark.range(1).select(label_index(F.lit("NEUTRAL"))).first()[0] == 2.0


def test_model_is_saved_once_and_reused(spark, sf0001, scratch):
    from moodgauge.functions.model import load_or_train_label_model

    posts = spark.read.parquet(f"{sf0001}/labelled_tweets.parquet")
    first = load_or_train_label_model(posts, f"{scratch}/model", max_iter=5)
    again = load_or_train_label_model(posts.limit(0), f"{scratch}/model")
    bodies = posts.select("body")
    a = [r["sentiment"] for r in apply_label_model(first, bodies).collect()]
    b = [r["sentiment"] for r in apply_label_model(again, bodies).collect()]
    assert a == b


def test_model_trained_on_rated_posts_beats_the_commonest_label(spark, data_root):
    from moodgauge import jobs

    labelled = jobs.train_sentiment_model(spark, os.path.join(data_root, "sf0.01")).where(F.col("rated").isin(*LABELS))
    right = labelled.agg(F.avg((F.col("rated") == F.col("predicted")).cast("double"))).first()[0]
    commonest = labelled.groupBy("rated").count().agg(F.max("count")).first()[0] / labelled.count()
    assert right >= commonest + 0.2, (right, commonest)
