"""Model scorers: plug a trained five-class sentence sentiment model in place of the lexicon.

Two ways in:

* ``train_label_model`` fits a Spark ML pipeline (letter-run tokens,
  negated words apart, hashed term counts, multinomial logistic regression
  with few non-zero weights) on posts that people have rated.  Training and scoring
  are distributed Spark ML stages; nothing leaves the executors.
* ``model_label_udf`` wraps any Python predictor (an ONNX session, a
  tokenizer plus classifier, ...) in an iterator pandas UDF: the model is
  loaded once per task and fed Arrow batches of bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from moodgauge.functions.polarity import LABELS
from moodgauge.functions.scoring import TOKEN_PATTERN

# Hashed feature space.  Each optimiser iteration aggregates one gradient of
# classes x features per partition, so it is kept modest.
NUM_FEATURES = 1 << 16

# Words that flip the one after them.
NEGATORS = ("not", "no", "never", "without", "hardly")
NEGATED_TERMS = (
    f"transform(_tokens, (word, at) -> if(get(_tokens, at - 1) IN {NEGATORS}, concat('not ', word), word))"
)


def label_index(sentiment: Column) -> Column:
    """0..4 for the five exact labels, NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(x) for x in LABELS]), sentiment)
    return F.when(pos > 0, (pos - 1).cast("double"))


def train_label_model(
    labelled: DataFrame,
    body: str = "body",
    sentiment: str = "sentiment",
    max_iter: int = 60,
    reg_param: float = 0.003,
    max_posts: int = 1_000_000,
) -> PipelineModel:
    """Fit a five-class classifier on posts whose label is one of the five exact classes.

    A word right after a negator is a term of its own.  Most words say
    nothing about the label, so the penalty drives their weights to zero.  Of
    more than ``max_posts`` posts, about that many are drawn by a hash of the body.
    """
    share = min(1.0, max_posts / max(1, labelled.count()))
    drawn = F.pmod(F.xxhash64(body), F.lit(1_000_000)) < int(share * 1_000_000)
    train = labelled.where(drawn).where(F.col(body).isNotNull()).select(
        F.col(body).alias("_text"), label_index(F.col(sentiment)).alias("_label")
    ).where(F.col("_label").isNotNull())
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            SQLTransformer(statement=f"SELECT *, {NEGATED_TERMS} AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_features", numFeatures=NUM_FEATURES),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                family="multinomial",
                maxIter=max_iter,
                regParam=reg_param,
                elasticNetParam=1.0,
                standardization=False,
            ),
        ]
    )
    return pipeline.fit(train)


def load_label_model(model_path: str) -> PipelineModel:
    """A saved model scorer."""
    return PipelineModel.load(model_path)


def load_or_train_label_model(labelled: DataFrame, model_path: str | None = None, **train_args) -> PipelineModel:
    """The model saved at ``model_path``, or a newly fitted one (saved there when a path is given)."""
    if model_path is not None:
        try:
            return load_label_model(model_path)
        except Exception as err:  # a missing path surfaces as a JVM error whose class varies by file system
            if "does not exist" not in str(err) and "not found" not in str(err).lower():
                raise
    model = train_label_model(labelled, **train_args)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def apply_label_model(model: PipelineModel, posts: DataFrame, body: str = "body", out: str = "sentiment") -> DataFrame:
    """Add ``out`` with the model's label of ``body``; an empty or NULL body is NEUTRAL."""
    scored = model.transform(posts.withColumn("_text", F.coalesce(F.col(body), F.lit(""))))
    label = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("_prediction").cast("int") + 1)
    empty = F.size(F.col("_tokens")) == 0
    keep = [c for c in posts.columns]
    return scored.select(*keep, F.when(empty, F.lit("NEUTRAL")).otherwise(label).alias(out))


def model_label_udf(load_predictor: Callable[[], Callable[[pd.Series], pd.Series]]):
    """An iterator pandas UDF labelling bodies with a predictor built once per task.

    ``load_predictor`` runs on the executor and returns a function from a
    Series of bodies to a Series of the five labels.
    """

    @pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_predictor()
        for bodies in batches:
            yield predict(bodies.fillna(""))

    return label
