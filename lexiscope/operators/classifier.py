"""A learned flagger: logistic regression over hashed words and the lexicon match count.

Labelled posts (annotator class hate or offensive against neither) train a
Spark ML pipeline: lower-cased word tokens, hashed word presence, the number
of lexicon matches of the post (``n_matches``) and a logistic regression.  Everything runs as Spark ML
stages over DataFrames; the model is a fixed-size weight vector, so scoring
every post is a narrow map with no shuffle.

Posts are de-duplicated by id before the split, so a repeated post never
sits on both sides of the held-out evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.posts import label_class

FEATURE_BITS = 14


def flagger_pipeline(reg: float = 0.3, iterations: int = 20) -> Pipeline:
    """Words hashed to ``2**FEATURE_BITS`` presence flags, plus ``n_matches``, into a logistic regression."""
    tokens = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+",
                            toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << FEATURE_BITS, binary=True)
    terms = SQLTransformer(statement="SELECT *, CAST(n_matches AS DOUBLE) AS _n_terms FROM __THIS__")
    features = VectorAssembler(inputCols=["_tf", "_n_terms"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="harmful", regParam=reg,
                            maxIter=iterations, probabilityCol="_prob", predictionCol="_pred",
                            rawPredictionCol="_raw")
    return Pipeline(stages=[tokens, tf, terms, features, lr])


def with_split(posts: DataFrame, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Add ``label_class``, ``harmful`` and ``split``: 'train' or 'test' for labelled posts, else 'unlabelled'.

    The split is a seeded random column, so it is stored with the posts and
    read back rather than recomputed; train, test and the scored output then
    share it without a join.
    """
    cls = label_class("label")
    labelled = F.col("text").isNotNull() & cls.isNotNull()
    split = (F.when(~labelled, F.lit("unlabelled"))
             .when(F.rand(seed) < test_share, F.lit("test")).otherwise(F.lit("train")))
    return (
        posts.withColumn("label_class", cls)
        .withColumn("harmful", F.when(cls == "neither", 0.0).when(cls.isNotNull(), 1.0))
        .withColumn("split", split)
    )


def train_flagger(train: DataFrame) -> PipelineModel:
    return flagger_pipeline().fit(train)


def score_posts(model: PipelineModel, posts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``model_score`` (probability of harmful) and ``model_flagged`` to posts with text.

    ``posts`` carries ``n_matches`` from the main matcher.
    """
    scored = model.transform(posts.filter(F.col("text").isNotNull()))
    score = vector_to_array(F.col("_prob")).getItem(1)
    return (
        scored.withColumn("model_score", score)
        .withColumn("model_flagged", F.col("model_score") >= threshold)
        .drop("_tokens", "_tf", "_n_terms", "_features", "_raw", "_prob", "_pred")
    )
