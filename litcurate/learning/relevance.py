"""Train a classifier on indexers' labels to predict whether an article is about a rare disease.

The model is a logistic regression on binary hashed token features. It has a fixed size, needs no
vocabulary, and uses only the article's own text.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litcurate.operators import corpus
from litcurate.scratch import measure
from litcurate.sinks import parts
from litcurate.sinks.tables import save_table
from litcurate.sources.inputs import read_input

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_NUM_FEATURES = 1 << 17
_MAX_ITERATIONS = 12
# L2 penalty on the summed loss, so its relative weight decreases as the training set grows.
_REGULARIZATION = 30.0
_SCORE_BINS = 10_000


def split() -> Column:
    """Assign each article to a split, holding out a fifth of the labelled ones by pmid."""
    labelled_split = F.when(F.col("pmid") % 5 == 0, TEST).otherwise(TRAIN)
    return F.when(F.col("on_topic").isNull(), UNLABELLED).otherwise(labelled_split)


def _with_features(articles: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(corpus.with_token_array(articles)).drop("tokens")


def _fit_classifier(examples: DataFrame, n_examples: int) -> LogisticRegressionModel:
    # Add one empty example per class so the model is well defined even if a class is missing.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        (F.col("id") == 1).alias("on_topic"), F.lit(" ").alias("words")
    )
    labelled = examples.select("on_topic", "features").unionByName(
        _with_features(prior)
    )
    estimator = LogisticRegression(
        maxIter=_MAX_ITERATIONS,
        regParam=_REGULARIZATION / (n_examples + 2),
        standardization=False,
    )
    return estimator.fit(labelled.withColumn("label", F.col("on_topic").cast("double")))


def _score_articles(articles: DataFrame, model: str) -> DataFrame:
    classifier = LogisticRegressionModel.load(
        parts.get_current_part_path(articles.sparkSession, model)
    )
    # Round for reproducibility: further digits depend on the order in which training tasks finish.
    score = F.round(vector_to_array("probability")[1], 8)
    passthrough_columns = articles.drop("features").columns
    return classifier.transform(articles).select(
        *passthrough_columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the count, accuracy and ROC AUC of labelled, scored articles.

    The AUC is computed from a score histogram, so the window covers a bounded number of rows.
    """
    label = F.col("on_topic")
    histogram = scores.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label).cast("double").alias("positives"),
        F.count_if(~label).cast("double").alias("negatives"),
        F.count_if(label == F.col("predicted")).alias("right"),
        F.count("*").alias("articles"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    concordant_pairs = F.sum(F.col("positives") * F.col("outranked"))
    return histogram.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum("articles")).alias("n_articles"),
        F.try_divide(F.sum("right"), F.sum("articles")).alias("accuracy"),
        F.try_divide(concordant_pairs, F.sum("positives") * F.sum("negatives")).alias(
            "roc_auc"
        ),
    )


def screen_articles(spark: SparkSession, abstracts: str, output: str) -> DataFrame:
    """Train on the feed's labels and score all its current articles.

    Writes scores to `output/scores`, the model to `output/model` and test set metrics to
    `output/quality`.
    """
    articles = corpus.get_current_articles(read_input(spark, "abstracts", abstracts))
    is_train = F.col("split") == TRAIN
    features, metrics = measure(
        _with_features(corpus.tokenize_articles(articles, "on_topic")).withColumn(
            "split", split()
        ),
        examples=F.count_if(is_train),
    )
    parts.save_model(
        spark,
        _fit_classifier(features.filter(is_train), metrics["examples"]),
        f"{output}/model",
    )
    scores = save_table(
        _score_articles(features, f"{output}/model"), f"{output}/scores"
    )
    test_metrics = save_table(
        evaluate_scores(scores.filter(F.col("split") == TEST)), f"{output}/quality"
    )
    log.info("on %d held-out articles: accuracy %s, ROC area %s", *test_metrics.first())
    return scores


def score_articles(
    spark: SparkSession, abstracts: str, model: str, output: str
) -> DataFrame:
    """Score the current articles of a new feed with a saved model and write `output/scores`."""
    articles = corpus.get_current_articles(read_input(spark, "abstracts", abstracts))
    features = _with_features(corpus.tokenize_articles(articles))
    return save_table(_score_articles(features, model), f"{output}/scores")
