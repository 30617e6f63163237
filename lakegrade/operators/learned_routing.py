"""A text classifier trained on recorded LLM routing decisions, used to route questions without calling the LLM."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    count,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from lakegrade.functions.text import lower_or_empty
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.routing import parse_reply_strategy

# Classes in label index order. The first is the default prediction when there is no evidence.
CLASSES = ("rag", "sql", "hybrid")
FEATURES = 2**15
HOLDOUT_INTERVAL = 5


def with_labels(questions: DataFrame) -> DataFrame:
    """Add a `label` parsed from the recorded reply and a `split` that holds out every fifth labelled question by ID."""
    labelled_df = questions.withColumn(
        "label", parse_reply_strategy(col("router_reply"))
    )
    is_holdout = col("question_id") % HOLDOUT_INTERVAL == 0
    split = (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    return labelled_df.withColumn("split", split)


def train_router(labelled_df: DataFrame, model_path: str) -> None:
    """Fit a naive Bayes model on the train split and save it. A single pass of exact counts keeps it deterministic."""
    # Add one empty example per class so the model has all three classes, even if the training data lacks some.
    priors = create_literal_df(
        labelled_df.sparkSession,
        [("", name) for name in CLASSES],
        "question string, label string",
    )
    train_df = (
        labelled_df.filter(col("split") == "train")
        .select("question", "label")
        .unionByName(priors)
    )
    indexed_df = train_df.withColumn(
        "label", array_position(lit(list(CLASSES)), col("label")) - 1
    )
    NaiveBayes(featuresCol="_features").fit(
        _with_features(indexed_df)
    ).write().overwrite().save(model_path)


def predict_routes(questions: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted` strategy and its `probability`."""
    scored_df = NaiveBayesModel.load(model_path).transform(_with_features(questions))
    predicted = lit(list(CLASSES))[col("prediction").cast("int")].alias("predicted")
    probability = array_max(vector_to_array("probability")).alias("probability")
    return scored_df.select(*questions.columns, predicted, probability)


def compute_holdout_accuracy(predictions: DataFrame, *router_cols: str) -> DataFrame:
    """Return one row with the size of the test split and the accuracy of each router's prediction column on it."""
    metrics = [
        avg((col(name) == col("label")).cast("int")).alias(f"{name}_accuracy")
        for name in router_cols
    ]
    return predictions.filter(col("split") == "test").agg(
        count("*").alias("nb_test"), *metrics
    )


def _with_features(questions: DataFrame) -> DataFrame:
    terms = array_distinct(
        regexp_extract_all(lower_or_empty(col("question")), lit(r"\p{L}+|%"), 0)
    )
    hashing_tf = HashingTF(
        numFeatures=FEATURES, inputCol="_terms", outputCol="_features"
    )
    return hashing_tf.transform(questions.withColumn("_terms", terms))
