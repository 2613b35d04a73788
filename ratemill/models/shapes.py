"""Classify a payload's shape from its body, so payloads from unknown sources can be routed to the right layout."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    when,
)

from ratemill.functions.text import is_blank
from ratemill.jobs import job
from ratemill.operators.payloads import parse_current_pages
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from ratemill.workspace import stage, temporary_staging

# Tokens are hashed, so the model has this many weights per shape regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 14

# Kept low so that smoothing does not dominate shapes with few training payloads.
SMOOTHING = 0.01


def tokenize_body(text: Column | str) -> Column:
    """Split the full body on tags, commas and whitespace into distinct tokens, with numbers masked.

    The tokens capture tag, class and key names, as well as date and rate formats.
    """
    tokens = array_distinct(split(regexp_replace(text, "[0-9]++", "0"), r"[<,\s]++"))
    return transform(tokens, lambda token: lower(token))


@job
@temporary_staging()
def payload_shape_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = dt.date(2026, 2, 1),
) -> DataFrame:
    """Train on payloads from known sources dated before `test_from`, and predict the shape of all other payloads.

    Saves the naive Bayes model and the confusion matrix of actual versus predicted shapes.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    is_train = col("shape").isNotNull() & (col("payload_date") < test_from)
    tokens = when(~is_blank("body_text"), tokenize_body("body_text"))
    pages = parse_current_pages(landing.payloads, landing.specs, tokens=tokens)
    tokenized = stage(
        pages.select(
            "payload_id", "source", "shape", is_train.alias("is_example"), "tokens"
        )
    )
    tokenized = tokenized.filter(col("tokens").isNotNull())
    train_set = tokenized.filter("is_example")
    inference_set = tokenized.filter(~col("is_example"))
    if train_set.isEmpty():
        predictions = inference_set.withColumn(
            "predicted_shape", lit(None).cast("string")
        )
    else:
        model_dir = (store.root / "shape_model").path
        train_shape_model(train_set, model_dir)
        predictions = predict_shapes(inference_set, model_dir)

    saved_predictions = store.save(
        "predicted_shapes",
        predictions.select("payload_id", "source", "shape", "predicted_shape"),
    )
    store.save(
        "shape_confusion",
        saved_predictions.groupBy("shape", "predicted_shape").agg(
            count("*").alias("n_payloads")
        ),
    )
    return saved_predictions


def train_shape_model(examples: DataFrame, model_dir: str) -> None:
    """Fit a pipeline that predicts `shape` from `tokens` and save it to `model_dir`."""
    stages = [
        StringIndexer(
            inputCol="known_shape", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    Pipeline(stages=stages).fit(
        examples.withColumnRenamed("shape", "known_shape")
    ).write().overwrite().save(model_dir)


def predict_shapes(payloads: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_shape` by applying the saved model to each payload's `tokens`."""
    model = PipelineModel.load(model_dir)
    shape = lit(model.stages[0].labels)[col("prediction").cast("int")]
    return model.transform(payloads).select(
        *payloads.columns, shape.alias("predicted_shape")
    )
