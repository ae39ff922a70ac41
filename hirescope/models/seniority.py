"""Seniority classification from a posting's title and description."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.skills import normalize_text, literal_string_array
from hirescope.models.features import split_by_date, prefix_terms, words

_NUM_HASHED_FEATURES = 2**15
_SMOOTHING = 0.01


def predict_seniority(
    silver: DataFrame, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Return ``(job_id, split, label, predicted_label, baseline_label)`` for every row.

    The model is naive Bayes over the words of the title and full description. It is trained in one pass on all
    labelled rows posted before ``cutoff`` and uses 256 KB per label. The baseline is the majority class.
    If there is no training data, both predictions are null.
    """
    terms = F.concat(prefix_terms("title", words("job_title")), words("description"))
    dataset = silver.withColumn("label", normalize_text("seniority")).select(
        "job_id",
        split_by_date("label", cutoff).alias("split"),
        "label",
        terms.alias("terms"),
    )
    train = dataset.where("split = 'train'")
    label_counts = train.groupBy("label").count().orderBy(F.desc("count"), "label")
    labels = [row.label for row in label_counts.collect()]
    classes = literal_string_array(labels)

    if labels:
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        )
        classifier = NaiveBayes(
            labelCol="class",
            smoothing=_SMOOTHING,
            probabilityCol="",
            rawPredictionCol="",
        )
        indexed_train = train.withColumn(
            "class", F.array_position(classes, F.col("label")) - 1
        )
        scored = (
            Pipeline(stages=[hashing_tf, classifier])
            .fit(indexed_train)
            .transform(dataset)
        )
    else:
        scored = dataset.withColumn("prediction", F.lit(0))

    predicted_label = F.get(classes, F.col("prediction").cast("int")).alias(
        "predicted_label"
    )
    return scored.select(
        "job_id",
        "split",
        "label",
        predicted_label,
        F.get(classes, 0).alias("baseline_label"),
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the baseline on the test split."""
    metric_columns = {
        "model_accuracy": "predicted_label",
        "baseline_accuracy": "baseline_label",
    }
    return predictions.where("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        *(
            F.avg((F.col(column) == F.col("label")).cast("int")).alias(metric)
            for metric, column in metric_columns.items()
        ),
    )
