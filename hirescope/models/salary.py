"""Salary estimation for all postings, trained on those that list a salary."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.numbers import salary_midpoint
from hirescope.functions.skills import normalize_text, skills
from hirescope.models.features import (
    split_by_date,
    prefix_terms,
    fit_term_vectorizer,
    words,
)
from hirescope.scale.lookup import Lookup
from hirescope.scale.sequences import exact_quantiles

_CATEGORICAL_COLUMNS = ("country", "seniority", "employment_status", "work_arrangement")
# Ridge penalty, expressed as roughly the number of pseudo-observations in which a term has no effect.
_PRIOR_ROWS = 20


def estimate_salaries(
    silver: DataFrame,
    cutoff: date = defaults.TRAINING_CUTOFF,
    fallback: float = 100_000,
    min_rows_per_term: int = 10,
    iterations: int = 60,
) -> DataFrame:
    """Return ``(job_id, split, salary, estimated_salary, baseline_salary)`` for every row.

    The model is a ridge regression of log salary on country, seniority, employment status, work arrangement, title
    words and skills, with a coefficient for each term found in at least ``min_rows_per_term`` rows. It is trained on
    all salaries posted before ``cutoff``, using Huber loss to limit the influence of outliers such as hourly rates
    and typos. The baseline is the median training salary, or ``fallback`` if there is no training data.
    """
    dataset = silver.withColumn("salary", salary_midpoint()).select(
        "job_id",
        split_by_date("salary", cutoff).alias("split"),
        "salary",
        _feature_terms().alias("terms"),
    )
    train = Lookup.of(dataset.where("split = 'train'").select("salary", "terms"))
    quantiles = {"lowest": 0.0, "median": 0.5, "highest": 1.0}
    salary_stats = exact_quantiles(
        train.frame.withColumn("all", F.lit(0)), ["all"], "salary", quantiles
    ).first()
    median = salary_stats["median"] if salary_stats else float(fallback)

    if salary_stats and salary_stats["lowest"] < salary_stats["highest"]:
        vectorizer = fit_term_vectorizer(train.frame, "terms", min_rows_per_term)
        labelled = vectorizer.transform(train.frame).withColumn(
            "label", F.log("salary") - F.log(F.lit(median))
        )
        penalty = _PRIOR_ROWS / train.row_count
        regression = LinearRegression(
            loss="huber", regParam=penalty, standardization=False, maxIter=iterations
        )
        scored = regression.fit(labelled).transform(vectorizer.transform(dataset))
    else:
        scored = dataset.withColumn("prediction", F.lit(0.0))

    estimate = median * F.exp("prediction")
    prediction_cols = estimate.alias("estimated_salary"), F.lit(median).alias(
        "baseline_salary"
    )
    return scored.select("job_id", "split", "salary", *prediction_cols)


def error_report(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and the baseline on the test split."""
    metric_columns = {
        "model_error": "estimated_salary",
        "baseline_error": "baseline_salary",
    }
    return estimates.where("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        *(
            F.avg(F.abs(F.log(F.col(column) / F.col("salary")))).alias(metric)
            for metric, column in metric_columns.items()
        ),
    )


def _feature_terms() -> Column:
    categories = F.array(
        *(
            F.concat_ws("=", F.lit(name), normalize_text(name))
            for name in _CATEGORICAL_COLUMNS
        )
    )
    return F.concat(
        categories,
        prefix_terms("title", words("job_title")),
        prefix_terms("skill", skills()),
    )
