"""Shared model utilities: date-based train/test splitting and text feature extraction."""

from datetime import date

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.times import utc_midnight

# Spark vectors are indexed by 32-bit integers; the default vocabulary size is far below that limit.
_MAX_VOCAB_SIZE = 2**31 - 1


def posted_before(cutoff: date) -> Column:
    """Return whether a row was posted before ``cutoff`` and can be used for training. False if the date is null."""
    return F.col("date_posted").isNotNull() & (
        F.col("date_posted") < utc_midnight(cutoff)
    )


def split_by_date(target: str, cutoff: date) -> Column:
    """Return ``unlabeled`` if ``target`` is null, ``train`` if posted before ``cutoff``, and ``test`` otherwise."""
    return (
        F.when(F.col(target).isNull(), "unlabeled")
        .when(posted_before(cutoff), "train")
        .otherwise("test")
    )


def words(text: str) -> Column:
    """Tokenize the full ``text`` into lowercase words. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{LD}+"), 0
    )


def prefix_terms(prefix: str, terms: Column) -> Column:
    """Prefix ``terms`` with their source, so the same word in different columns maps to different features."""
    return F.transform(terms, lambda term: F.concat(F.lit(f"{prefix}="), term))


def fit_term_vectorizer(
    df: DataFrame, terms_column: str, min_rows: int = 1
) -> CountVectorizerModel:
    """Fit a vectorizer that outputs binary ``features`` for the terms found in at least ``min_rows`` rows."""
    vectorizer = CountVectorizer(
        inputCol=terms_column,
        outputCol="features",
        vocabSize=_MAX_VOCAB_SIZE,
        minDF=min_rows,
        binary=True,
    )
    # Sort the vocabulary, since Spark orders equally frequent terms nondeterministically.
    vocabulary = sorted(vectorizer.fit(df).vocabulary) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol=terms_column, outputCol="features", binary=True
    )
