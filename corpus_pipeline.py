"""Pipeline that turns raw documents into packed training sequences.

Each of the ``STAGES`` is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last preserve their input columns, including extra columns with any name. All process texts of any length without
truncation and accept an empty table. Ties are broken by smallest id, nulls last, and duplicate rows are preserved
until near-duplicate removal. ``run`` materializes each result as Parquet in the cluster's shared directory, so losing
an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.columns import pack_row, unpack_row
from hirescope.llm.decontamination import drop_contaminated
from hirescope.llm.inputs import (
    prepare_session,
    read_benchmark_items,
    read_table,
    resolve_tokenizer_path,
)
from hirescope.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_language_identifier,
    identify_languages,
)
from hirescope.llm.line_dedup import drop_repeated_lines
from hirescope.llm.packing import pack_documents
from hirescope.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, with_checksums
from hirescope.llm.simhash import drop_near_duplicates
from hirescope.session import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.6


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the corpus's ``lang`` column.

    Null texts and texts without letters are dropped. A null ``lang`` is filled with the predicted language.
    If there are no labeled documents to train on, the input is returned unchanged.
    """
    prepare_session(spark)
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs
    predictions_df = identify_languages(pack_row(docs, text=F.col("text")), model)
    accepted_df = predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return unpack_row(accepted_df, {"lang": F.coalesce("row.lang", "lang_pred")})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that end up with no words are dropped, including those that were already blank.
    """
    cleaned_df = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids, packed into sequences that each match the corpus's source mix.

    A null or empty text yields only the end-of-document token. Rows without a source share one queue.
    """
    return with_checksums(
        pack_documents(
            docs,
            resolve_tokenizer_path(),
            end_id=END_OF_DOCUMENT_ID,
            window=SEQUENCE_TOKENS,
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder with the documents and benchmark tables")
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
