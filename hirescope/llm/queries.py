"""Queries that run each corpus operator on its full input table, all with the signature ``(spark, data_dir)``.

A ``<QUERY>_SQL`` constant holds the DuckDB equivalent for the query's columns that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.decontamination import find_contamination
from hirescope.llm.html_extraction import extract_main_text
from hirescope.llm.inputs import (
    read_benchmark_items,
    read_table,
    resolve_tokenizer_path,
)
from hirescope.llm.language_id import fit_language_identifier, identify_languages
from hirescope.llm.language_model import fit_language_model, score_texts
from hirescope.llm.line_dedup import deduplicate_lines
from hirescope.llm.packing import pack_documents
from hirescope.llm.quality_classifier import classify_quality, fit_quality_classifier
from hirescope.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from hirescope.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from hirescope.llm.simhash import find_near_duplicate_groups
from hirescope.scale.lookup import bloom_filter_join

END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds excluded from training (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the maximum question and answer overlap."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    metrics = ("bm25", "question_overlap", "answer_overlap", "overlap")
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("matches.item_id").cast("array<string>")).alias("items"),
        *(
            F.coalesce(F.array_max(f"matches.{name}"), F.lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences that each match the corpus source mix, and return piece positions."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(),
        end_id=END_OF_DOCUMENT_ID,
        window=SEQUENCE_TOKENS,
    )
    return with_checksums(pieces).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ from it by one character or word."""
    deduplicated_df = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    flag_columns = base_failed.alias("base_failed"), (
        F.col("kept") & ~base_failed
    ).alias("kept")
    return evaluated_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        *flag_columns,
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, with one of seven folds excluded from training (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_quality_classifier(
        bloom_filter_join(docs, labels, ["doc_id"], null_safe=False)
    )
    scored_df = classify_quality(docs, model, threshold=QUALITY_THRESHOLD)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token IDs so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM tokens QUALIFY len(five) = 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(5) AS shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
