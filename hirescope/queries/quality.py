"""Data-quality reports, gates and audits."""

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import audits, cleaning, quality
from hirescope.plans import quality_gates
from hirescope.queries import sql_parts as sql
from hirescope.sources.inputs import read_input, create_seeded_lake
from hirescope.sources.lake import Lake


def _read_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the bronze and silver layers, both with ``job_id`` as the key column."""
    return {
        "bronze": read_input(spark, data_dir, "bronze_jobs").withColumnRenamed(
            "id", "job_id"
        ),
        "silver": read_input(spark, data_dir, "silver_jobs"),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and status of each of the eight silver quality checks."""
    return quality.build_quality_report(read_input(spark, data_dir, "silver_jobs"))


QUALITY_REPORT_SQL = f"""
WITH counts AS (
    SELECT count(*) FILTER ({sql.BLOCKING_CHECKS["required_fields"]}) AS required_fields,
           (SELECT count(*) FROM (SELECT 1 FROM silver_jobs GROUP BY job_id HAVING count(*) > 1)) AS duplicate_ids,
           count(*) FILTER (min_salary_usd < 0) + count(*) FILTER (max_salary_usd < 0) AS negative_salary,
           count(*) FILTER (min_salary_usd > max_salary_usd) AS salary_range,
           2 * count(*) - count(date_posted) - count(discovered_at) AS timestamp_parsing,
           count(*) FILTER (discovered_at < date_posted) AS timestamp_order,
           count(*) FILTER (remote NOT IN (true, false)) AS remote_values,
           count(*) FILTER (length(country_code) <> 2) AS country_codes
    FROM silver_jobs)
SELECT *, {sql.CHECK_STATUS} AS status FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)"""


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and failing silver rows separately, and return the quarantined rows with their failed checks."""
    quarantined = quality_gates.quarantine_failing_rows(
        create_seeded_lake(spark, data_dir, "silver")
    )
    return quarantined.select(
        "job_id", "job_title", "company", "source", "failed_checks", "order_warning"
    )


_FAILED = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END"
    for name, condition in sql.BLOCKING_CHECKS.items()
)
QUALITY_QUARANTINE_SQL = f"""
SELECT job_id, job_title, company, source, list_filter([{_FAILED}], lambda c: c IS NOT NULL) AS failed_checks,
       coalesce(discovered_at < date_posted, false) AS order_warning
FROM silver_jobs WHERE {sql.IS_FAILING}"""


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's daily batches into an empty silver table, skipping those above the failure-rate threshold."""
    return quality_gates.load_gated_batches(
        Lake.scratch(spark), read_input(spark, data_dir, "posting_feed")
    )


QUALITY_GATED_LOAD_SQL = f"""
WITH dated AS ({sql.select_cleaned(sql.DISTINCT_DELIVERIES, f"{sql.utc_date('fetched_at')} AS batch_date")}),
verdicts AS (
    SELECT batch_date, count(*) AS deliveries, count(*) FILTER ({sql.IS_FAILING}) AS failing,
           CASE WHEN 100 * failing > 15 * deliveries THEN 'held' ELSE 'published' END AS status
    FROM dated GROUP BY batch_date),
published AS (SELECT job_id, batch_date FROM dated JOIN verdicts USING (batch_date) WHERE status = 'published')
SELECT *, (SELECT count(DISTINCT job_id) FROM published p WHERE p.batch_date <= v.batch_date) AS table_rows
FROM verdicts v"""


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows for each work-arrangement and seniority value."""
    return quality.count_category_values(read_input(spark, data_dir, "silver_jobs"))


CATEGORY_VALUES_SQL = """
SELECT 'work_arrangement' AS column_name, work_arrangement AS value, count(*) AS row_count FROM silver_jobs GROUP BY 2
UNION ALL SELECT 'seniority', seniority, count(*) FROM silver_jobs GROUP BY 2"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate job IDs within each of the bronze and silver layers."""
    layers = _read_layers(spark, data_dir)
    return audits.union_with_label(
        "layer",
        {name: audits.duplicate_keys(df, "job_id") for name, df in layers.items()},
    )


DUPLICATE_KEYS_SQL = """
SELECT 'bronze' AS layer, id AS job_id, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM bronze_jobs whole GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'silver', job_id, count(*), count(DISTINCT whole) FROM silver_jobs whole GROUP BY job_id HAVING count(*) > 1"""


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct IDs, duplicates and required-field violations in bronze and in silver."""
    layers = _read_layers(spark, data_dir)
    audits_by_layer = {
        name: audits.audit_keys(df, "job_id") for name, df in layers.items()
    }
    return audits.union_with_label("layer", audits_by_layer).drop("missing_ids")


KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, count(*) AS total_rows, count(*) FILTER (nth = 1) AS unique_ids,
           count(*) FILTER (nth > 1) AS duplicates, count(*) FILTER (nth = 2) AS repeated_ids,
           count(*) FILTER ({key} IS NULL OR job_title IS NULL OR company IS NULL) AS required_violations
    FROM (SELECT *, row_number() OVER (PARTITION BY {key}) AS nth FROM {layer}_jobs)"""
    for layer, key in (("bronze", "id"), ("silver", "job_id"))
)


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary and timestamp strings in bronze that fail to parse during cleaning."""
    return cleaning.conversion_failures(read_input(spark, data_dir, "bronze_jobs"))


CONVERSION_FAILURES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count FROM bronze_jobs
    WHERE {name} IS NOT NULL AND {parse(name)} IS NULL GROUP BY {name}"""
    for name, parse in (
        ("date_posted", sql.read_time),
        ("discovered_at", sql.read_time),
        ("min_annual_salary_usd", sql.read_number),
        ("max_annual_salary_usd", sql.read_number),
    )
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver by job ID, flagging IDs that are missing from a layer or have mismatched values."""
    bronze = read_input(spark, data_dir, "bronze_jobs")
    silver = read_input(spark, data_dir, "silver_jobs")
    return audits.reconcile_layers(bronze, silver)


LAYER_RECONCILIATION_SQL = f"""
WITH layers (job_id, in_bronze, content) AS (
    SELECT id, true, (job_title, company, country, remote, hybrid, {sql.JOINED_SLUGS}) FROM bronze_jobs
    UNION ALL SELECT job_id, false, (job_title, company, country, remote, hybrid, technologies) FROM silver_jobs)
SELECT job_id, count(*) FILTER (in_bronze) AS bronze_rows, count(*) FILTER (NOT in_bronze) AS silver_rows,
       CASE WHEN silver_rows = 0 THEN 'bronze_only' WHEN bronze_rows = 0 THEN 'silver_only'
            WHEN count(DISTINCT content) = 1 THEN 'same' ELSE 'differs' END AS status
FROM layers WHERE job_id IS NOT NULL GROUP BY job_id"""


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers by volume, failed checks, salary completeness and discovery lag."""
    return quality.source_scorecard(read_input(spark, data_dir, "silver_jobs"))


SOURCE_SCORECARD_SQL = f"""
SELECT source, count(*) AS job_count, count(*) FILTER ({sql.IS_FAILING}) AS failing_jobs,
       count(min_salary_usd) FILTER (max_salary_usd IS NOT NULL) AS salary_jobs,
       median((epoch_us(discovered_at) - epoch_us(date_posted)) / 3.6e9) FILTER (discovered_at >= date_posted)
       AS median_lag_hours
FROM silver_jobs GROUP BY source"""
