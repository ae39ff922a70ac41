"""Data-quality rules for silver rows, and the reports built on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.times import hours_between
from hirescope.scale.lookup import equi_join
from hirescope.scale.sequences import exact_quantiles


@dataclass(frozen=True)
class Rule:
    """A row-level check. Each SQL condition describes a violation; a condition that evaluates to null passes."""

    name: str
    conditions: tuple[str, ...]
    severity: str = "FAIL"

    def broken(self) -> Column:
        """Return a boolean column that is true when the row meets any violation condition."""
        return F.expr(f"({') OR ('.join(self.conditions)})").eqNullSafe(True)

    def violations(self) -> Column:
        """Return an aggregate violation count. A row is counted once for each condition it meets."""
        return F.expr(
            " + ".join(f"count_if({condition})" for condition in self.conditions)
        )


REQUIRED_FIELDS = Rule(
    "required_fields", ("job_id IS NULL OR job_title IS NULL OR company IS NULL",)
)
NEGATIVE_SALARY = Rule("negative_salary", ("min_salary_usd < 0", "max_salary_usd < 0"))
SALARY_RANGE = Rule("salary_range", ("min_salary_usd > max_salary_usd",))
TIMESTAMP_PARSING = Rule(
    "timestamp_parsing", ("date_posted IS NULL", "discovered_at IS NULL")
)
TIMESTAMP_ORDER = Rule(
    "timestamp_order", ("discovered_at < date_posted",), severity="WARNING"
)
REMOTE_VALUES = Rule(
    "remote_values", ("CAST(remote AS STRING) NOT IN ('true', 'false')",)
)
COUNTRY_CODES = Rule("country_codes", ("length(country_code) <> 2",))

# A row that violates any of these is invalid. Cleaning casts remote to boolean, so REMOTE_VALUES can fail only
# on externally produced tables.
BLOCKING_RULES = (
    REQUIRED_FIELDS,
    NEGATIVE_SALARY,
    SALARY_RANGE,
    TIMESTAMP_PARSING,
    COUNTRY_CODES,
)
CLEANED_ROW_RULES = (*BLOCKING_RULES, TIMESTAMP_ORDER)
ROW_RULES = (*CLEANED_ROW_RULES, REMOTE_VALUES)

PROFILED_CATEGORY_COLUMNS = ("work_arrangement", "seniority")


def failed_checks(rules: Sequence[Rule] = BLOCKING_RULES) -> Column:
    """Return the names of the rules that the row violates, in the order of ``rules``."""
    return F.array_compact(
        F.array(*(F.when(rule.broken(), rule.name) for rule in rules))
    )


def violates_any_rule(rules: Sequence[Rule] = BLOCKING_RULES) -> Column:
    return Rule(
        "any", tuple(condition for rule in rules for condition in rule.conditions)
    ).broken()


def with_status(
    violation_counts: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Add ``status`` to ``(check_name, violations)`` rows: PASS if there are no violations, else the rule's severity."""
    status = F.when(F.col("violations") == 0, "PASS")
    for rule in rules:
        status = status.when(F.col("check_name") == rule.name, rule.severity)
    return violation_counts.withColumn("status", status.otherwise("FAIL"))


def build_quality_report(
    silver: DataFrame, rules: Sequence[Rule] = ROW_RULES, key: str = "job_id"
) -> DataFrame:
    """Report the violation count and status of each rule and of ``duplicate_ids`` (non-unique keys) in a single scan."""
    violations_by_key = silver.groupBy(key).agg(
        (F.count("*") > 1).cast("long").alias("duplicate_ids"),
        *(rule.violations().alias(rule.name) for rule in rules),
    )
    check_names = violations_by_key.columns[1:]
    totals = violations_by_key.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in check_names)
    )
    return with_status(
        totals.unpivot([], check_names, "check_name", "violations"), rules
    )


def split_by_quality(
    silver: DataFrame, rules: Sequence[Rule] = BLOCKING_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, adding ``failed_checks`` and ``order_warning`` to the invalid ones."""
    failure_columns = {
        "failed_checks": failed_checks(rules),
        "order_warning": TIMESTAMP_ORDER.broken(),
    }
    return silver.where(~violates_any_rule(rules)), silver.where(
        violates_any_rule(rules)
    ).withColumns(failure_columns)


def count_category_values(
    df: DataFrame, columns: Sequence[str] = PROFILED_CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per distinct stored value in each of ``columns``, including null."""
    as_strings = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def source_scorecard(silver: DataFrame) -> DataFrame:
    """Report total rows, invalid rows, rows with both salary bounds and median discovery lag in hours per source."""
    counts = silver.groupBy("source").agg(
        F.count("*").alias("job_count"),
        F.count_if(violates_any_rule()).alias("failing_jobs"),
        F.count_if(
            F.col("min_salary_usd").isNotNull() & F.col("max_salary_usd").isNotNull()
        ).alias("salary_jobs"),
    )
    lags = silver.select(
        "source", hours_between("date_posted", "discovered_at").alias("lag")
    ).where("lag >= 0")
    medians = exact_quantiles(lags, ["source"], "lag", {"median_lag_hours": 0.5})
    return equi_join(
        counts, medians.select("source", "median_lag_hours"), ["source"], "left"
    )
