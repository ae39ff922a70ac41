"""Expressions for parsing stored technology lists into arrays and matching job titles.

*Tokens* are the space-trimmed elements of a comma-separated list, including duplicates and empty strings.
*Skills* are the distinct non-empty tokens, in order of first appearance. Both are case-sensitive.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_string_array(values: Iterable[str]) -> Column:
    """Return the distinct ``values`` as an array literal."""
    return F.lit(list(dict.fromkeys(values))).cast("array<string>")


def join_slugs(slugs: Column | str = "technology_slugs") -> Column:
    """Join the non-null slugs with commas, returning an empty string if there are none."""
    return F.concat_ws(",", slugs)


def tokens(technologies: Column | str = "technologies") -> Column:
    technologies_col = (
        F.col(technologies) if isinstance(technologies, str) else technologies
    )
    # Trimming around the commas with a regex supports codegen, unlike a per-element lambda.
    # Most lists contain no spaces and skip the regex entirely.
    trimmed = F.when(
        technologies_col.contains(" "),
        F.regexp_replace(F.trim(technologies_col), " *, *", ","),
    ).otherwise(technologies_col)
    return F.split(trimmed, ",")


def skills(technologies: Column | str = "technologies") -> Column:
    return F.array_distinct(F.array_remove(tokens(technologies), ""))


def tokens_from_slugs(slugs: Column | str) -> Column:
    """Convert an array of slugs to tokens. Slugs are not split on commas, and a null array yields an empty one."""
    return F.transform(
        F.array_compact(F.coalesce(slugs, literal_string_array([]))),
        lambda slug: F.trim(slug),
    )


def listed_skills(slugs: Column | str) -> Column:
    return F.array_distinct(F.array_remove(tokens_from_slugs(slugs), ""))


def title_contains(phrase: Column | str) -> Column:
    """Check whether ``job_title`` contains the literal ``phrase``, ignoring case."""
    return F.lower("job_title").contains(F.lower(F.lit(phrase)))


def normalize_text(text: Column | str) -> Column:
    """Trim spaces from ``text`` and lowercase it, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))
