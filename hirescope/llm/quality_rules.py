"""Heuristic quality filtering with threshold rules, compiled into a single projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import append_struct_fields, indices, let, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A text with at least ``min_words`` words violates the rule if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


DEFAULT_RULES = (
    Rule("n_words", low=10),
    Rule("repeat_word_ratio", high=0.2),
    Rule("doubled_word_ratio", high=0.3),
    Rule("mean_word_length", low=2.5, high=12),
    Rule("symbol_ratio", high=0.25),
    Rule("exclamation_ratio", high=0.5),
    Rule("letterless_word_ratio", high=0.3, min_words=30),
    Rule("shouted_word_ratio", high=0.5),
    Rule("stop_word_ratio", low=0.03, min_words=50),
    Rule("duplicate_line_ratio", high=0.4, min_words=50),
    Rule("bullet_line_ratio", high=0.9, min_words=50),
    Rule("ellipsis_line_ratio", high=0.3, min_words=50),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das den der die ein eine für ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    con del el es las los no para por se su una y
    """.split())

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

# Metrics available to rules, each mapped to its (numerator, denominator) counts.
METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``broken_rules`` (the metrics of violated rules) and ``kept`` (true if all rules pass).

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_symbols`` counts ``#*$%&|<>``,
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a
    5-gram that occurs more than once in the text. Stop words match in lowercase or capitalized form.

    Null text is treated as empty, so its counts and ratios are 0. Rows are evaluated independently, without a
    shuffle: duplicate rows get the same result, and empty input gives empty output. A text of n words takes
    O(n log n) time. Bounds are inclusive. Existing columns are preserved unless an output column replaces them.
    """
    if unknown := {rule.measure for rule in rules} - METRICS.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {sorted(METRICS)}"
        )
    required_counts = dict.fromkeys(
        [
            *COUNT_COLUMNS,
            *(name for rule in rules for name in METRICS[rule.measure] if name),
        ]
    )

    def compute_counts(parts: Column) -> Column:
        counts = _build_count_columns(
            parts["text"], parts["words"], parts["lines"], stop_words
        )
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in required_counts)
        )

    def evaluate_rules(counts: Column) -> Column:
        checks = [
            F.when(_violates_rule(rule, counts), F.lit(rule.measure)) for rule in rules
        ]
        violations = F.array_compact(F.array(*checks).cast("array<string>"))
        result_columns = violations.alias("broken_rules"), (
            F.size(violations) == 0
        ).alias("kept")
        return F.struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS), *result_columns
        )

    parts = let(text_or_empty(text_column), _split_text)
    return append_struct_fields(
        docs,
        let(let(parts, compute_counts), evaluate_rules),
        [*COUNT_COLUMNS, "broken_rules", "kept"],
    )


def _split_text(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))


def _build_count_columns(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    trimmed_lines = F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\r")))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_letterless_words": count_matches(r"[^\s\p{L}](?<!\S.)[^\s\p{L}]*+(?!\S)"),
        "n_shouted_words": count_matches(r"\p{Lu}(?<!\p{L}.)\p{Lu}++(?!\p{L})"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                trimmed_lines, lambda line: line.endswith("...") | line.endswith("…")
            )
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""
    starts = indices(F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(duplicate_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    all_distinct = let(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_ngram_entry)), find_duplicate_starts
    )
    return F.when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))


def _violates_rule(rule: Rule, counts: Column) -> Column:
    numerator, denominator = METRICS[rule.measure]
    value = (
        counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        if denominator
        else counts[numerator]
    )
    too_low = F.lit(False) if rule.low is None else value < rule.low
    too_high = F.lit(False) if rule.high is None else value > rule.high
    return (counts["n_words"] >= rule.min_words) & (too_low | too_high)
