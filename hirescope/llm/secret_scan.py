"""Finding credentials in text with built-in functions: by known shapes, and by sliding-window Shannon entropy."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import append_struct_fields, indices, let, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: each leftmost, non-overlapping match whose ``group`` has ``min_chars`` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of the ASCII ``characters`` looks random if some ``window`` of it has ``min_bits`` bits a character."""

    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Hexadecimal, digits with letters of one case, and both base 64 alphabets, which have a second window for short keys.
# Each bar lies under what nearly all random strings reach.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("0-9A-Z", window=20, min_bits=3.4),
    CharacterClass("0-9a-z", window=20, min_bits=3.4),
    CharacterClass("0-9A-Za-z+/_-", window=20, min_bits=3.6),
    CharacterClass("0-9A-Za-z+/_-", window=24, min_bits=3.9),
)

# Varied strings that are no secrets. An entry must match the whole candidate.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers and dates
    r"[A-Z]?[a-z_/+-]+|[A-Z_/+-]+",  # words in one case
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]{0,4}",  # camel-case names
    r"[_/+-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,8}+(?:[_/+-]++|$))++",  # paths and slugs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|abcdefgh|01234567|12345678).*",  # documentation values and alphabets
)

ENTROPY_KIND = "entropy"
_ASCII_SIZE = 128


def scan_secrets(
    docs: DataFrame,
    *,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, entropy)`` that counts code points from 0, end exclusive.

    Every whole match of the ``shapes`` is reported under its kind, with a null entropy. Every longest run of one of
    the ``classes`` is reported as kind ``entropy`` with the bits of its most varied window, if those reach the
    class's bar and the ``allow_list`` lacks it. Spans are ordered by start, then by kind as listed, entropy last.

    A null or empty text has no spans. Rows are scanned alone, without a shuffle, so repeated rows get the same
    spans and an empty table stays empty. The work per character does not depend on the length of a run.
    Other columns are kept, except one named ``secrets``.
    """

    def spans(text: Column) -> Column:
        known = [
            _find_pattern_spans(text, shape, rank) for rank, shape in enumerate(shapes)
        ]
        varied = [
            _find_entropy_spans(text, characters, allow_list, len(shapes))
            for characters in classes
        ]
        return let(F.sort_array(F.concat(*known, *varied)), _deduplicate_spans)

    return append_struct_fields(
        docs,
        F.struct(let(text_or_empty(text_column), spans).alias("secrets")),
        ["secrets"],
    )


def max_window_entropy(candidate: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of an ASCII string that long.

    That entropy is log2(window) - S / window, where S sums c log2(c) over the character counts. One pass keeps the
    counts and S up to date as each character enters and another leaves.
    """

    def term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def recount(old: Column, code: Column, change: int) -> Column:
        counts, count = old["counts"], old["counts"][code]
        changed = F.concat(
            F.slice(counts, 1, code),
            F.array(count + change),
            F.slice(counts, code + 2, _ASCII_SIZE),
        )
        return state(
            changed, old["total"] + term(count + change) - term(count), old["lowest"]
        )

    def lowest_total(codes: Column) -> Column:
        def record_and_leave(full: Column, at: Column) -> Column:
            left = recount(full, codes[at - (window - 1)], -1)
            return let(
                left,
                lambda new: state(
                    new["counts"], new["total"], F.least(full["lowest"], full["total"])
                ),
            )

        def slide(old: Column, at: Column) -> Column:
            entered = recount(old, codes[at], 1)
            return let(
                entered,
                lambda now: F.when(at < window - 1, now).otherwise(
                    record_and_leave(now, at)
                ),
            )

        empty = state(
            F.array_repeat(F.lit(0), _ASCII_SIZE),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            indices(F.size(codes)), empty, slide, lambda last: last["lowest"]
        )

    codes = F.transform(
        F.regexp_extract_all(candidate, F.lit("."), 0),
        lambda character: F.ascii(character),
    )
    return F.round(log2(window) - let(codes, lowest_total) / window, 6)


def _find_pattern_spans(text: Column, shape: SecretPattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        checked = (
            F.regexp_extract(match["value"], shape.pattern, shape.group)
            if shape.group
            else match["value"]
        )
        return F.length(checked) >= shape.min_chars

    passing = F.filter(_find_matches(text, shape.pattern), is_long_enough)
    return F.transform(
        passing,
        lambda match: _build_span(match, rank, shape.kind, F.lit(None).cast("double")),
    )


def _find_entropy_spans(
    text: Column, characters: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    def measured(match: Column) -> Column:
        return _build_span(
            match,
            rank,
            ENTROPY_KIND,
            max_window_entropy(match["value"], characters.window),
        )

    candidates = _find_matches(
        text, f"[{characters.characters}]{{{characters.window},}}"
    )
    if allow_list:
        allowed = "^(?:" + "|".join(f"(?:{pattern})" for pattern in allow_list) + ")$"
        candidates = F.filter(candidates, lambda match: ~match["value"].rlike(allowed))
    return F.filter(
        F.transform(candidates, measured),
        lambda span: span["entropy"] >= characters.min_bits,
    )


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    """A span with its fields in the order that spans are sorted by."""
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        entropy.alias("entropy"),
        F.lit(kind).alias("kind"),
    )


def _deduplicate_spans(ordered: Column) -> Column:
    """Where several classes report the same run, keep the highest entropy, which is sorted last."""

    def is_last(span: Column, place: Column) -> Column:
        following = F.get(ordered, place + 1)
        same = [
            span[field].eqNullSafe(following[field])
            for field in ("start", "rank", "end")
        ]
        return ~(same[0] & same[1] & same[2])

    fields = ("kind", "start", "end", "entropy")
    return F.transform(
        F.filter(ordered, is_last),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """``(value, end)`` of each match. A match ends after all the matches and the gaps between them so far."""

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, let(steps, _prefix_sums)).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _prefix_sums(values: Column) -> Column:
    """Prefix sums. Appending copies an array, so n values are summed in blocks of √n to stay far from n² copies."""
    size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def add_value(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + value))

    def add_block(totals: Column, block: Column) -> Column:
        continued = F.aggregate(
            F.slice(values, block * size + 1, size), F.slice(totals, -1, 1), add_value
        )
        return F.concat(totals, F.slice(continued, 2, size))

    return F.slice(
        F.aggregate(indices(size), F.array(F.lit(0)), add_block), 2, F.size(values)
    )
