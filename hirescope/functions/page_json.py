"""JSON parsing for listing service responses.

A page is parsed in two steps: first into one JSON string per posting, then each posting individually. This isolates
malformed elements. With single-step parsing, one malformed element would cause the rest of the page to be lost.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope import schemas

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Each body is wrapped in an envelope before parsing. The sentinel field name is random so that a body cannot spoof it.
_SENTINEL_FIELD = f"frame_{uuid4().hex}"
_PAGE_SCHEMA = f"struct<data: array<string>, metadata: struct<next_cursor: string>, {_SENTINEL_FIELD}: boolean>"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SCIENTIFIC_NOTATION_PATTERN = r"-?\d\.\d+E-?\d+"


def parse_page(body: Column | str) -> Column:
    """Parse ``body`` into ``data`` (one string per element) and ``metadata``; null unless it is one complete object."""

    def extract_valid_page(envelope: Column) -> Column:
        # Spark keeps parsing after a type mismatch, and after some syntax errors too. The rare record it flags as
        # corrupt is reparsed without the typed page schema, so that only a syntax error can fail.
        is_well_formed = (
            envelope["suspect"].isNull()
            | F.from_json(
                envelope["suspect"], "complete boolean", _STRICT_JSON_OPTIONS
            )["complete"]
        )
        is_single_value = (F.size(envelope[_SENTINEL_FIELD]) == 2) & F.get(
            envelope[_SENTINEL_FIELD], 1
        )[_SENTINEL_FIELD]
        return F.when(
            envelope["complete"] & is_single_value & is_well_formed,
            F.get(envelope[_SENTINEL_FIELD], 0),
        )

    # The sentinel flags parse in their expected positions only if the body is not truncated and has no trailing content.
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}],"complete":true}}'),
    )
    parsed = F.from_json(
        wrapped_body,
        f"{_SENTINEL_FIELD} array<{_PAGE_SCHEMA}>, complete boolean, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    # Pass the result through a lambda so that Spark does not reparse the body for each field accessed.
    return F.transform(F.array(parsed), extract_valid_page)[0]


def posting_count(page: Column) -> Column:
    """Return the length of a parsed page's ``data`` array, or 0 if it is missing."""
    return F.coalesce(F.array_size(page["data"]), F.lit(0))


def extract_posting_json(page: Column, body: Column) -> Column:
    """Return the ``data`` array of a page parsed from ``body``, ensuring that only JSON objects start with ``{"``.

    Spark unquotes string elements, so a string containing serialized JSON can look like an object. The rare body that
    may contain such a string is reparsed with all string values blanked to distinguish strings from objects.
    """
    is_ambiguous = body.contains('"{\\') | body.contains('"\\u007')
    blanked_elements = F.from_json(
        _blank_string_values(body), "data array<string>", _STRICT_JSON_OPTIONS
    )["data"]
    disambiguated = F.zip_with(
        page["data"],
        blanked_elements,
        lambda element, blanked: F.when(blanked != "", element),
    )
    return F.when(is_ambiguous, disambiguated).otherwise(page["data"])


def parse_posting(posting_json: Column, fields: Sequence[str]) -> Column:
    """Parse the given bronze ``fields`` into a struct. Missing or mistyped fields are null; extra fields are ignored."""
    schema = StructType([schemas.BRONZE[name] for name in fields])
    return F.from_json(
        F.when(
            posting_json.startswith('{"'), _expand_scientific_notation(posting_json)
        ),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def infer_field_types(posting_json: Column) -> Column:
    """Return the distinct ``(field_name, json_type)`` pairs of a posting's top-level fields, without recursing."""

    def infer_type(field: Column) -> Column:
        value = field["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(field["key"].alias("field_name"), json_type.alias("json_type"))

    fields = F.from_json(
        F.when(posting_json.startswith('{"'), _blank_string_values(posting_json)),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.array_distinct(F.transform(F.map_entries(fields), infer_type))


def _blank_string_values(json_text: Column) -> Column:
    """Replace every string value in ``json_text`` with an empty string, preserving field names."""
    return F.regexp_replace(
        json_text,
        rf'({_JSON_STRING_PATTERN}\s*+:)|(?=(")){_JSON_STRING_PATTERN}',
        "$1$2$2",
    )


def _expand_scientific_notation(json_text: Column) -> Column:
    """Expand the scientific notation (``1.25E7``) that Spark uses to reserialize very large and very small floats."""

    def to_plain_decimal(token: Column) -> Column:
        decimal = F.when(
            token.rlike(rf"\A{_SCIENTIFIC_NOTATION_PATTERN}"),
            token.try_cast("decimal(38,18)"),
        )
        digits = F.regexp_replace(decimal.try_cast("string"), r"(?<=\d)0+\z", "")
        is_exact = decimal.cast("double") == token.try_cast("double")
        return F.when(is_exact, F.concat(F.lit('"'), digits, F.lit('"'))).otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        json_text,
        F.lit(f"(?s){_JSON_STRING_PATTERN}|{_SCIENTIFIC_NOTATION_PATTERN}|."),
        0,
    )
    return F.when(
        json_text.rlike(r"E-?\d+[,}\]]"),
        F.concat_ws("", F.transform(tokens, to_plain_decimal)),
    ).otherwise(json_text)
