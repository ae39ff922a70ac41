"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference the column ``name``, escaping any dots or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return the column ``name`` as a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and hash are the same document. Unlike the id alone, it is never null, so it is a safe join key.
    """
    doc_id = quoted_col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across or within lambdas, so an array referenced in a lambda would
    otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def append_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Append the fields of ``struct_col``, listed in ``field_names``, to ``df`` as top-level columns.

    Expanding the struct with a generator prevents predicate pushdown from duplicating its expression in later filters.
    """
    replaced_names = {name.lower() for name in field_names}
    passthrough_columns = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_columns, F.inline(F.array(struct_col)))


def pack_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unpack_row(
    packed_df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``pack_row`` in their original order, overwriting or appending ``result_columns``."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns.update(
        {
            name.lower(): column.alias(name)
            for name, column in (result_columns or {}).items()
        }
    )
    return packed_df.select(*columns.values())
