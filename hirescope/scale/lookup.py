"""Skew-resistant joins to lookup tables with few rows per key: broadcast if the table is small, salted otherwise."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hirescope.session import checkpoint

# Spark config keys and their defaults.
BROADCAST_BYTES_SETTING = "spark.hirescope.broadcastBytes"
_BROADCAST_BYTES = 64 * 1024**2
ROWS_PER_SALT_SETTING = "spark.hirescope.rowsPerSalt"
_ROWS_PER_SALT = 1_000_000

# Keys beyond this limit each account for less than 0.01% of the rows and are joined without salting.
_MAX_SALTED_KEYS = 10_000
# Key frequencies cannot be computed up front for a stream, so every key gets this many salts.
_STREAM_SALTS = 32
_BYTES_PER_VALUE = 16
# Each key sets one bit in a Bloom filter word for each of these offsets into its hash.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)
_SALTABLE_TYPES = (NumericType, StringType, DateType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed DataFrame with its row count and estimated column sizes, collected during the write."""

    frame: DataFrame
    row_count: int
    column_bytes: Mapping[str, int]

    @classmethod
    def of(cls, df: "DataFrame | Lookup") -> "Lookup":
        if isinstance(df, Lookup):
            return df
        observation = Observation()
        sizes = F.expr(
            f"array({', '.join(_column_size_expr(field) for field in df.schema)}) AS bytes"
        )
        checkpointed_df = checkpoint(
            df.observe(observation, F.count("*").alias("rows"), sizes)
        )
        metrics = observation.get
        return cls(
            checkpointed_df, metrics["rows"], dict(zip(df.columns, metrics["bytes"]))
        )

    @property
    def fits_broadcast(self) -> bool:
        return sum(self.column_bytes.values()) <= _get_int_conf(
            self.frame, BROADCAST_BYTES_SETTING, _BROADCAST_BYTES
        )

    def select(self, *columns: str) -> "Lookup":
        return Lookup(
            self.frame.select(*columns),
            self.row_count,
            {name: self.column_bytes[name] for name in columns},
        )

    def where(self, condition: str) -> "Lookup":
        """Filter the rows. The size statistics are not recomputed, so they become upper bounds."""
        return Lookup(self.frame.where(condition), self.row_count, self.column_bytes)

    def renamed(self, **new_names: str) -> "Lookup":
        sizes = {
            new_names.get(name, name): size for name, size in self.column_bytes.items()
        }
        return Lookup(self.frame.toDF(*sizes), self.row_count, sizes)

    def packed(self, keys: Sequence[str], name: str) -> "Lookup":
        """Select ``keys`` plus the full row as the struct ``name``, to avoid column name collisions in a join."""
        sizes = {
            **{key: self.column_bytes[key] for key in keys},
            name: sum(self.column_bytes.values()),
        }
        return Lookup(
            self.frame.select(*keys, F.struct("*").alias(name)), self.row_count, sizes
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` without sending all rows of a hot key to a single task.

    ``how`` is inner, left, left_semi or left_anti. Null keys match each other unless ``null_safe`` is False.
    The lookup table is checkpointed and sized; if it is too large to broadcast, this falls back to ``salted_join``.
    """
    lookup = Lookup.of(lookup)
    if lookup.fits_broadcast:
        return equi_join(df, F.broadcast(lookup.frame), keys, how, null_safe=null_safe)
    return salted_join(df, lookup.frame, keys, how, null_safe=null_safe)


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for wide rows, such as full documents, that mostly have no match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass the filter are shuffled. Left and anti joins read the remaining rows in a second scan. The filter is capped at
    the broadcast limit, so its false positive rate rises from tens of millions of keys upward. This affects
    performance but not correctness. String keys must use the default binary collation.
    """
    lookup = Lookup.of(lookup)
    if lookup.fits_broadcast:
        return lookup_join(df, lookup, keys, how, null_safe=null_safe)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup, keys)
    joined_df = salted_join(candidates_df, lookup.frame, keys, how, null_safe=null_safe)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates the matching lookup rows for each salt.

    Hot keys are found in an extra pass over ``df``, so materialize it first if it is expensive to compute.
    """
    if df.isStreaming:
        left, right = (
            side.withColumn("_salts", F.lit(_STREAM_SALTS)) for side in (df, lookup_df)
        )
    else:
        hot_keys = _find_hot_keys(df, keys)
        if hot_keys.row_count == 0:
            return equi_join(df, lookup_df, keys, how, null_safe=null_safe)
        salt_counts_df = F.broadcast(hot_keys.frame)
        left, right = (
            equi_join(side, salt_counts_df, keys, "left").fillna(1, "_salts")
            for side in (df, lookup_df)
        )
    # Hashing the column values spreads rows within a partition, and the partition ID spreads identical rows from
    # different partitions. The salt is deterministic, so task retries are safe.
    hash_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, _SALTABLE_TYPES)
    ]
    left = left.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), "_salts")
    ).drop("_salts")
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return equi_join(left, right, [*keys, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, null-safe by default, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup: Lookup, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely is not.

    Uses a blocked Bloom filter stored as a table of indexed 64-bit words. All bits of a key fall in the same word,
    so a single join probes the filter.
    """
    # Equal values of different types hash differently, so cast both sides to their common type before hashing.
    common_schema = df.select(*keys).union(lookup.frame.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key).cast(common_schema[key].dataType) for key in keys)
    )
    max_words = _get_int_conf(df, BROADCAST_BYTES_SETTING, _BROADCAST_BYTES) // (
        2 * _BYTES_PER_VALUE
    )
    slot = F.pmod(key_hash, F.lit(max(min(lookup.row_count, max_words), 1)))
    positions = (
        F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_df = checkpoint(
        lookup.frame.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word"))
    )
    probed_df = df.join(F.broadcast(bloom_df), slot == F.col("_slot"), "left")
    may_match = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(may_match).drop(*bloom_df.columns), probed_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return the keys with too many rows for a single task, along with the number of salts each needs."""
    num_salts = F.ceil(
        F.count("*") / _get_int_conf(df, ROWS_PER_SALT_SETTING, _ROWS_PER_SALT)
    ).cast("int")
    hot_keys_df = df.groupBy(*keys).agg(num_salts.alias("_salts")).where("_salts > 1")
    return Lookup.of(hot_keys_df.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS))


def _column_size_expr(field: StructField) -> str:
    """Build a SQL aggregate that estimates a column's size in memory: fixed overhead per value plus content length."""
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        content_bytes = f"2 * octet_length(to_json(`{field.name}`))"
    elif isinstance(field.dataType, (StringType, BinaryType)):
        content_bytes = f"octet_length(`{field.name}`)"
    else:
        content_bytes = "0"
    return f"{_BYTES_PER_VALUE} * count(*) + coalesce(sum({content_bytes}), 0)"


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
