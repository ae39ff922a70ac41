"""Shared streaming utilities: the Parquet source, exactly-once micro-batch processing and deduplication."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirescope.session import settings
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table

# State is never evicted, so store it on disk in RocksDB rather than on the heap. Session config takes precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of micro-batches between compactions. Compacting each of a job's tables into one directory keeps reads cheap.
REBUILD_SETTING = "spark.hirescope.batchesPerRebuild"
_BATCHES_PER_REBUILD = 100


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, such as a raw zone."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def for_each_batch(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], Any],
    tables: Sequence[Table],
    trigger: Mapping[str, Any],
) -> StreamingQuery:
    """Start or resume the query ``name``, calling ``handler`` with each micro-batch and a write ID for ``tables``.

    After a failure, Spark retries the incomplete micro-batch, and tables skip write IDs they have already committed.
    """
    checkpoint_dir = f"{lake.root}/streams/{name}"
    compaction_interval = int(
        lake.spark.conf.get(REBUILD_SETTING, str(_BATCHES_PER_REBUILD))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include its query ID to keep write IDs unique.
        query_id = HadoopFileSystem(lake.spark).read_json(f"{checkpoint_dir}/metadata")[
            "id"
        ]
        handler(batch_df, f"{query_id}/{batch_id}")
        if (batch_id + 1) % compaction_interval == 0:
            for table in tables:
                table.compact()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if lake.spark.conf.get(key, None) is None
    }
    with settings(lake.spark, missing_conf):
        return (writer.trigger(**trigger) if trigger else writer).start()


def append_batches(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    table: Table,
    trigger: Mapping[str, Any],
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch of a stateful stream and append the result to ``table`` exactly once."""

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        if table.has(write_id):
            # The rows are already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), write_id)

    return for_each_batch(lake, name, stream_df, write_batch, [table], trigger)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, only in the first micro-batch that contains the key.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines them
    map-side. A key is new if and only if the first and last micro-batches that contained it are the same.
    """
    value_cols = [name for name in stream_df.columns if name not in keys]
    agg_exprs = [F.min("_batch").alias("_first"), F.max("_batch").alias("_last")]
    if value_cols:
        agg_exprs.append(F.min(F.struct(*value_cols)).alias("_row"))
    agg_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return agg_df.where("_first = _last").select(
        *(name if name in keys else f"_row.{name}" for name in stream_df.columns)
    )
