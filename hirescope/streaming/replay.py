"""Replay an archived table through a streaming job to backfill its tables or test checkpoint recovery."""

from collections.abc import Callable, Sequence
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.session import settings, choose_partition_count
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.lake import Lake
from hirescope.streaming.batches import read_parquet_stream

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def replay(
    lake: Lake,
    archive_df: DataFrame,
    job: Callable[[Lake, DataFrame], StreamingQuery],
    batches_per_run: Sequence[int] = (1, 2),
) -> None:
    """Split ``archive_df`` into micro-batches and run them through ``job``.

    For each entry of ``batches_per_run``, the job starts, processes that many batches and stops; later runs resume
    from the checkpoint. Rows are assigned round-robin, so every batch contains both old and new rows.
    """
    spark = lake.spark
    fs = HadoopFileSystem(lake.spark)
    replay_dir = f"{lake.root}/replays/{uuid4().hex}"
    batch_index = F.monotonically_increasing_id() % sum(batches_per_run)
    archive_df.withColumn("turn", batch_index).write.partitionBy("turn").parquet(
        f"{replay_dir}/waiting"
    )
    fs.make_folder(f"{replay_dir}/inbox")

    # A stream keeps one state store per shuffle partition and never coalesces them, so use fewer for a small archive.
    num_partitions = min(
        choose_partition_count(archive_df),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
    )

    pending_batches = iter(fs.folders(f"{replay_dir}/waiting"))
    for batch_count in batches_per_run:
        with settings(spark, {_SHUFFLE_PARTITIONS_CONF: num_partitions}):
            query = job(
                lake,
                read_parquet_stream(spark, f"{replay_dir}/inbox", archive_df.schema),
            )
        try:
            for batch_dir in islice(pending_batches, batch_count):
                fs.move(
                    f"{replay_dir}/waiting/{batch_dir}",
                    f"{replay_dir}/inbox/{batch_dir}",
                )
                # Wait twice: the first call can return early if a source listing started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
