"""Readers for a directory of input tables, each stored as a ``<name>.parquet`` file or directory.

A lake root is also a valid input directory: missing tables fall back to the corresponding lake layer.
"""

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.lake import Lake
from hirescope.sources.listing_service import RecordedService

INPUT_SCHEMAS = {
    "job_searches": schemas.SEARCH,
    "api_responses": schemas.RESPONSE,
    "raw_pages": schemas.PAGE,
    "bronze_jobs": schemas.BRONZE,
    "silver_jobs": schemas.SILVER,
    "posting_feed": schemas.DELIVERY,
    "skill_profiles": schemas.SKILL_PROFILE,
    "board_postings": schemas.BOARD_POSTING,
}

_LAYER_BY_INPUT = {"raw_pages": "raw", "bronze_jobs": "bronze", "silver_jobs": "silver"}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the input table ``name``.

    Set ``spread`` for jobs with expensive per-row work: a table with so few partitions that most cores would be idle
    is repartitioned across all cores. Larger tables are not shuffled.
    """
    schema = INPUT_SCHEMAS[name]
    if _is_lake_layer(spark, data_dir, name):
        df = (
            getattr(Lake(spark, data_dir), _LAYER_BY_INPUT[name])
            .read()
            .select(*schema.names)
        )
    else:
        df = spark.read.schema(schema).parquet(input_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if spread and 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_input(spark, data_dir, "api_responses"))


def create_seeded_lake(
    spark: SparkSession, data_dir: str, *layers: str, root: str | None = None
) -> Lake:
    """Return a lake with ``layers`` (raw, bronze, silver) seeded from the corresponding input tables.

    Layers that already contain data are skipped. ``root`` defaults to a new path under the shared directory.
    """
    lake = Lake.at(spark, root)
    if "raw" in layers and not lake.raw.dates():
        lake.raw.land(read_input(spark, data_dir, "raw_pages"))
    for name, table in (("bronze_jobs", lake.bronze), ("silver_jobs", lake.silver)):
        if _LAYER_BY_INPUT[name] not in layers or table.exists():
            continue
        if _is_lake_layer(spark, data_dir, name):
            table.overwrite(read_input(spark, data_dir, name))
        else:
            table.adopt(input_path(data_dir, name))
    return lake


def _is_lake_layer(spark: SparkSession, data_dir: str, name: str) -> bool:
    fs = HadoopFileSystem(spark)
    layer_exists = name in _LAYER_BY_INPUT and fs.exists(
        f"{data_dir}/{_LAYER_BY_INPUT[name]}"
    )
    return layer_exists and not fs.exists(input_path(data_dir, name))
