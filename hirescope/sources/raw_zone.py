"""Archive of raw service responses, partitioned by UTC date."""

from collections.abc import Iterable
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.times import parse_time, utc_date, utc_file_stamp
from hirescope.session import create_empty_df
from hirescope.sources.files import HadoopFileSystem

_DATE_PARTITION_PREFIX = "ingest_date="

# Page file name format (page number and fetch time), and the regexes that parse a page's path.
_PAGE_NAME_FORMAT = "jobs_page_%d_%s.json"
_PAGE_NAME_PATTERN = r"jobs_page_(\d+)_(\d{4}-\d\d-\d\dT)(\d\d-\d\d-\d\dZ)\.json$"
_PAGE_FOLDER_PATTERN = r"([^/]*)/[^/]*$"


class Landing(NamedTuple):
    """The pages written to one date partition by a single ``RawZone.land`` call."""

    day: date
    folder: str


class RawZone:
    """Stores response bodies verbatim in Parquet, since one file per page would create billions of small files.

    Pages are first staged. A receipt file then commits the write, and the staged data moves to its date partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)

    def land(
        self,
        pages_df: DataFrame,
        run_id: str | None = None,
        summary: dict[str, Any] | None = None,
    ) -> None:
        """Append ``(file_id, page_number, fetched_at, body)`` rows, including ``search_id`` if present.

        The write is idempotent per ``run_id``. ``summary`` is stored with the commit and returned by ``resume``.
        """
        run_id = run_id or uuid4().hex
        if not self._files.exists(self._receipt_path(run_id)):
            search_id = (
                F.col("search_id")
                if "search_id" in pages_df.columns
                else F.lit(None).cast("long")
            )
            output_df = pages_df.select(
                *schemas.PAGE.names,
                search_id.alias("search_id"),
                F.format_string(
                    _PAGE_NAME_FORMAT, "page_number", utc_file_stamp("fetched_at")
                ).alias("page_name"),
                utc_date("fetched_at").alias("ingest_date"),
            )
            folder = uuid4().hex
            output_df.write.partitionBy("ingest_date").parquet(
                f"{self.path}/_waiting/{folder}"
            )
            self._files.create_json(
                self._receipt_path(run_id), {"folder": folder, "summary": summary or {}}
            )
        self.resume(run_id)

    def resume(self, run_id: str) -> dict[str, Any] | None:
        """Publish any staged pages for ``run_id`` and return its summary, or None if the run has not committed."""
        if not self._files.exists(self._receipt_path(run_id)):
            return None
        receipt = self._files.read_json(self._receipt_path(run_id))
        staging_dir = f"{self.path}/_waiting/{receipt['folder']}"
        for partition in self._files.folders(staging_dir):
            self._files.make_folder(f"{self.path}/{partition}")
            self._files.move(
                f"{staging_dir}/{partition}",
                f"{self.path}/{partition}/{receipt['folder']}",
            )
        return receipt["summary"]

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        partitions = (
            name
            for name in self._files.folders(self.path)
            if name.startswith(_DATE_PARTITION_PREFIX)
        )
        return [
            date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
            for name in partitions
        ]

    def landings(self, dates: Iterable[date] | None = None) -> list[Landing]:
        """Return the landings for ``dates`` (default: all dates), listing only the requested partitions."""
        days = self.dates() if dates is None else dates
        return [
            Landing(day, name)
            for day in days
            for name in self._files.folders(
                f"{self.path}/{_DATE_PARTITION_PREFIX}{day}"
            )
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the pages for ``dates`` (default: all dates)."""
        return self.read_landings(self.landings(dates))

    def read_landings(self, landings: Iterable[Landing]) -> DataFrame:
        paths = [
            f"{self.path}/{_DATE_PARTITION_PREFIX}{day}/{folder}"
            for day, folder in landings
        ]
        if not paths:
            return create_empty_df(self.spark, schemas.LANDED_PAGE)
        return (
            self.spark.read.schema(schemas.LANDED_PAGE)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _receipt_path(self, run_id: str) -> str:
        return f"{self.path}/_receipts/{quote(run_id, safe='')}.json"


def read_page_files(
    spark: SparkSession, root: str, ingest_date: date | None = None
) -> DataFrame:
    """Read an archive of multi-line JSON files, one per page, into the schema that ``RawZone.land`` expects.

    Files are stored at ``<root>/<date>/jobs_page_<number>_<time>.json``. Each file yields one row, even if it is empty.
    A JSON file with any other name is treated as page 1, fetched at the start of its date. If ``ingest_date`` is given,
    only that date's directory is read. Fails if no files match.
    """
    # Use wholeTextFiles because the DataFrame readers skip empty files, which would hide a failed download.
    sc = spark.sparkContext
    path_glob = f"{root}/{ingest_date or '????-??-??'}/*.json"
    files_df = sc.wholeTextFiles(path_glob, sc.defaultParallelism).toDF(
        "path string, body string"
    )
    page_number, date_part, time_part = (
        F.regexp_extract("path", _PAGE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    filename_ts = parse_time(F.concat(date_part, F.translate(time_part, "-", ":")))
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.coalesce(page_number.try_cast("int"), F.lit(1)).alias("page_number"),
        F.coalesce(
            filename_ts, parse_time(F.regexp_extract("path", _PAGE_FOLDER_PATTERN, 1))
        ).alias("fetched_at"),
        "body",
    )
