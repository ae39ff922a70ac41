"""Directory layout of the data lake, which holds all job output under one root path."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hirescope import schemas
from hirescope.session import get_shared_dir
from hirescope.sources.raw_zone import RawZone
from hirescope.sources.table import Resolver, Table


class Lake:
    """Data lake of ``raw/`` pages, ``bronze/`` and ``silver/`` postings, ``gold/`` tables and operational ``reports/``.

    ``on_write`` is called with the table name after each committed write, for example to
    refresh a dashboard.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._on_write = on_write
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.bronze = self.table("bronze", schemas.BRONZE)
        self.silver = self.table("silver", schemas.SILVER)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/hirescope-{uuid4().hex}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or a new scratch lake if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        resolver: Resolver | None = None,
    ) -> Table:
        callback = partial(self._on_write, name) if self._on_write else None
        return Table(self.spark, f"{self.root}/{name}", schema, resolver, callback)

    def gold(self, name: str, schema: StructType | None = None) -> Table:
        return self.table(f"gold/{name}", schema)

    def report(self, name: str, schema: StructType | None = None) -> Table:
        return self.table(f"reports/{name}", schema)
