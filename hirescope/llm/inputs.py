"""Read tables from a corpus directory and locate the tokenizer used for sequence packing."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import distribute_package
from hirescope.sources.inputs import input_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python UDFs by shipping the package to workers and limiting the Arrow batch size.

    Batches are kept small because every copy uses off-heap executor memory. An existing batch size is not overridden.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepare the session for this package's operators and read the Parquet table ``name``."""
    prepare_session(spark)
    return spark.read.parquet(input_path(data_dir, name))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items as ``(item_id, question, answer)``, using the last sentence of each text as the answer."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!]\s+)\S", 1)
    answer = F.substr("text", F.length(question) + 1)
    items = read_table(spark, data_dir, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def resolve_tokenizer_path(
    directory: str | None = None, name: str = "byte_bpe_50k.json"
) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
