"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables used to generate words in each test language.
SYLLABLES = {
    "en": "the ing ough wh tion ly and ness sh ea".split(),
    "de": "sch ung keit ein über ver ich tz ä en".split(),
    "nl": "sch ij oe een aar ver ik uu ge en".split(),
    "fr": "eau é oi que le ment aux ç è ou".split(),
    "es": "ción ñ ado que el mente os rr í ue".split(),
    "ja": "の です ます こと から 日本 し て に を".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "É é\xa0x \U0001f680 ｚ\x00\x1c\u2028y",
    "a\r\nb\n\na\r\n",
]


def generate_text(seed: object, num_words: int = 60, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. Non-tuple rows use their index as ``doc_id``."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows_with_ids).coalesce(3)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Append string columns to ``df``, each holding its own name as a literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))
