"""Table reads, stored intermediate results and word splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import new_output_dir

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Bytes of a word are digits, letters and everything beyond ASCII; A-Z turn
# into a-z and all other bytes into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables above, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read
    it back, so later steps neither repeat its work nor depend on executors
    that may be lost."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def lowered_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case,
    as UTF-8 bytes; null has none."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Maximal runs without ASCII white space, as UTF-8 bytes; null has none."""
    return text.encode("utf-8", "replace").split() if text else []


def chunks(rows: Iterable, weight, limit: int) -> Iterator[list]:
    """Consecutive rows in lists whose weights add up to about ``limit``."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += weight(row)
        if total >= limit:
            yield part
            part, total = [], 0
    if part:
        yield part


def hash_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of ``column``; all of
    them if there are no more."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000))
