"""Keyed JSON documents kept in a folder or a relational table, replaced in place.

Each micro-batch of an updating aggregate carries the current document of
every key it touched; merging them by key (absolute values, never
increments) makes a replayed batch leave the store unchanged.  Keys and
documents may have any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.session import store, temporary_tables
from keyflow.sinks import jdbc
from keyflow.streaming import runner
from keyflow.streaming.carry import BatchTables


def create_store(
    spark: SparkSession, url: str, table: str, texts: Sequence[str], columns: str, properties: dict[str, str] | None = None
) -> None:
    """Create the document table with its ``texts``, the key among them, and
    other ``columns``; :func:`upsert_documents` keeps one row per key."""
    jdbc.execute(spark, url, [jdbc.hashed_table_ddl(url, table, texts, columns)], properties)


def upsert_documents(batch: DataFrame, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> None:
    """Insert or replace the documents of one batch by key."""
    jdbc.upsert_hashed(batch, url, table, key, properties)


def keep_documents(
    docs: DataFrame, out: str, key: str, url: str | None = None, table: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Keep the documents of an updating stream current, one row per ``key``,
    and return them all as its last micro-batch leaves them.

    They are kept in ``table`` of the database at ``url``, made by
    :func:`create_store`.  Without a database they are in ``<out>/documents``,
    where all executors and later runs find them: each micro-batch writes them
    under its number, so a replayed one starts from the same documents again.
    """
    spark, tables = docs.sparkSession, BatchTables(out, "documents")

    def to_database(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(batch, url, table, key, properties)

    def to_folder(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with temporary_tables(session):
            current = changed = store(batch, "changed-documents")
            if batch_id:
                before = session.read.schema(docs.schema).parquet(tables.path("documents", batch_id - 1))
                current = before.join(changed.select(key), key, "left_anti").unionByName(changed)
            tables.save(current, "documents", batch_id)
        tables.finish(session, batch_id)

    writer = docs.writeStream.outputMode("update").foreachBatch(to_database if url else to_folder)
    runner.run_until_drained(writer, f"{out}/checkpoint")
    if url:
        return jdbc.read_table(spark, url, table, properties).select(*docs.columns)
    kept = spark.read.schema(StructType([*docs.schema, StructField("batch_id", LongType())])).parquet(f"{out}/documents")
    latest = kept.agg(F.max("batch_id")).first()[0]
    return kept.where(F.col("batch_id") == latest).drop("batch_id")
