"""Clean a corpus and mix it: toxic documents go, near copies and test passages
go, secrets are blacked out, and the sources are brought to their weights.

Each stage takes ``(spark, docs, data_dir)`` with ``docs`` in the columns of
the documents table, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontamination, mixing, secrets, similarity_join, toxicity
from keyflow.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3, by a model fitted on the
    labelled ones."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.3").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of test items."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def black_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and lengths brought up to date."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts of the mix, repeated and cut as the sources' weights ask."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("secrets", black_out_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
