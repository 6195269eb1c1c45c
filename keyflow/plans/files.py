"""Plain file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.sinks.files import write_text
from keyflow.sources.files import read_text_lines


def copy_text(spark: SparkSession, source: str, target: str, single_file: bool = False) -> DataFrame:
    """Copy a text file or folder line for line (order not kept) and return
    the copy read back as ``line``."""
    write_text(read_text_lines(spark, source), target, single_file=single_file)
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")
