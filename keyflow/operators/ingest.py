"""Lines in the four wire layouts turned into typed tables, with rejects.

Each layout has a ``parse_*`` function that adds the typed fields and a
``reject_reason`` column (``null`` for a valid line) to the input, so one
scan feeds both the typed table and the quarantine.  ``ingest_*`` keeps the
valid rows and ``*_rejects`` the others; together they cover every input
row exactly once.  Fields are positional: extra fields are ignored and
labels or prefixes are never checked.

Layouts:

* positional ``<sensor_id>,<epoch>,<temperature>``
* labelled Kafka payloads ``sensor_id:<id>,timestamp:<epoch>,temperature:<t>``
* tab-separated probe lines ``sensor_id:<id>`` TAB ``temperature:<t>``,
  cut after fixed 10- and 12-character prefixes
* activity lines ``<epoch>,<uid>,<yyyyMMdd>``, copied as text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codec import decode_utf8
from keyflow.functions.numbers import parse_double_text, parse_long_text
from keyflow.functions.text import split_fields
from keyflow.sources.kafka import kafka_records

REASON = "reject_reason"

# Lengths of the probe prefixes 'sensor_id:' and 'temperature:'.
PROBE_ID_PREFIX = 10
PROBE_TEMPERATURE_PREFIX = 12


def rows_where(parsed: DataFrame, valid: bool, columns: list) -> DataFrame:
    """Keep the valid (or the rejected) rows of a parse, with ``columns``.

    Implemented as a generator rather than a filter: Catalyst would push a
    filter on ``reject_reason`` below the projection and evaluate the whole
    parse once more inside the filter condition.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    keep = F.col(REASON).isNull() if valid else F.col(REASON).isNotNull()
    # A null array generates no rows.
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*cols)))))


def _second_part(text: Column) -> Column:
    """The part after the first colon, as ``text.split(":")(1)`` gives it."""
    return F.get(split_fields(text, ":"), 1)


# ---------------------------------------------------------------- positional


def parse_positional(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``sensor_id, epoch, temperature, reject_reason`` to positional lines."""
    fields = split_fields(F.col(value), ",")
    staged = lines.withColumn("_fields", fields)
    f = F.col("_fields")
    staged = staged.withColumns(
        {
            "sensor_id": F.get(f, 0),
            "epoch": parse_long_text(F.get(f, 1)),
            "temperature": parse_double_text(F.get(f, 2)),
        }
    )
    reason = (
        F.when(F.col(value).isNull(), "null")
        .when(F.size(f) < 3, "short")
        .when(F.col("epoch").isNull(), "bad_epoch")
        .when(F.col("temperature").isNull(), "bad_temperature")
    )
    return staged.withColumn(REASON, reason).drop("_fields")


def ingest_positional(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """Valid positional readings: ``line_no, sensor_id, epoch, temperature``."""
    return rows_where(parse_positional(lines), True, [key, "sensor_id", "epoch", "temperature"])


def positional_rejects(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """Positional lines that do not parse: ``line_no, value, reason``."""
    return rows_where(parse_positional(lines), False, [key, "value", F.col(REASON).alias("reason")])


# ------------------------------------------------------------------ labelled


def parse_labelled(records: DataFrame) -> DataFrame:
    """Add ``payload, sensor_id, epoch, temperature, reject_reason`` to Kafka records.

    The payload is the record value decoded as UTF-8 (invalid bytes become
    U+FFFD).  Each of its first three comma fields contributes the part after
    its first colon; the labels themselves are not checked.
    """
    records = kafka_records(records)
    staged = records.withColumn("payload", decode_utf8(F.col("msg_value")))
    staged = staged.withColumn("_fields", split_fields(F.col("payload"), ","))
    f = F.col("_fields")
    staged = staged.withColumns(
        {
            "sensor_id": _second_part(F.get(f, 0)),
            "_epoch_text": _second_part(F.get(f, 1)),
            "_temperature_text": _second_part(F.get(f, 2)),
        }
    )
    staged = staged.withColumns(
        {
            "epoch": parse_long_text(F.col("_epoch_text")),
            "temperature": parse_double_text(F.col("_temperature_text")),
        }
    )
    reason = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(
            (F.size(f) < 3)
            | F.col("sensor_id").isNull()
            | F.col("_epoch_text").isNull()
            | F.col("_temperature_text").isNull(),
            "short",
        )
        .when(F.col("epoch").isNull(), "bad_epoch")
        .when(F.col("temperature").isNull(), "bad_temperature")
    )
    return staged.withColumn(REASON, reason).drop("_fields", "_epoch_text", "_temperature_text")


def ingest_labelled(records: DataFrame) -> DataFrame:
    """Typed readings from Kafka payloads:
    ``kafka_partition, kafka_offset, sensor_id, epoch, temperature``."""
    return rows_where(
        parse_labelled(records), True, ["kafka_partition", "kafka_offset", "sensor_id", "epoch", "temperature"]
    )


def labelled_rejects(records: DataFrame) -> DataFrame:
    """Records whose payload is not a labelled reading:
    ``kafka_partition, kafka_offset, payload, reason``."""
    return rows_where(
        parse_labelled(records), False,
        ["kafka_partition", "kafka_offset", "payload", F.col(REASON).alias("reason")],
    )


# ------------------------------------------------------------------ prefixed


def parse_prefixed(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``sensor_id, temperature`` (text) and ``reject_reason`` to probe lines."""
    staged = lines.withColumn("_fields", split_fields(F.col(value), "\t"))
    f = F.col("_fields")
    id_field, temperature_field = F.get(f, 0), F.get(f, 1)
    staged = staged.withColumns(
        {
            "sensor_id": F.substring(id_field, PROBE_ID_PREFIX + 1, 1 << 30),
            "temperature": F.substring(temperature_field, PROBE_TEMPERATURE_PREFIX + 1, 1 << 30),
        }
    )
    reason = (
        F.when(F.col(value).isNull(), "null")
        .when(F.size(f) < 2, "short")
        .when(F.length(id_field) < PROBE_ID_PREFIX, "short_id")
        .when(F.length(temperature_field) < PROBE_TEMPERATURE_PREFIX, "short_temperature")
    )
    return staged.withColumn(REASON, reason).drop("_fields")


def ingest_prefixed(lines: DataFrame, key: str = "seq") -> DataFrame:
    """``seq, sensor_id, temperature`` with the temperature kept as text."""
    return rows_where(parse_prefixed(lines), True, [key, "sensor_id", "temperature"])


def prefixed_rejects(lines: DataFrame, key: str = "seq") -> DataFrame:
    """Probe lines that cannot be cut: ``seq, value, reason``."""
    return rows_where(parse_prefixed(lines), False, [key, "value", F.col(REASON).alias("reason")])


def numeric_probe_readings(prefixed: DataFrame) -> DataFrame:
    """Ingested probe rows whose temperature text is a number, with
    ``temperature_value DOUBLE`` added next to the text."""
    staged = prefixed.withColumn("temperature_value", parse_double_text(F.col("temperature")))
    keep = F.col("temperature_value").isNotNull()
    cols = [F.col(c) for c in staged.columns]
    return staged.select(F.inline(F.when(keep, F.array(F.struct(*cols)))))


# ------------------------------------------------------------------ activity


def parse_activity(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``uid, dt`` (text, unchanged) and ``reject_reason`` to activity lines."""
    staged = lines.withColumn("_fields", split_fields(F.col(value), ","))
    f = F.col("_fields")
    staged = staged.withColumns({"uid": F.get(f, 1), "dt": F.get(f, 2)})
    reason = F.when(F.col(value).isNull(), "null").when(F.size(f) < 3, "short")
    return staged.withColumn(REASON, reason).drop("_fields")


def ingest_activity(lines: DataFrame, key: str = "seq") -> DataFrame:
    """``seq, uid, dt`` for every line with at least three fields."""
    return rows_where(parse_activity(lines), True, [key, "uid", "dt"])


def activity_rejects(lines: DataFrame, key: str = "seq") -> DataFrame:
    """Activity lines without a uid or day: ``seq, value, reason``."""
    return rows_where(parse_activity(lines), False, [key, "value", F.col(REASON).alias("reason")])
