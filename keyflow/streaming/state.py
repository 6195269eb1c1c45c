"""Timers for flags that end by themselves.

Rules over previous rows go through :mod:`keyflow.streaming.carry`, which only
acts when rows arrive.  A flag whose time is up while nothing arrives needs
Spark's keyed state with timers.  Only keys with a change of their flag reach it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

# The state store that timers need; set as
# spark.sql.streaming.stateStore.providerClass before the query starts.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EXPIRED = "account_id BIGINT, txn_id BIGINT"


def expired_flags(flags: DataFrame, ttl_seconds: float = 60.0) -> DataFrame:
    """The flagging payments whose flag nothing ended within ``ttl_seconds``.

    ``flags`` is a stream of :func:`keyflow.streaming.carry.payment_flags`.  A
    row with outcome ``open`` starts a timer of its account on the processing
    clock, any later one stops it.  A timer that runs out gives a row at once,
    with no need for new data while the query is left running.
    """
    ttl_ms = int(round(ttl_seconds * 1000))

    # Defined here so that it travels to the workers with the job.
    class Timers(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.flag = handle.getValueState("flag", "txn_id BIGINT, until BIGINT")

        def handleInputRows(self, key, rows, timerValues):
            # The end of a flag comes after its start, which has the same txn_id.
            txn_id, has_ended = max(row for frame in rows for row in zip(frame["txn_id"], frame["has_ended"]))
            if self.flag.exists():
                self.handle.deleteTimer(self.flag.get()[1])
                self.flag.clear()
            if not has_ended:
                until = timerValues.getCurrentProcessingTimeInMs() + ttl_ms
                self.flag.update((int(txn_id), until))
                self.handle.registerTimer(until)
            yield from ()

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            txn_id, _ = self.flag.get()
            self.flag.clear()
            yield pd.DataFrame({"account_id": [key[0]], "txn_id": [txn_id]})

        def close(self) -> None:
            pass

    changes = flags.select("account_id", "txn_id", (F.col("outcome") != "open").alias("has_ended"))
    return changes.groupBy("account_id").transformWithStateInPandas(Timers(), EXPIRED, "Append", "ProcessingTime")
