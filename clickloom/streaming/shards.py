"""Sharded stateful processing built on ``applyInPandasWithState``.

Calling Python once per user costs far more than evaluating the rules. Keys are therefore hashed into shards,
and a step processes all keys in a shard at once with vectorized operations. Spark partitions the shards, stores
their state and fires an event-time timeout when the watermark reaches a shard's next deadline.

A step loads one shard's portion of a micro-batch into memory and rewrites all of the shard's buffered rows, so
it only suits short-lived state. Long-lived state, such as daily counters, is stored per key instead.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clickloom.functions.times import MAX_DURATION
from clickloom.streaming.feeds import ERA_LENGTH


class Shard:
    """Wraps a shard's ``GroupState``, exposing the watermark and the rows buffered from earlier batches."""

    def __init__(self, state: GroupState):
        self._state = state
        watermark_s = state.getCurrentWatermarkMs() // 1000
        self.watermark = (
            -MAX_DURATION
            if watermark_s == 0
            else MAX_DURATION if watermark_s >= ERA_LENGTH else watermark_s
        )

    def recall(self, new_rows: pd.DataFrame) -> pd.DataFrame:
        """Return the rows buffered in state, followed by ``new_rows``."""
        if not self._state.exists:
            return new_rows.reset_index(drop=True)
        buffered_rows = pa.ipc.deserialize_pandas(self._state.get[0], use_threads=False)
        return (
            pd.concat([buffered_rows, new_rows], ignore_index=True)
            if len(new_rows)
            else buffered_rows
        )

    def keep(self, rows: pd.DataFrame, due: pd.Series) -> None:
        """Replace the state with ``rows`` and set an event-time timeout for the earliest second in ``due``."""
        if not len(rows):
            self._state.remove()
            return
        self._state.update(
            (
                pa.ipc.serialize_pandas(
                    rows, nthreads=1, preserve_index=False
                ).to_pybytes(),
            )
        )
        timeout_ms = min(int(due.min()), ERA_LENGTH) * 1000 - 1
        self._state.setTimeoutTimestamp(
            max(timeout_ms, self._state.getCurrentWatermarkMs() + 1)
        )


StatefulStep = Callable[[pd.DataFrame, Shard], pd.DataFrame]


def shard_id(keys: Sequence[Column | str], num_shards: int) -> Column:
    """Hash the key columns to a shard ID."""
    return pmod(xxhash64(*keys), lit(num_shards))


def apply_stateful_step(
    events: DataFrame,
    keys: Sequence[str],
    num_shards: int,
    step: StatefulStep,
    output_schema: StructType,
) -> DataFrame:
    """Run ``step`` on a watermarked stream, for each shard that has new rows or has timed out.

    Integer columns must not contain nulls, as pandas would convert them to floats.
    """
    input_schema = to_arrow_schema(events.drop("event_time").schema)

    def process_shard(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = pd.concat(batches, ignore_index=True)[input_schema.names]
        results = step(
            input_schema.empty_table().to_pandas() if state.hasTimedOut else new_rows,
            Shard(state),
        )
        if len(results):
            yield results[output_schema.names]

    return (
        events.withColumn("shard", shard_id(keys, num_shards))
        .groupBy("shard")
        .applyInPandasWithState(
            process_shard,
            output_schema,
            "rows binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
