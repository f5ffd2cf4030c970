"""Streaming burst detection, with the same semantics as :mod:`clickloom.operators.bursts`."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from clickloom.functions.times import floor_div
from clickloom.streaming.feeds import Feed
from clickloom.streaming.sequences import to_monotonic_positions
from clickloom.streaming.shards import Shard, apply_stateful_step, shard_id

# Events within one second are pre-aggregated in chunks of ``seq``, which bounds each task's share of a spike.
ARRIVALS_PER_CHUNK = 2**20


def detect_closed_bursts(
    feed: Feed,
    keys: Sequence[str],
    hit_condition: Column,
    duration: int,
    threshold: int,
    num_shards: int,
) -> DataFrame:
    """Emit each burst of more than ``threshold`` hits once the watermark passes its deadline.

    Returns the keys, ``first_time``, ``last_time`` and ``cnt``. Each burst determines where the next one starts, so
    a key cannot be split across shards. Its events are first pre-aggregated per second, in parallel, so the shard
    receives at most two rows per second and ``seq`` chunk. This assumes ``seq`` reflects arrival order: among a
    key's events in the same second, those in a later batch must have a higher ``seq``.
    """
    keys = list(keys)
    sort_columns = [*keys, "epoch_s", "seq"]
    group_columns = [*keys, "epoch_s", "stretch"]

    def pre_aggregate(rows: pd.DataFrame) -> pd.DataFrame:
        """Reduce each key, second and chunk to its last non-hit and one row counting the hits that follow it."""
        rows = rows.drop(columns="shard").sort_values(sort_columns, ascending=False)
        non_hit_count = (
            (~rows.is_hit).groupby([rows[name] for name in group_columns]).cumsum()
        )
        tail = rows[non_hit_count == np.where(rows.is_hit, 0, 1)]
        runs = tail.groupby([*group_columns, "is_hit"], as_index=False).agg(
            seq=("seq", "max"), cnt=("seq", "size")
        )
        return runs.drop(columns="stretch")

    def process_shard(new_rows: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        rows = shard.recall(new_rows).sort_values(sort_columns, ignore_index=True)
        times = rows.epoch_s.to_numpy()
        is_hit = rows.is_hit.to_numpy()
        same_key = rows.duplicated(keys).to_numpy(dtype=bool)
        positions = to_monotonic_positions(
            times, same_key & is_hit & np.roll(is_hit, 1), duration + 1
        )
        starts, stops = _chain_bursts(
            np.searchsorted(positions, positions + duration, side="right")
        )

        deadlines = times[starts] + duration
        is_pending = np.repeat(deadlines >= shard.watermark, stops - starts)
        shard.keep(rows[is_pending], due=deadlines[deadlines >= shard.watermark] + 1)

        is_discarded = np.append(same_key, False)[stops] & (
            np.append(times, 0)[stops] <= deadlines
        )
        cumulative_hits = np.append(0, np.cumsum(rows.cnt.to_numpy() * is_hit))
        bursts = rows.iloc[starts].assign(
            first_time=times[starts],
            last_time=times[stops - 1],
            cnt=cumulative_hits[stops] - cumulative_hits[starts],
        )
        return bursts[
            (deadlines < shard.watermark) & ~is_discarded & (bursts.cnt > threshold)
        ]

    flagged = feed.events.select(
        *keys, "epoch_s", coalesce(hit_condition, lit(False)).alias("is_hit"), "seq"
    )
    pre_aggregated = (
        flagged.withColumn("stretch", floor_div("seq", ARRIVALS_PER_CHUNK))
        .withColumn("shard", shard_id(group_columns, num_shards))
        .groupBy("shard")
        .applyInPandas(pre_aggregate, flagged.withColumn("cnt", col("seq")).schema)
    )
    burst_fields = StructType.fromDDL("first_time bigint, last_time bigint, cnt bigint")
    output_schema = StructType([*flagged.select(*keys).schema, *burst_fields])
    return apply_stateful_step(
        feed.watermarked(pre_aggregated), keys, num_shards, process_shard, output_schema
    )


def _chain_bursts(stop_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the rows into contiguous bursts and return their start and stop indices. Non-hits get their own ranges."""
    starts = []
    index = 0
    stops = stop_indices.tolist()
    while index < len(stops):
        starts.append(index)
        index = stops[index]
    return np.array(starts, dtype=int), stop_indices[starts]
