"""Sliding window aggregations on streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from clickloom.functions.times import MAX_DURATION, SlidingWindow
from clickloom.operators.windows import clip_spans, merge_spans
from clickloom.sinks.versioned import VersionedTable
from clickloom.streaming.feeds import Feed
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.shards import Shard, apply_stateful_step


def spark_window(time_col: str, window: SlidingWindow) -> Column:
    """Return a native Spark sliding window. It keeps state per window, so it suits up to a few dozen overlaps."""
    return F.window(time_col, f"{window.size} seconds", f"{window.slide} seconds")


def window_end() -> Column:
    """Return the end, in epoch seconds, of a :func:`spark_window` over a feed's shifted window time."""
    return (unix_seconds("window.end") + col("shift")).cast("long").alias("window_end")


def emit_closed_spans(
    feed: Feed,
    keys: Sequence[str],
    epoch_seconds: Column | str,
    window: SlidingWindow,
    num_shards: int,
) -> DataFrame:
    """Count events in heavily overlapping windows, with one counter per key and slide instead of per window.

    Each output micro-batch contains the spans (see :mod:`clickloom.operators.windows`) of exactly the windows
    that closed in that batch. A late event is counted in any of its windows that are still open.
    """
    size, slide, keys = window.size, window.slide, list(keys)
    slides_df = feed.events.select(
        *keys, window.first_end(epoch_seconds).alias("first_end")
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by([*keys, "first_end"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "cnt"}).to_batches()

    def update_windows(new_counts: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        last_closed_end = shard.watermark // slide * slide

        def clip_to_open_windows(spans: pd.DataFrame) -> pd.DataFrame:
            return spans.assign(
                first_end=spans.first_end.clip(lower=last_closed_end + slide)
            )[spans.last_end > last_closed_end]

        spans = shard.recall(
            clip_to_open_windows(
                new_counts.assign(last_end=new_counts.first_end + (size - slide))
            )
        )
        open_spans = _merge_span_counts(clip_to_open_windows(spans))
        shard.keep(open_spans, due=open_spans.first_end)
        return _merge_span_counts(
            spans.assign(last_end=spans.last_end.clip(upper=last_closed_end))[
                spans.first_end <= last_closed_end
            ]
        )

    counts_df = slides_df.mapInArrow(
        pre_aggregate, slides_df.withColumn("cnt", lit(0).cast("long")).schema
    )
    schema = counts_df.select(
        *keys, "first_end", col("first_end").alias("last_end"), "cnt"
    ).schema
    return apply_stateful_step(
        feed.watermarked(counts_df), keys, num_shards, update_windows, schema
    )


def _merge_span_counts(spans: pd.DataFrame) -> pd.DataFrame:
    return spans.groupby(
        list(spans.columns.drop("cnt")), sort=False, as_index=False, dropna=False
    ).cnt.sum()


class OpenWindowStore:
    """Table-backed open window counts for ``foreachBatch`` handlers, which cannot use Spark's state store.

    ``key`` is the name and type of the grouping column, in DDL format.
    """

    def __init__(self, job: StreamingJob, key: str, window: SlidingWindow):
        schema = f"{key}, first_end bigint, last_end bigint, cnt bigint"
        self._table = VersionedTable(
            job.spark, job.progress_path("open_windows"), schema, keep_history=False
        )
        self._slide = window.slide

    @property
    def watermark(self) -> int:
        """The stored watermark in seconds. Windows that end at or before it are closed."""
        return self._table.progress.get("watermark", -MAX_DURATION)

    def has_seen(self, batch_id: int) -> bool:
        """Return whether this batch was already committed and is being retried after a restart."""
        return self._table.progress.get("batch") == batch_id

    @contextmanager
    def advance(
        self, spans: DataFrame, watermark: int, batch_id: int
    ) -> Iterator[DataFrame]:
        """Add ``spans`` to the open windows and yield the spans of those that close. Write them inside the block."""
        watermark, columns = max(watermark, self.watermark), self._table.schema.names
        prev_closed_end, last_closed_end = (
            seconds // self._slide * self._slide
            for seconds in (self.watermark, watermark)
        )
        spans = clip_spans(
            spans.select(*columns), first=prev_closed_end + self._slide
        ).unionByName(self._table.read())
        yield clip_spans(spans, last=last_closed_end)
        open_spans = merge_spans(
            clip_spans(spans, first=last_closed_end + self._slide), columns[:1]
        )
        self._table.replace(open_spans, batch=batch_id, watermark=watermark)
