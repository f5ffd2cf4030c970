"""The input to a job's stateful rules: ingested events, and the clock ticks that advance the watermark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from clickloom.functions.times import DAY, as_column
from clickloom.streaming.job import StreamingJob

# Sentinel tick that marks the end of the input. Spark timestamps overflow a little after 9.2e12 seconds.
END_OF_INPUT = 8_500_000_000_000

# Exactly 10,000 years, so that a watermark in a progress report differs from the true one only in its first digit.
CLOCK_OFFSET = 25 * 146_097 * DAY

# Two eras of this length, about 127,000 years each, fit before END_OF_INPUT.
ERA_LENGTH = 4_000_000_000_000


@dataclass(frozen=True)
class Feed:
    """A stream of ``rows``. The rules process those flagged ``is_event``, and any row may carry a ``tick``.

    The watermark lags the latest tick by ``disorder`` seconds. The ingestion query has already filtered out rows that
    are too late, so Spark never has to drop one.
    """

    rows: DataFrame
    disorder: int

    @classmethod
    def of(cls, job: StreamingJob, passed_rows: DataFrame, disorder: int) -> "Feed":
        """Create a feed from ingested rows, adding the end-of-input tick that is emitted when the job is finished."""
        end_signal = job.spark.readStream.text(job.end_signal).select(
            lit(END_OF_INPUT).alias("tick")
        )
        return cls(
            passed_rows.unionByName(
                end_signal.withColumn("is_event", lit(False)), allowMissingColumns=True
            ),
            disorder,
        )

    @property
    def events(self) -> DataFrame:
        """The event rows, without the ``is_event`` and ``tick`` control columns."""
        return self.rows.where("is_event").drop("is_event", "tick")

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Apply the watermark to rows derived from the events, for a stateful step that handles event time itself."""
        return self._marked(events, lit(None).cast("long"), lead=0)

    def on_window_clock(
        self, events: DataFrame, seconds: Column | str, slide: int = 1
    ) -> DataFrame:
        """Watermark rows for Spark's built-in windows and joins. Adds ``event_time``: ``seconds`` minus ``shift``.

        Spark drops rows before 1970, and its timestamps cannot represent every 64-bit epoch second. Times are
        therefore advanced by ``CLOCK_OFFSET``, and those outside the first era (``ERA_LENGTH``) are mapped into the
        second, where they stay in state until the end of the input. ``shift`` is a multiple of ``slide``: group by
        it, and add it back to the window bounds.
        """
        lead = CLOCK_OFFSET - CLOCK_OFFSET % slide
        era_length = ERA_LENGTH - ERA_LENGTH % slide
        epoch_s = as_column(seconds)
        wrapped_seconds = era_length + pmod(
            pmod(epoch_s, lit(era_length)) + lead, lit(era_length)
        )
        shifted_seconds = when(
            epoch_s.between(-lead, era_length - lead - 1), epoch_s + lead
        ).otherwise(wrapped_seconds)
        shifted_events = events.withColumn(
            "shift", epoch_s.cast("decimal(20)") - shifted_seconds
        )
        # A query uses its minimum watermark. The second one sees only ticks, so no event can advance it early.
        return self._marked(shifted_events, shifted_seconds, lead).union(
            self._marked(shifted_events, None, lead)
        )

    def _marked(
        self, events: DataFrame, seconds: Column | None, lead: int
    ) -> DataFrame:
        """Watermark the ticks, together with ``events`` if ``seconds`` is given, then filter out the ticks."""

        # Spark drops rows that fall exactly on the watermark, so each timestamp is offset by half a second.
        def with_event_time(
            rows: DataFrame, seconds: Column, *columns: Column | str
        ) -> DataFrame:
            return rows.select(
                *columns, timestamp_millis(seconds * 1000 + 500).alias("event_time")
            )

        # Ticks hold zeros rather than nulls, so that not-null filters inferred from a join do not remove them early.
        placeholders = (
            lit("0").try_cast(field.dataType).alias(field.name)
            for field in events.schema
        )
        timestamped = with_event_time(
            self.rows, col("tick") + lead, *placeholders, lit(False).alias("stays")
        )
        if seconds is not None:
            timestamped = with_event_time(
                events, seconds, "*", lit(True).alias("stays")
            ).union(timestamped)
        # Referencing the event time prevents predicate pushdown below the watermark, which would hide the ticks.
        should_keep = col("stays") | (
            col("event_time") > timestamp_seconds(lit(END_OF_INPUT + lead + 1))
        )
        delay = f"{self.disorder * 1000 + 500} milliseconds"
        return (
            timestamped.withWatermark("event_time", delay)
            .where(should_keep)
            .drop("stays")
        )
