"""Output writer shared by the ranking jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.sinks.outputs import append_text, sort_reports_by_window
from clickloom.streaming.job import StreamingJob

Transform = Callable[[DataFrame], DataFrame]


def publish_rankings(
    job: StreamingJob,
    closed_windows: DataFrame,
    rank_fn: Transform,
    format_fn: Transform,
    schema: str,
) -> None:
    """Rank the windows that close in each batch, and append them to the ``ranking`` and ``reports`` outputs.

    The watermark closes a window for all keys in the same batch, so ranking can be stateless.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranking = job.append_batch("ranking", rank_fn(batch_df), batch_id)
        append_text(
            sort_reports_by_window(format_fn(ranking)), job.path("reports"), batch_id
        )

    job.each_batch("ranking", closed_windows, write_batch)
    job.declare("ranking", schema)
