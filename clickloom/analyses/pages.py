"""Page popularity, session and navigation analyses of the request log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from clickloom.functions.predicates import is_true, all_not_null
from clickloom.functions.times import (
    MINUTE,
    SlidingWindow,
    day_of,
    time_between,
    to_seconds,
)
from clickloom.operators.graphs import page_rank
from clickloom.operators.lateness import with_max_seen_time
from clickloom.operators.ordered import nearest, with_preceding
from clickloom.operators.ranking import format_ranking_reports, sliding_top_n
from clickloom.operators.sequences import match_adjacent, elapsed_time
from clickloom.operators.skew import salted_join
from clickloom.operators.windows import sum_spans, to_spans, trailing_counts
from clickloom.workspace import materialize

PAGE_WINDOW = SlidingWindow(size=10 * MINUTE, slide=5)
TOP_PAGES = 3
PAGE_OUT_OF_ORDERNESS = 60

_VISIT_ORDER = ("epoch_ms", "seq")


def is_page_view() -> Column:
    """True for GET requests with a non-null URL and timestamp."""
    return (col("method") == "GET") & all_not_null("url", "epoch_ms")


def hot_pages(
    requests: DataFrame, window: SlidingWindow = PAGE_WINDOW, top: int = TOP_PAGES
) -> DataFrame:
    """Rank the most requested URLs in each window. URLs are not normalised, and ties are broken by ascending URL."""
    spans = to_spans(
        requests.where(is_page_view()), ["url"], to_seconds("epoch_ms"), window
    )
    return sliding_top_n(spans, "url", window, top)


def page_reports(ranking: DataFrame) -> DataFrame:
    """Format each window of a page ranking as a text report."""
    return format_ranking_reports(ranking, "url", "page URL")


def first_open_window_end(window: SlidingWindow, allowed_delay: int) -> Column:
    """Return the end of a request's earliest open window, given ``newest_seen``, the maximum event time before it.

    A window closes once any request's event time is ``allowed_delay`` seconds past the window's end.
    """
    return window.first_end(
        greatest(to_seconds("epoch_ms"), to_seconds("newest_seen") - allowed_delay)
    )


def views_lost_to_lateness(
    requests: DataFrame,
    window: SlidingWindow = PAGE_WINDOW,
    disorder: int = PAGE_OUT_OF_ORDERNESS,
) -> DataFrame:
    """Report each window's ``counted`` and silently ``lost`` views under a watermark delay of ``disorder`` seconds."""
    events = requests.where(all_not_null("epoch_ms")).select(
        "seq", "epoch_ms", is_page_view().alias("is_view")
    )
    epoch_s = to_seconds("epoch_ms")
    first_open_end = first_open_window_end(window, disorder)

    def build_span(first_end: Column, last_end: Column, counted: int) -> Column:
        values = lit(counted).alias("counted"), lit(1 - counted).alias("lost")
        return struct(first_end.alias("first_end"), last_end.alias("last_end"), *values)

    lost_span = build_span(
        window.first_end(epoch_s),
        least(window.last_end(epoch_s), first_open_end - window.slide),
        counted=0,
    )
    counted_span = build_span(first_open_end, window.last_end(epoch_s), counted=1)
    spans = (
        with_max_seen_time(events, "epoch_ms")
        .where("is_view")
        .select(inline(array(lost_span, counted_span)))
    )
    return sum_spans(spans.where(col("first_end") <= col("last_end")), [], window)


def _select_visited_pages(requests: DataFrame) -> DataFrame:
    pages = requests.where(
        is_page_view() & all_not_null("ip") & ~col("url").startswith("/static/")
    )
    return pages.select("ip", *_VISIT_ORDER, "url")


def entries_and_exits(requests: DataFrame, session_gap: int = 30 * MINUTE) -> DataFrame:
    """Count visits, entries, exits and bounces (visits with only one distinct URL) per day and page.

    Page views are sessionised into visits by IP, split at gaps over ``session_gap`` seconds and dated by their start.
    """
    time = col("epoch_ms")
    sort_key = struct(*_VISIT_ORDER)
    with_previous = with_preceding(
        _select_visited_pages(requests), ["ip"], _VISIT_ORDER, previous=nearest(time)
    )
    visit_start = when(
        ~is_true(time_between("previous", time) <= session_gap * 1000), time
    )
    with_starts = materialize(
        with_previous.withColumn("start", visit_start).drop("previous"), "visits"
    )
    visit_pages = materialize(
        with_preceding(
            with_starts, ["ip"], _VISIT_ORDER, earlier_start=nearest(col("start"))
        )
        .groupBy("ip", coalesce("start", "earlier_start").alias("start"), "url")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last")),
        "visits",
    )
    url_by_role = {"entries": min_by("url", "first"), "exits": max_by("url", "last")}
    url_by_role["bounces"] = when(count("*") == 1, url_by_role["entries"])
    visits = visit_pages.groupBy("ip", "start").agg(
        *(url.alias(role) for role, url in url_by_role.items())
    )
    return (
        visits.unpivot("start", list(url_by_role), "role", "url")
        .where(all_not_null("url"))
        .union(visit_pages.select("start", lit("visits"), "url"))
        .groupBy(day_of(to_seconds("start")).alias("day"), "url")
        .agg(
            *(
                count_if(col("role") == role).alias(role)
                for role in ("visits", *url_by_role)
            )
        )
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
    )


def page_transitions(requests: DataFrame, session_gap: int = 30 * MINUTE) -> DataFrame:
    """Count transitions between consecutive page views from the same IP, and compute their probabilities.

    Static assets are excluded. A reload is not a transition, but it does reset the inactivity timer.
    """
    any_page = lit(True)
    view_pairs = match_adjacent(
        _select_visited_pages(requests), ["ip"], any_page, any_page, _VISIT_ORDER
    )
    transitions = materialize(
        view_pairs.where(
            (col("first.url") != col("then.url"))
            & (elapsed_time("epoch_ms") <= session_gap * 1000)
        )
        .groupBy(col("first.url").alias("from_url"), col("then.url").alias("to_url"))
        .agg(count("*").alias("moves")),
        "page-moves",
    )
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("leaving")
    )
    probability = (col("moves") / col("leaving")).alias("probability")
    return salted_join(transitions, outgoing_totals, ["from_url"]).select(
        "from_url", "to_url", "moves", probability
    )


def page_importance(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score pages by running PageRank over the observed page transitions. Scores sum to 1."""
    edges = (
        page_transitions(requests)
        .select("from_url", "to_url", "probability")
        .toDF("src", "dst", "share")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "url")


def request_rate_alerts(
    requests: DataFrame, limit: int = 30, period: int = MINUTE
) -> DataFrame:
    """Find likely scrapers per day: IPs that made more than ``limit`` requests within ``period`` seconds."""
    rates = trailing_counts(
        requests.where(all_not_null("ip", "epoch_ms")),
        ["ip"],
        "epoch_ms",
        period * 1000,
    )
    return (
        rates.where(col("trailing") > limit)
        .groupBy("ip", day_of(to_seconds("epoch_ms")).alias("day"))
        .agg(
            F.sum("cnt").alias("requests_over"),
            F.min("epoch_ms").alias("first_over_ms"),
            F.max("trailing").alias("peak_rate"),
        )
    )


def approx_heavy_urls(
    requests: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find each day's heavy hitters, the URLs with at least ``min_share`` of its requests, using fixed memory per day.

    ``cnt`` is accurate to ``max_error`` times the day's total. URLs within that margin of the threshold may also appear.
    """
    # A frequent-items sketch with m counters has error below 3.5 / m of its input size: here, half of `max_error`.
    num_counters = math.ceil(7 / max_error)
    max_urls = math.ceil(1 / (min_share - max_error))
    top_urls = call_function(
        "approx_top_k", col("url"), lit(max_urls), lit(max(num_counters, max_urls))
    )
    return (
        requests.where(is_page_view())
        .groupBy(day_of(to_seconds("epoch_ms")).alias("day"))
        .agg(top_urls.alias("heavy"), count("*").alias("day_total"))
        .select("day", inline("heavy").alias("url", "cnt"), "day_total")
        .where(col("cnt") >= col("day_total") * (min_share - max_error / 2))
    )
