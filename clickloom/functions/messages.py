"""Message templates for alerts, order statuses and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, when

# Downstream consumers match on these strings, so their spelling and spacing are part of the output format.
CAP_WARNING = "Click ad over %d times today."
BURST_ALERT = "login fail in %ds for %d times."
ARRIVAL_PAIR_ALERT = "login fail 2 times in %ds"
EVENT_PAIR_ALERT = "login fail  2 time in %d   to   %d"
ORDER_PAID = "payed successfully"
ORDER_TIMED_OUT = "timeout"
PAID_LABEL = "payed"
WARNING_LABEL = "warning"
REPORT_HEADER = "Window end: %s.0"
REPORT_LINE = "NO%d: \t%s = %s\tpopularity = %d"
REPORT_FOOTER = "=" * 34


def cap_warning(cap: int) -> Column:
    """Return the warning message for the first click over the daily cap."""
    return lit(CAP_WARNING % cap)


def burst_alert(duration: int, failure_count: Column | str) -> Column:
    """Return the alert message for a burst of login failures."""
    return format_string(BURST_ALERT, lit(duration), failure_count)


def arrival_pair_alert(duration: int) -> Column:
    """Return the alert message for two login failures that are consecutive in arrival order."""
    return lit(ARRIVAL_PAIR_ALERT % duration)


def event_pair_alert(first_time: Column | str, last_time: Column | str) -> Column:
    """Return the alert message for two login failures that are consecutive in event time."""
    return format_string(EVENT_PAIR_ALERT, first_time, last_time)


def order_result(is_paid: Column) -> Column:
    """Return the payment status of a created order: paid or timed out."""
    return when(is_paid, ORDER_PAID).otherwise(ORDER_TIMED_OUT)


def order_label(result: Column) -> Column:
    """Return the output label for an order's payment status."""
    return when(result == ORDER_PAID, PAID_LABEL).otherwise(WARNING_LABEL)
