"""Schemas of the shop's log tables and of the raw feeds they are built from.

``seq`` is a row's sequence number in its log's arrival order. ``epoch_s`` and ``epoch_ms`` are event time, in
seconds and milliseconds since 1970-01-01 UTC.
"""

# The schema of each headerless CSV feed, in field order.
FEED_SCHEMAS = {
    "behavior": "user_id bigint, item_id bigint, category_id bigint, behavior string, epoch_s bigint",
    "ad_click": "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "login": "user_id bigint, ip string, event_type string, epoch_s bigint",
    "order": "order_id bigint, event_type string, pay_id string, epoch_s bigint",
}

LINE_SCHEMA = "seq bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "behavior_log": f"seq bigint, {FEED_SCHEMAS['behavior']}",
    "ad_click_log": f"seq bigint, {FEED_SCHEMAS['ad_click']}",
    "login_log": f"seq bigint, {FEED_SCHEMAS['login']}",
    "order_log": f"seq bigint, {FEED_SCHEMAS['order']}",
    "page_requests": "seq bigint, ip string, user_id string, epoch_ms bigint, method string, url string",
    "marketing_events": "seq bigint, user_id string, behavior string, channel string, epoch_ms bigint",
    "receipt_log": "seq bigint, pay_id string, pay_channel string, epoch_s bigint",
    "behavior_topic": "msg_offset bigint, msg_partition bigint, broker_time timestamp, msg_value binary",
    "csv_lines": "seq bigint, feed string, file_name string, line string",
    "access_lines": LINE_SCHEMA,
    "ad_user_reviews": "user_id bigint, is_fraud int, holdout boolean",
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse one of the DDL schemas above into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))
