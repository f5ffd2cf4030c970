"""DuckDB SQL fragments shared by the reference queries."""


def floor_to(expr: str, step: int) -> str:
    """Return SQL that rounds an integer down to a multiple of ``step``."""
    return f"(({expr}) - ((({expr}) % {step}) + {step}) % {step})"


def day_of(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a date in UTC+8."""
    return f"(DATE '1970-01-01' + floor((({epoch_seconds}) + 28800) / 86400)::INT)"


def explode_window_ends(epoch_seconds: str, size: int, slide: int) -> str:
    """Return a select expression that emits one ``window_end`` row per window containing ``epoch_seconds``."""
    slide_start = floor_to(epoch_seconds, slide)
    return f"unnest(generate_series({slide_start} + {slide}, {slide_start} + {size}, {slide})) AS window_end"


def top_n_per_window(
    source_sql: str, key: str, n: int, agg_expr: str = "count(*)", alias: str = "cnt"
) -> str:
    """Return SQL that selects the top ``n`` keys by ``agg_expr`` in each window of ``source_sql``."""
    return f"""
        SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY {alias} DESC, {key}) AS row_num,
               {key}, {alias}
        FROM (SELECT window_end, {key}, {agg_expr} AS {alias} FROM ({source_sql}) GROUP BY ALL)
        QUALIFY row_num <= {n}
    """


def format_reports(ranking_sql: str, key: str, key_label: str) -> str:
    """Return SQL that formats a ranking as one text report per window."""
    line_expr = (
        f"'NO' || row_num || ': \t{key_label} = ' || {key} || '\tpopularity = ' || cnt"
    )
    return f"""
        SELECT window_end,
               'Window end: ' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || '.0\n'
               || string_agg({line_expr}, '\n' ORDER BY row_num) || '\n' || repeat('=', 34) AS report
        FROM ({ranking_sql}) GROUP BY window_end
    """


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null unless it is digits with an optional sign."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_records(lines_sql: str, *fields: str) -> str:
    """Return SQL that parses valid CSV records. Fields named ``*_s`` or ``*_id``, except ``pay_id``, are integers."""
    columns = []
    for position, name in enumerate(fields, start=1):
        field_expr = f"f[{position}]"
        is_integer = name.endswith(("_id", "_s")) and name != "pay_id"
        columns.append(
            f"{parse_integer(field_expr) if is_integer else field_expr} AS {name}"
        )
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (f), {", ".join(columns)}
            FROM (SELECT * EXCLUDE (line), string_split(line, ',') AS f FROM ({lines_sql}))
        )
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in fields)}
    )"""


def _feed_sql(feed: str, *fields: str) -> str:
    return parse_records(
        f"SELECT seq, feed, line FROM csv_lines WHERE feed = '{feed}'", *fields
    )


EPOCH_SECONDS = f"({floor_to('epoch_ms', 1000)} // 1000)"
PRECEDING_ARRIVALS_WINDOW = (
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

_BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")
BEHAVIOR_FEED = _feed_sql("behavior", *_BEHAVIOR_FIELDS)
AD_CLICK_FEED = _feed_sql("ad_click", "user_id", "ad_id", "province", "city", "epoch_s")
LOGIN_FEED = _feed_sql("login", "user_id", "ip", "event_type", "epoch_s")
ORDER_FEED = _feed_sql("order", "order_id", "event_type", "pay_id", "epoch_s")
BEHAVIOR_MESSAGES = parse_records(
    "SELECT DISTINCT msg_partition, msg_offset, try(decode(msg_value)) AS line FROM behavior_topic",
    *_BEHAVIOR_FIELDS,
)

ACCESS_REQUESTS = r"""(
    SELECT seq, f[1] AS ip, f[2] AS user_id,
           epoch_ms(try_strptime(f[4] || ' ' || f[5], '%d/%m/%Y:%H:%M:%S %z')) AS epoch_ms, f[6] AS method, f[7] AS url
    FROM (SELECT seq, string_split(line, ' ') AS f FROM access_lines)
    WHERE f[7] <> '' AND epoch_ms IS NOT NULL
      AND regexp_full_match(f[4] || ' ' || f[5], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d [+-]\d\d[0-5]\d')
      AND f[5][2:] <= '1800'
)"""
