"""Schemas of the feed's tables and sort keys for ticks."""

RESPONSE_SCHEMA = (
    "response_id bigint, poller_id bigint, requested_symbol string, "
    "http_status int, response_body string, fetched_at timestamp"
)
RECORD_SCHEMA = "topic string, log_partition int, log_offset bigint, appended_at timestamp, payload binary"
TICK_SCHEMA = "symbol string, price double, event_time timestamp, log_partition int, log_offset bigint"
ARRIVAL_SCHEMA = f"{TICK_SCHEMA}, batch_no int"
VIEWER_SCHEMA = "viewer_id bigint, history_limit int, symbols array<string>"
PAIR_SCHEMA = "symbol string, base_asset string, quote_asset string"
WINDOW_STATS_SCHEMA = "window_start timestamp, window_end timestamp, symbol string, avg_price double, max_price double, min_price double"

TICK_COLUMNS = ("symbol", "price", "event_time", "log_partition", "log_offset")
RECORD_POSITION = ("topic", "log_partition", "log_offset")

# Timestamps can tie and a recreated topic reuses offsets, so a deterministic sort needs every column.
SERIES_ORDER = ("event_time", "log_partition", "log_offset", "price")
FEED_ORDER = ("event_time", "log_partition", "log_offset", "symbol", "price")
