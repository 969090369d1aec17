"""Schema and raw format definitions for every feed.

``seq`` is a row's sequence number within its feed and increases in arrival order. ``epoch_s`` and
``epoch_ms`` are the event time in Unix seconds and milliseconds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_millis, timestamp_seconds

from shoptide.sources.access_log import decode_access_log
from shoptide.sources.delimited import decode_delimited
from shoptide.sources.order_messages import decode_order_messages

# Comma-separated lines from several feeds share one table; ``feed`` identifies each line's feed.
FEED_LINE_SCHEMA = "seq bigint, feed string, line string"


@dataclass(frozen=True)
class Feed:
    """An event feed, defined by its parsed schema, raw schema and line decoder."""

    name: str
    schema: str
    raw_schema: str = FEED_LINE_SCHEMA
    decoder: Callable[[DataFrame, Mapping[str, str]], DataFrame] = decode_delimited

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def fields(self) -> dict[str, str]:
        """The columns encoded in a raw line (all except ``seq``)."""
        return {
            name: data_type for name, data_type in self.columns.items() if name != "seq"
        }

    @property
    def time_column(self) -> str:
        """The name of the event-time column."""
        return "epoch_ms" if "epoch_ms" in self.columns else "epoch_s"

    @property
    def timestamp(self) -> Column:
        """The event time as the timestamp column ``ts``."""
        to_timestamp = (
            timestamp_millis if self.time_column == "epoch_ms" else timestamp_seconds
        )
        return to_timestamp(self.time_column).alias("ts")

    def decode(self, lines: DataFrame) -> DataFrame:
        """Parse each ``line`` into fields and add a rejection ``reason`` (null for valid lines)."""
        return self.decoder(lines, self.fields)


USER_BEHAVIOR = Feed(
    "user_behavior",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
)
AD_CLICK = Feed(
    "ad_click",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
)
LOGIN_EVENT = Feed(
    "login_event",
    "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint",
)
ORDER_EVENT = Feed(
    "order_event",
    "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
)
RECEIPT = Feed(
    "receipt", "seq bigint, tx_id string, pay_channel string, epoch_s bigint"
)
MARKETING_EVENT = Feed(
    "marketing_event",
    "user_id string, behavior string, channel string, epoch_ms bigint",
)
REQUEST = Feed(
    "request",
    "seq bigint, ip string, user_id string, epoch_s bigint, method string, url string",
    raw_schema="seq bigint, line string",
    decoder=decode_access_log,
)
SUB_ORDER = Feed(
    "sub_order",
    "seq bigint, user_id bigint, order_id bigint, sub_order_id bigint, site_id bigint,"
    " site_name string, city_id bigint, city_name string, warehouse_id bigint,"
    " merchandise_id bigint, price bigint, quantity bigint, order_status int, is_new_order int,"
    " epoch_ms bigint",
    raw_schema="seq bigint, payload string",
    decoder=decode_order_messages,
)

# The feeds that share a table of comma-separated lines.
LINE_FEEDS = (USER_BEHAVIOR, AD_CLICK, LOGIN_EVENT, ORDER_EVENT, RECEIPT)
FEEDS = {feed.name: feed for feed in (*LINE_FEEDS, MARKETING_EVENT, REQUEST, SUB_ORDER)}


def build_request_feed(time_zone: str) -> Feed:
    """Return a request feed that parses access log timestamps in ``time_zone``."""
    return replace(REQUEST, decoder=partial(decode_access_log, time_zone=time_zone))
