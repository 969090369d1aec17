"""Generate small random tables that exercise edge cases.

All data is synthetic, including the IP addresses and malformed lines. Events cluster within a few
seconds of base timestamps that are exactly one timeout, idle gap, hour or day boundary apart, and
share a small set of keys, so ties and off-by-one gaps are common.
"""

import json
import random
from datetime import UTC, datetime

from shoptide.sources.feeds import LINE_FEEDS
from tests.helpers import MIDNIGHT

# Maximum seconds an event can arrive behind the latest one, unless stragglers are enabled.
MAX_OUT_OF_ORDERNESS = 4

_BASE_TIMESTAMPS = [
    MIDNIGHT + offset for offset in (-8 * 3600, -3600, -1800, 0, 0, 0, 900, 1800, 3600)
]
_USER_IDS = [1, 1, 1, 1, 2, 3, 4, 5, -6, 2**53 + 1, 2**53 + 2, None]
_MESSAGE_KEYS = (
    "userId orderId subOrderId siteId siteName cityId cityName warehouseId merchandiseId"
    " price quantity orderStatus isNewOrder timestamp"
).split()


class _RowGenerator:
    def __init__(self, seed: int, stragglers: bool):
        self._random = random.Random(seed)
        self._stragglers = stragglers

    def one_of(self, *values):
        return self._random.choice(values)

    def number(self, upper_bound: int) -> int | None:
        return self.one_of(*range(upper_bound), *range(upper_bound), None)

    def table(self, num_events: int, row_factory) -> list[tuple]:
        """Generate rows in arrival order, each with a ``seq``. Some events are duplicated."""
        arrivals = []
        for _ in range(num_events):
            event_time = self.one_of(*_BASE_TIMESTAMPS) + self._random.randint(-12, 12)
            arrival_time = event_time + self._random.uniform(0, MAX_OUT_OF_ORDERNESS)
            if self._stragglers and self._random.random() < 0.1:
                arrival_time += self.one_of(900, 3600, 86400)
                event_time -= self.one_of(0, 60, 300, 300, 5 * 365 * 86400)
            row = row_factory(None if self._random.random() < 0.02 else event_time)
            arrivals += [(arrival_time, row)] * self.one_of(*[1] * 12, 2)
        arrivals.sort(key=lambda pair: pair[0])
        return [(7 * index + 1, *row) for index, (_, row) in enumerate(arrivals)]

    def millis(self, event_time: int | None) -> int | None:
        return (
            None
            if event_time is None
            else event_time * 1000 + self.one_of(0, 0, 1, 999)
        )

    def user_behavior(self, event_time):
        behavior = self.one_of(
            *["pv"] * 6, "cart", "cart", "buy", "PV", "", "a,b", None
        )
        return (
            self.one_of(*_USER_IDS),
            self.number(6),
            self.number(2),
            behavior,
            event_time,
        )

    def ad_click(self, event_time):
        user_id, ad_id = self.one_of(
            (1, 1), (1, 1), (self.one_of(*_USER_IDS), self.number(5))
        )
        return (
            user_id,
            ad_id,
            self.one_of("north", "North", "", None, "雾岚"),
            "town",
            event_time,
        )

    def login_event(self, event_time):
        ip_address = self.one_of(*["192.0.2.1"] * 4, "2001:db8::1", "", "unknown", None)
        outcome = self.one_of(*["fail"] * 9, "success", "success", "FAIL", None)
        return self.one_of(*_USER_IDS), ip_address, outcome, event_time

    def transaction(self):
        return self.one_of(
            "hot", "hot", "HOT", f"t{self.number(9)}", f"t{self.number(9)}", "", None
        )

    def order_event(self, event_time):
        event_type = self.one_of(*["create", "pay"] * 4, "modify", "Pay", None)
        return (
            self.one_of(1, self.number(150), self.number(150)),
            event_type,
            self.transaction(),
            event_time,
        )

    def receipt(self, event_time):
        return self.transaction(), self.one_of("card", "wallet", "", None), event_time

    def marketing_event(self, event_time):
        behavior = self.one_of(
            "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall", None
        )
        device_id = self.one_of("0", f"d{self.number(6)}", f"d{self.number(6)}", None)
        return (
            device_id,
            behavior,
            self.one_of("store", " store", None),
            self.millis(event_time),
        )

    def sub_order(self, event_time):
        user_id = self.one_of(*_USER_IDS)
        order_id = self.one_of(1, self.number(160))
        ids = user_id, order_id, self.number(200), self.number(3)
        location = (
            self.one_of("Old", 'New "Shop"', None),
            self.number(2),
            "town",
            self.number(2),
        )
        line_item = (
            self.number(14),
            self.one_of(5, 120, 2**33, None),
            self.one_of(1, 1, 2, 0, -1),
        )
        return (
            *ids,
            *location,
            *line_item,
            self.number(4),
            self.number(2),
            self.millis(event_time),
        )

    def sub_order_message(self, event_time):
        fields = dict(zip(_MESSAGE_KEYS, self.sub_order(event_time), strict=True))
        if self._random.random() < 0.3:
            edge_case_value = self.one_of(
                "7", 1.5, 2**31, 2**63, True, [1], {"price": 1}
            )
            fields[self.one_of(*_MESSAGE_KEYS[:9], "orderStatus", "Price", "note")] = (
                edge_case_value
            )
        payload = json.dumps(fields, indent=self.one_of(None, 2))
        return (
            self.one_of(
                *[payload] * 20, payload[:-1], f"{payload} x", f"[{payload}]", "", None
            ),
        )

    def access_log(self, event_time):
        timestamp = "31/02/2025:00:00:00"
        if event_time is not None:
            timestamp = datetime.fromtimestamp(event_time, UTC).strftime(
                "%d/%m/%Y:%H:%M:%S"
            )
        url = self.one_of(
            "/", "/", "/a", "/A", "/a?x", "/é", "/～", "/😀", "/s.JS?v=1", "?", ""
        )
        line = f"192.0.2.{self.number(4)} - - {timestamp} +0900 GET {url}"
        malformed_lines = [
            f"\t{line}\r",
            f"{line} 200",
            line.replace(" ", "  ", 1),
            line[:30],
            None,
        ]
        return (self.one_of(*[line] * 15, *malformed_lines),)

    def feed_line(self, event_time):
        feed = self.one_of("user_behavior", *[feed.name for feed in LINE_FEEDS])
        line = ",".join(
            "" if value is None else str(value)
            for value in getattr(self, feed)(event_time)
        )
        malformed_lines = [
            line.replace(",", " ,\t"),
            f"+{line},x",
            f"{line}000",
            f"{line}.0",
            line[:4],
            None,
        ]
        return self.one_of(*[feed] * 20, feed.upper(), None), self.one_of(
            *[line] * 9, *malformed_lines
        )


def generate_edge_case_tables(seed: int, stragglers: bool) -> dict[str, list[tuple]]:
    """Generate rows for every table, in arrival order. ``stragglers`` adds very late events."""
    generator = _RowGenerator(seed, stragglers)
    table_names = [feed.name for feed in LINE_FEEDS]
    table_names += [
        "marketing_event",
        "sub_order",
        "sub_order_message",
        "access_log",
        "feed_line",
    ]
    tables = {
        name: generator.table(500, getattr(generator, name)) for name in table_names
    }
    tables["marketing_event"] = [row[1:] for row in tables["marketing_event"]]
    # Messages replayed after a restart keep their original seq.
    tables["sub_order_message"] += tables["sub_order_message"][::9]
    return tables
