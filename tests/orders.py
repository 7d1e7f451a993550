"""Helpers for building small synthetic order books. Decimals are passed as space-separated strings."""

from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

from pricewright import schema
from tests.support import write_tables


def decimals(text):
    return [None if token == "null" else Decimal(token) for token in text.split()]


def parse_utc_timestamp(text):
    """Parse a string such as '02-01 23:50' as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=timezone.utc)


def _named(columns, values):
    return dict(zip(columns.split(), decimals(values), strict=True))


class OrderBook:
    def __init__(self):
        self.rows = defaultdict(list)

    def add_order(
        self,
        order_number,
        division="01",
        order_type="NP",
        issued=date(2025, 2, 1),
        taxes="21",
        header_discounts="",
        **line_kwargs,
    ):
        """Add a single-line order, using the order number as the product ID, and return the order key."""
        order_key = {
            "division_id": division,
            "order_type": order_type,
            "order_number": order_number,
        }
        self.rows[schema.HEADERS].append({**order_key, "issue_date": issued})
        self.rows[schema.ORDER_TAXES] += [
            {**order_key, "tax_rate": rate} for rate in decimals(taxes)
        ]
        self._add_discounts(schema.HEADER_DISCOUNTS, order_key, header_discounts)
        self.add_line(order_key, 1, order_number, **line_kwargs)
        return order_key

    def add_line(
        self,
        order_key,
        line_number,
        product,
        price="10",
        quantities="3 0 0",
        nets="30 36.30",
        discounts="",
        list_4="12.5",
        list_7="",
        known=True,
    ):
        line_key = {**order_key, "line_number": line_number}
        self.rows[schema.LINES].append(
            {
                **line_key,
                "product_id": product,
                **_named("qty_ordered qty_invoiced qty_delivered", quantities),
                **_named("unit_price_excl_tax unit_tax_amount", f"{price} 0.11"),
                **_named("net_subtotal_excl_tax net_subtotal_incl_tax", nets),
            }
        )
        self._add_discounts(schema.LINE_DISCOUNTS, line_key, discounts)
        if known:
            self.rows[schema.PRODUCTS].append(
                {"product_id": product, "product_type": "SPARE"}
            )
        self.rows[schema.PRICE_LISTS] += [
            {"price_list_id": list_id, "product_id": product, "unit_price": list_price}
            for list_id, prices in (("4", list_4), ("7", list_7))
            for list_price in decimals(prices)
        ]

    def add_line_tax(self, order_key, line_number, rate, base):
        row = {
            **order_key,
            "line_number": line_number,
            **_named("tax_rate taxable_amount", f"{rate} {base}"),
        }
        self.rows[schema.LINE_TAXES].append(row)

    def add_request(self, **overrides):
        """Queue a run request with default parameters and optional overrides."""
        queue = self.rows[schema.REQUESTS]
        defaults = {
            "start_date": date(2025, 1, 1),
            "divisions": "01,02",
            "order_types": "NP",
            "price_lists": "4,7",
        }
        queue.append(
            {
                "request_id": len(queue) + 1,
                "requested_at": parse_utc_timestamp("01-01"),
                **defaults,
                **overrides,
            }
        )

    def add_change(self, product, price, changed, received=None):
        """Append a price change for price list 4 and return the row."""
        feed = self.rows[schema.PRICE_CHANGES]
        timestamps = {
            "changed_at": parse_utc_timestamp(changed),
            "received_at": parse_utc_timestamp(received or changed),
        }
        change = {"price_list_id": "4", "product_id": product, "change_type": "set"}
        feed.append(
            {
                "change_id": len(feed) + 1,
                **change,
                **_named("unit_price", price),
                **timestamps,
            }
        )
        return feed[-1]

    def add_invoice(self, order_key, qty_and_price, posted):
        """Append an invoice posting for the order's first line and return the row."""
        feed = self.rows[schema.POSTINGS]
        posting = {
            **order_key,
            "line_number": 1,
            "product_id": order_key["order_number"],
            "posting_type": "invoice",
        }
        timestamps = dict.fromkeys(
            ["posted_at", "received_at"], parse_utc_timestamp(posted)
        )
        feed.append(
            {
                "posting_id": len(feed) + 1,
                **posting,
                **_named("qty unit_price", qty_and_price),
                **timestamps,
            }
        )
        return feed[-1]

    def write(self, folder):
        return write_tables(folder, self.rows)

    def _add_discounts(self, table, parent_key, percents):
        self.rows[table] += [
            {**parent_key, "discount_seq": seq, "discount_pct": percent}
            for seq, percent in enumerate(decimals(percents), start=1)
        ]
