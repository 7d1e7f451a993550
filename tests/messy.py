"""Generate a small, random, synthetic order book with frequent edge cases.

Values are drawn from small pools to produce ties, nulls, duplicates, half cents and boundary timestamps.
Keys are skewed: one hot order, line and product each account for about a third of the referencing rows.
"""

from datetime import date, datetime, timedelta, timezone
from random import Random

from pricewright import schema
from pricewright.operators.amounts import AMOUNTS
from tests.orders import decimals

HOT_PRODUCT = "PK-PALLET"
HOT_ORDER = {"division_id": "01", "order_type": "NP", "order_number": "25-00000007"}

KNOWN_PRODUCTS = [HOT_PRODUCT, "Ünï", "p1", "", *(f"P{i}" for i in range(24))]
ANY_PRODUCTS = [*KNOWN_PRODUCTS, "retired", "pk-pallet", "P2 ", " P3", "P4\t", "üNï"]
PRICE_LIST_CODES = ["4", "4", "4", "7", "7", "04", "1", "4 "]
PRICES = decimals("null -1 0 0.05 -0.05 10 10 12.5 12.5 3.3333 19.995 1250")
QUANTITIES = decimals("null 0 -2 1 3 3 7 7 8 2.5 0.0625")
FILLED_QUANTITIES = decimals("null -1 0 0 0 0 0 0 1 3")
PERCENTS = decimals("null 0 -2.5 5 10 21 21 5.2 33.3333 75 101")
MONEY = decimals("null 0 0.01 0.02 5.63 5.63 -1.25 100")
DATES = [
    None,
    *map(
        date.fromisoformat,
        "1900-01-01 2025-01-01 2025-01-02 2025-03-09 2025-03-31".split(),
    ),
    *map(
        date.fromisoformat,
        "2025-10-02 2025-10-03 2025-12-02 2025-12-25 2026-01-05".split(),
    ),
]

# Shortly before daylight saving time starts in New York.
FEED_START = datetime(2026, 3, 7, 23, 0, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24) + TICK,
    timedelta(hours=23.5),
]


def generate_messy_tables(seed):
    """Return rows as dicts for all eleven input tables."""
    rng = Random(seed)
    choice = rng.choice

    def sample_skewed(hot_key, candidates):
        return hot_key if rng.random() < 1 / 3 else choice(candidates)

    def sample_timestamp():
        offset = timedelta(
            days=choice([-45, 0, 0, 1, 7, 8]), minutes=30 * rng.randrange(5)
        )
        return (
            None
            if rng.random() < 0.04
            else FEED_START + offset + TICK * rng.randrange(2)
        )

    def duplicate_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    order_keys = [HOT_ORDER] + [
        {
            "division_id": choice(["01", "01", "01", "02", "02", "03", "1", "01 ", ""]),
            "order_type": choice(["NP", "NP", "NP", "NP", "NP", "np", "NR"]),
            "order_number": f"N{number}",
        }
        for number in range(150)
    ]
    line_keys = [
        {**sample_skewed(HOT_ORDER, order_keys), "line_number": number}
        for number in range(900)
    ]
    lines = [
        {
            **line_key,
            "product_id": sample_skewed(HOT_PRODUCT, [*ANY_PRODUCTS, None]),
            "qty_ordered": choice(QUANTITIES),
            "qty_invoiced": choice(FILLED_QUANTITIES),
            "qty_delivered": choice(FILLED_QUANTITIES),
            "unit_price_excl_tax": choice(PRICES),
            **{column: choice(MONEY) for column in AMOUNTS},
        }
        for line_key in line_keys[:-30]
    ]
    hot_line_key = {**HOT_ORDER, "line_number": 2**40}
    open_quantities = dict(
        zip(["qty_ordered", "qty_invoiced", "qty_delivered"], decimals("3 0 0"))
    )
    lines.append({**hot_line_key, **open_quantities, "product_id": HOT_PRODUCT})

    headers = [
        {
            **order_key,
            "issue_date": choice(DATES),
            "price_list_id": choice([*PRICE_LIST_CODES, None]),
            "total_excl_tax": choice(MONEY),
            "total_incl_tax": choice(MONEY),
        }
        for order_key in order_keys[:-10]
    ]
    headers[0].update(issue_date=date(2025, 6, 1), price_list_id="4")

    def make_taxes(hot_key, parent_keys, count):
        return [
            {
                **sample_skewed(hot_key, parent_keys),
                "tax_code": choice(["VAT", "SUR", None]),
                "tax_rate": choice(PERCENTS),
                "taxable_amount": choice(MONEY),
                "tax_amount": choice(MONEY),
            }
            for _ in range(count)
        ]

    def make_discounts(hot_key, parent_keys, count):
        return [
            {
                **sample_skewed(hot_key, parent_keys),
                "discount_seq": choice(
                    [None, 1, 2, rng.randrange(200), rng.randrange(200)]
                ),
                "discount_pct": choice(PERCENTS),
                "discount_amount_excl_tax": choice(MONEY),
                "discount_amount_incl_tax": choice(MONEY),
            }
            for _ in range(count)
        ]

    def make_price_list_entry():
        product = sample_skewed(HOT_PRODUCT, ANY_PRODUCTS)
        return {
            "price_list_id": choice(PRICE_LIST_CODES),
            "product_id": product,
            "unit_price": choice(PRICES),
        }

    def make_price_change(change_id):
        changed_at = sample_timestamp()
        return {
            "change_id": change_id,
            **make_price_list_entry(),
            **choice([{}] * 20 + [{"price_list_id": None}, {"product_id": None}]),
            "change_type": choice(
                ["set"] * 12 + ["delete"] * 3 + [None, "SET", "set "]
            ),
            "changed_at": changed_at,
            "received_at": (changed_at or FEED_START) + choice(DELAYS),
            "note": choice([None, 'a "note",\nin two lines']),
        }

    def make_posting(posting_id):
        return {
            "posting_id": posting_id,
            **sample_skewed(hot_line_key, line_keys[-150:]),
            "product_id": sample_skewed(HOT_PRODUCT, [*ANY_PRODUCTS, None]),
            "posting_type": choice(
                ["invoice"] * 6 + ["delivery"] * 3 + [None, "INVOICE"]
            ),
            "qty": choice(decimals("null 0 1 -1 3 -3 7 -7")),
            "unit_price": choice(PRICES),
            "posted_at": sample_timestamp(),
            "received_at": FEED_START,
        }

    def make_request(request_id):
        return {
            "request_id": request_id,
            "requested_at": sample_timestamp() or FEED_START,
            "start_date": choice(DATES[:6]),
            "divisions": choice(
                ["01,02", " 01 ,02,01", "02", "03", "1", "01,\t02", "03,,", None]
            ),
            "order_types": choice(["NP", "NP", "NP, NR", "np", "NR", "NP;NR", None]),
            "price_lists": choice(
                ["4,7", "7,4", "4", "7, 7 ,04,4", "1,x", " , ", None]
            ),
            "product_type": choice([None] * 6 + ["SPARE", ""]),
            "order_number": choice([None] * 5 + [HOT_ORDER["order_number"], "N3", ""]),
            "product_code": choice([None] * 5 + [HOT_PRODUCT, "P5", ""]),
        }

    product_types = ["SPARE", "SPARE", "KIT", "spare", "", None]
    return {
        schema.HEADERS: headers,
        schema.LINES: lines,
        schema.ORDER_TAXES: make_taxes(HOT_ORDER, order_keys, 300),
        schema.LINE_TAXES: make_taxes(hot_line_key, line_keys, 900),
        schema.HEADER_DISCOUNTS: make_discounts(HOT_ORDER, order_keys, 300),
        schema.LINE_DISCOUNTS: make_discounts(hot_line_key, line_keys, 1200),
        schema.PRODUCTS: [
            {"product_id": product, "product_type": choice(product_types)}
            for product in KNOWN_PRODUCTS
        ],
        schema.PRICE_LISTS: [make_price_list_entry() for _ in range(180)],
        schema.PRICE_CHANGES: duplicate_and_shuffle(
            [make_price_change(i) for i in range(400)]
        ),
        schema.POSTINGS: duplicate_and_shuffle([make_posting(i) for i in range(600)]),
        schema.REQUESTS: duplicate_and_shuffle([make_request(i) for i in range(80)]),
    }
