"""Table definitions for the order book and its feeds: names, schemas and keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CODE = StringType()
COUNT = LongType()
DATE = DateType()
FLAG = BooleanType()
ID = LongType()
TIMESTAMP = TimestampType()
MEASURE = DecimalType(18, 4)
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(9, 4)
PERCENT_SUM = DecimalType(19, 4)
POSITION = IntegerType()
TEXT = StringType()
TOTAL = DecimalType(38, 2)

ORDER_FIELDS = {"division_id": CODE, "order_type": CODE, "order_number": CODE}
LINE_FIELDS = {**ORDER_FIELDS, "line_number": ID}
PRICE_FIELDS = {"price_list_id": CODE, "product_id": CODE}

ORDER_KEY = list(ORDER_FIELDS)
LINE_KEY = list(LINE_FIELDS)
PRICE_KEY = list(PRICE_FIELDS)

NUM_HASH_PARTITIONS = 32


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` is the upsert key: all rows that share it are replaced together, so it need not be
    ``unique``. A table without a key only supports appends and full overwrites.

    ``part`` is a SQL expression for a row's partition number, which determines its subdirectory and
    enables partition pruning. Rows with the same key must map to the same partition.
    """

    name: str
    schema: StructType
    key: Sequence[str] = field(default=(), compare=False)
    unique: bool = False
    part: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def extended(self, name: str | None = None, **fields: DataType) -> Table:
        """Return a copy with additional columns and, optionally, a new name."""
        schema = StructType([*self.schema, *struct(**fields)])
        return replace(self, name=name or self.name, schema=schema)

    def by_week(self, timestamp_expr: str) -> Table:
        """Return a copy partitioned into seven-day ranges of the SQL expression ``timestamp_expr``."""
        return replace(
            self,
            part=f"floor(coalesce(unix_seconds({timestamp_expr}), 0) / {7 * 24 * 3600})",
        )

    def by_hash(self, columns: Sequence[str]) -> Table:
        """Return a copy hash-partitioned on ``columns`` into ``NUM_HASH_PARTITIONS`` partitions."""
        return replace(
            self, part=f"pmod(xxhash64({', '.join(columns)}), {NUM_HASH_PARTITIONS})"
        )


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


HEADERS = Table(
    "order_headers",
    struct(
        **ORDER_FIELDS,
        issue_date=DATE,
        price_list_id=CODE,
        total_excl_tax=MONEY,
        total_incl_tax=MONEY,
    ),
    ORDER_KEY,
    unique=True,
)

LINES = Table(
    "order_lines",
    struct(
        **LINE_FIELDS,
        product_id=CODE,
        qty_ordered=MEASURE,
        qty_invoiced=MEASURE,
        qty_delivered=MEASURE,
        unit_price_excl_tax=MEASURE,
        unit_tax_amount=MONEY,
        unit_price_incl_tax=MONEY,
        gross_subtotal_excl_tax=MONEY,
        gross_subtotal_incl_tax=MONEY,
        line_discount_excl_tax=MONEY,
        line_discount_incl_tax=MONEY,
        net_subtotal_excl_tax=MONEY,
        net_subtotal_incl_tax=MONEY,
        net_unit_price_excl_tax=MONEY,
    ),
    LINE_KEY,
    unique=True,
)

_DISCOUNT_FIELDS = {
    "discount_seq": POSITION,
    "discount_pct": PERCENT,
    "discount_amount_excl_tax": MONEY,
    "discount_amount_incl_tax": MONEY,
}
_TAX_FIELDS = {
    "tax_code": CODE,
    "tax_rate": PERCENT,
    "taxable_amount": MONEY,
    "tax_amount": MONEY,
}

LINE_DISCOUNTS = Table(
    "order_line_discounts", struct(**LINE_FIELDS, **_DISCOUNT_FIELDS), LINE_KEY
)
HEADER_DISCOUNTS = Table(
    "order_header_discounts", struct(**ORDER_FIELDS, **_DISCOUNT_FIELDS), ORDER_KEY
)
LINE_TAXES = Table("order_line_taxes", struct(**LINE_FIELDS, **_TAX_FIELDS), LINE_KEY)
ORDER_TAXES = Table("order_taxes", struct(**ORDER_FIELDS, **_TAX_FIELDS), ORDER_KEY)

PRODUCTS = Table(
    "products", struct(product_id=CODE, product_type=CODE), ["product_id"], unique=True
)
PRICE_LISTS = Table(
    "price_list_items", struct(**PRICE_FIELDS, unit_price=MEASURE), PRICE_KEY
)

PRICE_CHANGES = Table(
    "price_changes",
    struct(
        change_id=ID,
        **PRICE_FIELDS,
        change_type=CODE,
        unit_price=MEASURE,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        note=TEXT,
    ),
)

POSTINGS = Table(
    "order_postings",
    struct(
        posting_id=ID,
        **LINE_FIELDS,
        product_id=CODE,
        posting_type=CODE,
        qty=MEASURE,
        unit_price=MEASURE,
        posted_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
)

REQUESTS = Table(
    "reprice_requests",
    struct(
        request_id=ID,
        requested_at=TIMESTAMP,
        start_date=DATE,
        divisions=TEXT,
        order_types=TEXT,
        product_type=CODE,
        price_lists=TEXT,
        order_number=CODE,
        product_code=CODE,
    ),
)

ORDER_TABLES = (
    LINES,
    HEADERS,
    LINE_DISCOUNTS,
    HEADER_DISCOUNTS,
    LINE_TAXES,
    ORDER_TAXES,
)
BOOK_TABLES = (*ORDER_TABLES, PRODUCTS, PRICE_LISTS)
INPUT_TABLES = {
    table.name: table for table in (*BOOK_TABLES, PRICE_CHANGES, POSTINGS, REQUESTS)
}
