"""Input tables are validated against their declared schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright import (
    STANDARD_RUN,
    Book,
    SchemaMismatch,
    TableStore,
    open_book,
    reprice,
)
from pricewright.plans.extracts import reprice_order_headers
from pricewright.plans.validation import validate_order_tables
from pricewright.schema import HEADERS, LINE_TAXES, PRICE_CHANGES, PRODUCTS
from pricewright.sources.book import table_path
from pricewright.streaming.prices import stream_price_list_sync
from tests.orders import OrderBook
from tests.support import assert_same_rows, to_row_multiset


@pytest.fixture
def folder(tmp_path):
    book = OrderBook()
    book.add_order("1")
    return book.write(tmp_path / "input")


def rewrite_table(folder, table, transform):
    path = f"{table_path(folder, table)}/part-0.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_missing_column_fails_run_before_writing(spark, folder, tmp_path):
    rewrite_table(
        folder, LINE_TAXES, lambda arrow_table: arrow_table.drop_columns("tax_rate")
    )
    with pytest.raises(
        SchemaMismatch, match=r"order_line_taxes: tax_rate should be decimal\(9,4\)"
    ):
        reprice(TableStore(spark, tmp_path / "store", folder), STANDARD_RUN)
    assert not (tmp_path / "store").exists()


def test_type_mismatch_fails_validation(spark, folder):
    rewrite_table(
        folder,
        HEADERS,
        lambda arrow_table: arrow_table.set_column(0, "division_id", pa.array([1])),
    )
    with pytest.raises(
        SchemaMismatch, match="division_id should be string but is bigint"
    ):
        validate_order_tables(spark, folder)


def test_missing_column_fails_stream(spark, folder):
    rewrite_table(
        folder,
        PRICE_CHANGES,
        lambda arrow_table: arrow_table.drop_columns("changed_at"),
    )
    with pytest.raises(SchemaMismatch, match="changed_at"):
        stream_price_list_sync(spark, folder)


def test_column_order_and_extra_columns_are_ignored(spark, folder):
    rewrite_table(
        folder,
        PRODUCTS,
        lambda arrow_table: arrow_table.append_column(
            "colour", pa.array(["red"])
        ).select([2, 1, 0]),
    )
    assert to_row_multiset(open_book(spark, folder)[PRODUCTS]) == {("1", "SPARE"): 1}


def test_table_partitioned_by_division_preserves_leading_zeros(spark, folder, tmp_path):
    headers_df = open_book(spark, folder)[HEADERS]
    headers_df.write.partitionBy("division_id").parquet(table_path(tmp_path, HEADERS))
    assert_same_rows(open_book(spark, tmp_path)[HEADERS], headers_df)


def test_caller_supplied_dataframes_are_validated(spark):
    book = Book.from_frames(
        spark, {PRODUCTS.name: spark.sql("SELECT 'p' AS product_id")}
    )
    with pytest.raises(SchemaMismatch, match="product_type"):
        book.require(PRODUCTS)


def test_extract_cannot_overwrite_its_input(spark, folder):
    with pytest.raises(Exception, match="already exists"):
        reprice_order_headers(spark, folder, output=table_path(folder, HEADERS))
