"""Test lossless loading of text extracts and order-level quarantine. Malformed records are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricewright import SchemaMismatch, open_book
from pricewright.plans.loading import (
    UNREADABLE_ORDER_REASON,
    held_rows,
    load_text_extract,
)
from pricewright.schema import (
    BOOK_TABLES,
    HEADERS,
    LINE_DISCOUNTS,
    LINES,
    ORDER_TAXES,
    PRICE_LISTS,
    PRODUCTS,
)
from pricewright.sources.delimited import read_delimited, write_delimited
from tests.orders import OrderBook
from tests.support import (
    assert_declared_types,
    assert_same_rows,
    to_row_multiset,
    recorded_plans,
)

EDGE_CASE_STRINGS = [
    "﻿mark",
    "",
    None,
    "\\N",
    " 01 ",
    'a"b,c',
    "tab\tline\r\nb",
    "\\",
    "\\\\n\\t\nn",
    "é😀\x00",
]


def write_text(folder, table, *records, columns=None):
    path = Path(folder) / f"{table.name}.tsv"
    path.mkdir(parents=True, exist_ok=True)
    if not (path / "_columns").exists():
        (path / "_columns").write_text("\t".join(columns or table.columns))
    (path / "by-hand.txt").write_bytes(
        b"".join(record.replace(b"|", b"\t") + b"\n" for record in records)
    )


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    source_df = spark.createDataFrame(
        [(text or "key", text) for text in EDGE_CASE_STRINGS * 2], PRODUCTS.schema
    )
    write_delimited(source_df, tmp_path, PRODUCTS)
    parsed_df = read_delimited(spark, tmp_path, PRODUCTS)
    assert_same_rows(
        parsed_df.where("problem IS NULL").select(PRODUCTS.columns), source_df
    )


def test_flags_values_that_cannot_be_parsed_losslessly(spark, tmp_path):
    expected_errors = {
        rb"01|NP|1|2025-02-01|4|-.5|12.3400": None,
        rb"01|NP|2|\N|\N|\N|\N": None,
        rb"01|NP|3|2025-02-30|4|1|1": "unreadable issue_date",
        rb"01|NP|4|2025-02-01 noon|4|1.005|1": "unreadable issue_date, unreadable total_excl_tax",
        rb"01|NP|5|2025-02-01|4|| 1": "unreadable total_excl_tax, unreadable total_incl_tax",
        rb"01|NP|6|2025-02-01|4|1|10000000000000000": "unreadable total_incl_tax",
        rb"01|NP|\N|2025-02-01|4|1|1": "unreadable order_number",
        rb"01|NP|8": "wrong number of fields",
        b"01|NP|9|2025-02-01|\xff|1|1": "not UTF-8",
    }
    write_text(tmp_path, HEADERS, *expected_errors)
    rows = read_delimited(spark, tmp_path, HEADERS).select("problem").collect()
    assert [error for (error,) in rows] == list(expected_errors.values())


def test_malformed_record_quarantines_entire_order(spark, tmp_path):
    book = OrderBook()
    extract_folder = tmp_path / "text"
    output_folder = str(tmp_path / "tables")
    book.add_order("sound", discounts="5 5")
    book.add_order("damaged", discounts="10")
    original_book = open_book(spark, book.write(tmp_path / "original"))
    for table in BOOK_TABLES:
        write_delimited(original_book[table], extract_folder, table)
    write_text(
        extract_folder,
        ORDER_TAXES,
        rb"01|NP|damaged|VAT|n/a|\N|\N",
        rb"01|NP|no header|VAT|?|\N|\N",
    )
    write_text(extract_folder, PRICE_LISTS, rb"4|sound|1,5")

    metrics_df = load_text_extract(spark, str(extract_folder), output_folder)

    assert_declared_types(metrics_df, "load_text_extract")
    metrics_by_table = {row.table_name: row[1:] for row in metrics_df.collect()}
    assert metrics_by_table[ORDER_TAXES.name] == (4, 1, 3, 2, 3, len("01NPsound"), 21)
    assert metrics_by_table[PRICE_LISTS.name] == (
        3,
        2,
        1,
        1,
        0,
        len("4sound4damaged"),
        25,
    )
    loaded_book = open_book(spark, output_folder)
    for table in (LINES, HEADERS, LINE_DISCOUNTS):
        assert_same_rows(
            loaded_book[table], original_book[table].where("order_number = 'sound'")
        )
    quarantined_df = loaded_book[held_rows(ORDER_TAXES)].where(
        "order_number = 'damaged'"
    )
    assert to_row_multiset(quarantined_df.select("reason", "record")) == {
        (UNREADABLE_ORDER_REASON, None): 1,
        ("unreadable tax_rate", "01\tNP\tdamaged\tVAT\tn/a\t\\N\t\\N"): 1,
    }


@pytest.fixture(scope="module")
def odd_load(cluster_like, tmp_path_factory):
    """Load duplicates, null keys, empty tables and a fully quarantined table; return the output path and plans."""
    folder = tmp_path_factory.mktemp("odd-load")
    # Synthetic test records.
    records_by_table = {
        HEADERS: [rb"01|NP|bad|2025-02-01|4|1|1"] * 2,
        ORDER_TAXES: [rb"01|NP|good||\N|1|1"] * 2
        + [rb"01|NP|bad|VAT|?|1|1", rb"01|NP|\N|VAT|21|1|1", b""],
        PRODUCTS: [rb"bolt|\N", rb"\N|SPARE"],
    }
    for table in BOOK_TABLES:
        write_text(folder / "text", table, *records_by_table.get(table, []))
    with recorded_plans() as plans:
        load_text_extract(cluster_like, f"{folder}/text", f"{folder}/tables")
    return folder / "tables", plans


def test_well_formed_rows_are_scanned_once_after_parsing(cluster_like, odd_load):
    _, plans = odd_load
    tax_scans = re.findall(
        r"tax_code.*\n.*\nLocation: .*/parsed/.*\nPartitionFilters: (.*)",
        "".join(plans),
    )
    assert sorted("NOT is_unreadable" in filters for filters in tax_scans) == [
        False,
        True,
    ]
    assert cluster_like.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_publishes_duplicates_null_keys_and_empty_tables_with_declared_columns(
    odd_load,
):
    output_folder, _ = odd_load
    tables = [*BOOK_TABLES, *map(held_rows, BOOK_TABLES)]
    published = {
        table: pq.read_table(output_folder / f"{table.name}.parquet")
        for table in tables
    }
    assert all(
        arrow_table.column_names == table.columns
        for table, arrow_table in published.items()
    )
    assert (
        len(list(output_folder.glob("*/")))
        == len(list(output_folder.glob("*/_SUCCESS")))
        == len(tables)
    )
    assert not published[HEADERS].num_rows and not published[LINES].num_rows
    assert to_row_multiset(published[ORDER_TAXES]) == {
        ("01", "NP", "good", "", None, 1, 1): 2
    }
    assert to_row_multiset(published[PRODUCTS]) == {("bolt", None): 1}

    def get_quarantined_rows(table):
        return to_row_multiset(
            published[held_rows(table)].select(["reason", "is_unreadable", "record"])
        )

    assert get_quarantined_rows(HEADERS) == {(UNREADABLE_ORDER_REASON, False, None): 2}
    assert get_quarantined_rows(PRODUCTS) == {
        ("unreadable product_id", True, "\\N\tSPARE"): 1
    }
    assert get_quarantined_rows(ORDER_TAXES) == {
        ("unreadable tax_rate", True, "01\tNP\tbad\tVAT\t?\t1\t1"): 1,
        ("unreadable order_number", True, "01\tNP\t\\N\tVAT\t21\t1\t1"): 1,
        ("wrong number of fields", True, ""): 1,
    }


def test_missing_column_raises_without_publishing(spark, tmp_path):
    for table in BOOK_TABLES:
        write_text(
            tmp_path / "text",
            table,
            columns=[name for name in table.columns if name != "unit_price"],
        )
    with pytest.raises(SchemaMismatch, match="price_list_items: unit_price missing"):
        load_text_extract(spark, f"{tmp_path}/text", f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()
