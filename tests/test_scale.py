"""Query plan properties that only matter at scale: scan pruning and hot key distribution across tasks."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricewright import STANDARD_RUN, Book, TableStore, open_book
from pricewright.operators import cascade
from pricewright.operators.amounts import (
    preview_repriced_lines,
    recalculate_amounts,
    with_tax_rate,
)
from pricewright.operators.joins import MAX_BROADCAST_KEYS, lookup, salted_lookup
from pricewright.operators.ordered import prepare_ordered_rows, running_sum
from pricewright.operators.requests import (
    apply_requests_sequentially,
    get_affected_orders_by_request,
)
from pricewright.operators.targets import (
    find_targets,
    flag_target_lines,
    find_mispriced_lines,
    get_open_lines,
)
from pricewright.plans.reprice import materialize_targets
from pricewright.reports.impact import top_repriced_orders
from pricewright.reports.previews import invoiced_quantity_exposure, target_lines
from pricewright.schema import (
    BOOK_TABLES,
    COUNT,
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    LINES,
    ORDER_KEY,
    ORDER_TAXES,
    REQUESTS,
    Table,
    struct,
)
from tests.orders import OrderBook
from tests.support import assert_same_rows, create_session, count_shuffled_rows

ROW_COUNT = 60_000
MAX_PARTITION_FRACTION = 0.1


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a synthetic book in which a third of all foreign keys reference one order, line and product.

    The session scales size thresholds down from a cluster's hundreds of megabytes to kilobytes. It uses
    Spark's default of 200 shuffle partitions because AQE cannot detect skew with only a few partitions.
    """
    session = create_session(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
        },
    )

    def build_skewed_df(table):
        skewed_key_expr = "if(id % 3 = 0, 0, id)"
        column_exprs = {
            "division_id": "'01'",
            "order_type": "'NP'",
            "order_number": "id" if table is HEADERS else skewed_key_expr,
            "line_number": "id" if table is LINES else skewed_key_expr,
            "product_id": "id" if table.key == ["product_id"] else skewed_key_expr,
            "price_list_id": "'4'",
            "issue_date": "'2025-06-01'",
            "qty_ordered": "100",
            "unit_price": "id",
        }
        columns = [
            F.expr(column_exprs.get(field.name, "id % 97 / 10000"))
            .cast(field.dataType)
            .alias(field.name)
            for field in table.schema
        ]
        return session.range(ROW_COUNT, numPartitions=8).select(columns)

    return Book.from_frames(
        session, {table.name: build_skewed_df(table) for table in BOOK_TABLES}
    )


def build_repriced_orders(book):
    return cascade.repriced_orders(
        book[LINES], preview_repriced_lines(book, STANDARD_RUN), book[HEADER_DISCOUNTS]
    )


STEPS = {
    "lines to headers": lambda book: get_open_lines(book, STANDARD_RUN),
    "lines to price ranges": lambda book: find_mispriced_lines(book, STANDARD_RUN),
    "lines to offers": lambda book: find_targets(book, STANDARD_RUN),
    "lines to tax rates": lambda book: with_tax_rate(book[LINES], book),
    "line discounts": lambda book: cascade.update_line_discounts(
        book[LINE_DISCOUNTS], book[LINES]
    ),
    "line taxes": lambda book: cascade.update_line_taxes(
        book[LINE_TAXES], book[LINES], book[HEADERS]
    ),
    "header discounts": lambda book: cascade.update_header_discounts(
        book[HEADER_DISCOUNTS], build_repriced_orders(book)
    ),
    "order taxes": lambda book: cascade.update_order_taxes(
        book[ORDER_TAXES], build_repriced_orders(book), whole=True
    ),
}

STEP_BY_TABLE = {
    LINES: "lines to offers",
    LINE_DISCOUNTS: "line discounts",
    LINE_TAXES: "line taxes",
    HEADER_DISCOUNTS: "header discounts",
    ORDER_TAXES: "order taxes",
}


def assert_no_partition_skew(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(sizes) == ROW_COUNT
    assert max(sizes) < MAX_PARTITION_FRACTION * ROW_COUNT


@pytest.mark.parametrize("step", STEPS)
def test_join_distributes_hot_key_across_tasks(skewed, step):
    result_df = STEPS[step](skewed)
    # Reference every column in the filter so the optimizer cannot eliminate any join.
    assert_no_partition_skew(
        result_df.where(F.xxhash64(*result_df.columns) != 0), F.spark_partition_id()
    )


def test_skew_join_applies_when_followed_by_group_by_on_join_key(skewed, plan_of):
    counts_df = (
        lookup(skewed[LINES], skewed[HEADERS], ORDER_KEY)
        .groupBy(ORDER_KEY)
        .count()
        .where("count > 1")
    )
    counts_df.collect()
    assert "skew=true" in plan_of(counts_df)


def test_salted_lookup_distributes_exact_duplicates_without_aqe(spark):
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "24",
    }
    session = create_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )
    duplicates_df = session.range(ROW_COUNT, numPartitions=96).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    assert_no_partition_skew(
        salted_lookup(duplicates_df, session.range(ROW_COUNT), ["id"]),
        F.spark_partition_id(),
    )


@pytest.mark.parametrize("table", STEP_BY_TABLE, ids=STEP_BY_TABLE.values())
def test_join_distributes_hot_key_stored_in_single_file(skewed, tmp_path, table):
    for df in (
        skewed[table].where("order_number = '0'").coalesce(1),
        skewed[table].where("order_number > '0'"),
    ):
        if table is not LINES:
            constant_columns = {
                name: F.lit(1).cast(dtype)
                for name, dtype in df.dtypes
                if name not in table.key
            }
            df = df.withColumns(constant_columns)
        df.write.parquet(f"{tmp_path}/rows", mode="append")
    stored_df = skewed.spark.read.parquet(f"{tmp_path}/rows")
    base_book = skewed.where(F.expr("order_number = string(line_number)"), [LINES])
    book = Book(
        skewed.spark,
        lambda requested: stored_df if requested is table else base_book[requested],
    )
    df = STEPS[STEP_BY_TABLE[table]](book)
    assert_no_partition_skew(
        df.where(F.xxhash64(*df.columns) != 0), F.spark_partition_id()
    )


def test_salted_lookup_distributes_each_of_many_hot_keys(skewed):
    session = skewed.spark
    duplicates_df = session.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id % 150 AS id"
    )
    key_partitions_df = (
        salted_lookup(duplicates_df, session.range(ROW_COUNT), ["id"])
        .select("id", F.spark_partition_id())
        .distinct()
    )
    assert key_partitions_df.groupBy("id").count().where("count > 8").count() == 150


def test_single_product_run_aggregates_only_affected_orders(skewed, plan_of):
    single_product_run = replace(STANDARD_RUN, product_code="7")
    targets_df, target_count, book = materialize_targets(
        find_targets(skewed, single_product_run), skewed
    )
    assert (
        target_count == book[ORDER_TAXES].count() == book[LINE_DISCOUNTS].count() == 1
    )
    plan_tree = plan_of(recalculate_amounts(targets_df, book)).split("\n\n")[0]
    assert (
        len(
            re.findall(
                r"HashAggregate.*\n(?:.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
                plan_tree,
            )
        )
        == 2
    )


def test_tables_are_filtered_when_targets_exceed_broadcast_limit(skewed):
    orders_df = skewed.spark.range(-MAX_BROADCAST_KEYS, 1000).selectExpr(
        "'01'", "'NP'", "string(id)"
    )
    _, target_count, book = materialize_targets(orders_df.toDF(*ORDER_KEY), skewed)
    assert target_count == MAX_BROADCAST_KEYS + 1000
    assert book[HEADERS].where("int(order_number) < 1000").count() == 1000
    assert book[HEADERS].count() < MAX_PARTITION_FRACTION * ROW_COUNT


@pytest.mark.parametrize("unique", [True, False])
def test_reading_patched_table_does_not_shuffle_unpatched_rows(
    cluster_like, tmp_path, unique
):
    table = Table("stock", struct(item=COUNT, qty=COUNT), ["item"], unique)
    store = TableStore(cluster_like, tmp_path / "store", tmp_path / "input")

    def stage_base_and_patches(draft):
        draft.replace(
            table,
            cluster_like.range(ROW_COUNT).selectExpr(
                "nullif(id, 999) AS item", "0L AS qty"
            ),
        )
        draft.patch(
            table, cluster_like.range(200).selectExpr("id AS item", "1L AS qty")
        )
        draft.patch(
            table, cluster_like.range(100).selectExpr("id AS item", "2L AS qty")
        )

    patched_df = store.book(store.publish(stage_base_and_patches))[table]
    assert 0 < count_shuffled_rows(patched_df) < MAX_PARTITION_FRACTION * ROW_COUNT
    expected_df = cluster_like.range(ROW_COUNT).selectExpr(
        "nullif(id, 999)", "int(id < 200) + int(id < 100)"
    )
    assert_same_rows(patched_df, expected_df)


def test_ordered_scan_distributes_hot_key_across_partitions(skewed):
    lines_df = skewed[LINES]
    ordered = prepare_ordered_rows(
        lines_df, ORDER_KEY, ["line_number"], lines_df.select(ORDER_KEY)
    )
    numbered_df = ordered.scan(place=running_sum(F.lit(1))).rows
    assert_no_partition_skew(numbered_df.where("place > 0"), F.spark_partition_id())


@pytest.fixture(params=["broadcasts", "no broadcasts"])
def session(request, spark):
    no_broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    return (
        spark
        if request.param == "broadcasts"
        else create_session(spark, no_broadcast_settings)
    )


def get_pushed_filters(table, plan):
    """Return the pushed filters for each scan of the table in the plan."""
    return re.findall(
        rf"Location: .*/{table.name}\.parquet.*\n(?:PushedFilters: (.*))?", plan
    )


def test_filter_is_pushed_down_through_salted_join(session, sample_folder, plan_of):
    (pushed_filters,) = get_pushed_filters(
        LINES, plan_of(invoiced_quantity_exposure(session, sample_folder))
    )
    assert "GreaterThan(qty_invoiced,0.0000)" in pushed_filters


def test_full_table_repricing_scans_lines_once(session, sample_folder, plan_of):
    book = open_book(session, sample_folder)
    assert (
        len(
            get_pushed_filters(
                LINES,
                plan_of(
                    recalculate_amounts(
                        flag_target_lines(book, STANDARD_RUN), book, only="is_target"
                    )
                ),
            )
        )
        == 1
    )


def test_single_order_request_pushes_down_filters(session, sample_folder, plan_of):
    book = open_book(session, sample_folder)
    request_builder = OrderBook()
    order_number = book[LINES].where(STANDARD_RUN.order_filter()).first().order_number
    request_builder.add_request(order_number=order_number)
    plan = plan_of(
        get_affected_orders_by_request(
            session.createDataFrame(request_builder.rows[REQUESTS], REQUESTS.schema),
            book,
        )
    )
    (line_filters,), (header_filters,) = get_pushed_filters(
        LINES, plan
    ), get_pushed_filters(HEADERS, plan)
    for predicate in (
        "In(division_id, [01,02])",
        "EqualTo(order_type,NP)",
        f"EqualTo(order_number,{order_number})",
    ):
        assert predicate in line_filters and predicate in header_filters
    assert "GreaterThan(issue_date,2025-01-01)" in header_filters


def test_scans_use_predicate_pushdown_and_column_pruning(
    session, sample_folder, plan_of
):
    plan = plan_of(target_lines(session, sample_folder))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        pushed_filters.count("In(division_id, [01,02])")
        == pushed_filters.count("EqualTo(order_type,NP)")
        == 2
    )
    assert (
        "GreaterThan(issue_date,2025-01-01)" in pushed_filters
        and "In(price_list_id, [4,7])" in pushed_filters
    )
    assert "subtotal" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(
    cluster_like, sample_folder, plan_of
):
    plan = plan_of(top_repriced_orders(cluster_like, sample_folder))
    assert sorted(re.findall(r"row_number\(\), (\d+), Partial", plan)) == ["2", "20"]


def test_plans_avoid_broadcasts_cartesian_joins_single_partitions_and_python_udfs(
    cluster_like, sample_folder, plan_of
):
    book = open_book(cluster_like, sample_folder)
    requests_df = book[REQUESTS]
    for df in (
        build_repriced_orders(book),
        get_affected_orders_by_request(requests_df, book),
        apply_requests_sequentially(requests_df, book),
    ):
        assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(df))
