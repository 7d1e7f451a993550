"""Test that publishing a run is atomic and idempotent."""

from dataclasses import replace
from pathlib import Path
from shutil import copytree
from threading import Barrier

import pytest

from pricewright import STANDARD_RUN, PriceRule, TableStore, reprice, summary_of
from pricewright.plans import runs_sql
from pricewright.plans.audit_trail import CHANGE_LOG, reprice_change_log
from pricewright.plans.drills import (
    ON_DEMAND_RUN,
    FaultInjectingStore,
    SimulatedCrash,
    create_failing_store,
)
from pricewright.plans.export import invoicing_export
from pricewright.schema import CODE, COUNT, ORDER_TABLES, Table, struct
from pricewright.session import run_concurrently
from pricewright.sources import store as store_module
from pricewright.sources.files import SINGLE_WRITER_CONF, Files
from pricewright.sources.scratch import materialize
from tests.orders import OrderBook
from tests.support import (
    assert_after_one_standard_run,
    assert_matches_sql,
    assert_same_tables,
    to_row_multiset,
    create_session,
)

STOCK = Table("stock", struct(item=CODE, pieces=COUNT), ["item"])


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def published(spark, messy_folder, tmp_path_factory):
    """Return a shared store with one standard run published. Tests must not modify its order tables."""
    store = TableStore(spark, tmp_path_factory.mktemp("store"), messy_folder)
    files_before = read_folder_contents(messy_folder)
    reprice(store, STANDARD_RUN, "first")
    assert read_folder_contents(messy_folder) == files_before
    return store


def test_run_commits_six_tables_in_one_version_and_store_is_relocatable(
    published, tmp_path
):
    assert published.version(1).written.keys() == {table.name for table in ORDER_TABLES}
    copied_root = copytree(published.root, tmp_path / "copy")
    assert_after_one_standard_run(
        TableStore(published.spark, copied_root, f"{published.source}/")
    )


def test_store_rejects_different_source(published, empty_folder):
    with pytest.raises(ValueError, match="belongs to the input"):
        TableStore(published.spark, published.root, empty_folder)


def test_committed_run_id_is_not_reapplied(published):
    files_before = read_folder_contents(published.root)
    rerun = reprice(
        TableStore(published.spark, published.root, published.source),
        STANDARD_RUN,
        "first",
    )
    assert summary_of(rerun) == summary_of(published.version(1))
    assert read_folder_contents(published.root) == files_before


def test_published_run_is_logged_once_under_its_run_id(published):
    for _ in range(2):
        reprice_change_log(published.spark, published.source, published.root, version=1)
    log_df = published.book()[CHANGE_LOG]
    assert set(to_row_multiset(log_df.select("run_id"))) == {("first",)}
    assert_matches_sql(
        log_df.drop("run_id"),
        runs_sql.CHANGED_LINE_VALUES,
        published.source,
        not_empty=True,
    )


def test_export_matches_published_version(published):
    documents_df = invoicing_export(
        published.spark, published.source, published.root, version=1
    )
    assert_matches_sql(
        documents_df, runs_sql.INVOICING_DOCUMENTS, published.source, not_empty=True
    )


@pytest.mark.parametrize("nth_write", [1, 3, 6])
def test_failed_run_propagates_error_and_leaves_no_files(store, nth_write):
    error = OSError("disk full")
    with pytest.raises(OSError) as exc_info:
        reprice(create_failing_store(store, nth_write, error), STANDARD_RUN)
    assert exc_info.value is error
    assert store.latest().version == 0
    assert not read_folder_contents(store.root)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line, column",
    [
        (
            {"list_4": "99999999999999", "quantities": "1000 0 0"},
            "gross_subtotal_excl_tax",
        ),
        (
            {"list_4": "99999999999999", "header_discounts": "99999"},
            "discount_amount_excl_tax",
        ),
    ],
)
def test_overflow_in_any_step_aborts_without_committing(
    spark, tmp_path, ansi, line, column
):
    book = OrderBook()
    book.add_order("too large", **line)
    session = create_session(spark, {"spark.sql.ansi.enabled": ansi})
    store = TableStore(session, tmp_path / "store", book.write(tmp_path / "input"))
    with pytest.raises(Exception, match=f"overflow: {column}"):
        reprice(store, STANDARD_RUN)
    assert store.latest().version == 0


def test_crashed_run_stays_uncommitted_and_can_be_retried(store):
    with pytest.raises(SimulatedCrash):
        reprice(
            create_failing_store(store, 4, SimulatedCrash()), STANDARD_RUN, "nightly"
        )
    assert read_folder_contents(store.root) and store.latest().version == 0
    reprice(store, STANDARD_RUN, "nightly")
    assert_after_one_standard_run(store)


def test_concurrent_runs_are_serializable(store, tmp_path):
    runs = {"scheduled": STANDARD_RUN, "on demand": ON_DEMAND_RUN}
    write_barrier = Barrier(2, timeout=300)

    def make_task(run_id):
        return lambda: reprice(
            FaultInjectingStore(store, 6, write_barrier.wait), runs[run_id], run_id
        )

    run_concurrently(store.spark, *map(make_task, runs))

    commit_order = [commit.run_id for commit in store.history()]
    assert sorted(commit_order) == sorted(runs)
    sequential_store = TableStore(store.spark, tmp_path / "in-turn", store.source)
    for run_id in commit_order:
        reprice(sequential_store, runs[run_id])
    assert_same_tables(store.book(), sequential_store.book())


@pytest.mark.parametrize("rule", [PriceRule.FIRST_LIST, PriceRule.ASSIGNED_LIST])
def test_single_price_rules_are_idempotent(store, rule):
    first, second = (
        summary_of(reprice(store, replace(STANDARD_RUN, rule=rule))) for _ in range(2)
    )
    assert first.lines and not second.lines
    assert store.latest().version == 1


def test_latest_patch_per_key_takes_precedence_after_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    for values_sql in [
        "('a', 1), ('a', 1), ('b', 1), ('c', 1), ('c', 1)",
        "('a', 2)",
        "('a', 3)",
        "('b', 4)",
    ]:
        patch_df = store.spark.sql(f"FROM VALUES {values_sql} AS t(item, pieces)").to(
            STOCK.schema
        )
        store.publish(
            lambda draft, patch_df=patch_df: {
                "rows": draft.patch(STOCK, patch_df).count
            }
        )
    assert list(store.latest().location(STOCK.name).patches.values()) == [5, 1, 1]
    assert to_row_multiset(store.book()[STOCK]) == {
        ("a", 3): 1,
        ("b", 4): 1,
        ("c", 1): 2,
    }
    assert to_row_multiset(store.book(store.version(2))[STOCK]) == {
        ("a", 2): 1,
        ("b", 1): 1,
        ("c", 1): 2,
    }


@pytest.mark.parametrize(
    "other, attempts", [("stock", 2), ("stock_copy", 2), ("unrelated", 1)]
)
def test_run_retries_only_on_read_or_write_conflict(store, other, attempts):
    stock_df = store.spark.sql("SELECT 'a' AS item, 1L AS pieces")
    drafts = []

    def copy_stock(draft):
        drafts.append(draft)
        draft.replace(STOCK.extended("stock_copy"), draft.book[STOCK])
        store.publish(
            lambda other_draft: {
                "rows": other_draft.replace(STOCK.extended(other), stock_df).count
            },
            "rival",
        )

    commit = store.publish(copy_stock)

    assert len(drafts) == attempts and commit.version == 2
    assert commit.tables.keys() == {other, "stock_copy"}
    assert to_row_multiset(
        store.book()[STOCK.extended("stock_copy")]
    ) == to_row_multiset(store.book()[STOCK])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_after_run(store):
    def write_scratch_table(draft):
        (df,) = run_concurrently(
            store.spark, lambda: materialize(store.spark.range(3), "numbers")
        )
        return {"file": df.inputFiles()[0].removeprefix("file://")}

    scratch_file = Path(store.publish(write_scratch_table).facts["file"])
    assert scratch_file.is_relative_to(store.spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.parent.exists()


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    fs = Files(spark, str(tmp_path))
    path = str(tmp_path / "claim")
    results = run_concurrently(
        spark, *(lambda n=n: fs.create_once(path, str(n)) for n in range(8))
    )
    assert results.count(True) == 1
    assert fs.read_text(path) == str(results.index(True))
    assert [entry.name for entry in tmp_path.iterdir()] == ["claim"]


def test_file_system_without_atomic_create_requires_single_writer_conf(
    spark, messy_folder, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bucket.link./top", tmp_path.as_uri()
    )
    stock_df = spark.sql("SELECT 'a' AS item, 1L AS pieces")

    def publish(session):
        store = TableStore(session, "viewfs://bucket/top/store", messy_folder)
        return store.publish(
            lambda draft: {"rows": draft.replace(STOCK, stock_df).count}
        )

    with pytest.raises(OSError, match=SINGLE_WRITER_CONF):
        publish(spark)
    assert not read_folder_contents(tmp_path)
    assert publish(create_session(spark, {SINGLE_WRITER_CONF: "true"})).version == 1
