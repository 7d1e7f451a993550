"""Test that the CLI forwards its options to the jobs."""

import pyarrow.parquet as pq
import pytest

from pricewright import summary_of
from pricewright.cli import discover_jobs, main
from pricewright.plans import runs_sql
from pricewright.plans.reprice import REPRICED_HEADERS
from pricewright.reports import impact_sql
from pricewright.schema import ORDER_KEY
from tests.support import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def places(store):
    return ["--source", store.source, "--store", store.root]


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--source" in capsys.readouterr().out


def test_reprice_report_and_maintenance_commands_end_to_end(
    store, places, tmp_path, capsys
):
    full_scope_args = [
        "--start-date",
        "*",
        "--divisions",
        "*",
        "--order-types",
        "*",
        "--price-lists",
        "4",
    ]
    main(["reprice-pending-orders", *places, *full_scope_args, "--run-id", "revision"])
    assert f"| {summary_of(store.latest()).lines} " in capsys.readouterr().out
    headers_df = store.written(REPRICED_HEADERS, store.latest())
    totals_df = headers_df.select(
        *ORDER_KEY, "targets", "total_excl_tax", "total_incl_tax"
    )
    assert_matches_sql(
        totals_df, runs_sql.FULL_REPRICE_TOTALS, store.source, not_empty=True
    )

    main(["store-history", *places])
    assert "revision" in capsys.readouterr().out

    report_args = ["--as-of-version", "0", "--top", "2", "--output", f"{tmp_path}/top"]
    main(["top-repriced-orders", *places, *report_args])
    expected = run_sql(f"FROM ({impact_sql.TOP_ORDERS}) WHERE place <= 2", store.source)
    assert_same_rows(pq.read_table(tmp_path / "top"), expected)

    main(["compact-order-tables", *places])
    main(["restore-version", *places, "--version", "1"])
    assert store.version(2).tables != store.version(3).tables == store.version(1).tables


def test_rejects_existing_output_path_before_publishing(store, places, tmp_path):
    with pytest.raises(SystemExit):
        main(["reprice-whole-book", *places, "--output", str(tmp_path)])
    assert store.latest().version == 0


def test_missing_store_raises_instead_of_falling_back_to_source(places):
    with pytest.raises(ValueError, match="nothing has been published"):
        main(["pending-lines", *places])
