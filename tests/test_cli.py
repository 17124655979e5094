"""Tests for the CLI commands, run in sequence as a scheduler would run them."""

import shutil
from pathlib import Path

import pytest

from rowtide.cli import main
from rowtide.jobs.headcount import run_headcount
from rowtide.queries.shared import MESSAGE_TABLES
from tests.support import get_data_file_mtimes


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit status and returns its stdout."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_pipeline_from_binlog_to_exports(run, datasets, tmp_path):
    dataset_dir = Path(datasets["sf0.001"])
    topics, lake, exports = (tmp_path / name for name in ("topics", "lake", "exports"))
    run("publish", dataset_dir / "binlog_changes.parquet", topics)
    run("transform", lake, status=2)
    run("ingest", lake, "--topics", topics, "--evolve")
    assert "|1 " in run("sql", lake, "SELECT _batch_id FROM bronze_orders_commits")

    # Some orders reference customers missing from the binlog, so the relationships check fails.
    run("transform", lake, status=1)
    run("export", lake, exports, status=1)
    assert "relationships" in run(
        "sql", lake, "FROM quality_silver_checks SELECT * WHERE !passed"
    )

    assert "agg_daily_revenue" in run("transform", lake, "--no-gate", "--full-refresh")
    run("export", lake, exports)
    export_names = {path.parent.name for path in exports.glob("*/*.csv")}
    assert export_names == {"daily_revenue_summary", "customer_order_detail"}
    run("reconcile", lake, "--dump", dataset_dir / "backup_orders.parquet", status=1)

    totals_sql = "SELECT count(updated_at), sum(amount) FROM bronze_orders"
    totals_before = run("sql", lake, totals_sql)
    run("compact", lake)
    run("cluster", lake)
    superseded_paths = run("superseded", lake).split()
    assert f"{lake}/bronze/orders/_version=1" in superseded_paths

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    lake = shutil.copytree(lake, tmp_path / "after expiry", ignore=ignore_superseded)
    assert run("sql", lake, totals_sql) == totals_before

    streaming_lake = tmp_path / "live"
    run("follow", streaming_lake, "--topics", topics)
    totals_sql = (
        "SELECT count(*), count(customer_name), sum(amount) FROM gold_fact_orders"
    )
    assert run("sql", streaming_lake, f"{totals_sql}_maintained") == run(
        "sql", lake, totals_sql
    )


def test_rejects_are_counted_and_replayed(run, datasets, tmp_path):
    for entity, name in MESSAGE_TABLES.items():
        (tmp_path / entity.topic()).mkdir()
        shutil.copy(
            Path(datasets["awkward"], f"{name}.parquet"), tmp_path / entity.topic()
        )
    assert "bad_key" in run(
        "rejects", tmp_path / "lake", "--topics", tmp_path, "--replay"
    )
    assert "|7 " in run("sql", tmp_path / "lake", "SELECT order_id FROM silver_orders")


def test_headcount_accepts_department_option(run, datasets):
    employees_path = Path(datasets["empty"], "employees.parquet")
    assert run("headcount", employees_path) == "Department 'offices' has 0 employees\n"
    assert (
        run("headcount", employees_path, "--dept", "sales")
        == "Department 'sales' has 0 employees\n"
    )


def test_runs_predefined_query_by_name(run, datasets):
    assert "committed_at" in run("query", "bronze_history", datasets["sf0.001"])


def test_custom_checks_run_standalone_and_gold_is_registered_in_catalog(
    run, spark, datasets, tmp_path
):
    topics, lake, checks_path = (
        tmp_path / name for name in ("topics", "lake", "checks.toml")
    )
    for name in ("orders", "customers"):
        dump_path = f"{datasets['awkward']}/source_{name}.parquet"
        run(
            "snapshot",
            dump_path,
            topics,
            "--table",
            name,
            "--taken-at",
            5,
            "--partitions",
            2,
        )
    run("ingest", lake, "--topics", topics)
    checks_path.write_text("""
        silver.orders_silver = [{ column = "order_id", kind = "unique" }]
        gold.fact_orders = [
            { column = "order_id", kind = "expression_is_true", rule = "false", name = "never" },
            { column = "order_id", kind = "not_null" },
        ]
        """)
    run("transform", lake, "--checks", checks_path, "--namespace", "shop_gold")
    order_count = spark.newSession().table("shop_gold.fact_orders").count()
    assert (
        order_count
        == spark.read.parquet(f"{datasets['awkward']}/source_orders.parquet").count()
    )

    mtimes = get_data_file_mtimes(lake)
    assert run(
        "check", lake, "--checks", checks_path, "--select", "gold", status=1
    ).splitlines() == [
        f"fact_orders.order_id.never: {order_count} failures",
        "fact_orders.order_id.not_null: passed",
    ]
    run("check", lake, "--checks", checks_path, "--select", "orders_silver")
    with pytest.raises(ValueError, match="order_silver"):
        run("check", lake, "--select", "order_silver")
    assert get_data_file_mtimes(lake) == mtimes


def test_headcount_returns_all_matching_employees_and_squares(spark):
    result = run_headcount(
        spark.range(100).selectExpr("id", "if(id < 60, 'offices', NULL) AS dept")
    )
    assert result.employees.count() == result.summary.first()["employee_count"] == 60
    assert result.squares == [(n, n * n) for n in range(1, 11)]
