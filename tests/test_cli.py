"""End-to-end tests for CLI argument handling, exit codes and output."""

import pytest

from promolens.cli import main
from promolens.sources.store import TableStore
from tests.edge_cases import FEEDS
from tests.support import (
    account,
    card,
    customer,
    event,
    purchase,
    collect_rows,
    write_feed,
    write_feeds,
)

ERROR_SEVERITY_OVERRIDE = "fact_transaction.customer_id.relationship=error"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_jobs_command_lists_job_descriptions(capsys):
    assert run("jobs") == 0
    assert "How many customers a campaign reached" in capsys.readouterr().out


def test_missing_input_is_reported_without_a_traceback(spark, tmp_path, caplog):
    assert run("report", "--warehouse", tmp_path) == 2
    assert run("build", "--input", tmp_path, "--warehouse", tmp_path) == 2
    assert "raw_customers.csv" in caplog.text


def test_build_then_merge_then_report(spark, edge_dir, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    reports_dir = tmp_path / "reports"
    assert (
        run(
            "build",
            "--input",
            edge_dir,
            "--warehouse",
            warehouse_dir,
            "--as-of",
            "2024-06-01",
        )
        == 0
    )
    assert "40 pass, 3 warn, 0 error" in capsys.readouterr().out
    write_feed(
        tmp_path / "delivery" / "next_customers.parquet",
        "next_customers",
        FEEDS["next_customers"],
    )
    assert (
        run(
            "merge",
            "--warehouse",
            warehouse_dir,
            "--delivery",
            tmp_path / "delivery",
            "--as-of",
            "2024-06-01",
        )
        == 0
    )
    assert run("report", "--warehouse", warehouse_dir, "--output", reports_dir) == 0
    assert collect_rows(TableStore(spark, reports_dir).read("campaign_summary")) == [
        (16, 2, 11, 68.75)
    ]
    capsys.readouterr()
    assert run("superseded", "--warehouse", warehouse_dir) == 0
    assert len(capsys.readouterr().out.splitlines()) == 4


def test_data_tests_fail_the_run_only_at_error_severity(
    spark, edge_warehouse, tmp_path
):
    assert run("test", "--warehouse", edge_warehouse, "--violations", tmp_path) == 0
    orphans_df = spark.read.parquet(
        str(tmp_path / "fact_transaction.customer_id.relationship")
    )
    assert collect_rows(orphans_df, "customer_id") == [("newcomer",)]
    assert (
        run(
            "test", "--warehouse", edge_warehouse, "--severity", ERROR_SEVERITY_OVERRIDE
        )
        == 1
    )


def test_failing_data_test_gives_same_exit_code_from_test_and_run(
    spark, edge_warehouse, tmp_path, capsys
):
    config_path = tmp_path / "tests.toml"
    for severity, exit_code in (("warn", 0), ("error", 1)):
        config_path.write_text(
            f"[has_rows]\nquery = 'SELECT * FROM dim_customer'\nseverity = '{severity}'"
        )
        assert (
            run("test", "--warehouse", edge_warehouse, "--tests", config_path)
            == exit_code
        )
        assert (
            run(
                "run",
                "declared_data_tests",
                "--data",
                edge_warehouse,
                "--tests",
                config_path,
            )
            == exit_code
        )
        assert capsys.readouterr().out.count("has_rows") == 2


def test_failed_build_still_prints_report(spark, edge_dir, tmp_path, capsys):
    assert (
        run(
            "build",
            "--input",
            edge_dir,
            "--warehouse",
            tmp_path,
            "--severity",
            ERROR_SEVERITY_OVERRIDE,
        )
        == 1
    )
    assert "1 error, 4 skipped" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("as_of", "exit_code"), [("2024-01-11 12:00:00.9", 0), ("2024-01-11 12:00:01", 1)]
)
def test_one_stale_feed_blocks_publishing(spark, tmp_path, as_of, exit_code):
    recent_ts = "2024-01-11 00:00:00"
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        raw_customers=[customer("C1", created_at=recent_ts)],
        raw_accounts=[account("A1", "C1", created_at=recent_ts)],
        raw_cards=[card("K1", "C1", created_at=recent_ts)],
        raw_campaign_events=[event("E1", "C1", when=recent_ts)],
        raw_transactions=[
            purchase("T1", "C1", "2024-01-10 12:00:00"),
            purchase("T2", "C1", "2099-01-01"),
        ],
    )
    options = ["--as-of", as_of, "--require-fresh", "--select", "dim_merchant"]
    assert (
        run("build", "--input", feeds_dir, "--warehouse", tmp_path, *options)
        == exit_code
    )
    assert ("dim_merchant" in TableStore(spark, tmp_path)) == (exit_code == 0)


def test_run_command_executes_job_on_built_warehouse(spark, edge_warehouse, tmp_path):
    options = ["--data", edge_warehouse, "--campaign", "PR2404B"]
    assert (
        run("run", "campaign_summary", *options, "--export", tmp_path / "result") == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, 0, 1, 100.0)
    ]
    with pytest.raises(SystemExit, match="takes no campaign_id"):
        run("run", "campaign_metrics", *options)


def test_stream_processes_available_files_and_stops(spark, edge_dir, tmp_path):
    write_feed(
        tmp_path / "inbox" / "raw_transactions" / "1.parquet",
        "raw_transactions",
        [purchase("T1", "C1")],
    )
    options = [
        "--inbox",
        tmp_path / "inbox",
        "--data",
        edge_dir,
        "--output",
        tmp_path,
        "--as-of",
        "2024-06-01",
    ]
    assert run("stream", "fact_transaction", *options) == 0
    assert collect_rows(
        TableStore(spark, tmp_path).read("fact_transaction"), "customer_exists"
    ) == [(True,)]
