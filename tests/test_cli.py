"""CLI tests, from store initialization through reporting."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from fleetsight.cli import main
from fleetsight.plans.catalog import get_all_plans
from fleetsight.tables import APP_LOGS, SESSIONS


@pytest.fixture
def fleetsight(spark, capsys):
    def run(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_store_lifecycle_end_to_end(fleetsight, rows, tmp_path):
    store_dir, input_dir, inbox_dir = (
        tmp_path / name for name in ("store", "delivery", "inbox")
    )
    requests = rows(
        APP_LOGS, {}, {"server_id": 2, "end_point": "/cart"}, {"server_id": 9}
    )
    requests.write.parquet(str(input_dir / "app_logs.parquet"))
    rows(APP_LOGS, {}, {}).write.parquet(str(inbox_dir / "app_logs"))

    fleetsight("init", store_dir)
    fleetsight("load", store_dir, input_dir, "--batch", "monday")
    fleetsight("maintain", store_dir)
    fleetsight("monitor", store_dir, inbox_dir)

    fleetsight("status", store_dir, "--output", tmp_path / "status")
    assert pq.read_table(tmp_path / "status")["requests"].to_pylist() == [2, 1, 0]
    hits = fleetsight("report", store_dir, "endpoint_hits", "--server", 2)
    assert "/cart" in hits and "/login" not in hits
    assert "FIREWALL_BLOCK" in fleetsight("sql", store_dir, "SELECT * FROM event_types")
    assert "/cart" in fleetsight(
        "report", store_dir, "requests_by_method", "--server", 2
    )
    assert "/cart" not in fleetsight(
        "report", store_dir, "requests_by_method", "--method", "PUT"
    )
    assert "/cart" in fleetsight("lookup", store_dir, 2, "--since", "2025-03-09")

    fleetsight("expire", store_dir, "--as-of", "2026-01-01", "--keep-days", 30)
    assert "/" not in fleetsight("sql", store_dir, "SELECT end_point FROM app_logs")
    assert not fleetsight("unused", store_dir)


@pytest.mark.parametrize(
    "end, is_billed", [("2025-04-01", True), ("2025-05-01", False)]
)
def test_cost_report_covers_month_before_end_date(
    fleetsight, store, rows, end, is_billed
):
    store.log(SESSIONS).append(rows(SESSIONS, {}), "march")
    assert (
        "North" in fleetsight("report", store.root, "server_cost", "--end", end)
    ) == is_billed


def test_lists_and_runs_plans(fleetsight, sample_dir):
    assert len(fleetsight("plans").splitlines()) == len(get_all_plans())
    assert "request_count" in fleetsight("run", "total_requests", sample_dir)


def test_invalid_arguments_exit_with_error_message(fleetsight, store, tmp_path):
    with pytest.raises(SystemExit, match="no plan named"):
        fleetsight("run", "nonsense", tmp_path)
    with pytest.raises(SystemExit, match="no store at"):
        fleetsight("status", tmp_path / "mistyped")
    with pytest.raises(SystemExit, match="holds no logs"):
        fleetsight("load", store.root, tmp_path, "--batch", "monday")
