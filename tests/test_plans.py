"""Physical plan checks: pushdown, pruning, no pairing joins, Python only where needed."""

import inspect

import pytest

from wagerlens.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PYTHON_ALLOWED = {"replay_wallets", "wallet_state_audit", "audit_logins", "login_sessions"}

JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and f.__module__ == jobs.__name__ and n != "load_tables")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_pairing_joins_and_python_only_where_needed(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_history_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.filter_history(spark, small))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,900000017)]" in plan


def test_reports_read_only_needed_columns(spark, small):
    plan = _plan(jobs.daily_stats(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,bet_amount:bigint,payout:bigint,is_win:boolean,created_at:timestamp>" in scan


def test_history_page_limits_groups_before_the_shuffle(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.history_page(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_leaderboard_is_a_single_top_k(spark, small):
    assert "TakeOrderedAndProject" in _plan(jobs.leaderboard(spark, small))


# Jobs whose single-partition window runs over a table bounded by the calendar
# (one row per day) or by a row limit, never over a fact table.
BOUNDED_WINDOWS = {"daily_users", "recent_days", "leaderboard"}


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_single_partition_window_over_facts(spark, small, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "partitionBy" not in line:
            below = "\n".join(lines[i:i + 4])
            if "SinglePartition" in below:
                assert name in BOUNDED_WINDOWS, name


def test_command_line_lists_and_runs(spark, small, tmp_path, capsys):
    from wagerlens.__main__ import main
    assert main(["--list"]) == 0
    assert "house_daily_take" in capsys.readouterr().out
    out = str(tmp_path / "daily")
    assert main(["daily_stats", small, out]) == 0
    assert spark.read.parquet(out).count() > 0
