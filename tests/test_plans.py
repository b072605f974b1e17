"""Physical plan checks: shuffles, pushed filters, pruned columns and no Python in the hot path."""

import re

from tickstack.plans import board, features, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line
            and "ReusedExchange" not in line]


def test_feature_table_has_two_shuffles_and_no_python(spark, sf001):
    plan = _plan(features.feature_frame(spark, sf001))
    shuffles = _exchanges(plan)
    assert len(shuffles) == 2, shuffles
    assert any("hashpartitioning(symbol" in s and "trade_date" in s for s in shuffles)
    assert any(re.search(r"hashpartitioning\(symbol#\d+, \d+\), REPARTITION_BY_NUM", s) for s in shuffles)
    assert not any(n in plan for n in PYTHON_NODES)


def test_feature_windows_stay_short_and_in_date_order(spark, sf001):
    plan = _plan(features.feature_frame(spark, sf001))
    rows_back = [int(n) for n in re.findall(r"RowFrame, -(\d+), currentrow", plan)]
    assert rows_back and max(rows_back) < 10, sorted(set(rows_back))
    assert not re.search(r"trade_date#\d+ DESC", plan)


def test_training_table_reuses_the_symbol_partitioning(spark, sf001):
    from tickstack import operators as ops
    plan = _plan(ops.training_rows(features.feature_frame(spark, sf001)))
    assert len(_exchanges(plan)) == 2
    assert not any(n in plan for n in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(board.quotes_latest(spark, sf001))
    (scan,) = [line for line in plan.splitlines() if "FileScan parquet" in line]
    read_schema = scan.split("ReadSchema:")[1]
    assert "received_at" not in read_schema
    plan = _plan(training.r2_score(spark, sf001))
    (scan,) = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert "dividends" not in scan.split("ReadSchema:")[1]


def test_latest_quote_is_combined_before_the_shuffle(spark, sf001):
    plan = _plan(board.quotes_latest(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(symbol" in line)
    assert any("Aggregate" in line and "partial_max_by" in line for line in lines[exchange:])


def test_request_counts_are_broadcast_to_skewed_requests(spark, sf001):
    from tickstack.plans import forecast
    plan = _plan(forecast.request_status(spark, sf001))
    joins = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins), joins


def test_board_parses_each_listed_payload_once(spark, sf001):
    plan = board.watchlist_filter(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1, plan
    lines = plan.splitlines()
    parse = next(i for i, line in enumerate(lines) if "from_json(" in line)
    assert any("Join LeftSemi" in line for line in lines[parse:]), plan
