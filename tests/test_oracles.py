"""Each query against a DuckDB statement of what it returns, over the same tables."""

import pytest

from panelspark.plans import backtest, backtest_sql, market, market_sql
from tests.support import assert_frames_match, data_dir, duckdb_frame
KEY_ORDER = ("model_id", "Simulation", "split", "Metrics", "strategy", "universe", "tick_id", "request_id", "Id",
             "Date", "Symbol", "Index", "position", "day", "symbol", "window_start")


def test_added_queries_match_statements(spark):
    folder = data_dir("odd")
    for query, sql, keys in ((market.price_panel, market_sql.PRICE_PANEL, ["Date", "Symbol"]),
                             (backtest.model_leaderboard, backtest_sql.MODEL_LEADERBOARD, ["model_id"])):
        assert_frames_match(query(spark, folder).toPandas(), duckdb_frame(folder, sql), keys, rtol=1e-7, atol=1e-9)
