"""Physical plans: no Python evaluation, no single-partition shuffles over the panel,
map-side top-N for the legs, and results that do not depend on partitioning."""

import pytest

from panelspark.plans import backtest, market
from panelspark.operators import features as feat
from panelspark.sources.quotes import price_panel
from tests.support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LANDED = ("quotes.parquet", "model_scores.parquet", "trade_ticks.parquet", "ledger.parquet")


def _single_partition_subtrees(plan: str) -> list[str]:
    """The plan text below each single-partition exchange."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for below in lines[i + 1:]:
                if len(below) - len(below.lstrip(" :+-")) <= depth:
                    break
                sub.append(below)
            out.append("\n".join(sub))
    return out


@pytest.mark.parametrize("query", [market.build_features, market.minmax_scale, backtest.metrics_table,
                                   backtest.random_baseline_job,
                                   market.write_market_data])
def test_no_python_and_no_single_partition_over_landed_data(spark, query):
    """A single-partition step may only read a small stored table whose size was
    checked (for example a symbol list numbered in one window), never landed data."""
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for sub in _single_partition_subtrees(plan):
        assert not any(t in sub for t in LANDED), sub


def test_legs_are_cut_map_side(spark):
    plan = _plan(backtest.leg_returns(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark):
    """The panel scan keeps the price fields (needed to drop all-null days) but not
    the download time, which only the per-symbol latest-batch aggregate reads."""
    plan = _plan(market.currency_volume(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "quotes.parquet" in line]
    assert any("fetched_at" not in line and "close" in line for line in scans), scans


def test_features_do_not_depend_on_partitioning(spark):
    from panelspark.operators import prepare as prep

    quotes = spark.read.parquet(f"{data_dir('odd')}/quotes.parquet")
    one = feat.build_features(price_panel(quotes.repartition(1)))
    many = feat.build_features(price_panel(quotes.repartition(7, "batch_id")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    # Imputation means and per-date bounds are order-independent as well.
    scaled_one = prep.minmax_scale(prep.impute_group_mean(one))
    scaled_many = prep.minmax_scale(prep.impute_group_mean(many.repartition(5)))
    assert scaled_one.exceptAll(scaled_many).count() == 0 and scaled_many.exceptAll(scaled_one).count() == 0
