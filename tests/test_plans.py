"""Check physical plans for the properties needed to scale to large inputs."""

import re

import pytest

from pricelake.lake import PriceLake
from pricelake.operators.keys import prune_to_candidates
from pricelake.queries import audits, closes, feeds, tick_loads, ticks
from pricelake.queries.catalog import QUERIES
from pricelake.schemas import DAILY_KEY
from tests.support import make_daily_df

REPORT_QUERIES = [
    *(
        q
        for q in QUERIES.values()
        if q.__module__ in {m.__name__ for m in (audits, closes, ticks)}
    ),
    feeds.queue_paths,
    feeds.tick_field_drift,
    tick_loads.read_unframed_ticks,
]
QUERIES_REQUIRING_PYTHON = {
    closes.backtest_value_at_risk,
    closes.correlated_pairs,
    closes.comovement_groups,
    ticks.clip_price_outliers,
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_cross_joins_and_unexpected_python_udfs(
    spark, datasets, plan, query
):
    plan_text = plan(query(spark, datasets["given"]))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    assert query in QUERIES_REQUIRING_PYTHON or not re.search(
        "Python|Pandas|Arrow", plan_text
    )


@pytest.mark.parametrize(
    "query", [ticks.rank_ticks_by_recency, ticks.time_weighted_price]
)
def test_tick_windows_are_not_partitioned_by_symbol_alone(spark, datasets, plan, query):
    plan_text = plan(query(spark, datasets["given"]))
    assert "windowspecdefinition(symbol, " in plan_text
    assert "windowspecdefinition(symbol, produced_at" not in plan_text


@pytest.mark.parametrize(
    "query", [ticks.tick_bars, ticks.rank_ticks_by_recency, ticks.snapshot_change_log]
)
def test_multi_branch_plans_scan_history_once(spark, datasets, plan, query):
    result_df = query(spark, datasets["given"])
    result_df.collect()
    assert plan(result_df).partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_period_performance_prunes_year_partitions(spark, datasets, plan):
    plan_text = plan(closes.period_performance(spark, datasets["given"]))
    assert re.search(r"PartitionFilters: .*p_year >= 2023.*p_year <= 2024", plan_text)


def test_catalog_view_prunes_year_partitions(spark, tmp_path, plan):
    lake = PriceLake.at(spark, str(tmp_path), "pruned.")
    lake.daily.append(
        make_daily_df(spark, ("A", "2023-01-02", 1), ("A", "2024-01-02", 1))
    )
    plan_text = plan(
        spark.sql("SELECT * FROM pruned.price_by_date WHERE p_year = 2024")
    )
    assert re.search(r"PartitionFilters: .*p_year = 2024", plan_text)


def test_small_load_pushes_down_key_filter_and_avoids_shuffle(spark, lake, plan):
    incoming_df = make_daily_df(spark, ("A", "2024-01-02", 1))
    lake.daily.append(incoming_df)
    plan_text = plan(
        prune_to_candidates(
            lake.daily.read(), incoming_df, DAILY_KEY, "close_date"
        ).select(*DAILY_KEY)
    )
    assert "GreaterThanOrEqual(close_date,2024-01-02)" in plan_text
    assert "ReadSchema: struct<company:string,close_date:date>" in plan_text
    assert "hashpartitioning" not in plan_text


def test_limits_apply_before_shuffle(spark, datasets, plan):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan(closes.top_daily_movers(spark, datasets["given"])),
    )
    assert "TakeOrderedAndProject" in plan(feeds.peek_stream(spark, datasets["given"]))
