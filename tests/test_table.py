"""Test atomic table commits, idempotent loads and SQL views."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit

from pricelake.errors import MissingSettingError, MissingTableError, TableConflictError
from pricelake.lake import PriceLake, daily_table
from pricelake.plans.maintenance import compact
from pricelake.schemas import DAILY_KEY
from pricelake.sources.table import LoadId, read_table
from tests.support import to_multiset, wait_for_stream, make_daily_df, make_history_df

OLD = ("A", "2023-01-02", 1)
NEW = ("B", "2024-01-02", 2)


def test_failed_write_preserves_previous_version(spark, lake):
    lake.daily.append(make_daily_df(spark, OLD))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.daily.replace(
            lake.daily.read().withColumn("close_price", expr("close_price div 0"))
        )
    assert to_multiset(lake.daily.read()) == to_multiset(make_daily_df(spark, OLD))


def test_append_is_idempotent_per_load_id(spark, lake):
    for load_id in [
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("b", 0),
        LoadId("a", 0),
        LoadId("a", 1),
    ]:
        lake.daily.append(make_daily_df(spark, OLD), load_id)
    assert lake.daily.read().count() == 3


def test_concurrent_write_raises_conflict(spark, lake):
    base_version = lake.daily.version()
    staged = lake.daily.stage(make_daily_df(spark, OLD))
    lake.daily.append(make_daily_df(spark, NEW))
    with pytest.raises(TableConflictError):
        lake.daily.publish(staged, base_version)
    assert to_multiset(lake.daily.read()) == to_multiset(make_daily_df(spark, NEW))


def test_sequential_writers_see_previous_commits(spark, lake):
    other_writer = daily_table(spark, lake.daily.root.uri)
    for table in (lake.daily, other_writer, other_writer, lake.daily):
        table.append(make_daily_df(spark, OLD))
    assert other_writer.read().count() == 4


def test_table_path_is_not_interpreted_as_glob(spark, tmp_path):
    path = str(tmp_path / "lake [a] {b} 5%")
    daily_table(spark, path, "odd_path.daily").append(make_daily_df(spark, OLD))
    assert to_multiset(read_table(spark, path)) == to_multiset(
        make_daily_df(spark, OLD)
    )
    assert to_multiset(spark.table("odd_path.daily")) == to_multiset(
        make_daily_df(spark, OLD)
    )


def test_streaming_read_can_start_from_empty_table(spark, lake, schedule):
    seen = Counter()
    stream = lake.daily.import_rows(make_daily_df(spark)).follow()
    query = replace(schedule, every="0 seconds").for_each_batch(
        stream,
        lambda folders, _: seen.update(to_multiset(lake.daily.read_followed(folders))),
    )
    try:
        lake.daily.append(make_daily_df(spark, OLD, NEW))
        wait_for_stream(query)
    finally:
        query.stop()
    assert seen == to_multiset(make_daily_df(spark, OLD, NEW))


def test_streaming_read_skips_uncommitted_rows_and_compaction(
    spark, tmp_path, schedule
):
    daily = daily_table(spark, str(tmp_path / "a [b] 5%"))
    seen = Counter()
    daily.append(make_daily_df(spark, ("GONE", "2024-01-02", 1)))
    daily.replace(make_daily_df(spark, NEW))
    query = replace(schedule, every="0 seconds").for_each_batch(
        daily.follow(),
        lambda folders, _: seen.update(to_multiset(daily.read_followed(folders))),
    )
    try:
        daily.stage(make_daily_df(spark, ("UNPUBLISHED", "2024-01-02", 1)))
        daily.append(make_daily_df(spark, OLD, NEW))
        assert compact(daily, 10**6, *DAILY_KEY)[-1].files_after == 1
        wait_for_stream(query)
    finally:
        query.stop()
    assert seen == to_multiset(make_daily_df(spark, OLD, NEW, NEW))


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, lake):
    lake.daily.append(make_daily_df(spark, OLD))
    lake.daily.append(make_daily_df(spark, NEW).withColumn("note", lit("x")))
    assert to_multiset(lake.daily.read(), "company", "note") == {
        ("A", None): 1,
        ("B", "x"): 1,
    }
    with pytest.raises(TableConflictError):
        lake.daily.append(make_daily_df(spark, NEW).withColumn("close_price", lit("2")))


def test_unmanaged_files_in_table_path_raise_conflict(spark, tmp_path):
    make_daily_df(spark, OLD).write.partitionBy("p_year").parquet(
        str(tmp_path / "plain")
    )
    with pytest.raises(TableConflictError):
        daily_table(spark, str(tmp_path / "plain")).append(make_daily_df(spark, NEW))


def test_missing_paths_tables_and_files_fail_early(spark, lake, tmp_path):
    with pytest.raises(MissingSettingError):
        daily_table(spark, "")
    with pytest.raises(MissingTableError):
        lake.sql("SELECT 1")
    (folder,) = lake.daily.append(make_daily_df(spark, OLD))
    (tmp_path / "lake" / "price_by_date" / folder).rename(tmp_path / "misplaced")
    with pytest.raises(AnalysisException):
        lake.daily.require()


@pytest.mark.parametrize("prefix", ["market.", "market_"], ids=["catalog", "session"])
def test_views_refresh_after_every_write(spark, tmp_path, prefix):
    lake = PriceLake.at(spark, str(tmp_path / "my lake"), prefix)
    lake.daily.append(make_daily_df(spark, OLD))
    lake.history.import_rows(make_history_df(spark))
    lake.snapshot.append(make_history_df(spark, ("A", 1, "2024-01-01")).drop("p_year"))
    lake.register()
    lake.register()
    assert spark.table(f"{prefix}stream_prices_history").count() == 0
    assert spark.table(f"{prefix}latest_prices").count() == 1

    lake.daily.append(make_daily_df(spark, NEW))
    assert to_multiset(spark.table(f"{prefix}price_by_date")) == to_multiset(
        make_daily_df(spark, OLD, NEW)
    )
    lake.daily.replace(make_daily_df(spark, NEW))
    assert to_multiset(spark.table(f"{prefix}price_by_date")) == to_multiset(
        make_daily_df(spark, NEW)
    )
    assert to_multiset(lake.sql("SELECT * FROM price_by_date")) == to_multiset(
        make_daily_df(spark, NEW)
    )
