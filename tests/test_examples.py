"""Reports on a few made-up rows each, with results that were worked out by hand."""

from datetime import timedelta
from math import log, sqrt

import pytest

from pricelake.queries import (
    audits,
    closes,
    daily_loads,
    feeds,
    live,
    models,
    tick_loads,
    ticks,
)
from pricelake.queries.dataset import TABLES
from tests.support import assert_same_rows, at, make_raw_batch, day


@pytest.fixture
def expect(spark, tmp_path):
    def check(query, expected, columns=("*",), where="true", **tables):
        """Run a query over the given tables, and compare some of its columns and rows."""
        folder = tmp_path / query.__name__
        for name, rows in tables.items():
            frame = spark.createDataFrame(rows, TABLES[name])
            frame.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        found = query(spark, str(folder)).filter(where).select(*columns).collect()
        assert_same_rows(found, expected)

    return check


def january_date(number):
    return day("2024-01-01") + timedelta(number - 1)


def make_close_series(company, *prices):
    """Give a company a close on each day from 1 January on, except where the price is ``...``."""
    return [
        (company, january_date(n), p, january_date(n).year)
        for n, p in enumerate(prices, 1)
        if p is not ...
    ]


def make_tick(symbol, price, time, loaded="2025-01-01", year=None):
    return symbol, price, at(time), at(loaded), year or at(time).year


def test_recency_ranks_number_copies_and_skip_misfiled_rows(expect):
    old = "2023-12-31 23:59:59"
    new = "2024-01-01 00:00:00"
    rows = [
        make_tick("A", 9, old),
        make_tick("A", 1, new),
        make_tick("A", 2, new),
        make_tick("A", 2, new),
    ]
    rows += [
        make_tick("A", 5, "2024-06-01", year=2023),
        make_tick(None, 3, old),
        make_tick(None, 4, new),
    ]
    expected = [
        ("A", 1, 2),
        ("A", 2, 2),
        ("A", 3, 1),
        ("A", 4, 9),
        (None, 1, 4),
        (None, 2, 3),
    ]
    columns = ["symbol", "ranking", "price"]
    expect(ticks.rank_ticks_by_recency, expected, columns, stream_prices_history=rows)


def test_incoming_closes_stand_beside_every_stored_price(expect):
    lines = [
        ("A", "2024-01-01", "5.9"),
        (None, "2024-01-01", "1"),
        ("a", "2024-01-01", "5"),
    ]
    expect(
        daily_loads.compare_daily_with_stored,
        [(1, 5, "same"), (1, 6, "different"), (2, None, "different"), (3, None, "new")],
        ["line_no", "stored_price", "outcome"],
        raw_daily_prices=make_raw_batch(
            7, "2025-01-01", *lines, ("A", "2024-01-01", "x")
        ),
        price_by_date=make_close_series("A", 5)
        + make_close_series("A", 6)
        + make_close_series(None, None),
    )


def test_tick_batches_are_counted_and_resent_ones_found(expect):
    good = ("A", "1", "2024-01-01")
    no_price = ("A", "x", "x")
    no_time = (None, "2", "x")
    raw = make_raw_batch(5, "2025-01-01", good, no_price, no_time) + make_raw_batch(
        3, "2025-01-03", good
    )
    raw += make_raw_batch(2, "2025-01-02", no_time, good, no_price) + make_raw_batch(
        4, "2025-01-04", good, good
    )
    warned = (3, 1, 1, 1, "success with warning")
    counts = [
        (5, *warned),
        (2, *warned),
        (3, 1, 0, 0, 1, "success"),
        (4, 2, 0, 0, 2, "success"),
    ]
    expect(tick_loads.tick_load_report, counts, raw_ticks=raw)
    resent = [(2, at("2025-01-02"), 3, 5, at("2025-01-01"))]
    expect(feeds.resent_tick_batches, resent, raw_ticks=raw)


def test_faults_and_repeated_keys_are_counted(expect):
    daily = (
        make_close_series(None, None) * 2
        + make_close_series("A", 0, 4)
        + make_close_series("A", 3)
        + [("A", january_date(1), 3, 2023)]
    )
    history = [
        make_tick("A", -1, "2024-01-01", loaded)
        for loaded in ("2025-01-01", "2025-01-02")
    ]
    faults = [
        ("price_by_date", 2024, 5, 2, 2, 1, 0, 1),
        ("price_by_date", 2023, 1, 0, 0, 0, 1, 0),
        ("stream_prices_history", 2024, 2, 0, 0, 2, 0, 1),
    ]
    expect(
        audits.audit_stored_tables,
        faults,
        price_by_date=daily,
        stream_prices_history=history,
    )
    repeated = [
        (None, january_date(1), 2, 2, 0, None, None, False),
        ("A", january_date(1), 3, 0, 2, 0, 3, True),
    ]
    expect(audits.daily_key_conflicts, repeated, price_by_date=daily)


def test_closes_are_reconciled_over_the_days_that_ticks_span(expect):
    history = [make_tick("A", price, "2024-01-02 17:00") for price in (1, 2)]
    history += [
        make_tick("A", 9, "2024-01-02 09:00"),
        make_tick("A", 7, "2024-01-04"),
        make_tick("B", 1, "2024-01-04"),
    ]
    expected = [
        ("A", january_date(2), 2, 2, "match"),
        ("A", january_date(3), 3, None, "no_ticks"),
        ("A", january_date(4), 4, 7, "differs"),
        ("B", january_date(4), None, 1, "no_close"),
    ]
    expect(
        audits.reconcile_daily_with_ticks,
        expected,
        price_by_date=make_close_series("A", 1, 2, 3, 4, 5),
        stream_prices_history=[*history, make_tick(None, 1, "2024-01-05")],
    )


def test_silent_symbols_and_spelling_variants_are_found(expect):
    history = [
        make_tick("a", 1, "2024-01-02 23:59", "2024-01-10"),
        make_tick("A", 1, "2024-01-03", "2024-01-03"),
    ]
    tables = {
        "stream_prices_history": history,
        "price_by_date": make_close_series(" A", 1, None) + make_close_series("a", 1),
    }
    stale = [
        ("a", at("2024-01-02 23:59"), 8, january_date(1)),
        (" A", None, None, january_date(2)),
    ]
    expect(audits.stale_symbols, stale, **tables)
    variants = [("a", "A", 1, 1, " A"), ("A", "A", 1, 0, " A"), (" A", "A", 0, 2, " A")]
    expect(audits.symbol_spelling_variants, variants, **tables)


def test_lateness_is_counted_per_day_of_loading(expect):
    history = [
        make_tick(None, 1, f"2024-01-01 {time}", "2024-01-01 12:00")
        for time in ("11:00", "12:30")
    ]
    history += [make_tick(None, 1, "2024-01-01 12:29", "2024-01-02 00:00")] * 2
    history += [make_tick(None, 1, "2024-01-01 12:30", "2024-01-02 00:00")]
    history += [make_tick("B", 1, "2024-01-01 00:05", "2024-01-02 00:05")]
    expected = [
        (january_date(1), 1, 2, 0, 1, 0, 3600),
        (january_date(2), 2, 4, 4, 0, 2, 86400),
    ]
    expect(audits.late_ticks_by_day, expected, stream_prices_history=history)


def test_gaps_count_only_trading_days(expect):
    daily = make_close_series("A", 5, ..., ..., 0, 7) + make_close_series(
        "B", ..., 1, ..., 1, ..., 1
    )
    gaps = [
        ("A", january_date(2), january_date(4), 2),
        ("B", january_date(5), january_date(5), 1),
    ]
    expect(audits.daily_gaps, gaps, price_by_date=daily)
    filled = [("A", january_date(n), 5, january_date(1), n > 1) for n in (1, 2, 4)]
    filled += [("A", january_date(5), 7, january_date(5), False)]
    expect(audits.fill_daily_gaps, filled, where="company = 'A'", price_by_date=daily)


def test_returns_make_the_movers_and_the_index(expect):
    daily = [row for company in "FEDCBA" for row in make_close_series(company, 10, 15)]
    daily += make_close_series("G", 10, 5, 10) + make_close_series("H", 4, 4)
    movers = [
        (january_date(2), "gainer", n, company) for n, company in enumerate("ABCDE", 1)
    ]
    movers += [(january_date(2), "loser", 1, "G"), (january_date(3), "gainer", 1, "G")]
    columns = ["close_date", "side", "place", "company"]
    expect(closes.top_daily_movers, movers, columns, price_by_date=daily)
    index = [
        (january_date(2), 6, 1, 1, 0.3125, 131.25),
        (january_date(3), 1, 0, 0, 1.0, 262.5),
    ]
    expect(closes.market_index, index, price_by_date=daily)
    returns = [
        ("G", january_date(1), 10, None, None, None, None),
        ("G", january_date(3), 4, january_date(1), 10, -6, -0.6),
    ]
    expect(
        closes.daily_returns, returns, price_by_date=make_close_series("G", 10, ..., 4)
    )


def test_periods_and_rollups_take_their_first_and_last_close(expect):
    prices = {"2023-09-30": 2, "2023-10-01": 4, "2023-10-31": 9, "2024-09-30": 5}
    daily = [("A", day(when), price, day(when).year) for when, price in prices.items()]
    period = [("A", 3, day("2023-10-01"), 4, day("2024-09-30"), 5, 0.25)]
    expect(closes.period_performance, period, price_by_date=daily)
    rollup = [
        ("A", "month", 2023, 9, 1, 2, 2, 2, 2, 2.0),
        ("A", "month", 2023, 10, 2, 4, 9, 4, 9, 6.5),
        ("A", "month", 2024, 9, 1, 5, 5, 5, 5, 5.0),
        ("A", "year", 2023, None, 3, 2, 9, 2, 9, 5.0),
        ("A", "year", 2024, None, 1, 5, 5, 5, 5, 5.0),
        ("A", "all", None, None, 4, 2, 5, 2, 9, 5.0),
    ]
    expect(closes.price_summary_rollup, rollup, price_by_date=daily)


def test_a_price_that_comes_back_is_a_new_version(expect):
    raw = make_raw_batch(
        9, "2025-01-01", *((None, "2024-01-01", price) for price in ("5", "5.9", "6"))
    )
    raw += make_raw_batch(1, "2025-01-02", (None, "2024-01-01", "5"))
    first, second = at("2025-01-01"), at("2025-01-02")
    expected = [(1, 5, first, first), (2, 6, first, second), (3, 5, second, None)]
    columns = ["version_no", "close_price", "valid_from", "valid_to"]
    expect(daily_loads.daily_price_revisions, expected, columns, raw_daily_prices=raw)


def test_staged_files_show_their_fields_mentions_and_loads(expect):
    def message(*keys):
        records = [
            f'{{"s3": {{"bucket": {{"name": "b"}}, "object": {{"key": "{k}"}}}}}}'
            for k in keys
        ]
        return "id", f'{{"Records": [{", ".join(records)}]}}'

    early, late = at("2025-01-01"), at("2025-01-02")
    line = '{"price": 1, "produced_at": "2025-01-01", "x": 1, "x": [], "y": null}\n'
    files = [
        (1, "b", "a b", late, line * 2 + "17"),
        (2, "b", "c", early, '{"price": 2}'),
    ]
    files += [(3, "b", "d", early, "")]
    fields = [
        ("price", "number", 3, 2, early, True),
        ("produced_at", "string", 2, 1, late, True),
        ("x", "array", 2, 1, late, False),
        ("y", "null", 2, 1, late, False),
    ]
    expect(feeds.tick_field_drift, fields, tick_files=files)

    queue = [(8, early, [message("a+b", "gone"), message("a+b"), message()])]
    queue += [(7, late, [message("a+b"), message("a+b", "c"), ("id", "{")])]
    tables = {"tick_files": files, "queue_envelopes": queue}
    mentions = [
        ("b", "a b", 1, 4, 2, "repeated"),
        ("b", "c", 2, 1, 1, "ok"),
        ("b", "d", 3, 0, 0, "unannounced"),
        ("b", "gone", None, 1, 1, "missing"),
    ]
    expect(feeds.reconcile_files_with_queue, mentions, **tables)
    outcomes = [(8, 1, "dead", 0, 0), (8, 2, "loaded", 2, 2), (8, 3, "skipped", 0, 0)]
    outcomes += [(7, 1, "repeat", 0, 0), (7, 2, "loaded", 0, 0), (7, 3, "dead", 0, 0)]
    expect(live.stream_queue_dead_letters, outcomes, **tables)


def test_bars_and_time_weights_order_ticks_by_time_and_price(expect):
    prices = [("10:00:00", 8), ("10:00:00", 4), ("10:00:30", 2), ("11:00:00", 6)]
    history = [make_tick("A", price, f"2024-01-01 {time}") for time, price in prices]
    bars = [("A", "day", at("2024-01-01"), 4, 8, 2, 6, 4)]
    for size in ("minute", "hour"):
        bars += [("A", size, at("2024-01-01 10:00"), 4, 8, 2, 2, 3)]
        bars += [("A", size, at("2024-01-01 11:00"), 6, 6, 6, 6, 1)]
    expect(ticks.tick_bars, bars, stream_prices_history=history)
    weighted = [("A", january_date(1), 3, 3600, (8 * 30 + 2 * 3570) / 3600)]
    expect(ticks.time_weighted_price, weighted, stream_prices_history=history)


def test_a_tick_meets_the_last_close_before_its_day(expect):
    history = [make_tick("A", 15, f"2024-01-0{n} 12:00") for n in (1, 3, 4)]
    history += [make_tick(None, 1, "2024-01-04")]
    expect(
        ticks.ticks_with_previous_close,
        [
            (None, None, None),
            (january_date(1), 10, 0.5),
            (january_date(3), 20, -0.25),
            (None, None, None),
        ],
        ["previous_date", "previous_close", "relative_change"],
        stream_prices_history=history,
        price_by_date=make_close_series("A", 10, 0, 20) + make_close_series(None, 1),
    )


def test_past_snapshots_carry_prices_forward(expect):
    history = [
        make_tick("A", 1, "2024-01-31 23:59", "2024-02-01"),
        make_tick("A", 9, "2024-01-05", "2024-02-02"),
    ]
    history += [
        make_tick("A", 3, "2024-03-01", "2024-03-01"),
        make_tick("A", 7, "2024-05-01", year=2020),
    ]
    january = at("2024-01-31 23:59")
    march = at("2024-03-01")
    months = [("A", day(f"2024-{end}"), 1, january) for end in ("01-31", "02-29")]
    months += [("A", day("2024-03-31"), 3, march)]
    expect(ticks.month_end_snapshots, months, stream_prices_history=history)
    changes = [
        ("A", at("2024-02-01"), march, 1, january, None),
        ("A", march, None, 3, march, 1),
    ]
    expect(ticks.snapshot_change_log, changes, stream_prices_history=history)


def test_averages_cross_only_when_strictly_above(expect):
    expect(
        closes.moving_average_crossovers,
        [
            ("A", january_date(50), 100.0, 100.0, None),
            ("A", january_date(51), 102.5, 101.0, "up"),
        ]
        + [("A", january_date(52), 100.0, 100.0, "down")],
        where="average_50 IS NOT NULL",
        price_by_date=make_close_series("A", *[100] * 50, 150, 50),
    )


def test_volatility_and_the_market_model_of_zigzags(expect):
    volatility = [
        ("A", january_date(21), january_date(1), log(2) * sqrt(20 / 19 * 252))
    ]
    expect(
        closes.rolling_volatility,
        volatility,
        price_by_date=make_close_series("A", *[1, 2] * 10, 1),
    )
    daily = (
        make_close_series("A", *[1, 2] * 30, 1)
        + make_close_series("B", *[1, 4] * 30, 1)
        + make_close_series("C", *[7] * 61)
    )
    fits = [
        ("A", 60, 0.0, 1.0, 1.0),
        ("B", 60, 0.0, 2.0, 1.0),
        ("C", 60, 0.0, 0.0, None),
    ]
    expect(models.fit_market_model, fits, price_by_date=daily)


def test_highs_expire_after_a_year_and_an_equal_close_ends_a_streak(expect):
    extremes = [(9, 9, 9, False, False), (5, 9, 5, False, True), (6, 6, 5, True, False)]
    columns = ["close_price", "high_52w", "low_52w", "new_high", "new_low"]
    daily = make_close_series("A", 9, *[...] * 362, 5, 6)
    expect(closes.trailing_year_high_low, extremes, columns, price_by_date=daily)
    streaks = [
        ("A", january_date(2), january_date(4), "up", 3, 1, 4),
        ("A", january_date(8), january_date(11), "down", 3, 6, 1),
    ]
    daily = make_close_series("A", 1, 2, 3, 4, 4, 5, 6, 3, 2, ..., 1)
    expect(closes.price_streaks, streaks, price_by_date=daily)


def test_the_worst_drawdown_is_chosen_exactly(expect):
    daily = make_close_series("A", 10, 10, 5, 20, 10) + make_close_series("B", 1, 2)
    daily += make_close_series("C", 2**62, 2**62 - 1, 2**62 - 100)
    expected = [
        ("A", 0.5, january_date(1), january_date(3), january_date(4)),
        ("B", 0.0, None, None, None),
    ]
    expected += [("C", 100 / 2**62, january_date(1), january_date(3), None)]
    expect(closes.max_drawdown, expected, price_by_date=daily)


def test_only_a_lasting_fall_by_a_whole_factor_is_a_split(expect):
    daily = make_close_series("twice", *[660] * 5, *[300] * 5, *[100] * 5)
    daily += make_close_series("odd", *[221] * 5, *[100] * 5)
    daily += make_close_series("dip", *[200] * 5, *[100] * 4, 134) + make_close_series(
        "short", *[200] * 5, *[100] * 4
    )
    daily += make_close_series("cheap", *[18] * 5, *[9] * 5)
    expect(
        closes.adjust_closes_for_splits,
        [("twice", january_date(n), 1, 110.0) for n in range(1, 6)]
        + [
            ("twice", january_date(n), factor, 100.0)
            for n, factor in enumerate((2, 1, 1, 1, 1, 3), 6)
        ],
        ["company", "close_date", "split_factor", "adjusted_price"],
        where="split_factor > 1 OR adjusted_price != close_price",
        price_by_date=daily,
    )


def test_momentum_ranks_exactly_and_tracks_turnover(expect):
    big = 2**60
    prices = {
        "A": [big, 10, 1, big + 2, 20, 30],
        "B": [big, 10, 1, big + 1, 5],
        "C": [1, 1, 1, 4, 1, 2],
    }
    daily = [
        (company, day(f"2024-0{month}-15"), price, 2024)
        for company, months in prices.items()
        for month, price in enumerate(months, 1)
    ]
    may, june = day("2024-05-01"), day("2024-06-01")
    expected = [(may, 1, 1, -1.0), (may, 2, 1, -1.0), (may, 4, 1, -0.75)]
    expected += [(june, 1, 0, 0.0), (june, 2, 1, 1.0), (june, 4, 1, 0.5)]
    columns = ["month_start", "portfolio", "entered", "mean_return"]
    expect(closes.backtest_momentum, expected, columns, price_by_date=daily)


def test_value_at_risk_is_the_third_worst_scenario(expect):
    daily = make_close_series("A", 100, 50, 100, 60, 100, 80, 100, 90, *[100] * 243, 70)
    daily += make_close_series("B", *[...] * 250, 30)
    expected = [
        (january_date(251), 130, 20.0, 30, True),
        (january_date(252), 70, 14.0, None, None),
    ]
    expect(closes.backtest_value_at_risk, expected, price_by_date=daily)
