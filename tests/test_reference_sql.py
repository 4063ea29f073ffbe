"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tickforge.operators import quality
from tickforge.sources.tables import read_tick_log


def test_offset_gaps_matches_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in quality.offset_gaps(read_tick_log(spark, d)).collect())
        con = duckdb.connect()
        con.execute(f"CREATE VIEW tick_log AS SELECT * FROM read_parquet('{os.path.join(d, 'tick_log.parquet')}')")
        exp = sorted(tuple(r) for r in con.execute(quality.OFFSET_GAPS_SQL).fetchall())
        assert got == exp, sf


def test_progress_metrics_match_sql(spark, data_root):
    from tickforge.operators import progress
    from tickforge.plans import reports
    for sf in ("sf0.01", "odd"):
        d = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in reports.stream_progress_metrics(spark, d).collect())
        con = duckdb.connect()
        con.execute("CREATE VIEW progress_events AS SELECT * FROM "
                    f"read_parquet('{os.path.join(d, 'progress_events.parquet')}')")
        exp = sorted(tuple(r) for r in con.execute(progress.PROGRESS_METRICS_SQL).fetchall())
        assert got == exp, sf


@pytest.mark.parametrize("name,sql", [("lagging_batches", "LAGGING_BATCHES_SQL"),
                                      ("progress_rollup", "PROGRESS_ROLLUP_SQL"),
                                      ("stream_restarts", "STREAM_RESTARTS_SQL")])
def test_progress_queries_match_sql(spark, data_root, name, sql):
    from tickforge.operators import progress
    from tickforge.plans import reports
    for sf in ("sf0.01", "odd", "sf0.1"):
        d = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in getattr(reports, name)(spark, d).collect())
        con = duckdb.connect()
        con.execute("CREATE VIEW progress_events AS SELECT * FROM "
                    f"read_parquet('{os.path.join(d, 'progress_events.parquet')}')")
        exp = sorted(tuple(r) for r in con.execute(getattr(progress, sql)).fetchall())
        assert len(got) == len(exp), sf
        for a, b in zip(got, exp):
            assert all(x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(y)))
                       for x, y in zip(a, b)), (sf, a, b)


def test_market_queries_match_sql(spark, data_root):
    from tickforge.operators import markets
    from tickforge.plans import reports
    for sf in ("sf0.01", "odd"):
        d = os.path.join(data_root, sf)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW market_lists AS SELECT * FROM read_parquet('{os.path.join(d, 'market_lists.parquet')}')")
        got = {r.market: (r.fetched_at,) for r in reports.krw_markets(spark, d).collect()}
        exp = {r[0]: (r[3],) for r in con.execute(markets.KRW_MARKETS_SQL).fetchall()}
        assert got == exp, sf
        got = sorted(tuple(r) for r in reports.market_list_changes(spark, d).collect())
        exp = sorted(tuple(r) for r in con.execute(markets.MARKET_LIST_CHANGES_SQL).fetchall())
        assert got == exp, sf


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (a != a and b != b) or a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def _key(row):
    return tuple("~" if v is None else "" if isinstance(v, float) else str(v) for v in row)


@pytest.mark.parametrize("name,module,sql", [
    ("reject_reasons_report", "ticks", "REJECT_REASONS_SQL"),
    ("latest_snapshot", "snapshot", "LATEST_SNAPSHOT_SQL"),
    ("daily_symbol_summary", "analytics", "DAILY_SYMBOL_SUMMARY_SQL"),
    ("vwap_by_minute", "analytics", "VWAP_BY_MINUTE_SQL"),
    ("tick_rate_per_minute", "analytics", "TICK_RATE_PER_MINUTE_SQL"),
    ("hourly_candles", "analytics", "HOURLY_CANDLES_SQL"),
    ("candle_backfill", "analytics", "CANDLE_BACKFILL_SQL"),
    ("daily_candle_archive", "analytics", "DAILY_CANDLE_ARCHIVE_SQL"),
    ("late_tick_report", "analytics", "LATE_TICK_REPORT_SQL"),
    ("price_band_violations", "analytics", "PRICE_BAND_VIOLATIONS_SQL"),
    ("stale_symbols", "analytics", "STALE_SYMBOLS_SQL"),
    ("intraday_volume_profile", "analytics", "INTRADAY_VOLUME_PROFILE_SQL"),
    ("snapshot_by_event_time", "snapshot", "SNAPSHOT_BY_EVENT_TIME_SQL"),
    ("snapshot_as_of", "snapshot", "SNAPSHOT_AS_OF_SQL"),
    ("leaderboards", "snapshot", "LEADERBOARDS_SQL"),
    ("top_movers", "snapshot", "TOP_MOVERS_SQL"),
    ("compare_volumes", "snapshot", "COMPARE_VOLUMES_SQL"),
    ("turnover_share", "snapshot", "TURNOVER_SHARE_SQL"),
    ("series_backfill", "series", "SERIES_BACKFILL_SQL"),
    ("series_catalog", "series", "SERIES_CATALOG_SQL"),
    ("clean_ticks", "analytics", "CLEAN_TICKS_SQL"),
    ("daily_turnover_ranking", "analytics", "DAILY_TURNOVER_RANKING_SQL"),
    ("price_jumps", "analytics", "PRICE_JUMPS_SQL"),
    ("broker_lag_percentiles", "analytics", "BROKER_LAG_PERCENTILES_SQL"),
    ("max_drawdown", "analytics", "MAX_DRAWDOWN_SQL"),
    ("empty_minute_gaps", "analytics", "EMPTY_MINUTE_GAPS_SQL"),
    ("market_breadth", "analytics", "MARKET_BREADTH_SQL"),
    ("heavy_hitter_symbols", "analytics", "HEAVY_HITTER_SYMBOLS_SQL"),
    ("moving_averages", "analytics", "MOVING_AVERAGES_SQL"),
    ("realized_volatility", "analytics", "REALIZED_VOLATILITY_SQL"),
    ("volume_spikes", "analytics", "VOLUME_SPIKES_SQL"),
    ("implied_cross_rates", "analytics", "IMPLIED_CROSS_RATES_SQL"),
    ("candle_archive_read", "analytics", "CANDLE_ARCHIVE_READ_SQL"),
    ("series_range", "series", "SERIES_RANGE_SQL"),
    ("live_candles", "series", "LIVE_CANDLES_SQL"),
    ("unlisted_symbol_ticks", "quality", "UNLISTED_SYMBOL_TICKS_SQL"),
    ("krw_trade_values", "valuation", "KRW_TRADE_VALUES_SQL"),
    ("ma_crossover_backtest", "backtest", "MA_CROSSOVER_SQL"),
])
def test_tick_queries_match_sql(spark, data_root, name, module, sql):
    _compare_with_sql(spark, data_root, name, module, sql)


@pytest.mark.parametrize("name,module,sql", [
    ("live_market_stream", "operators.snapshot", "LATEST_SNAPSHOT_SQL"),
    ("stream_candle_updates", "streaming.ticks", "STREAM_CANDLE_UPDATES_SQL"),
    ("stream_tick_counts", "streaming.ticks", "STREAM_TICK_COUNTS_SQL"),
    ("stream_price_alerts", "streaming.ticks", "STREAM_PRICE_ALERTS_SQL"),
    ("stream_sliding_volume", "streaming.ticks", "STREAM_SLIDING_VOLUME_SQL"),
    ("stream_dedup_ticks", "streaming.ticks", "STREAM_DEDUP_TICKS_SQL"),
    ("stream_activity_sessions", "streaming.ticks", "STREAM_ACTIVITY_SESSIONS_SQL"),
])
def test_stream_queries_match_sql(spark, data_root, name, module, sql):
    _compare_with_sql(spark, data_root, name, module, sql)
def _compare_with_sql(spark, data_root, name, module, sql):
    import importlib
    from tickforge.plans import archive, live, reports
    from tickforge.streaming import queries as streams
    fn = (getattr(reports, name, None) or getattr(live, name, None) or getattr(archive, name, None)
          or getattr(streams, name))
    mod = module if "." in module else f"operators.{module}"
    text = getattr(importlib.import_module(f"tickforge.{mod}"), sql)
    for sf in ("sf0.01", "odd"):
        d = os.path.join(data_root, sf)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW tick_log AS SELECT * FROM read_parquet('{os.path.join(d, 'tick_log.parquet')}')")
        con.execute("CREATE VIEW market_lists AS SELECT * FROM "
                    f"read_parquet('{os.path.join(d, 'market_lists.parquet')}')")
        got = sorted((tuple(r) for r in fn(spark, d).collect()), key=_key)
        exp = sorted((tuple(r) for r in con.execute(text).fetchall()), key=_key)
        assert len(got) == len(exp), sf
        assert all(all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(got, exp)), sf
