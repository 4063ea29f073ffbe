"""tickforge: market tick analytics on Spark.

Turns a landed ticker topic (JSON messages with log envelopes) into typed ticks,
OHLCV candles, per-symbol metric series, snapshots, leaderboards and data-quality
reports, in batch and with Structured Streaming. Everything is expressed as
DataFrame operations so Catalyst plans and Tungsten executes the work.
"""

__version__ = "0.1.0"
