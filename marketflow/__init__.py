"""marketflow: a PySpark engine for multiplexed crypto market feeds.

Raw broker records (or captured files, or captured HTTP responses) carry one JSON
envelope per message.  The library lands them raw, splits them into typed trade,
candle and product tables under warn / drop / fail quality rules, and derives
analytical tables (daily buy and sell summaries, hourly bars, market snapshots,
a time dimension, VWAP, 15-minute metrics, currency cross rates and operational
monitors) as DataFrame-to-DataFrame functions that run unchanged on batch and
streaming input.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
