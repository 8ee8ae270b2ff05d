"""roundhouse: Spark jobs for a stream of settled slot-game rounds.

The library decodes and validates JSON round messages, sets bad records aside,
reshapes and routes the rest, keeps running net-win totals per player and game,
and delivers results to ledger tables, key-value stores and changelogs, with
reports on payouts, balances and pipeline health.

Every operator takes and returns DataFrames, so the same logic serves a
historical table (batch) and a live topic (Structured Streaming).
"""

__version__ = "0.1.0"
