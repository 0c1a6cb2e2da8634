"""tickflow: trade-feed analytics on Spark.

Normalizes raw exchange trade messages, lands them on a keyed trade log,
computes per-symbol cumulative, sliding-window and candle metrics in event
time (batch and Structured Streaming), keeps the newest values in a
versioned key/field metric store, and derives report text and feed-health
ratings from dashboard poll logs.

Everything is expressed as DataFrame operators so that Catalyst plans the
scans, shuffles and aggregations; see README.md for the module map.
"""

__version__ = "0.1.0"
