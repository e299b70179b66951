"""tickbook: position valuation over quote and position feeds, on Spark.

Raw bus messages and uploaded text lines are validated and parsed into
quotes and positions; quotes are conflated to one tick per symbol and time
window; holdings are kept as a last-write-wins book; and a market value is
emitted whenever a tick or a position arrives. Every operator is a function
from DataFrames to a DataFrame, so the same code serves historical tables and
Structured Streaming feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
