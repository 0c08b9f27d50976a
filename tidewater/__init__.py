"""tidewater: keyed event-stream analytics for water-level sensor data on Spark.

Every operator is a plain function from DataFrames to DataFrames built on Spark SQL
expressions, so the same analysis runs over a stored table or a live stream. Jobs that
bind operators to concrete tables live in :mod:`tidewater.plans`.
"""

from tidewater.session import checkpoint, ensure_checkpoint_dir, local_session

__all__ = ["checkpoint", "ensure_checkpoint_dir", "local_session"]
