"""tidemark: event-time analytics on Spark DataFrames and Structured Streaming.

The package turns raw event tables (page views, click lines, orders, payments,
keyed events and taxi trip CSV lines) into windowed counts, joins with time
bounds, watermark traces, late-data firings and changelogs.  Every job is a
function from DataFrames to a DataFrame, so the same code runs on a laptop and
on a cluster; order-dependent work (watermarks, line numbers, running totals)
goes through :mod:`tidemark.operators.scan`, which never puts a whole table or a
whole key into one task.  :mod:`tidemark.streaming` runs the same jobs as
Structured Streaming queries that restart from their checkpoints without losing
or repeating output.
"""

from tidemark.session import configure, checkpoint_root, scratch_dir

__all__ = ["configure", "checkpoint_root", "scratch_dir"]
