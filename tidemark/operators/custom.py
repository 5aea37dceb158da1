"""Caller code over all rows of one key and event-time window.

This is the one place where user Python sees whole groups: Spark groups by
(key, window) and hands each group to the function as a pandas DataFrame
through Arrow (``applyInPandas``).  A group is one key's rows in one window, so
its size is bounded by the window length, not by the table; everything that
built-in expressions can state should stay in them instead.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ship_by_value(fn: Callable) -> Callable:
    """Let executors run ``fn`` even where this package is not installed.

    Functions defined in this package are pickled with their module's code
    instead of by import name.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)
    return fn


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    t_ms: str,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` once per (keys, window) group; it may emit any number of rows.

    The group frame has the input columns plus ``win_start_ms`` and
    ``win_end_ms``; rows with a null time belong to no window and are skipped.
    """
    start = F.col(t_ms) - F.pmod(F.col(t_ms), F.lit(size_ms))
    framed = (
        df.where(F.col(t_ms).isNotNull())
        .withColumn("win_start_ms", start)
        .withColumn("win_end_ms", start + F.lit(size_ms))
    )
    return framed.groupBy(*keys, "win_start_ms").applyInPandas(ship_by_value(fn), schema)


def apply_per_window_batches(
    df: DataFrame,
    keys: Sequence[str],
    t_ms: str,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`apply_per_window`, but ``fn`` receives many whole groups at once.

    Rows are hash-partitioned by (keys, window) and sorted within partitions, so
    each group is contiguous in one task.  Arrow batches are cut at group
    boundaries (the last, possibly unfinished group is carried into the next
    batch), and ``fn`` is called once per cut with complete groups only.  A
    function written with vectorized pandas (``groupby``) then costs per batch,
    not per group, which matters when windows are short and groups small.
    """
    start = F.col(t_ms) - F.pmod(F.col(t_ms), F.lit(size_ms))
    group_cols = [*keys, "win_start_ms"]
    framed = (
        df.where(F.col(t_ms).isNotNull())
        .withColumn("win_start_ms", start)
        .withColumn("win_end_ms", start + F.lit(size_ms))
        .repartition(*[F.col(c) for c in group_cols])
        .sortWithinPartitions(*group_cols, *order_by)
    )
    fn = ship_by_value(fn)

    def run(batches):
        # Rows of one group are contiguous (sorted partition).  The group still
        # open at the end of a batch is kept as a list of chunks and joined
        # once it completes, so a very large group costs linear time.
        pending, pending_hash = [], None
        for batch in batches:
            if batch.empty:
                continue
            # Row hashes of the group columns: equal groups (nulls included) hash equally.
            hashes = pd.util.hash_pandas_object(batch[group_cols], index=False).to_numpy()
            last_start = int(np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])[-1])
            continues = bool(pending) and hashes[0] == pending_hash
            if last_start == 0 and (continues or not pending):
                pending.append(batch)
                pending_hash = hashes[-1]
                continue
            complete = ([] if not pending else pending) + [batch.iloc[:last_start]]
            if not continues and pending and last_start == 0:
                complete = pending
            yield fn(pd.concat(complete, ignore_index=True))
            pending, pending_hash = [batch.iloc[last_start:]], hashes[-1]
        if pending:
            yield fn(pd.concat(pending, ignore_index=True))

    return framed.mapInPandas(run, schema)
