"""Session settings every job relies on.

All event times in the library are UTC.  Spark parses and formats timestamps in
the session time zone, so :func:`configure` pins it to UTC.  Jobs that cut
lineage or keep streaming state write under the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``; only a local session without one gets
a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_CHECKPOINT_ROOTS: dict[int, str] = {}
_SCRATCH: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (or an
    earlier ``setCheckpointDir``), because executors on other machines read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_CHECKPOINT_ROOTS:
        _LOCAL_CHECKPOINT_ROOTS[key] = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(_LOCAL_CHECKPOINT_ROOTS[key])
    return sc.getCheckpointDir() or _LOCAL_CHECKPOINT_ROOTS[key]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run (stream state, outputs)."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tidemark-{name}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.add(path)
    return path


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` named in this run, once nothing reads it any more."""
    _SCRATCH.remove(path)  # a KeyError for any other folder
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the storage that holds it, making the target's parent if needed."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (source, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")
