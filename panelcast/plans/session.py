"""Session settings and plan helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed around: adaptive execution re-plans joins
# from runtime sizes, splits skewed shuffle partitions and merges tiny ones;
# UTC keeps timestamp_ntz arithmetic free of zone shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Session setting for the number of tasks per-series fits are spread over;
# raise it with the number of series so each task fits a bounded share.
FIT_PARTITIONS_CONF = "spark.panelcast.fitPartitions"
# Dimension tables estimated at or under this size are broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated (compressed) bytes of landed rows that one task sorts or hashes.
BYTES_PER_TASK = 16 * 1024 * 1024
# Spark's estimate for sources that cannot tell their size is far beyond this.
UNKNOWN_BYTES = 1 << 50


def build_session(master: str | None = None, app_name: str = "panelcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when unset."""
    root = checkpoint_root(spark)
    if root:
        return root
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: ``spark.checkpoint.dir`` when set,
    otherwise a folder under the warehouse directory, which a cluster keeps
    on shared storage."""
    root = checkpoint_root(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "panelcast_state")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared state folder, unique per call."""
    return os.path.join(state_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimised plan (no job runs).
    Scans are estimated from file sizes; estimates err on the large side."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the side's estimated size is within
    ``max_bytes``; larger inputs fall back to a shuffled join chosen by
    Spark (and adaptive execution may still broadcast them at run time)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def spread_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows shuffled by key into as many parts as their estimated size asks for.

    Rows that compress well make few bytes of shuffle but much memory once
    read, and adaptive execution merges parts by their bytes; an explicit
    count keeps what one task sorts or hashes bounded. An input of unknown
    size gets the session's number of shuffle partitions.
    """
    size = estimated_bytes(df)
    if size > UNKNOWN_BYTES:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, size // BYTES_PER_TASK + 1), *keys)


def fit_per_key(df: DataFrame, keys: list[str], fn, schema, partitions: int | None = None) -> DataFrame:
    """Run ``fn`` (pandas DataFrame of one key -> pandas DataFrame) on every
    key's rows, one Python task per partition.

    The rows are hash-partitioned by key into a fixed number of partitions
    (``partitions``, else the ``spark.panelcast.fitPartitions`` setting, else
    at least four tasks per core, so uneven series still balance). That count is explicit, so
    adaptive execution keeps it instead of merging the small but CPU-heavy
    shuffle output into a few tasks. Rows are sorted by key inside each
    partition and streamed, so a task holds one key's rows at a time.
    """
    spark = df.sparkSession
    configured = spark.conf.get(FIT_PARTITIONS_CONF, None)
    n = partitions or (int(configured) if configured else max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism))
    data = df.repartition(n, F.xxhash64(*keys)).sortWithinPartitions(*keys)
    names = schema.fieldNames()

    def groups(pdf):
        for _, g in pdf.groupby(keys, sort=False, dropna=False):
            out = fn(g.reset_index(drop=True))
            if out is not None and len(out):
                yield out[names]

    def run(batches):
        pending = None
        for batch in batches:
            pdf = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = np.ones(len(pdf), dtype=bool)
            for k in keys:
                col = pdf[k]
                tail &= (col == last[k]).to_numpy() | (col.isna().to_numpy() & pd.isna(last[k]))
            pending = pdf[tail]
            yield from groups(pdf[~tail])
        if pending is not None and len(pending):
            yield from groups(pending)

    return data.mapInPandas(run, schema)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared state folder and
    read it back: later stages, and any task retried after an executor is
    lost, read the written table instead of recomputing its lineage."""
    return write_table(df, scratch_path(df.sparkSession, name))


def write_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return what was written. An
    existing folder is an error, never replaced."""
    df.write.parquet(path, partitionBy=partition, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
