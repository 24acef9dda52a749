"""Dealing documents into shards of near equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go
to the shard with the least so far, kept in a heap.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from panelcast.plans.session import materialize


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each unit, given (unit, size) pairs."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8, units: int = 16_384,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (null counts as empty); equal
    texts share a shard; ``slot`` numbers a shard's rows from 0. Groups above
    1/``units`` of all bytes are scheduled one by one, of which there are at
    most ``units``; smaller ones are joined by hash into ``units`` bundles
    first. So the scheduler sees at most twice ``units`` sizes however many
    documents there are, and shards differ by about the size of one unit,
    unless one group alone exceeds a shard's share. Repeated rows are kept;
    an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "shard_rows")
    groups = materialize(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "shard_groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # Large groups keep their hash as unit; bundles are numbered below any of them.
    unit = F.when(F.col("bytes") * units > total, F.col("text_hash")).otherwise(F.pmod("text_hash", F.lit(units)))
    groups = groups.withColumn("large", F.col("bytes") * units > total).withColumn("unit", unit)
    sizes = groups.groupBy("large", "unit").agg(F.sum("bytes").alias("bytes")).collect()
    placed = least_loaded([((r.large, r.unit), r.bytes) for r in sizes], shards)
    spark = docs.sparkSession
    where = spark.createDataFrame([(large, u, s) for (large, u), s in placed.items()],
                                  T.StructType([T.StructField("large", T.BooleanType()), T.StructField("unit", T.LongType()),
                                                T.StructField("shard", T.IntegerType())]))
    large = F.broadcast(where.filter("large").select(F.col("unit").alias("text_hash"), F.col("shard").alias("own_shard")))
    bundle = F.broadcast(where.filter("NOT large").select("unit", F.col("shard").alias("bundle_shard")))
    placed_rows = (rows.join(large, "text_hash", "left").withColumn("unit", F.pmod("text_hash", F.lit(units)))
                   .join(bundle, "unit", "left")
                   .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return number_rows(placed_rows, "shard", "doc_id", "size", "text_crc32")


def number_rows(rows: DataFrame, group: str, *order: str, parts: int = 256) -> DataFrame:
    """Add ``slot``, gapless from 0 within ``group``. Rows are numbered within
    ``parts`` hash parts of each group, which start where the part before ends,
    so no group is sorted in one task."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = rows.groupBy(group, "part").count()
    ahead = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (rows.withColumn("nth", nth).join(F.broadcast(starts), [group, "part"])
            .withColumn("slot", (F.col("before") + F.col("nth") - 1).cast("long")).drop("part", "nth", "before"))
