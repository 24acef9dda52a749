"""How text filters overlap, and what each order of applying them removes.

Every document gets a mask of the filters it fails. Only counts per mask are
needed after that: they give the result of all orders at once.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import text_tries
from panelcast.llm.text_blocks import text_batches

# A: few words; B: few distinct words; C: many capitals; D: code characters; E: copy of an earlier text.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_CODE = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")


def own_failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails by itself."""
    words = text.split()  # splits bytes at 0x20 and 0x09-0x0D only
    chars = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * chars) << 2 | (
        len(text.translate(None, _CODE)) < len(text)) << 3


def failed_filters(docs: DataFrame, part_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, part, failed) per row of ``docs``; bit i of ``failed`` is the
    i-th of ``FILTERS``.

    A null text counts as empty, a null part as ''. A copy is a text that a row
    with a smaller id has too; a null id comes after all others, and rows of
    equal ids are no copies of one another.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                       text_tries.text_key(text).alias("key"), text.alias("text")).select("doc_id", "part", "key.a", "key.b", "text")

    def judge(batches):
        for batch in batches:
            failed = [own_failures(t) for t, in text_batches([batch], "text")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "part", "a", "b")] + [pa.array(failed, pa.int32())],
                                             ["doc_id", "part", "a", "b", "failed"])

    judged = rows.mapInArrow(judge, "doc_id long, part string, a long, b long, failed int")
    first = text_tries.first_holders(docs, id_column=id_column, text_column=text_column).select("key.a", "key.b", "first_id")
    copy = F.coalesce(F.col("first_id") < F.coalesce("doc_id", F.lit(text_tries.NO_ID)), F.lit(False))
    return judged.join(first, ["a", "b"], "left").select("doc_id", "part", F.when(copy, F.col("failed") + _COPY).otherwise(F.col("failed")).alias("failed"))


def _orders() -> tuple[list[tuple[str, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Every (order, step), with the masks each removes, keeps and finds gone."""
    steps, removed, kept, redundant = [], [], [], []
    masks = np.arange(1 << len(FILTERS))
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append(("".join(order), step))
            removed.append((masks & bit > 0) & (masks & before == 0))
            redundant.append((masks & bit > 0) & (masks & before > 0))
            before |= bit
            kept.append(masks & before == 0)
    return steps, *(np.array(x, dtype=np.int64) for x in (removed, kept, redundant))


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley) for every order of the filters.

    ``redundant`` fail the step's filter but were removed before;
    ``unique_fails`` fail no other; ``shapley`` adds up what the filter removes
    over all orders. A document is good or toxic if any of its ``labels``
    (doc_id, quality, toxic) says so; unlabelled ones and null ids are neither.
    """
    marks = (labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    counts = (failed.join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        steps, removed, kept, redundant = _orders()
        by_mask = np.zeros((1 << len(FILTERS), 3), dtype=np.int64)
        by_mask[rows["failed"]] = rows[["n", "good", "toxic"]]
        gone = removed @ by_mask
        name = [order[step - 1] for order, step in steps]
        out = pd.DataFrame({"part": key[0], "filter_order": [o for o, _ in steps], "step": [s for _, s in steps], "kept": kept @ by_mask[:, 0],
                            "removed": gone[:, 0], "redundant": redundant @ by_mask[:, 0],
                            "unique_fails": [by_mask[1 << FILTERS.index(f), 0] for f in name], "good_lost": gone[:, 1], "toxic_lost": gone[:, 2]})
        out["shapley"] = out.groupby(np.array(name))["removed"].transform("sum")
        return out

    return counts.groupBy("part").applyInPandas(report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                                        "unique_fails long, good_lost long, toxic_lost long, shapley long")
