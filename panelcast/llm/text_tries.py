"""Equal texts of a corpus, found in compressed tries.

Texts are dealt to ranges by their first characters, as many as it takes to
make the ranges even. Each range puts its whole texts into one radix trie
whose terminals hold the smallest id seen.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text_blocks import text_batches
from panelcast.plans.session import materialize

# Rows without an id come after all others.
NO_ID = (1 << 63) - 1
SAMPLES_PER_RANGE = 16


def text_key(text: Column) -> Column:
    """Two independent 64-bit hashes, which stand for a text between steps."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("again"), text).alias("b"))


class RadixTrie:
    """Byte strings with a value each; a node is [edge, children, value].
    Chains of single children are kept as one edge."""

    def __init__(self):
        self.root = [b"", {}, None]

    def at(self, text: bytes) -> list:
        """The node where ``text`` ends, made if there is none."""
        node, place = self.root, 0
        while place < len(text):
            child = node[1].get(text[place])
            if child is None:
                node[1][text[place]] = child = [text[place:], {}, None]
                return child
            edge = child[0]
            if not text.startswith(edge, place):
                same = common_prefix(edge, text[place:place + len(edge)])
                upper = [edge[:same], {edge[same]: child}, None]
                child[0] = edge[same:]
                node[1][text[place]] = child = upper
            node, place = child, place + len(child[0])
        return node

    def values(self):
        """All values, by a walk over the nodes."""
        waiting = [self.root]
        while waiting:
            _, children, value = waiting.pop()
            if value is not None:
                yield value
            waiting.extend(children.values())


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def range_starts(texts: DataFrame, ranges: int, total_texts: int) -> list[bytes]:
    """Prefixes at which the ranges after the first begin, in byte order.

    They come from a sample of different texts whose size follows the number
    of ranges. Prefixes that hold more than a range's share of it are read
    again at twice the length, until they differ or the texts end.
    """
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 40))
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(total_texts, 1))
    sample = materialize(texts.select("text").filter(draw < int(share * (1 << 40))).distinct(), "range_sample")
    length, found, open_texts = 8, {}, sample
    while True:
        counts = open_texts.groupBy(F.substring("text", 1, length).alias("prefix")).agg(
            F.sum(F.octet_length("text") + 1).alias("bytes"), (F.count("*") > 1).alias("several")).collect()
        found.update({r.prefix: r.bytes for r in counts})
        limit = sum(found.values()) / ranges
        heavy = [r.prefix for r in counts if r.several and r.bytes > limit]
        if not heavy:
            break
        for prefix in heavy:
            del found[prefix]
        open_texts = sample.filter(F.substring("text", 1, length).isin(heavy))
        length *= 2
    starts, held = [], 0
    for prefix in sorted(found, key=lambda p: p.encode("utf-8", "surrogatepass")):
        if held >= limit:
            starts.append(prefix.encode("utf-8", "surrogatepass"))
            held = 0
        held += found[prefix]
    return starts


def first_holders(docs: DataFrame, range_bytes: int = 1 << 26, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, first_id) for every text that more than one row of ``docs`` may
    hold: its ``text_key`` and the smallest id with it.

    A null text counts as empty; a null id comes after all others. Each task
    sends a text on only once for each smaller id it meets, so a text that
    fills a third of the table reaches its trie about once per task.
    ``range_bytes`` bounds the text in one trie.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size.bytes or 0) // range_bytes))
    starts = range_starts(rows, ranges, size.n)

    def deal(batches):
        seen: dict[tuple, int] = {}
        for batch in batches:
            out = []
            for a, b, doc_id, text in text_batches([batch], "a", "b", "id", "text"):
                before = seen.get((a, b))
                # The second copy goes on too, whatever its id: it shows that there is one.
                if before is None or doc_id < before[0] or not before[1]:
                    seen[a, b] = (doc_id if before is None else min(doc_id, before[0]), before is not None)
                    out.append((bisect_right(starts, text), a, b, doc_id, text))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _DEALT)], ["range", "a", "b", "id", "text"])

    def collect_copies(batches):
        trie = RadixTrie()
        for a, b, doc_id, text in text_batches(batches, "a", "b", "id", "text"):
            node = trie.at(text)
            _, _, lowest, rows_ = node[2] or (a, b, doc_id, 0)
            node[2] = (a, b, min(lowest, doc_id), rows_ + 1)
        copied = [v[:3] for v in trie.values() if v[3] > 1]
        if copied:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*copied)], ["a", "b", "first_id"])

    keyed = rows.withColumn("key", text_key(F.col("text"))).select("key.a", "key.b", "id", "text")
    dealt = keyed.mapInArrow(deal, "range int, a long, b long, id long, text string").repartitionById(len(starts) + 1, "range")
    found = dealt.select("a", "b", "id", "text").mapInArrow(collect_copies, "a long, b long, first_id long")
    return found.select(F.struct("a", "b").alias("key"), "first_id")


_DEALT = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
