"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few
bits are linked, and each document gets the smallest id of its linked group.

Distinct fingerprints are joined with themselves through binary tries. Of
``max_bits + 1`` bit blocks, two fingerprints within ``max_bits`` agree on at
least one, so every block is a join key and each key's fingerprints form one
trie. Pairs of trie nodes are walked together, counting the bits in which their
prefixes differ, and dropped beyond ``max_bits``. Only a spanning set of links
leaves a trie, so a large group of near copies costs rows in proportion to its
members, not to its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.text_blocks import text_batches
from panelcast.plans.session import materialize

SEED = 42
# Trie nodes with at most this many prints are leaves.
LEAF_PRINTS = 16
# Tries are walked together until they hold this many fingerprints.
PRINTS_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    at = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(at, at[shingle_words:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) per row; a null or empty text has fingerprint 0."""
    def run(batches):
        for batch in batches:
            prints = [simhash(t, shingle_words) for _, t in text_batches([batch], "doc_id", "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _block_masks(blocks: int) -> list[int]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]


class _Groups:
    """Union-find over positions 0..n-1; the smallest position names a group."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        p = self.parent
        while p[i] != i:
            p[i] = p[p[i]]
            i = p[i]
        return int(i)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        n = len(self.parent)
        for pair in np.unique(np.minimum(a, b) * n + np.maximum(a, b)).tolist():
            x, y = self.root(pair // n), self.root(pair % n)
            if x != y:
                self.parent[max(x, y)] = min(x, y)

    def labels(self) -> np.ndarray:
        p = self.parent
        while True:
            q = p[p]
            if np.array_equal(p, q):
                return p
            p = self.parent = q


def trie_links(prints: np.ndarray, max_bits: int, starts: np.ndarray | None = None, pairs_at_once: int = 1 << 15) -> np.ndarray:
    """Group label of each of the ``prints`` (uint64), where two prints of one
    trie within ``max_bits`` differing bits share a group.

    ``starts`` are the positions where tries begin (without them, all prints are
    one); the prints of a trie are distinct and sorted. A trie node is a range
    of prints with a common prefix. Node pairs are taken from a stack: each is
    dropped if the prefixes differ in more than ``max_bits`` bits or both nodes
    lie in one group already, and otherwise split at the first bit in which either
    node's prints differ, down to leaves of a few prints that are compared at once.
    """
    n = len(prints)
    groups = _Groups(n)
    starts = np.zeros(1, dtype=np.int64) if starts is None else starts
    ends = np.append(starts[1:], n)
    # A pair: node a = [a0, a1), node b = [b0, b1).
    stack = [np.stack([starts, ends, starts, ends], axis=1)]
    same = changes = None
    while stack:
        todo = stack.pop()
        if len(todo) > pairs_at_once:
            stack.append(todo[pairs_at_once:])
            todo = todo[:pairs_at_once]
        if same is None:
            same = groups.labels()
            # Ranges wholly inside one group: its label changes nowhere between their ends.
            changes = np.concatenate([[0], np.cumsum(same[1:] != same[:-1])])
        a0, a1, b0, b1 = todo.T
        below = _below_prefix((prints[a0] ^ prints[a1 - 1]) | (prints[b0] ^ prints[b1 - 1]))
        near = np.bitwise_count((prints[a0] ^ prints[b0]) & ~below) <= max_bits
        one = (same[a0] == same[b0]) & (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
        todo, below = todo[near & ~one], below[near & ~one]
        leaf = np.maximum(todo[:, 1] - todo[:, 0], todo[:, 3] - todo[:, 2]) <= LEAF_PRINTS
        if leaf.any():
            x, y = near_members(prints, todo[leaf], max_bits)
            if len(x):
                groups.link(same[x], same[y])
                same = None
            todo, below = todo[~leaf], below[~leaf]
        if not len(todo):
            continue
        a0, a1, b0, b1 = todo.T
        bit = below ^ (below >> np.uint64(1))
        split_a, split_b = _splits(prints, a0, a1, bit), _splits(prints, b0, b1, bit)
        # A node beside itself has its two halves beside each other once only.
        last_a = np.where(a0 == b0, split_a, a1)
        parts = [(a0, split_a, b0, split_b), (split_a, a1, split_b, b1), (a0, split_a, split_b, b1), (split_a, last_a, b0, split_b)]
        made = np.concatenate([np.stack(p, axis=1) for p in parts])
        stack.append(made[(made[:, 0] < made[:, 1]) & (made[:, 2] < made[:, 3])])
    return groups.labels()


def near_members(prints: np.ndarray, leaves: np.ndarray, max_bits: int, leaves_at_once: int = 1 << 9) -> tuple[np.ndarray, np.ndarray]:
    """Positions x < y of prints within ``max_bits``, x in node a and y in node b
    of one of the pairs ``leaves``."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    width = np.arange(min(LEAF_PRINTS, len(prints)))
    for i in range(0, len(leaves), leaves_at_once):
        a0, a1, b0, b1 = leaves[i:i + leaves_at_once].T
        # Every node is read at full width; what lies beyond its end is sorted out among the few hits.
        a = prints.take(a0[:, None] + width, mode="clip")
        b = prints.take(b0[:, None] + width, mode="clip")
        near = np.bitwise_count(a[:, :, None] ^ b[:, None, :]) <= max_bits
        pair, m, n = np.unravel_index(np.flatnonzero(near), near.shape)
        x, y = a0[pair] + m, b0[pair] + n
        inside = (x < a1[pair]) & (y < b1[pair]) & (x < y)
        found.append((x[inside], y[inside]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _below_prefix(differing: np.ndarray) -> np.ndarray:
    """Ones from the highest set bit of each number downwards."""
    for shift in (1, 2, 4, 8, 16, 32):
        differing = differing | (differing >> np.uint64(shift))
    return differing


def _splits(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """First position in [lo, hi) whose ``bit`` is 1 (binary search, in bulk)."""
    lo, hi = lo.copy(), hi.copy()
    while True:
        open_ = lo < hi
        if not open_.any():
            return lo
        mid = (lo + hi) // 2
        one = (prints[np.minimum(mid, len(prints) - 1)] & bit) != 0
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)


def _linked(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links within the whole tries of ``rows`` (trie, a, b, fingerprint)."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    trie = np.concatenate([[0], np.cumsum(_new_trie(rows))])
    order = np.lexsort((prints, trie))
    prints = prints[order]
    label = trie_links(prints, max_bits, np.unique(trie, return_index=True)[1])
    linked = label != np.arange(len(label))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], ["src", "dst"])


def _new_trie(rows: pa.Table) -> np.ndarray:
    """Whether each row but the first is of another trie than the row before."""
    columns = [rows[name].to_numpy() for name in ("mask", "key", "a", "b")]
    return np.any([c[1:] != c[:-1] for c in columns], axis=0)


def fingerprint_links(prints: DataFrame, max_bits: int, block_rows: int = 1 << 19) -> DataFrame:
    """Links (src, dst: fingerprints) that connect every two of the distinct
    ``prints`` (fingerprint long) within ``max_bits`` differing bits.

    A join key with over ``block_rows`` fingerprints is cut into blocks, and
    each pair of its blocks is one trie, so no task holds a hot key whole.
    """
    masks = _block_masks(max_bits + 1)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("mask", "key"))
    hot = (keyed.groupBy("mask", "key").count().filter(F.col("count") > block_rows)
           .select("mask", "key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    keyed = keyed.join(hot, ["mask", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keyed = (keyed.withColumn("own", own).withColumn("other", other)
             .select("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fingerprint"))

    def run(batches):
        held, least = [], PRINTS_AT_ONCE
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < least:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            ends = np.flatnonzero(_new_trie(rows)) + 1
            if len(ends):
                yield _linked(rows.slice(0, ends[-1]), max_bits)
                rows = rows.slice(ends[-1])
            held, least = rows.to_batches(), max(PRINTS_AT_ONCE, 2 * rows.num_rows)
        if held:
            yield _linked(pa.Table.from_batches(held), max_bits)

    # An explicit number of partitions keeps small but slow tries in many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = keyed.repartition(tasks, "mask", "key", "a", "b").sortWithinPartitions("mask", "key", "a", "b")
    return spread.mapInArrow(run, "src long, dst long").distinct()


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    links of at most ``max_bits`` differing bits reach. Repeated rows give
    repeated results; a row with a null id links others like any row, but takes no
    part in naming a group and gets the group's id (null if it has no other); an
    empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    lowest = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "simhash_prints")
    links = materialize(fingerprint_links(lowest.select("fingerprint"), max_bits), "simhash_links")
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    names = linked.join(lowest, "fingerprint").groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = lowest.join(linked.join(names, "component"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("lowest")).otherwise(F.col("component_id")).alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
