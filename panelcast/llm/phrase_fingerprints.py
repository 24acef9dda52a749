"""Compression-like likeness of documents from Lempel-Ziv phrases.

Each text is parsed into the phrases an LZ78 compressor would put into its
dictionary. The phrase set is hashed and kept as a minimum-hash signature:
the share of equal signature places estimates how much of two dictionaries is
the same, so texts that would compress well together score near 1.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text_blocks import mix

PLACES = 128
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_MUL = np.uint64(0x9E3779B97F4A7C15)


class Phrases:
    """LZ78 dictionary of a text, which can be continued or copied midway.

    A phrase is a known phrase plus one byte; ``entries`` maps
    (known phrase << 8 | byte) to the new phrase, both as multiples of 256.
    """

    def __init__(self, entries: dict[int, int] | None = None, at: int = 0):
        self.entries, self.at = entries if entries is not None else {}, at

    def copy(self) -> Phrases:
        return Phrases(self.entries.copy(), self.at)

    def read(self, data: bytes) -> Phrases:
        entries, at = self.entries, self.at
        known, n = entries.get, len(self.entries) << 8
        for byte in data:
            key = at | byte
            at = known(key)
            if at is None:
                n += 256
                entries[key] = n
                at = 0
        self.at = at
        return self

    def signature(self) -> np.ndarray:
        """Per place, the low byte (1-255) of the smallest phrase hash that
        falls there, or 0 if none does."""
        keys = np.fromiter(self.entries, dtype=np.int64, count=len(self.entries))
        above = np.concatenate([[0], keys >> 8])
        # Each phrase hash is (hash of the phrase above) * mul + add; composing
        # a phrase with the one above halves its depth until the root is reached.
        mul = np.full(len(above), _MUL)
        add = np.concatenate([np.zeros(1, dtype=np.uint64), _BYTE[keys & 255]])
        mul[0] = 1
        while above.any():
            add, mul, above = add[above] * mul + add, mul[above] * mul, above[above]
        hashes = np.sort(mix(add[1:]))
        places = np.zeros(PLACES, dtype=np.uint8)
        shift = np.uint64(64 - PLACES.bit_length() + 1)
        place = (hashes >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(np.concatenate([[-1], place])))
        places[place[first]] = hashes[first] % np.uint64(255) + np.uint64(1)
        return places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places among those that either signature fills (0 to 1)."""
    used = (a > 0) | (b > 0)
    return float(((a == b) & used).sum() / used.sum()) if used.any() else 1.0


def _with_next(rows):
    """Pairs (row, next row) of rows sorted by (part, guest, ...): the guest
    row of a part comes after its own rows and only serves as their next."""
    held = None
    for row in rows:
        if held is not None and row[0] == held[0]:
            yield held, row
        held = row if row[1] == 0 else None


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by
    the start of the next document in id order (after the last: the first).

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next) per row. A null text counts as empty; two empty
    texts have likeness 1. Rows with equal ids follow one another by text, a
    null id comes first; an empty table gives no rows.

    Documents are dealt once to ranges of ids; a copy of each range's first
    document goes to the range before, so neighbours meet without a global sort.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LOW)).alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    edges = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, doc_id.to_numpy(), side="right").astype(np.int32))

    placed = rows.withColumn("part", part_of("doc_id"))
    firsts = sorted((r.part, r.first) for r in placed.groupBy("part").agg(F.min("doc_id").alias("first")).collect())
    if not firsts:
        return _result(rows.limit(0).mapInArrow(lambda batches: iter(()), _SCHEMA))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.create_map(*[F.lit(x) for x in chain.from_iterable(before.items())])[F.col("doc_id")]
    spread = placed.select("doc_id", "text", F.explode(F.when(guest.isNull(), F.array(F.struct(F.col("part"), F.lit(0).alias("guest"))))
                           .otherwise(F.array(F.struct(F.col("part"), F.lit(0).alias("guest")),
                                              F.struct(guest.alias("part"), F.lit(1).alias("guest"))))).alias("at"))
    spread = (spread.select("at.part", "at.guest", "doc_id", "text").repartition(parts, "part")
              .sortWithinPartitions("part", "guest", "doc_id", "text"))
    return _result(spread.mapInArrow(_fingerprint_rows, _SCHEMA))


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _result(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != _LOW, F.col("doc_id")))


def _fingerprint_rows(batches):
    names = [f.split()[0] for f in _SCHEMA.split(", ")]
    rows = (row for b in batches for row in zip(*(b.column(c) for c in ("part", "guest", "doc_id", "text"))))
    rows = ((p.as_py(), g.as_py(), d.as_py(), t.as_py()) for p, g, d, t in rows)
    out, ahead = [], None
    for (_, _, doc_id, text), nxt in _with_next(rows):
        half = len(text) // 2
        kept, rest, new = text[:len(text) - half], text[len(text) - half:], nxt[3][:half]
        kept_bytes, new_bytes = _utf8(kept), _utf8(new)
        phrases = Phrases().read(kept_bytes)
        edited = phrases.copy().read(new_bytes).signature()
        own = ahead[1] if ahead and ahead[0] == text else phrases.read(_utf8(rest)).signature()
        following = own if nxt[3] == text else Phrases().read(_utf8(nxt[3])).signature()
        ahead = nxt[3], following
        out.append((doc_id, len(text), hashlib.sha256(kept_bytes + new_bytes).hexdigest(), own.tobytes().hex(),
                    edited.tobytes().hex(), likeness(own, edited), likeness(own, following)))
        if len(out) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def _utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")
