"""Removal of passages that repeat across or within documents.

A word goes if it lies in a run of ``width`` words that also starts earlier:
in a document of smaller id, or before it in the same document.

1. Every run of ``width`` words has an anchor, the smallest hash of its short
   phrases; equal runs have equal anchors. Anchors that occur more than once
   are marked in a bit table of fixed size.
2. Parts of texts whose runs have marked anchors are cut out as candidates.
   Their runs are compared across the corpus, which confirms the recurring
   passages and where each occurs first.
3. Documents are dealt into shards. Each shard compiles one Aho-Corasick
   automaton from the passages its documents share with earlier text, with
   words as letters, and streams its documents through it. Every occurrence
   but the first is removed.

A shard's automaton is bounded by its own documents' text, and no document
passes through more than one, so the work grows in proportion to the corpus.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from panelcast.llm.text_blocks import Words, in_chunks, mix, sliding, text_batches, window_hashes, words_of
from panelcast.plans.session import materialize

ANCHOR_WORDS = 8
# Bits of the table of recurring anchors (16 MB). Beyond some ten million of
# them more text is compared in step 2; the result stays the same.
TABLE_BITS = 27


def _anchors(words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hashes, the anchor of each run of ``width`` words, and which
    runs lie in one document."""
    short = min(ANCHOR_WORDS, width)
    phrases = window_hashes(words.hash, short)
    anchors = sliding(phrases, width - short + 1, np.minimum)
    whole = words.doc[:len(anchors)] == words.doc[width - 1:][:len(anchors)]
    return phrases, anchors, whole


def _anchor_rows(width: int):
    """Task that gives the hash of every phrase that is some run's anchor."""
    def run(batches):
        for part in in_chunks(text_batches(batches, "text")):
            words = words_of([t for t, in part])
            if len(words.doc) < width:
                continue
            phrases, anchors, whole = _anchors(words, width)
            reach = width - min(ANCHOR_WORDS, width)
            edge = np.zeros(reach, dtype=np.uint64)
            # A phrase is an anchor if one of the runs around it has its hash as smallest.
            most = sliding(np.concatenate([edge, np.where(whole, anchors, 0), edge]), reach + 1, np.maximum)
            chosen = phrases[phrases == most]
            yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64))], ["anchor"])
    return run


def _recurring_table(texts: DataFrame, width: int) -> np.ndarray:
    """Bit table of the anchors that occur more than once."""
    slot = F.col("anchor").bitwiseAND(F.lit((1 << TABLE_BITS) - 1)) + 1
    rows = (texts.mapInArrow(_anchor_rows(width), "anchor long").groupBy("anchor").count().filter("count > 1")
            .select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8)
    for row in rows:
        bits = np.frombuffer(bytes(row.bits), dtype=np.uint8)
        table[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    return table


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """[first, last) of each run of true flags; ``breaks`` marks places that
    start a new run whatever stands before."""
    before = np.concatenate([[False], flags[:-1]]) & ~breaks
    after = np.concatenate([flags[1:] & ~breaks[1:], [False]])
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1


def _candidate_rows(width: int, table):
    def run(batches):
        bits = table.value
        for part in in_chunks(text_batches(batches, "doc_id", "text")):
            words = words_of([t for _, t in part])
            if len(words.doc) < width:
                continue
            _, anchors, whole = _anchors(words, width)
            slot = (anchors & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
            marked = whole & ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
            doc = words.doc[:len(anchors)]
            first, last = _runs(marked, np.diff(np.concatenate([[-1], doc])) > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part[d][0] for d in doc[first]], pa.int64()),
                 pa.array(first - words.first_word[doc[first]], pa.int32()),
                 pa.array([words.phrase(a, b + width - 1).decode("utf-8") for a, b in zip(first, last)], pa.string())],
                ["doc_id", "start", "words"])
    return run


# Rows that stand for ``n_runs`` consecutive runs of a candidate: ``key`` is
# their content, ``runs`` their hashes. Where the same content is known to
# stand earlier, first_* is that place; else they are null.
_PLACE_SCHEMA = ("key long, doc_id long, start int, cut int, n_runs int, runs binary, "
                 "first_doc long, first_start int, first_cut int")
_PLACE_NAMES = [f.split()[0] for f in _PLACE_SCHEMA.split(", ")]
# Candidate text in which a task finds equal content itself, before the shuffle.
_LOCAL_BYTES = 16_000_000
# Text cleaned at a time, beside a shard's automaton.
_CLEANED_BYTES = 500_000


def _with_first(key, doc_id, start, cut, n_runs, runs) -> pa.RecordBatch:
    """Place rows with the earliest equal row among these. At most one row per
    key stays open, so content that is everywhere is not shuffled to one task
    once per document."""
    order = np.lexsort((start, doc_id, key))
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    # Rows stay in document order: neighbours share values, which shuffle files compress.
    lead = np.empty(len(key), dtype=np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    known = (doc_id != doc_id[lead]) | (start != start[lead])
    key = np.where(known, mix(key + np.arange(len(key), dtype=np.uint64)), key)
    first = [pa.array(c[lead], t, mask=~known) for c, t in ((doc_id, pa.int64()), (start, pa.int32()), (cut, pa.int32()))]
    packed = pa.nulls(len(key), pa.binary()) if runs is None else pa.array(
        [None if k else r for r, k in zip(runs, known.tolist())], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc_id), pa.array(start, pa.int32()), pa.array(cut, pa.int32()),
                                       pa.array(n_runs, pa.int32()), packed, *first], _PLACE_NAMES)


def _block_rows(width: int):
    """Task that cuts candidates into blocks of neighbouring runs with one
    anchor. Block edges depend on the words alone, so copies have equal blocks."""
    def run(batches):
        for part in in_chunks(text_batches(batches, "doc_id", "start", "words"), limit=_LOCAL_BYTES):
            found = [[] for _ in range(6)]
            for chunk in in_chunks(part):
                words = words_of([t for *_, t in chunk])
                hashes = window_hashes(words.hash, width)
                _, anchors, whole = _anchors(words, width)
                doc = words.doc[:len(hashes)]
                edge = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])])
                at = np.arange(len(edge)) - np.maximum.accumulate(np.where(edge, np.arange(len(edge)), 0))
                first, last = _runs(whole, edge | (at % (width - 1 or 1) == 0))
                cut = np.array([s for _, s, _ in chunk])[doc[first]]
                raw = hashes.tobytes()
                for column, values in zip(found, (
                        mix(hashes[first] ^ mix(hashes[last - 1] + (last - first).astype(np.uint64))),
                        np.array([d for d, *_ in chunk], dtype=np.int64)[doc[first]],
                        cut + first - words.first_word[doc[first]], cut, last - first,
                        np.array([raw[8 * i:8 * j] for i, j in zip(first.tolist(), last.tolist())], dtype=object))):
                    column.append(values)
            yield _with_first(*map(np.concatenate, found))
    return run


def _run_rows(batches):
    """Task that takes blocks apart into single runs."""
    for batch in batches:
        hashes = np.frombuffer(b"".join(batch.column("runs").to_pylist()), dtype=np.uint64)
        if not len(hashes):
            continue
        doc_id, start, cut, n_runs = (batch.column(c).to_numpy() for c in ("doc_id", "start", "cut", "n_runs"))
        nth = np.arange(len(hashes)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
        yield _with_first(hashes, np.repeat(doc_id, n_runs), np.repeat(start, n_runs) + nth, np.repeat(cut, n_runs),
                          np.ones(len(hashes), dtype=np.int32), None)


def _find_first(batches):
    """Task over place rows sorted by key and place: fills in where each
    key stands first."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {c: batch.column(c) for c in _PLACE_NAMES}
        key, doc_id, start, cut = (columns[c].to_numpy() for c in ("key", "doc_id", "start", "cut"))
        open_ = np.flatnonzero(columns["first_doc"].is_null().to_numpy(zero_copy_only=False))
        if len(open_):
            k = key[open_]
            new = np.concatenate([[held is None or held[0] != k[0]], k[1:] != k[:-1]])
            lead = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            place = [np.where(lead < 0, held[i + 1] if held else 0, c[open_][lead]) for i, c in enumerate((doc_id, start, cut))]
            known = (place[0] != doc_id[open_]) | (place[1] != start[open_])
            held = (k[-1], *(p[-1] for p in place))
            for name, values in zip(("first_doc", "first_start", "first_cut"), place):
                all_values, empty = columns[name].fill_null(0).to_numpy(zero_copy_only=False).copy(), np.zeros(len(key), dtype=bool)
                all_values[open_], empty[open_] = values, ~known
                columns[name] = pa.array(all_values, columns[name].type, mask=empty)
        yield pa.RecordBatch.from_arrays(list(columns.values()), _PLACE_NAMES)


def _first_places(rows: DataFrame) -> DataFrame:
    return (rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
            .sortWithinPartitions("key", "doc_id", "start").mapInArrow(_find_first, _PLACE_SCHEMA))


def recurring_passages(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Which passages of ``docs`` (doc_id, text) occur earlier, and their words.

    The first table has (doc_id, first_doc, cut, skip, length): the passage
    stands earlier in document ``first_doc``, ``skip`` words into the candidate
    that starts at its word ``cut``. The second has those candidates
    (first_doc, cut, words).

    Blocks of runs are compared first; only blocks that are new are taken
    apart into single runs, so the bulk of copied text is settled in few rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(_recurring_table(docs.select("text"), width))
    cuts = materialize(docs.select("doc_id", "text").mapInArrow(
        _candidate_rows(width, table), "doc_id long, start int, words string"), "repeat_candidates")
    placed = _first_places(cuts.mapInArrow(_block_rows(width), _PLACE_SCHEMA))
    blocks = materialize(placed.withColumn("runs", F.when(F.col("first_doc").isNull(), F.col("runs"))), "repeat_blocks")
    runs = _first_places(blocks.filter("first_doc IS NULL").mapInArrow(_run_rows, _PLACE_SCHEMA))
    later = blocks.drop("runs").unionByName(runs.drop("runs")).filter("first_doc IS NOT NULL")
    # Neighbours that repeat neighbours in one candidate are one passage.
    line = ["doc_id", "first_doc", "first_cut", "shift"]
    ordered = Window.partitionBy(*line).orderBy("start")
    end = F.col("start") + F.col("n_runs")
    passages = (later.select("doc_id", "first_doc", "first_cut", (F.col("start") - F.col("first_start")).alias("shift"), "start", "n_runs")
                .withColumn("apart", F.coalesce(F.col("start") > F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)))
                .withColumn("island", F.sum(F.col("apart").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*line, "island").agg(F.min("start").alias("start"), F.max(end).alias("end"))
                .select("doc_id", "first_doc", F.col("first_cut").alias("cut"), (F.col("start") - F.col("shift") - F.col("first_cut")).alias("skip"),
                        (F.col("end") - F.col("start") + F.lit(width - 1)).cast("int").alias("length")))
    return passages, cuts.select(F.col("doc_id").alias("first_doc"), F.col("start").alias("cut"), "words")


class PassageFinder:
    """Aho-Corasick automaton over words; a passage is known by where it
    occurs first.

    A node's branches are searched one after the other, and the root would have
    one for every word that begins a passage. So a word is spelled with two
    letters of separate alphabets, and the words that begin passages are
    numbered first: they share a few first letters.
    """

    def __init__(self, passages: dict[bytes, tuple[int, int]]):
        words = words_of(list(passages))
        begin = np.unique(words.hash[words.first_word[:-1]])
        self.known, at = np.unique(words.hash, return_inverse=True)
        later = ~np.isin(self.known, begin)
        self.number = 1 + np.where(later, len(begin) + np.cumsum(later) - 1, np.cumsum(~later) - 1)
        self.base = math.isqrt(len(self.known)) + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        letters = self._letters(self.number[at])
        for a, b, first in zip(words.first_word.tolist(), words.first_word[1:].tolist(), passages.values()):
            self.automaton.add_word(tuple(letters[a:b].ravel().tolist()), (b - a, first))
        if passages:
            self.automaton.make_automaton()

    def _letters(self, number: np.ndarray) -> np.ndarray:
        letters = np.stack(np.divmod(number, self.base), axis=1)
        letters[:, 1] += len(self.known) // self.base + 1
        return letters

    def spelled(self, hashes: np.ndarray) -> np.ndarray:
        """The two letters of each word; words of no passage are all alike."""
        if not len(self.known):
            return np.zeros((len(hashes), 2), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self._letters(np.where(self.known[at] == hashes, self.number[at], 0))

    def repeated(self, doc_id: int, letters: np.ndarray) -> np.ndarray:
        """Which words lie in an occurrence that is not the first."""
        gone = np.zeros(len(letters), dtype=bool)
        if len(self.known):
            for letter, (length, first) in self.automaton.iter(tuple(letters.ravel().tolist())):
                end = letter // 2 + 1
                if (doc_id, end - length) > first:
                    gone[end - length:end] = True
        return gone


@F.pandas_udf(T.BinaryType())
def _compressed(texts: pd.Series) -> pd.Series:
    """Texts as zstd frames: they take half the space in shuffle files."""
    compress = zstandard.ZstdCompressor().compress
    return texts.map(lambda t: None if t is None else compress(t.encode("utf-8")))


def _without(words: Words, start: int, gone: np.ndarray) -> bytes:
    """The text whose words begin at ``start``, without the marked ones and the
    white space before each."""
    first, last = _runs(~gone, np.zeros(len(gone), dtype=bool))
    begin = np.where(first > 0, words.end[start + first - 1], words.start[start])
    return b"".join([words.data[i:j] for i, j in zip(begin.tolist(), words.end[start + last - 1].tolist())]).strip()


def remove_repeats(docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and two more columns:
    n_words and n_removed (any columns of these names are replaced).

    Rows are told apart by id: with repeated ids, places are compared as if in
    one document. A null id comes before all others; a null text has no words
    and stays null; texts without repeats stay as they are, and words that
    stay keep the white space before them. An empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    passages, candidates = recurring_passages(docs.select(place.alias("doc_id"), F.col(text_column).alias("text")), width)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    row = F.struct(*[_compressed(text_column).alias(c) if c == text_column else F.col(c) for c in docs.columns]).alias("row")
    row_type = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == text_column else f for f in docs.schema.fields])
    words = F.array_join(F.slice(F.split("words", " "), F.col("skip") + 1, F.col("length")), " ")
    phrases = (passages.select(shard, "first_doc", "cut", "skip", "length").distinct().join(candidates, ["first_doc", "cut"])
               .select("shard", F.lit(0).alias("kind"), F.col("first_doc").alias("doc_id"),
                       (F.col("cut") + F.col("skip")).alias("start"), words.alias("words"), F.lit(None).cast(row_type).alias("row")))
    rows = docs.select(place.alias("doc_id"), row).select(
        shard, F.lit(1).alias("kind"), "doc_id", F.lit(0).alias("start"), F.lit(None).cast("string").alias("words"), "row")
    dealt = phrases.unionByName(rows).repartition(shards, "shard").sortWithinPartitions("shard", "kind")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.mapInArrow(_cleaned(docs.columns, text_column), schema)


def _cleaned(columns: list[str], text_column: str):
    """Task over shards: each shard's passages come first, then its documents."""
    def run(batches):
        at, passages, finder = None, {}, None
        for batch in batches:
            shards, kinds = (batch.column(i).to_numpy() for i in (0, 1))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(kinds) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(shards)]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                if shards[lo] != at:
                    at, passages, finder = shards[lo], {}, None
                if kinds[lo] == 0:
                    for doc_id, start, words in zip(*(part.column(i).to_pylist() for i in (2, 3, 4))):
                        key = words.encode("utf-8")
                        passages[key] = min(passages.get(key, (doc_id, start)), (doc_id, start))
                    continue
                if finder is None:
                    finder, passages = PassageFinder(passages), {}
                yield _clean(part, finder, columns, text_column)
    return run


def _clean(part: pa.RecordBatch, finder: PassageFinder, columns: list[str], text_column: str) -> pa.RecordBatch:
    fields = dict(zip(columns, part.column(5).flatten()))
    texts, n_words, n_removed = [], [], []
    decompress = zstandard.ZstdDecompressor().decompress
    rows = ((doc_id, packed is None, decompress(packed) if packed else b"")
            for doc_id, packed in zip(part.column(2).to_pylist(), fields[text_column].to_pylist()))
    for chunk in in_chunks(rows, limit=_CLEANED_BYTES):
        words = words_of([text for *_, text in chunk])
        letters = finder.spelled(words.hash)
        for start, end, (doc_id, missing, text) in zip(words.first_word.tolist(), words.first_word[1:].tolist(), chunk):
            gone = finder.repeated(doc_id, letters[start:end])
            texts.append(None if missing else _without(words, start, gone) if gone.any() else text)
            n_words.append(end - start)
            n_removed.append(int(gone.sum()))
    fields[text_column] = pa.array(texts, pa.string())
    return pa.RecordBatch.from_arrays([*fields.values(), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                      [*columns, "n_words", "n_removed"])
