"""Phrases whose words stand together more often than their parts suggest.

Texts are cut by prefix-free parsing: a chunk ends where a hash of the next few
words says so, and takes these words along. Equal passages thus give equal
chunks, wherever they stand. Phrases are counted once in each distinct chunk
and weighted by how often it occurs; one that lies in the words shared by two
chunks belongs to the later one (Boucher et al., 2019).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text_blocks import Words, in_chunks, mix, text_batches, window_hashes, words_of
from panelcast.plans.session import materialize

# One chunk in so many words on average.
CHUNK_WORDS = 32
# Largest filter of frequent pairs, in bits. A full one lets more rare phrases
# through to the exact count, never fewer.
MOST_BITS = 1 << 29
_BUCKET_BITS = 32_768
_NEWLINE = 10
_FOLDED = bytes(_NEWLINE if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def pieces(text: bytes) -> bytes:
    """The text with A-Z in lower case, one space between words and one line
    for each piece that holds any."""
    lines = (b" ".join(line.split()) for line in text.translate(_FOLDED).split(b"\n"))
    return b"\n".join(line for line in lines if line)


def chunks(texts: list[bytes], overlap: int) -> tuple[np.ndarray, list[bytes]]:
    """(text, chunk) of every chunk. Neighbours share ``overlap`` words; the
    last chunk of a text ends with a newline instead."""
    words = words_of([pieces(t) for t in texts])
    n, doc = len(words.doc), words.doc
    starts = np.zeros(n, dtype=bool)
    if n >= overlap:
        starts[:n - overlap + 1] = (window_hashes(words.hash, overlap) % np.uint64(CHUNK_WORDS) == 0) & (doc[:n - overlap + 1] == doc[overlap - 1:])
    starts[words.first_word[:-1][np.diff(words.first_word) > 0]] = True
    first = np.flatnonzero(starts)
    following = np.append(first[1:], n)
    ends_text = np.append(doc[first[1:]] != doc[first[:-1]], True)[:len(first)]
    last = following - 1 + np.where(ends_text, 0, overlap)
    found = [words.data[a:b] for a, b in zip(words.start[first], words.end[last] + ends_text)]
    return doc[first], found


class ChunkWords:
    """Words of several chunks, with the places where phrases of each may start."""

    def __init__(self, rows: list[tuple], overlap: int):
        """``rows``: (language, its hash, occurrences, chunk) each."""
        self.words: Words = words_of([r[-1] for r in rows])
        doc, count = self.words.doc, np.diff(self.words.first_word)
        shared = np.array([0 if r[-1].endswith(b"\n") else overlap for r in rows])
        self.own = np.arange(len(doc)) < (self.words.first_word[:-1] + count - shared)[doc]
        # Whether the next word is in the same piece of the same chunk.
        self.goes_on = np.frombuffer(self.words.data, dtype=np.uint8)[self.words.end] != _NEWLINE
        self.weight = np.array([r[2] for r in rows], dtype=np.int64)[doc]
        language = np.array([r[1] for r in rows], dtype=np.int64).astype(np.uint64)[doc]
        self.pair = mix(window_hashes(self.words.hash, 2) + language[:-1]) if len(doc) > 1 else np.zeros(0, np.uint64)


def _pair_counts(batches, overlap: int):
    for part in in_chunks(text_batches(batches, "lang", "seed", "n", "chunk")):
        found = ChunkWords(part, overlap)
        use = found.own[:-1] & found.goes_on[:-1]
        pair, place = np.unique(found.pair[use], return_inverse=True)
        count = np.zeros(len(pair), dtype=np.int64)
        np.add.at(count, place, found.weight[:-1][use])
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(count)], ["pair", "n"])


def _phrase_counts(batches, overlap: int, frequent: np.ndarray):
    for part in in_chunks(text_batches(batches, "lang", "seed", "n", "chunk")):
        found = ChunkWords(part, overlap)
        words, total = found.words, len(found.words.doc)
        at = (found.pair & np.uint64(len(frequent) * 8 - 1)).astype(np.int64)
        joined = (frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) & found.goes_on[:-1]
        language = pa.array([r[0] for r in part], pa.string())
        tables, whole = [], np.ones(total, dtype=bool)
        for size in range(1, overlap + 2):
            if size > 1:  # every pair inside must be frequent
                whole = whole[:-1] & joined[size - 2:]
            start = np.flatnonzero(whole & found.own[:len(whole)])
            phrase = [words.data[a:b] for a, b in zip(words.start[start], words.end[start + size - 1])]
            tables.append(pa.table({"lang": language.take(pa.array(words.doc[start])), "phrase": pa.array(phrase, pa.string()),
                                    "size": pa.array(np.full(len(start), size, np.int32)), "n": found.weight[start]}))
            if total <= size:
                break
        # The phrase of no words counts them all.
        singles = tables[0]
        tables.append(pa.table({"lang": singles["lang"], "phrase": pa.array([""] * len(singles), pa.string()),
                                "size": pa.array(np.zeros(len(singles), np.int32)), "n": singles["n"]}))
        counted = pa.concat_tables(tables).group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
        yield from counted.rename_columns(["lang", "phrase", "size", "n"]).combine_chunks().to_batches()


def chunk_dictionary(docs: DataFrame, longest: int = 3, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """(lang, seed, chunk, n): the distinct chunks of each language and how
    often they occur; ``seed`` is a hash of the language."""
    rows = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))

    def cut(batches):
        for part in in_chunks(text_batches(batches, "lang", "text")):
            doc, found = chunks([t for _, t in part], longest - 1)
            languages = pa.array([lang for lang, _ in part], pa.string())
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(doc)), pa.array(found, pa.binary())], ["lang", "chunk"])

    return (rows.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n"))
            .select("lang", F.xxhash64("lang").alias("seed"), "n", F.col("chunk").cast("string").alias("chunk")))


def phrase_counts(dictionary: DataFrame, at_least: int = 10, longest: int = 3) -> DataFrame:
    """(lang, phrase, size, n) of phrases of 1 to ``longest`` words that occur
    ``at_least`` times, and per language an empty phrase that counts all words.

    Hashed pairs are counted first. No phrase is frequent unless all its pairs
    are, so only such phrases are written out and counted as text.
    """
    spark, overlap = dictionary.sparkSession, longest - 1
    pairs = (dictionary.mapInArrow(lambda b: _pair_counts(b, overlap), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= at_least).select("pair"))
    pairs = materialize(pairs, "frequent_pairs")
    bits = min(MOST_BITS, max(_BUCKET_BITS, 1 << (32 * pairs.count()).bit_length()))
    place = F.col("pair").bitwiseAND(F.lit(bits - 1)) + 1
    filled = (pairs.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).collect())
    frequent = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for r in filled:
        frequent[r.bucket - 1] = np.frombuffer(bytes(r.bitmap), dtype=np.uint8)
    shared = spark.sparkContext.broadcast(frequent.ravel())
    counted = dictionary.mapInArrow(lambda b: _phrase_counts(b, overlap, shared.value), "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= at_least) | (F.col("size") == 0))


def _words(size_from: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), size_from, size), " ")


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases per language.

    ``a`` counts a phrase of 2 to ``longest`` words, ``l`` and ``r`` its first
    part and the rest at the weakest cut, ``n`` all words. The score is a
    million times a * a / (l * r), rounded down. A phrase is left out if a
    longer one that contains it occurs at least ``covered_percent`` as often.
    Phrases do not cross punctuation or line ends. A null language counts as
    'und', a null text as empty; repeated rows count again; an empty table
    gives no rows.
    """
    dictionary = materialize(chunk_dictionary(docs, longest, text_column, language_column), "chunks")
    counts = materialize(phrase_counts(dictionary, at_least, longest), "phrases")
    found = counts.filter("size > 1").withColumnRenamed("n", "a")
    part = lambda name, n: counts.filter(f"size BETWEEN 1 AND {longest - 1}").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"first": _words(F.lit(1), F.col("k")), "rest": _words(F.col("k") + 1, F.col("size") - F.col("k"))})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), "below": wide("l") * wide("r")})
    weakest = (cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "size", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    covered = (found.filter("size > 2").withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
               .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
               .groupBy("lang", _words(F.col("start"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (weakest.join(covered, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each of 64 parts come first, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    nth = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order)).cast("long")
    best = (kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", nth("part")).filter(F.col("rank") <= top)
            .withColumn("rank", nth()).filter(F.col("rank") <= top))
    totals = counts.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
