"""Language of texts by cross-parsing entropy.

Each language has some labelled text in a suffix automaton. A new text is cut
greedily into the longest phrases that stand anywhere in that text. The fewer
phrases it takes, the closer the language: a phrase costs the bits that name a
place in the reference, so references of different length compare fairly
(Ziv and Merhav, 1993).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text_blocks import in_chunks

UNDETERMINED = "und"
# Texts are parsed in segments of this many bytes, all segments at once.
SEGMENT = 512
_LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters all count as a space.
_SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> np.ndarray:
    """The text's bytes in lower case, with one space for each run of others."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_SPACED), dtype=np.uint8)
    return data[1:][(data[1:] != 32) | (data[:-1] != 32)]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of
    ``data`` and nothing else; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for byte in data:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at >= 0:
            found = step[at][byte]
            if length[found] != length[at] + 1:
                # Only the shorter strings of this state end here too: split it.
                short = len(step)
                step.append(dict(step[found]))
                length.append(length[at] + 1)
                link.append(link[found])
                link[found] = short
                while at >= 0 and step[at].get(byte) == found:
                    step[at][byte] = short
                    at = link[at]
                found = short
            link[new] = found
        last = new
    return step


@dataclass(frozen=True)
class LanguageModel:
    """Reference text per language, as bytes of ``letters``."""

    references: tuple[tuple[str, bytes], ...]


@lru_cache(maxsize=2)
def _parser(model: LanguageModel) -> Parser:
    return Parser(model)


class Parser:
    """The automata of all languages as one table that is read in bulk.

    An entry is twice the place of the next state's row; it is odd if the phrase
    ended, and a new one began, with this byte."""

    def __init__(self, model: LanguageModel):
        self.languages = [name for name, _ in model.references]
        used = sorted(set(b"".join(text for _, text in model.references)))
        self.width = len(used) + 1
        self.code = np.zeros(256, dtype=np.int64)
        self.code[used] = np.arange(1, self.width)
        self.bits = np.log2([max(len(text), 2) for _, text in model.references])
        tables, self.root, rows = [], [], 0
        for _, text in model.references:
            steps = suffix_automaton(text)
            # The last row is reached by a byte the reference lacks, a phrase of its own.
            start = np.full(self.width, len(steps), dtype=np.int64)
            start[self.code[list(steps[0])]] = list(steps[0].values())
            start = (start + rows) * self.width * 2
            table = np.tile(start + 1, (len(steps) + 1, 1))
            table[0] = start
            sizes = [len(s) for s in steps]
            state = np.repeat(np.arange(len(steps)), sizes)
            byte = np.fromiter((b for s in steps for b in s), dtype=np.int64, count=len(state))
            after = np.fromiter((t for s in steps for t in s.values()), dtype=np.int64, count=len(state))
            table[state, self.code[byte]] = (after + rows) * self.width * 2
            tables.append(table)
            self.root.append(rows * self.width)
            rows += len(table)
        self.table = np.concatenate(tables).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) by the reference of each language."""
        segments = np.array([-(-len(t) // SEGMENT) for t in texts])
        owner = np.repeat(np.arange(len(texts)), segments)
        ends = np.concatenate([np.minimum(SEGMENT, len(t) - np.arange(0, len(t), SEGMENT)) for t in texts] or [np.zeros(0, int)])
        # Longest segments first: those still being read are always at the front.
        order = np.argsort(-ends, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        byte = np.zeros((SEGMENT, len(order)), dtype=np.int64)
        within = np.arange(ends.sum()) - np.repeat(np.cumsum(ends) - ends, ends)
        byte[within, np.repeat(place, ends)] = self.code[np.concatenate(texts)] if len(texts) else 0
        reading = np.searchsorted(-ends[order], -np.arange(SEGMENT), side="left")
        found = np.ones((len(self.languages), len(order)), dtype=np.int64)
        state = np.repeat(np.array(self.root)[:, None], len(order), axis=1)
        for codes, n in zip(byte, reading):
            if not n:
                break
            entry = self.table[state[:, :n] + codes[:n]]
            found[:, :n] += entry & 1
            state[:, :n] = entry >> 1
        return np.stack([np.bincount(owner, f[place], len(texts)) for f in found], axis=1)

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text. The confidence is the share of
        the best language if each counts 2 to the power of minus its bits."""
        cost = self.phrases([letters(t or "") for t in texts]) * self.bits
        best = cost.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000)).sum(axis=1)
        known = np.array([bool(t and _LETTER.search(t)) for t in texts])
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, share, 0.0)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, never learned from. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, passages: int = 96, passage_chars: int = 200, languages: int = 200, id_column: str = "doc_id",
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Reference text for each language of ``docs``, from rows not held out.

    At most ``passages`` different passages of ``passage_chars`` characters are
    taken per language, from documents and places chosen by a hash, for the
    ``languages`` most frequent labels. Null labels and texts are left out;
    without labelled rows the model knows no language.
    """
    known = (docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.col(id_column).alias("id"))
             .filter("lang IS NOT NULL AND text IS NOT NULL").filter(~held_out(F.col("id"))))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()}
    if not counts:
        return LanguageModel(())
    # Twice the wanted share, so that copies and odd luck leave enough.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * passages + 20) / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    place = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (known.filter(draw < share).select("lang", F.substring("text", place, F.lit(passage_chars)).alias("passage"), draw.alias("draw"))
            .groupBy("lang", "passage").agg(F.min("draw").alias("draw")).collect())
    chosen: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.draw, r.passage)):
        if _LETTER.search(r.passage):
            chosen.setdefault(r.lang, []).append(r.passage)
    return LanguageModel(tuple((lang, letters(" ".join(texts[:passages])).tobytes()) for lang, texts in chosen.items()))


def with_language(docs: DataFrame, model: LanguageModel, language_column: str = "lang_pred", score_column: str = "score",
                  text_column: str = "text") -> DataFrame:
    """``docs`` with the closest language of every whole text and a confidence
    from 0 to 1, in place of columns of those names. A text that is null or has
    no letter gets 'und' and 0, as does every text where no language is known.
    Nothing is shuffled, and equal texts get equal answers."""
    kept = docs.drop(language_column, score_column)
    schema = T.StructType([*kept.schema.fields, T.StructField(language_column, T.StringType()), T.StructField(score_column, T.DoubleType())])

    def run(batches):
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            texts = batch.column(batch.schema.get_field_index(text_column)).to_pylist()
            for part in in_chunks(((t,) for t in texts), size=lambda r: len(r[0] or "")):
                if model.references:
                    found, sure = _parser(model).decide([t for t, in part])
                else:
                    found, sure = [UNDETERMINED] * len(part), np.zeros(len(part))
                names += found
                scores.append(sure)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                             [*batch.schema.names, language_column, score_column])

    return kept.mapInArrow(run, schema)
