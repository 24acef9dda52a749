"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Each passage is
encoded from its character patterns and word repetition; a gated attention
weight says how much it counts; the weighted sum is scored. Only documents
carry labels: the model learns by itself which passages decide them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text_blocks import in_chunks, mix, words_of

PASSAGE_WORDS = 64
# Character classes whose neighbouring pairs describe a passage's writing.
_CLASSES = ["aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUYBCDFGHJKLMNPQRSTVWXZ", "0123456789", " \t", "\n\r", ".", ",;:",
            "!?", "'\"", "()[]{}", "-_/\\", "#*$%&@^~", "|<>=+"]
_CLASS_OF = np.full(256, 15, dtype=np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _i
_CLASS_OF[128:] = 14
N_FEATURES = 256 + 3


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(document, features) of every passage; a text without words has one
    passage of zeros."""
    words = words_of(texts)
    n_words = np.diff(words.first_word)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    document = np.repeat(np.arange(len(texts)), n_passages)
    features = np.zeros((first[-1], N_FEATURES), dtype=np.float32)
    if len(words.doc):
        passage = first[words.doc] + (np.arange(len(words.doc)) - words.first_word[words.doc]) // PASSAGE_WORDS
        raw = _CLASS_OF[np.frombuffer(words.data, dtype=np.uint8)]
        span = np.diff(np.append(words.start, len(raw)))
        pair = raw[words.start[0]:-1] * 16 + raw[words.start[0] + 1:]
        counts = np.bincount(np.repeat(passage, span)[:-1] * 256 + pair, minlength=first[-1] * 256).reshape(-1, 256)
        features[:, :256] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        size = np.bincount(passage, minlength=first[-1])
        _, distinct = np.unique(mix(words.hash + passage.astype(np.uint64)), return_index=True)
        features[:, 256] = np.bincount(passage[distinct], minlength=first[-1]) / np.maximum(size, 1)
        features[:, 257] = np.log1p(size) / 4
        features[:, 258] = np.bincount(passage, np.log1p(words.end - words.start), first[-1]) / np.maximum(size, 1) / 3
    return document, features


@dataclass
class AttentionModel:
    """Weights of the encoder (enc), the gated attention (att, gate, pick) and
    the scorer (out)."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(hidden: int = 32, attention: int = 16, seed: int = 0) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shape = {"enc": (N_FEATURES + 1, hidden), "att": (hidden, attention), "gate": (hidden, attention),
                 "pick": (attention,), "out": (hidden + 1,)}
        return AttentionModel({k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()})

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: first passage row of each document."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        z = np.tanh(x @ w["enc"][:-1] + w["enc"][-1])
        t, g = np.tanh(z @ w["att"]), _sigmoid(z @ w["gate"])
        a = (t * g) @ w["pick"]
        a = np.exp(a - np.maximum.reduceat(a, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        s = np.add.reduceat(a[:, None] * z, starts, axis=0)
        return {"bag": bag, "z": z, "t": t, "g": g, "a": a, "s": s, "p": _sigmoid(s @ w["out"][:-1] + w["out"][-1])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        bag, z, t, g, a, s = (f[k] for k in ("bag", "z", "t", "g", "a", "s"))
        d = (f["p"] - label) / len(label)
        ds = d[:, None] * w["out"][:-1]
        da = (z * ds[bag]).sum(axis=1)
        da = a * (da - np.add.reduceat(a * da, starts)[bag])
        dt, dg = da[:, None] * w["pick"] * g * (1 - t * t), da[:, None] * w["pick"] * t * g * (1 - g)
        dz = (a[:, None] * ds[bag] + dt @ w["att"].T + dg @ w["gate"].T) * (1 - z * z)
        return {"enc": np.vstack([x.T @ dz, dz.sum(axis=0)]), "att": z.T @ dt, "gate": z.T @ dg,
                "pick": (t * g).T @ da, "out": np.append(s.T @ d, d.sum())}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        document, x = passages(texts)
        return self.forward(x, np.searchsorted(document, np.arange(len(texts))))["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.004,
        decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Train by Adam on documents given as passage-feature matrices. With no
    labels the model stays as it began, near 0.5 for every text."""
    model, rng = AttentionModel.new(seed=seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for lo in range(0, len(order), batch):
            chosen = order[lo:lo + batch]
            starts = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])[:-1]])
            step += 1
            for k, grad in model.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen]).items():
                m, v = moments[k]
                m += 0.1 * (grad + decay * model.weights[k] - m)
                v += 0.001 * (grad * grad - v)
                model.weights[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def accepted(score: Column) -> Column:
    """Whether a score is good enough to keep a document."""
    return score >= 0.3


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> AttentionModel:
    """Fit on at most ``sample`` labelled documents that are not held out,
    chosen by a hash of their id. Null ids and labels are left out; passages
    are encoded on the executors and only their features reach the driver."""
    known = (labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
             .filter("doc_id IS NOT NULL AND label IN (0, 1)").filter(~held_out(F.col("doc_id")))
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    chosen = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
              .join(F.broadcast(known), "doc_id"))

    def encode(batches):
        for batch in batches:
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(), _texts(batch.column("text"))))
            for part in in_chunks(rows):
                document, x = passages([t for *_, t in part])
                cuts = np.searchsorted(document, np.arange(1, len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in part], pa.int64()), pa.array([r[1] for r in part], pa.int32()),
                     pa.array([b.astype(np.float16).tobytes() for b in np.split(x, cuts)], pa.binary())], ["doc_id", "label", "bag"])

    rows = chosen.mapInArrow(encode, "doc_id long, label int, bag binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, bytes(r.bag)))
    bags = [np.frombuffer(bytes(r.bag), dtype=np.float16).reshape(-1, N_FEATURES).astype(np.float32) for r in rows]
    return fit(bags, np.array([r.label for r in rows], dtype=float))


def _texts(column) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in column]


def with_quality(docs: DataFrame, model: AttentionModel, score_column: str = "quality_score", text_column: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1 per row (higher: better), in place of
    any column of that name. A null text is scored as empty; nothing is shuffled."""
    kept = docs.drop(score_column)
    schema = T.StructType([*kept.schema.fields, T.StructField(score_column, T.DoubleType())])

    def run(batches):
        for batch in batches:
            texts = _texts(batch.column(batch.schema.get_field_index(text_column)))
            scores = np.concatenate([model.scores([t for _, t in part]) for part in in_chunks(list(enumerate(texts)))] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score_column])

    return kept.mapInArrow(run, schema)
