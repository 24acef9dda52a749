"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM in numpy reads two
vectors per block, one of the path of elements around it and one of its hashed
words, and labels every block with the whole page as context.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.page_blocks import blocks
from panelcast.llm.sample_pages import PageMaker

WORD_SLOTS = 64


class _Slots(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        slot = self[word] = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_SLOTS
        return slot


class BlockLabeller:
    """Weights: ``path`` and ``words`` feed both directions' gates, ``back`` is
    the recurrence, ``out`` reads both states."""

    def __init__(self, path_words: list[str], hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.path_words = {w: i for i, w in enumerate(path_words)}
        self.hidden, self.slots = hidden, _Slots()
        n = len(path_words) + WORD_SLOTS + 2
        self.w = {"in": rng.normal(0, 0.1, (2, n, 4 * hidden)), "back": rng.normal(0, 0.1, (2, hidden, 4 * hidden)),
                  "out": rng.normal(0, 0.1, (2 * hidden + 1,))}
        self.w["in"][:, -1, hidden:2 * hidden] = 1.0

    def vectors(self, page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        """One row per block: path words, hashed words, length and a constant."""
        n_path = len(self.path_words)
        x = np.zeros((len(page), n_path + WORD_SLOTS + 2), dtype=np.float32)
        slot = self.slots.__getitem__
        for i, (path, text) in enumerate(page):
            for w in path:
                k = self.path_words.get(w)
                if k is not None:
                    x[i, k] = 1
            counts = np.bincount(list(map(slot, text.split(" "))), minlength=WORD_SLOTS)
            total = counts.sum()
            x[i, n_path:-2] = counts / total
            x[i, -2] = np.log1p(total) / 4
        x[:, -1] = 1
        return x

    def _run(self, side: int, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over (time, page); ``side`` 1 reads from the end."""
        h = c = np.zeros((x.shape[1], self.hidden), dtype=np.float32)
        gates_in, back, k = x @ self.w["in"][side].astype(np.float32), self.w["back"][side].astype(np.float32), self.hidden
        states, kept = np.zeros((*x.shape[:2], k), dtype=np.float32), []
        for t in (range(len(x)) if side == 0 else range(len(x) - 1, -1, -1)):
            g = gates_in[t] + h @ back
            i, f, o = (1 / (1 + np.exp(-np.clip(g[:, a * k:(a + 1) * k], -30, 30))) for a in range(3))
            u, m = np.tanh(g[:, 3 * k:]), mask[t][:, None]
            c_new = f * c + i * u
            tanh_c = np.tanh(c_new)
            kept.append((t, h, c, i, f, o, u, tanh_c))
            h, c = m * o * tanh_c + (1 - m) * h, m * c_new + (1 - m) * c
            states[t] = h
        return states, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability that each block is main text, for padded (time, page, vector)."""
        runs = [self._run(side, x, mask) for side in (0, 1)]
        both = np.concatenate([runs[0][0], runs[1][0]], axis=2)
        return 1 / (1 + np.exp(-np.clip(both @ self.w["out"][:-1] + self.w["out"][-1], -30, 30))), (both, runs)

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, (both, runs) = self.scores(x, mask)
        d = (p - label) * mask / mask.sum()
        k = self.hidden
        grads = {name: np.zeros_like(v) for name, v in self.w.items()}
        grads["out"] = np.append(np.einsum("tbh,tb->h", both, d), d.sum())
        for side, (_, kept) in enumerate(runs):
            dh_out = d[:, :, None] * self.w["out"][side * k:(side + 1) * k]
            dg_all, dh, dc = np.zeros((*x.shape[:2], 4 * k)), 0.0, 0.0
            for t, h, c, i, f, o, u, tanh_c in reversed(kept):
                m = mask[t][:, None]
                dh = dh + dh_out[t]
                dc_new = m * dc + m * dh * o * (1 - tanh_c**2)
                dg = np.concatenate([dc_new * u * i * (1 - i), dc_new * c * f * (1 - f), m * dh * tanh_c * o * (1 - o), dc_new * i * (1 - u**2)], axis=1)
                dg_all[t] = dg
                grads["back"][side] += h.T @ dg
                dh = (1 - m) * dh + dg @ self.w["back"][side].T
                dc = (1 - m) * dc + dc_new * f
            grads["in"][side] = np.einsum("tbn,tbg->ng", x, dg_all, optimize=True)
        return grads

    def label(self, pages: list[list[tuple[tuple[str, ...], str]]], at_once: int = 4096) -> list[np.ndarray]:
        """Which blocks of each page are main text. Pages of like length are
        read together, about ``at_once`` blocks at a time."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            n = max(1, at_once // len(pages[order[-1]]))
            chosen, order = order[-n:], order[:-n]
            x, mask = pad([self.vectors(pages[i]) for i in chosen])
            p, _ = self.scores(x, mask)
            for b, i in enumerate(chosen):
                out[i] = p[:len(pages[i]), b] >= 0.5
        return out


def pad(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, vectors)), len(vectors), vectors[0].shape[1]), dtype=np.float32)
    mask = np.zeros(x.shape[:2], dtype=np.float32)
    for b, v in enumerate(vectors):
        x[:len(v), b], mask[:len(v), b] = v, 1
    return x, mask


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 1500, epochs: int = 8, seed: int = 0, rate: float = 0.02) -> BlockLabeller:
    """Train on ``pages`` invented pages (see ``sample_pages``), about half a minute."""
    maker, examples = PageMaker(seed), []
    for _ in range(pages):
        html = maker.page()
        main = {text for _, text in blocks("".join(re.findall(r'<\w+ data-main="1">.*?</\w+>', html, re.S)))}
        page = blocks(html)
        examples.append((page, np.array([text in main for _, text in page], dtype=np.float32)))
    model = BlockLabeller(sorted({w for page, _ in examples for path, _ in page for w in path}), seed=seed)
    ready = sorted(((model.vectors(page), label) for page, label in examples if page), key=lambda e: len(e[0]))
    batches = [ready[i:i + 32] for i in range(0, len(ready), 32)]
    rng, moments, step = np.random.default_rng(seed), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.w.items()}, 0
    for epoch in range(epochs):
        for i in rng.permutation(len(batches)):
            x, mask = pad([v for v, _ in batches[i]])
            label = np.zeros_like(mask)
            for b, (_, y) in enumerate(batches[i]):
                label[:len(y), b] = y
            step += 1
            for k, g in model.gradients(x, mask, label).items():
                m, v = moments[k]
                g = g / max(1.0, np.linalg.norm(g))
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.w[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, model: BlockLabeller, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) per row: the blocks labelled main text in
    page order, one per line. A null or empty page has an empty text; rows are
    read alone, so repeated rows give repeated results."""
    def run(batches):
        for batch in batches:
            texts = []
            for lo in range(0, batch.num_rows, 500):
                parsed = [blocks(h.as_py() or "") for h in batch.column("html").slice(lo, 500)]
                texts += ["\n".join([t for (_, t), main in zip(page, label) if main]) for page, label in zip(parsed, model.label(parsed))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
