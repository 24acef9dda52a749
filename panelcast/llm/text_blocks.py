"""Words of many texts as numpy arrays, so that Python tasks hash and compare
them in bulk. A word is a run of bytes other than space and 0x09-0x0D."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 2_000_000
_REACH = 1 << 16
_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_POWER = np.cumprod(np.full(_REACH, 0x9E3779B97F4A7C15, dtype=np.uint64))
_STEP = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """Words of consecutive texts: ``doc`` is the text each word belongs to,
    ``start``/``end`` its bytes in ``data``, ``hash`` a 64-bit value."""

    data: bytes
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first_word: np.ndarray

    def phrase(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive) joined by single spaces."""
        return b" ".join(self.data[self.start[first]:self.end[last - 1]].split())


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def words_of(texts: list[bytes]) -> Words:
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    begins = np.zeros(len(raw), dtype=np.int32)
    begins[start[1:]] = 1
    place = np.arange(len(raw)) - start[np.cumsum(begins)]
    value = _BYTE[raw] * _POWER[place & (_REACH - 1)]
    hashes = mix(np.add.reduceat(value, start))
    doc = np.searchsorted(ends_of_texts, start, side="right")
    first_word = np.searchsorted(doc, np.arange(len(texts) + 1))
    return Words(data, doc, start, end, hashes, first_word)


def in_chunks(rows: Iterable[tuple], size=lambda r: len(r[-1]), limit: int = CHUNK_BYTES) -> Iterator[list[tuple]]:
    """Group rows so that each group holds about ``limit`` bytes of text, or
    one longer text whole."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by doubling."""
    done, acc, block, size = 0, None, h, 1
    while True:
        if width & size:
            if acc is None:
                acc = block
            else:
                n = len(h) - done - size + 1
                acc = acc[:max(n, 0)] * np.uint64(pow(_STEP, size, 2**64)) + block[done:done + max(n, 0)]
            done += size
        if size * 2 > width:
            return mix(acc)
        block = block[:max(len(block) - size, 0)] * np.uint64(pow(_STEP, size, 2**64)) + block[size:]
        size *= 2


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def text_batches(batches, *columns: str) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, the last column as UTF-8 bytes (null: empty)."""
    for batch in batches:
        columns_ = [batch.column(c).to_pylist() for c in columns]
        columns_[-1] = [(t or "").encode("utf-8", "surrogatepass") for t in columns_[-1]]
        yield from zip(*columns_)
