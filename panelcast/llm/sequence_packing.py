"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: a fixed number of sequences is open at a time,
found by a bitset whose bit f is set while an open sequence has f free places.
A piece goes to the open sequence with the least sufficient space; when none
fits, a new one opens, and beyond the fixed number the fullest closes first.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.plans.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces one task packs: enough that the sequences left open at its end do not count.
PIECES_PER_TASK = 50_000


class OpenSequences:
    """The open sequences of one packing task."""

    def __init__(self, length: int, most_open: int = 256):
        self.length, self.most_open = length, most_open
        self.free_bits = 0
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_made = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of ``size`` tokens."""
        fitting = self.free_bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.n_made
            self.n_made += 1
        left = free - size
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return sequence, self.length - free


# The parts of a text that a byte-level tokenizer merges on their own, in the
# words of its usual definition but without needless steps back.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_encoders: dict[int, Callable[[str], bytes]] = {}


def _byte_letters() -> dict[str, int]:
    """Byte by the printable character that stands for it in a byte-level
    vocabulary: its own, or for bytes without one the next from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Token bytes and ids, if the tokenizer is a plain byte-level BPE whose ids
    follow the order of its merges, so that ids alone tell what to merge."""
    parsed = json.loads(definition)
    model, split = parsed["model"], parsed.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not parsed.get("normalizer") and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
    if not plain:
        return None
    letters = _byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"].get(token) for token in [*letters, *merged]]
    if None in ids or ids[256:] != sorted(set(ids[256:])) or ids[256:] and max(ids[:256]) > ids[256]:
        return None
    return {bytes(letters[c] for c in token): i for token, i in zip([*letters, *merged], ids)}


def _encoder(definition: str) -> Callable[[str], bytes]:
    """Packed ids (little-endian uint32) of a text by the given tokenizer
    definition; kept by the worker process."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        ranks = merge_ranks(definition)
        if ranks:
            encoding = tiktoken.Encoding(f"definition {key}", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
            encode = lambda text: encoding.encode_to_numpy(text, disallowed_special=()).tobytes()
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.encode_special_tokens = True
            encode = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        _encoders.clear()
        _encoders[key] = encode
    return _encoders[key]


def cut(n_ids: int, length: int) -> list[int]:
    """Piece lengths of a document: whole if it fits, else full pieces after a
    first one that takes the remainder."""
    if n_ids <= length:
        return [n_ids]
    return [n_ids % length] * (n_ids % length > 0) + [length] * (n_ids // length)


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def token_pieces(docs: DataFrame, definition: str, length: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's ids, cut into pieces of at most ``length``."""
    def run(batches):
        encode = _encoder(definition)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            out, parts = ([], [], [], [], []), []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                parts.append(ids)
                start = 0
                for piece, size in enumerate(cut(len(ids) // 4, length)):
                    for column, value in zip(out, (doc_id, piece, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]))):
                        column.append(value)
                    start += size
            # A document's pieces follow one another, so the batch's ids are cut at the running lengths.
            ends = pa.array(np.cumsum([0, *out[3]]), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))), ids],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack(docs: DataFrame, definition: str, length: int = 2048, end_id: int = 0, most_open: int = 256,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset) per
    piece: a sequence is the ``ids`` of its pieces by ``offset``.

    ``definition`` is a tokenizer's JSON. Each document is its ids and
    ``end_id``; a null text counts as empty (one piece of one token). Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    Pieces are dealt to packing tasks by hash, so a source or document with
    very many of them is spread.
    """
    pieces = materialize(token_pieces(docs, definition, length, end_id, id_column, text_column), "token_pieces")
    tasks = pieces.count() // PIECES_PER_TASK + 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    spread = pieces.select(*columns, "ids").repartition(tasks, F.xxhash64(*columns)).sortWithinPartitions(F.xxhash64("doc_id", "piece", "ids_crc32"), *columns)

    def run(batches):
        open_ = OpenSequences(length, most_open)
        task = TaskContext.get().partitionId()
        for batch in batches:
            places = [open_.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s * tasks + task for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())], [*columns, "ids", "sequence_id", "offset"])

    return spread.mapInArrow(run, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def tokenizer_definition(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()
