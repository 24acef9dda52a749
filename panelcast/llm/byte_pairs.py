"""Byte-level BPE: texts to token ids by a merge-rank table, and back.

The pairs of neighbouring parts of a word are leaves of a segment tree whose
inner nodes hold the smallest (rank, position), so the root has the leftmost
pair of lowest rank. A merge changes three leaves, each in logarithmic time;
a word of n bytes takes O(n log n) however long it is. Nodes have ``FAN_OUT``
children, so the tree of a usual word is its root alone.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.token_pieces import PartIds

RANKS_FILE = "byte_bpe_50k.tiktoken"
FAN_OUT = 16
# How the vocabulary's tokenizer cuts a text before merging; white space is
# the Unicode property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the lowest-ranked neighbouring pair, leftmost first,
    is merged until no pair of parts is in ``ranks``."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    none = 1 << 62
    rank = ranks.get
    leaves = [none if (r := rank(word[i:i + 2])) is None else r * n + i for i in range(n)]
    leaves[-1] = none
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    root = levels[-1]
    inner = list(zip(levels, levels[1:]))
    after = list(range(1, n + 2))      # start of the part after the one at i
    before = list(range(-1, n))        # start of the part before it

    def update(i: int) -> None:
        for below, above in inner:
            i //= FAN_OUT
            above[i] = min(below[i * FAN_OUT:(i + 1) * FAN_OUT])

    while (lowest := min(root)) != none:
        left = lowest % n
        gone = after[left]
        end = after[left] = after[gone]
        leaves[left] = leaves[gone] = none
        if end < n:
            before[end] = left
            r = rank(word[left:after[end]])
            if r is not None:
                leaves[left] = r * n + left
        if left:
            p = before[left]
            r = rank(word[p:end])
            leaves[p] = none if r is None else r * n + p
        if inner:
            update(left)
            update(gone)
            if left:
                update(p)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes texts to packed ids (little-endian uint32) and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        self.parts = PartIds(self._encode)

    def _encode(self, text: str) -> bytes:
        known, out = self.words, []
        for word in self.split(text):
            ids = known.get(word)
            if ids is None:
                ids = np.array(merge(word.encode("utf-8", "surrogatepass"), self.ranks), dtype="<u4").tobytes()
                if len(known) >= 300_000:
                    known.clear()
                if len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        return self.parts.ids(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


# A worker process keeps its codec, and the words it knows, between tasks.
_codecs: dict[str, BytePairCodec] = {}


def token_ids(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
              digest_only: bool = False) -> DataFrame:
    """(doc_id, ids array<int>, decoded binary) of every row's whole text.

    A null text counts as empty and gives no ids; repeated rows give repeated
    results; an empty table gives no rows; other columns are not read. With
    ``digest_only`` the ids and the decoded bytes are replaced by their number
    and SHA-256, so that long texts need not leave the task twice.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def run(batches):
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = BytePairCodec(table.value)
        codec = _codecs[key]
        for batch in batches:
            packed = [codec.encode(t.as_py() or "") for t in batch.column("text")]
            if digest_only:
                columns = [pa.array([len(p) // 4 for p in packed], pa.int64()),
                           pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                           pa.array([hashlib.sha256(codec.decode(p)).hexdigest() for p in packed])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                ids = pa.array([np.frombuffer(p, dtype="<i4") for p in packed], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array([codec.decode(p) for p in packed], pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    schema = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digest_only
              else "doc_id long, ids array<int>, decoded binary")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    return load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
