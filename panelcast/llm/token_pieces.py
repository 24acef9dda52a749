"""Splitting text into parts that a byte-level tokenizer encodes on their own,
so that the ids of a part seen before are looked up instead of computed."""

from __future__ import annotations

import re

# One space between two non-space characters always starts a new token, so
# the parts between such spaces have the same ids in any text. Other white
# space (runs, or at either end) can span parts; such texts are not cut.
_UNCUT = re.compile(r"\s\s|^\s|\s$")


class PartIds(dict):
    """Packed ids (little-endian uint32) of text parts, each with the space
    before it. ``encode`` turns one string into packed ids. At most ``limit``
    parts are remembered; beyond that the memory starts anew."""

    def __init__(self, encode, limit: int = 700_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.encode(" " + part)
        if len(part) <= 64:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if _UNCUT.search(text):
            return self.encode(text) if text else b""
        first, *rest = text.split(" ")
        return b"".join([self.encode(first) if first else b"", *map(self.__getitem__, rest)])
