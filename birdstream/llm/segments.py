"""Encoding texts part by part, each distinct part once.

A tokenizer that never joins characters across certain places can encode the
parts between them on their own.  Parts repeat, so they are encoded once and
their ids are put together with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from birdstream.llm.words import Words


def cut(texts: pa.Array, before: str, uneven: str, places: re.Pattern) -> Words:
    """Cut texts at ``places``, a pattern of empty matches.

    In most texts these are the places before each character of ``before``;
    only texts that match ``uneven`` are searched for ``places``.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    mark = next(m for m in map(chr, range(0xFDD0, 0x110000)) if not pc.any(pc.match_substring(texts, m)).as_py())
    odd = pc.match_substring_regex(texts, uneven)
    marked = texts
    for c in before:
        marked = pc.replace_substring(marked, c, mark + c)
    if pc.any(odd).as_py():
        searched = pa.array([mark.join(places.split(t)) for t in texts.filter(odd).to_pylist()], pa.large_string())
        marked = pc.replace_with_mask(marked, odd, searched)
    lists = pc.split_pattern(marked, mark)
    parts, ends = lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
    filled = np.asarray(pc.not_equal(parts, "")).astype(bool)
    encoded = parts.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(encoded.indices), np.concatenate([[0], np.cumsum(filled)])[ends], encoded.dictionary)


class Encoder:
    """Encodes cut texts; remembers up to ``max_parts`` encoded parts.

    ``encode`` turns parts into their ids, each as the bytes of 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_parts: int = 800_000):
        self.encode, self.max_parts, self.known = encode, max_parts, {}

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets at which each text's begin."""
        parts = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        missing = [p for p in parts if p not in self.known]
        if len(self.known) + len(missing) > self.max_parts:
            self.known, missing = {}, parts
        self.known.update(zip(missing, self.encode(missing)))
        per_part = [self.known[p] for p in parts]
        sizes = np.fromiter(map(len, per_part), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(per_part), np.int32)
        firsts, n = np.cumsum(sizes) - sizes, sizes[words.codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        return flat[np.repeat(firsts[words.codes] - ends[:-1], n) + np.arange(ends[-1])], ends[words.offsets]
