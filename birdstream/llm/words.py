"""Words of Arrow text columns as arrays of numbers, for work inside tasks.

Words are runs of characters other than ASCII white space.  They are hashed to
64 bits once for each distinct word of a batch; everything after that is
arithmetic on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 16 << 20


@dataclass
class Words:
    """The words of some texts: ``codes`` index ``vocabulary``; text i has those from ``offsets[i]`` to ``offsets[i+1]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> Words:
    """The words of every text; nulls have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    parts, ends = lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
    word = np.asarray(pc.not_equal(parts, "")).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(word)])[ends]
    encoded = parts.filter(pa.array(word)).dictionary_encode()
    return Words(np.asarray(encoded.indices), offsets, encoded.dictionary)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in each hold at most ``max_bytes``, or are a single one."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        parts = np.cumsum(sizes) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def mixed(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """A second hash of 64-bit hashes (the finaliser of SplitMix64)."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(keys: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return keys.view(np.int64)
