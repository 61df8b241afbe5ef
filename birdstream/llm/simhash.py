"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Texts with few differing fingerprint bits are linked, and linked texts form
components.  Two fingerprints with at most four differing bits have a half with
at most two.  So each fingerprint is filed under both halves and under all
halves one bit away: two halves that differ in up to two bits then meet under a
common key.  Under each key the complete distances are verified.  Keys are 32
bits wide, so texts rarely meet there by chance, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import join_in_parts, part_of, parts_held, stored
from birdstream.llm.components import connected_components

SEED = 42
HALF = 32
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(len(block), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def _linked(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits``, at most one for each value.

    Every value found is struck off before the next comparison, so a crowd of
    near copies costs little more than one pass.
    """
    links, rest = [], values
    while len(rest):
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_bits
            waiting.extend(rest[near])
            links.extend((root, v) for v in rest[near])
            rest = rest[~near]
    return links


def _verify(max_bits: int):
    """Verify the distances under each key; rows arrive sorted by key."""
    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        size = np.repeat(sizes, sizes)
        found = [np.empty((0, 2), np.uint64)]
        for step in range(1, SMALL_GROUP):
            a, b = values[:-step], values[step:]
            near = (keys[:-step] == keys[step:]) & (size[:-step] <= SMALL_GROUP) & (np.bitwise_count(a ^ b) <= max_bits)
            found.append(np.stack([a[near], b[near]], axis=1))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            found.append(np.array(_linked(values[starts[k]:starts[k] + sizes[k]], max_bits), np.uint64).reshape(-1, 2))
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = np.asarray(batch.column("key")), np.asarray(batch.column("fingerprint")).view(np.uint64)
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if last or held and len(keys) and held[-1][0][-1] != keys[0]:
                held.append((keys[:last], values[:last]))
                yield links(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[last:], values[last:]))
        if held and sum(len(k) for k, _ in held):
            yield links(*map(np.concatenate, zip(*held)))

    return verify


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct ``fingerprint`` values within ``max_bits`` (up to five) of each other.

    They connect all that is near, without listing every pair of a group.  A
    task holds the fingerprints under one key at a time: distinct values that
    nearly agree in half their bits.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("keys one bit away find distances up to five")
    value = F.col("fingerprint")
    halves = F.array(F.shiftrightunsigned(value, HALF), value.bitwiseAND((1 << HALF) - 1).bitwiseOR(1 << HALF))
    masks = F.array(*[F.lit(m).cast("long") for m in (0, *(1 << b for b in range(HALF)))])
    keys = F.flatten(F.transform(halves, lambda half: F.transform(masks, lambda mask: half.bitwiseXOR(mask))))
    filed = distinct.select(F.explode(keys).alias("key"), "fingerprint")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(_verify(max_bits), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, its own included.  Null and empty texts have
    fingerprint zero and are linked like any other; documents without an id
    link others but do not name a component.  Repeated rows are kept.  Large
    groups, of exact copies too, are spread over tasks.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    copies = F.min("doc_id").alias("first"), parts_held(part_of("doc_id")).alias("parts")
    distinct = stored(prints.groupBy("fingerprint").agg(*copies), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.col("parts").alias("copies"), F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"), parts_held(part_of("fingerprint")).alias("parts"))
    named = join_in_parts(rooted, names, "root", part_of("fingerprint")).select(
        "fingerprint", "component_id", F.col("copies").alias("parts"))
    return join_in_parts(prints, named, "fingerprint", part_of("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    copies = near_duplicates(documents, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
