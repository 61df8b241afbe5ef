"""Finding benchmark items inside training documents.

An item counts as contained when at least 80 % of its distinct shingles of five
words occur in a document.  Items are short and documents long, so similarity
of whole sets says nothing; the search asks how much of the item is there.
Each item has a MinHash sketch: its shingles with the smallest hashes, those that
few items share first.  Items are partitioned by size, and a partition's sketches
are a few shingles longer than its largest item may miss, so a document that
contains an item always shares some with its sketch.  Only such candidates are
verified, by counting all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birdstream.llm.common import stored
from birdstream.llm.words import mixed, pieces, signed, split_words

SHINGLE = 5
MAP_BITS = 27
SEGMENT_BITS = 20
SKETCH_MARGIN = 4  # Sketch shingles that a document shares with an item it contains, at least; all that are needed of short items.


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the number of the text each belongs to.

    Words are runs of letters and digits in lower case.  A text of fewer than
    five words is one shingle; one without words has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\p{L}\p{N}]+", " ")
    words = split_words(plain)
    lengths = np.diff(words.offsets)
    keys = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    owner = words.texts()
    place = np.arange(len(keys)) - words.offsets[owner]
    grams, left = mixed(keys), lengths[owner] - place
    for k in range(1, SHINGLE):
        more = left > k
        following = np.zeros_like(keys)
        following[:-k or None] = keys[k:]
        grams = np.where(more, mixed(grams ^ following, k), grams)
    whole = (left >= SHINGLE) | (place == 0)
    return grams[whole], owner[whole]


def _owned_shingles(key: str, wanted=None):
    """Distinct shingles of each text beside its ``key``; only those in the ``wanted`` map, if given."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            grams, owner = shingles(batch.column("text"))
            if wanted is not None:
                at = grams >> np.uint64(64 - MAP_BITS)
                hit = (wanted.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                grams, owner = grams[hit], owner[hit]
            pairs = np.unique(np.stack([owner.astype(np.uint64), grams], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(pairs[:, 0].astype(np.int64))),
                                              pa.array(signed(np.ascontiguousarray(pairs[:, 1])))], [key, "gram"])

    return emit


def _segment(table: pa.Table) -> pa.Table:
    """One part of the bit map of all item shingles."""
    at = np.asarray(table["gram"]).view(np.uint64) >> np.uint64(64 - MAP_BITS)
    bits = np.zeros(1 << SEGMENT_BITS, dtype=bool)
    bits[at & np.uint64((1 << SEGMENT_BITS) - 1)] = True
    return pa.table({"segment": pa.array([int(at[0]) >> SEGMENT_BITS], pa.int32()),
                     "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


def shingle_map(grams: DataFrame) -> np.ndarray:
    """A bit map of 16 MB, whatever the number of shingles, that has a bit for each of them."""
    size = 1 << SEGMENT_BITS - 3
    bits = np.zeros(1 << MAP_BITS - 3, dtype=np.uint8)
    segment = F.shiftrightunsigned("gram", 64 - MAP_BITS + SEGMENT_BITS)
    for row in grams.groupBy(segment.alias("part")).applyInArrow(_segment, "segment int, bits binary").toLocalIterator():
        bits[row["segment"] * size:(row["segment"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bits


def sketches(grams: DataFrame, containment: float) -> DataFrame:
    """``item_id``, ``gram`` and ``needed`` for the shingles in each item's sketch.

    An item belongs to the partition of sizes up to the next power of two.  A
    document that contains the item shares at least ``needed`` of them.  A
    passage in many items stays out of their sketches where they have enough
    other shingles, so it makes no candidates of its own.
    """
    missed = lambda size: F.floor((1 - containment) * size + 1e-9)
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n")))
    length = F.least(F.col("n"), missed(largest) + SKETCH_MARGIN)
    items = grams.groupBy("gram").agg(F.floor(F.log2(F.count("*"))).alias("shared"))
    order = Window.partitionBy("item_id").orderBy("shared", F.xxhash64("gram"), "gram")
    ranked = grams.join(items, "gram").withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= length).select("item_id", "gram", (length - missed(F.col("n"))).alias("needed"))


def contained_items(documents: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``containment``.

    ``items`` has ``item_id`` and ``text``.  Rows that share an id count as one
    item or document; those without an id or words are never found.  An item of
    fewer than five words is found in texts of exactly these words.  No items
    or no documents give no rows.
    """
    kind = lambda df, name: df.schema[name].dataType.simpleString()
    found = items.where("item_id is not null").select("item_id", "text").mapInArrow(
        _owned_shingles("item_id"), f"item_id {kind(items, 'item_id')}, gram long").distinct()
    sizes = found.groupBy("item_id").agg(F.count("*").alias("n"))
    grams = stored(found.join(sizes, "item_id"), "benchmark-shingles")
    wanted = documents.sparkSession.sparkContext.broadcast(shingle_map(grams))
    hits = stored(documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _owned_shingles("doc_id", wanted), f"doc_id {kind(documents, 'doc_id')}, gram long").distinct(), "benchmark-hits")
    candidates = stored(hits.join(sketches(grams, containment), "gram").groupBy("doc_id", "item_id", "needed").count().where(
        F.col("count") >= F.col("needed")).select("doc_id", "item_id"), "benchmark-candidates")
    shared = candidates.join(grams, "item_id").join(hits, ["doc_id", "gram"]).groupBy("doc_id", "item_id").agg(
        (F.count("*") / F.first("n")).alias("containment"))
    return shared.where(F.col("containment") >= containment - 1e-9)


def without_benchmark_items(documents: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = contained_items(documents, items, containment).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
