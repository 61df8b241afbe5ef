"""Token ids of a corpus in compressed files: canonical Huffman codes of limited length.

Files are Parquet, so any store that Spark reaches can hold them.  ``codebook``
has the code length of every id; canonical codes follow from the lengths.
``blocks`` has runs of documents in ascending order of their ids: document ids,
token counts, the packed codes, and the bit offset of every 256th token, from
each of which decoding can start on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdstream.llm.segments import Encoder, cut
from birdstream.llm.words import Words, pieces
from birdstream.session import run_dir

CHECKPOINT = 256
BLOCK_TOKENS = 1 << 18
BLOCKS = "part int, block int, doc_ids array<{kind}>, counts array<long>, codes binary, checkpoints array<long>"
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


class PartEncoder:
    """Encodes parts of texts with a byte-level BPE tokenizer, many in one call.

    Parts that start with one white-space character, and have none next to it
    or at their end, keep their ids when they are joined.  The bytes of the ids
    tell where each part ends.
    """

    JOINABLE = re.compile(r"[ \n]\S(?:.*\S)?", re.DOTALL)

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    def __call__(self, parts: list[str], together: int = 200) -> list[bytes]:
        joinable = [self.JOINABLE.fullmatch(p) is not None for p in parts]
        joined = list(compress(parts, joinable))
        lengths = np.fromiter(map(len, map(str.encode, joined)), np.int64, len(joined))
        found: list[bytes] = []
        for k in range(0, len(joined), together):
            text = "".join(joined[k:k + together])
            if any(s in text for s in self.special):
                found.extend(self.ids(p).tobytes() for p in joined[k:k + together])
                continue
            ids = self.ids(text)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths[k:k + together])) + 1
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            found.extend(map(raw.__getitem__, map(slice, [0, *ends], ends)))
        following = iter(found)
        return [next(following) if ok else self.ids(p).tobytes() for p, ok in zip(parts, joinable)]


def parts_of(texts: pa.Array) -> Words:
    """Texts cut before single spaces and line feeds between characters that are no white space.

    The split patterns of byte-level BPE tokenizers always break there.
    """
    return cut(texts, " \n", f"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]$", re.compile(r"(?<=\S)(?=[ \n]\S)"))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for each worker, so later tasks find what earlier ones encoded."""
    return Encoder(PartEncoder(path))


def id_type(tokenizer: str) -> str:
    """The smallest NumPy type that holds every id of a tokenizer file."""
    return "<u2" if len(PartEncoder(tokenizer).sizes) <= 1 << 16 else "<u4"


def tokenized(documents: DataFrame, tokenizer: str, end_id: int, kind_of_id: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (bytes of type ``kind_of_id``) of every text, with ``end_id`` after each.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library.  Texts are
    encoded in parts, see :func:`parts_of`.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in pieces(batches, max_bytes=4 << 20):
            ids, offsets = encoder.ids(parts_of(batch.column("text")))
            ids = np.insert(ids.astype(kind_of_id), offsets[1:], end_id)
            ends = ids.itemsize * (offsets + np.arange(len(offsets)))
            values = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values.cast(pa.binary())], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def count_ids(tokens: DataFrame, kind_of_id: str) -> dict[int, int]:
    """How often each id occurs in the corpus; at most one row for each id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind_of_id), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return {r["id"]: r["n"] for r in rows}


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with no code over ``limit`` bits (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError("too many ids for this code length")
    order = np.argsort(counts, kind="stable")
    leaves, packages, is_leaf = counts[order], np.empty(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < n)
        merged = merged[rank][:len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * (n - 1)
    for level in reversed(is_leaf):
        chosen = int(level[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class Codebook:
    """Canonical codes: shorter first, ids in ascending order within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        steps = np.left_shift(1, self.width - self.lengths)
        self.codes = (np.cumsum(steps) - steps) >> (self.width - self.lengths)
        self.table = np.repeat(np.arange(len(ids)), steps)
        self.place = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int64)
        self.place[self.ids] = np.arange(len(ids))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed codes, highest bit first, and the bit offset of every checkpoint."""
        at = self.place[ids]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        shifted = self.codes[at].astype(np.uint64) << (64 - lengths - (starts & 31)).astype(np.uint64)
        words, size = starts >> 5, (int(ends[-1]) >> 5) + 2 if len(ids) else 0
        packed = np.bincount(words, (shifted >> np.uint64(32)).astype(float), size)
        packed += np.bincount(words + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), size)
        return packed.astype(">u4").tobytes(), starts[::CHECKPOINT]

    def decode(self, codes: bytes, checkpoints: np.ndarray, total: int) -> np.ndarray:
        """``total`` ids, decoded from all checkpoints side by side, one table lookup for each id."""
        raw = np.frombuffer(codes + bytes(8), np.uint8).astype(np.int64)
        window = raw[:-4] << 32 | raw[1:-3] << 24 | raw[2:-2] << 16 | raw[3:-1] << 8 | raw[4:]
        out = np.zeros((CHECKPOINT, len(checkpoints)), dtype=np.int64)
        at, mask = np.array(checkpoints, dtype=np.int64), (1 << self.width) - 1
        last = len(codes) * 8
        for k in range(CHECKPOINT):
            found = self.table[np.minimum(window[at >> 3] >> (40 - self.width - (at & 7)) & mask, len(self.table) - 1)]
            out[k] = found
            at = np.minimum(at + self.lengths[found], last)
        return self.ids[out.T.ravel()[:total]]


def write_tokens(tokens: DataFrame, path: str, kind_of_id: str = "<u4", parts: int | None = None, limit: int = 16) -> None:
    """Write ``doc_id`` and ``ids`` (bytes of type ``kind_of_id``) to a new folder ``path``, in ascending order of ``doc_id`` (nulls first).

    Codes come from the counts of the whole corpus and have at most ``limit``
    bits, or as many as the number of ids needs.
    """
    spark = tokens.sparkSession
    counts = count_ids(tokens, kind_of_id)
    ids = np.array(sorted(counts), dtype=np.int64)
    lengths = code_lengths(np.array([counts[i] for i in ids.tolist()], dtype=np.int64), max(limit, len(ids).bit_length()))
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{path}/codebook")
    book = spark.sparkContext.broadcast(Codebook(ids, lengths))
    kind = tokens.schema["doc_id"].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        size_of_id = np.dtype(kind_of_id).itemsize
        part, number, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            codes, checkpoints = book.value.encode(np.frombuffer(b"".join(texts), kind_of_id))
            row = {"part": part, "block": number, "doc_ids": doc_ids, "counts": [len(t) // size_of_id for t in texts],
                   "codes": codes, "checkpoints": checkpoints}
            return pa.RecordBatch.from_arrays([pa.array([v], schema.field(k).type) for k, v in row.items()], schema=schema)

        for batch in batches:
            schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                                ("counts", pa.list_(pa.int64())), ("codes", pa.binary()), ("checkpoints", pa.list_(pa.int64()))])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text) // size_of_id
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield block()

    ordered = tokens.repartitionByRange(*([parts] if parts else []), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS.format(kind=kind.simpleString())).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (unsigned 32-bit, little-endian)."""
    table = spark.read.parquet(f"{path}/codebook").toArrow()
    book = spark.sparkContext.broadcast(Codebook(np.asarray(table["id"]), np.asarray(table["length"])))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before().orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.select("part", "block", F.coalesce(F.sum("n").over(before("part").orderBy("block")), F.lit(0)).alias("start"))
    placed = blocks.join(starts.join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start")),
                         ["part", "block"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, counts = batch.column("doc_ids")[i].values, np.asarray(batch.column("counts")[i].values)
                ends = np.concatenate([[0], np.cumsum(counts)])
                ids = book.value.decode(batch.column("codes")[i].as_py(), np.asarray(batch.column("checkpoints")[i].values),
                                        int(ends[-1])).astype("<u4").tobytes()
                values = [ids[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ends[:-1] + batch.column("start")[i].as_py()),
                                                  pa.array(counts), pa.array(values, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("doc_ids", "counts", "codes", "checkpoints", "start").mapInArrow(
        decode, f"doc_id {kind}, start long, n_tokens long, ids binary")


def encode_corpus(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Encode all texts, write them to a new token folder, and read it back as :func:`read_tokens` does.

    Null and empty texts consist of the end alone.  Repeated rows are written
    each.  An empty table gives an empty folder and no rows.
    """
    spark = documents.sparkSession
    work = run_dir(spark, "tokens")
    kind_of_id = id_type(tokenizer)
    tokenized(documents, tokenizer, end_id, kind_of_id).write.option("compression", "zstd").parquet(f"{work}/ids")
    write_tokens(spark.read.parquet(f"{work}/ids"), f"{work}/coded", kind_of_id)
    return read_tokens(spark, f"{work}/coded")
