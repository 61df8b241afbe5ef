"""Which tokens of two tokenizers stand for the same stretch of text.

Tokens overlap where their byte ranges do, and overlapping tokens belong to one
group.  Every token points to the overlapping token that reaches farthest
right.  Following these pointers, and doubling the steps each time, leads every
token to the last one of its group, which names the group.  All tokens of many
texts jump at once.

Both tokenizers break at most spaces, so texts are aligned in the parts between
them, and each distinct part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import stored
from birdstream.llm.token_files import PartEncoder, parts_of
from birdstream.llm.words import pieces

MARKER = "▁"
TOGETHER = 20_000  # Parts aligned at once.
LINK_BYTES = 2 << 20  # Links held at once.


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones are themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Tokens:
    """Ids of the tokens of some parts, where each part's begin, and the bytes each id stands for."""

    ids: np.ndarray
    offsets: np.ndarray
    surfaces: pa.Array

    def texts(self) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(self.offsets.astype(np.int32)), self.surfaces.take(pa.array(self.ids))), b"")

    def kept(self, parts: np.ndarray) -> Tokens:
        """The tokens of the parts marked true."""
        sizes = np.diff(self.offsets)
        return Tokens(self.ids[np.repeat(parts, sizes)], np.concatenate([[0], np.cumsum(sizes[parts])]), self.surfaces)

    def ends(self) -> np.ndarray:
        """Where each token ends in the joined bytes of all parts."""
        return np.cumsum(np.asarray(pc.binary_length(self.surfaces), dtype=np.int64)[self.ids])


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), for texts in parts that start with white space."""

    def __init__(self, byte_bpe: str, pieces_model: str):
        from sentencepiece import SentencePieceProcessor

        self.first = PartEncoder(byte_bpe)
        self.first.tokenizer.encode_special_tokens = True  # Their strings inside a text are plain text.
        letters, names = byte_letters(), [b""] * len(self.first.sizes)
        for token, i in self.first.tokenizer.get_vocab(with_added_tokens=False).items():
            names[i] = bytes(letters[c] for c in token if c in letters)
        self.first_surfaces = pa.array(names, pa.binary())
        self.second = SentencePieceProcessor(model_file=pieces_model)
        ids = range(self.second.get_piece_size())
        spelled = [self.second.id_to_piece(i) for i in ids]
        self.second_surfaces = pa.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARKER, " ").encode()
                                         for i, p in zip(ids, spelled)], pa.binary())
        if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in spelled):
            raise ValueError("pieces that go on after a space or line feed cannot be aligned in parts")

    def encode(self, parts: list[str]) -> tuple[Tokens, Tokens]:
        raw = self.first(parts)
        firsts = Tokens(np.frombuffer(b"".join(raw), np.int32), np.cumsum([0, *map(len, raw)]) // 4, self.first_surfaces)
        # The model puts a space in front itself; before a line feed it is a piece of its own, and not in the text.
        spaced = [p[0] == " " for p in parts]
        lists = self.second.encode([p[1:] if s else p for p, s in zip(parts, spaced)], num_threads=1)
        lists = [x if s else x[1:] for x, s in zip(lists, spaced)]
        offsets = np.cumsum([0, *map(len, lists)])
        return firsts, Tokens(np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets, self.second_surfaces)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token, those of A and then those of B, the number of its group's last token (one of B).

    Both cover the same bytes without gaps; ends are positions in them.
    """
    a_starts, b_starts = (np.concatenate([[0], ends[:-1]])[:len(ends)] for ends in (a_ends, b_ends))
    from_a = len(a_ends) + np.searchsorted(b_starts, a_ends) - 1
    right = np.searchsorted(a_starts, b_ends) - 1
    from_b = np.where(a_ends[right] > b_ends, right, len(a_ends) + np.arange(len(b_ends)))
    successor = np.concatenate([from_a, from_b])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return successor
        successor = farther


def _listed(ids: np.ndarray, first_of_group: np.ndarray) -> pa.Array:
    """The ids of each group as text, joined with commas."""
    offsets = pa.array(np.append(first_of_group, len(ids)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ",")


Aligned = tuple[int, int, str | None, bytes]


def align(parts: list[str], tokenizers: Tokenizers) -> list[Aligned]:
    """For each part the number of tokens of A and of B, its groups as text, and its links.

    A link is an A and a B token that end together: A's id in the upper 32
    bits, B's in the lower.  Groups are None where tokens do not spell the part.
    """
    a, b = tokenizers.encode(parts)
    wanted = pa.array([p.encode() for p in parts], pa.binary())
    whole = np.asarray(pc.and_(pc.equal(a.texts(), wanted), pc.equal(b.texts(), wanted))).astype(bool)
    a, b = a.kept(whole), b.kept(whole)
    if not len(a.ids):
        return [(0, 0, None, b"")] * len(parts)
    last = last_of_group(a.ends(), b.ends())
    of_a, of_b = last[:len(a.ids)], last[len(a.ids):]
    new_a, new_b = (np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) for x in (of_a, of_b))
    groups = pc.binary_join_element_wise(_listed(a.ids, new_a), _listed(b.ids, new_b), "|")
    links = a.ids[np.append(new_a[1:], len(a.ids)) - 1].astype(np.int64) << 32 | b.ids[of_b[new_b] - len(a.ids)]
    first = np.searchsorted(new_a, a.offsets)
    texts = iter(pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), groups), ";").to_pylist())
    raw, ends, n_a, n_b = links.tobytes(), iter((8 * first).tolist()), iter(np.diff(a.offsets).tolist()), iter(np.diff(b.offsets).tolist())
    start, out = next(ends), []
    for ok in whole.tolist():
        if not ok:
            out.append((0, 0, None, b""))
            continue
        end = next(ends)
        out.append((next(n_a), next(n_b), next(texts), raw[start:end]))
        start = end
    return out


class Aligner:
    """Aligns texts; remembers up to ``max_parts`` aligned parts."""

    def __init__(self, tokenizers: Tokenizers, max_parts: int = 200_000):
        self.tokenizers, self.max_parts, self.known = tokenizers, max_parts, {}

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every text; zeros and null where tokens do not spell it."""
        spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
        words = parts_of(spaced)
        parts = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        missing = [p for p in parts if p not in self.known]
        if len(self.known) + len(missing) > self.max_parts:
            self.known, missing = {}, parts
        for k in range(0, len(missing), TOGETHER):
            some = missing[k:k + TOGETHER]
            self.known.update(zip(some, align(some, self.tokenizers)))
        n_a, n_b, groups, links = zip(*(self.known[p] for p in parts)) if parts else ((), (), (), ())
        groups = pa.array(groups, pa.large_string()).take(pa.array(words.codes))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(words.offsets.astype(np.int32)), groups), pa.scalar(";", pa.large_string()))
        spelled = pc.and_(joined.is_valid(), pa.array(np.diff(words.offsets) > 0))
        ok = np.asarray(spelled).astype(bool)
        total = lambda n: np.diff(np.concatenate([[0], np.cumsum(np.array(n, np.int64)[words.codes])])[words.offsets]) * ok
        sizes = np.fromiter(map(len, links), np.int64, len(links)) // 8
        flat, firsts, n = np.frombuffer(b"".join(links), np.int64), np.cumsum(sizes) - sizes, sizes[words.codes]
        n = n * np.repeat(ok, np.diff(words.offsets))
        ends = np.concatenate([[0], np.cumsum(n)])
        held = flat[np.repeat(firsts[words.codes] - ends[:-1], n) + np.arange(ends[-1])]
        bounds = ends[words.offsets]
        values = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(8 * bounds), pa.py_buffer(held)])
        return [pa.array(total(n_a)), pa.array(total(n_b)), pa.array(np.diff(bounds)), pc.if_else(spelled, joined, None).cast(pa.string()),
                values.cast(pa.binary())]


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, pieces_model: str) -> Aligner:
    """One for each worker, so later tasks find what earlier ones aligned."""
    return Aligner(Tokenizers(byte_bpe, pieces_model))


def alignments(documents: DataFrame, byte_bpe: str, pieces_model: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every document.

    Both tokenizers read a space and the text.  ``groups`` lists the groups as
    ``a1,a2|b1;a3|b2`` (ids of A and B), ``links`` the tokens that end together:
    64-bit integers with A's id in the upper 32 bits and B's in the lower.  Null and empty texts, and
    those that either tokenizer does not spell byte for byte, have no tokens:
    ``groups`` is null.  Repeated rows are aligned alike.
    """
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, pieces_model)
        for batch in pieces(batches, max_bytes=1 << 20):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *aligner(batch.column("text"))],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align_batches, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def _numbers(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of all texts of a batch, and where each text's begin."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(links), dtype=np.int64) // 8)])
    return np.frombuffer(b"".join(links.to_numpy(zero_copy_only=False)), np.int64), ends


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in all documents (``link``, ``n``), and whether no other A id is linked more often to its B id (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "links", 4 * LINK_BYTES):
            links, n = np.unique(_numbers(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n.astype(np.int64))], ["link", "n"])

    counts = stored(aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    second = F.col("link").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.withColumn("second", second).join(most, "second").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, max_common: int = 1 << 20) -> DataFrame:
    """Documents of :func:`alignments` with sums over their links in place of ``links``.

    ``n_links`` counts them, ``n_best`` those whose B id has no commoner link,
    and ``count_sum`` adds up how often each occurs in all documents.  The
    ``max_common`` commonest links at most are sent to the workers; the others,
    which no document can hold often, are looked up by a join.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(link_counts(aligned), "judged-links")
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    least = next(lv for lv in range(65) if sum(n for at, n in sizes.items() if at >= lv) <= max_common)
    table = counts.where(F.col("n") >= float(2 ** least)).orderBy("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([np.asarray(table[c]) for c in ("link", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in pieces(batches, "links", LINK_BYTES):
            links, ends = _numbers(batch.column("links"))
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(np.where(found, x[at] if len(x) else 0, 0).astype(np.int64))])[ends])
            rare = np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(ends)), pa.array(total(best)), pa.array(total(n)),
                                              pa.ListArray.from_arrays(pa.array(rare), pa.array(links[~found]))],
                                             ["row", "n_links", "common_best", "common_sum", "rare"])

    sums = stored(aligned.select("row", "links").mapInArrow(
        look_up, "row long, n_links long, common_best long, common_sum long, rare array<long>"), "link-sums")
    rare = sums.select("row", F.explode("rare").alias("link")).join(counts, "link").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("rare_best"), F.sum("n").alias("rare_sum"))
    added = lambda name: (F.col(f"common_{name}") + F.coalesce(f"rare_{name}", F.lit(0))).cast("long")
    judged = sums.drop("rare").join(rare, "row", "left").select(
        "row", "n_links", added("best").alias("n_best"), added("sum").alias("count_sum"))
    return aligned.drop("links").join(judged, "row").drop("row")
