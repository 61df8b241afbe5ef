"""SentencePiece encoding with a unigram model, and decoding.

The best segmentation of a text is the one whose pieces have the highest sum of
log scores.  The Viterbi search finds pieces in a double-array trie.  White
space is written as a marker that starts pieces, and characters without a piece
fall back to one piece for each of their bytes.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from birdstream.llm.segments import Encoder, cut
from birdstream.llm.words import pieces

MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def double_array(keys: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """``base``, ``check`` and ``value`` of a trie: state s goes by byte c to base[s] + c + 1 if check there is s."""
    children: dict[bytes, set[int]] = {b"": set()}
    for key in keys:
        for i in range(len(key)):
            children.setdefault(key[:i], set()).add(key[i])
    base, check, value = [0], [0], [-1]
    states, free, tail = [(b"", 0)], 258, 0
    for prefix, state in states:
        value[state] = keys.get(prefix, -1)
        codes = sorted(children.get(prefix, ()))
        if not codes:
            continue
        while free < len(check) and check[free] >= 0:
            free += 1
        # Single children fill gaps; broader nodes go to the open end, where there is room.
        at = free - codes[0] - 1 if len(codes) == 1 else tail
        while any(at + c + 1 < len(check) and check[at + c + 1] >= 0 for c in codes):
            at += 1
        tail = max(tail, at + 1) if len(codes) > 1 else tail
        for slots, empty in ((base, 0), (check, -1), (value, -1)):
            slots.extend([empty] * (at + 258 - len(slots)))
        base[state] = at
        for c in codes:
            check[at + c + 1] = state
            states.append((prefix + bytes([c]), at + c + 1))
    # Any state can be followed by any byte without leaving the arrays.
    for slots, empty in ((base, 0), (check, -1), (value, -1)):
        slots.extend([empty] * 258)
    return base, check, value


class UnigramModel:
    """Pieces with log scores, in the order of their ids; made to be broadcast."""

    def __init__(self, names: list[str], scores: list[float], byte_ids: list[int], searchable: list[bool]):
        self.scores, self.byte_ids = scores, byte_ids
        self.trie = double_array({n.encode(): i for i, n in enumerate(names) if searchable[i] and n})
        self.longest = max((len(n.encode()) for n, ok in zip(names, searchable) if ok), default=0)
        self.unknown = min((s for s, ok in zip(scores, searchable) if ok), default=0.0) - UNKNOWN_PENALTY
        base, check, value = self.trie
        # For the search: the first child's place, and the score of the piece that ends in a state.
        self.steps = [b + 1 for b in base], check, value, [scores[v] if v >= 0 else -math.inf for v in value]
        surfaces = [n.encode() if ok else b"" for n, ok in zip(names, searchable)]
        for value, i in enumerate(byte_ids):
            surfaces[i] = bytes([value])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.separable = not any(MARKER in n.lstrip(MARKER) or "\n" in n for n, ok in zip(names, searchable) if ok)

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation; of equally good ones, that with the longest last piece."""
        data = text.encode("utf-8", "surrogatepass")
        first, check, value, score = self.steps
        size, low = len(data), -math.inf
        best, origin, chosen = [low] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            so_far = best[start]
            if so_far == low:
                continue
            state, end = 0, start
            for byte in data[start:start + self.longest]:
                following = first[state] + byte
                if check[following] != state:
                    break
                state, end = following, end + 1
                total = so_far + score[state]
                if total > best[end]:
                    best[end], origin[end], chosen[end] = total, start, value[state]
            single = start + 1
            while single < size and data[single] & 0xC0 == 0x80:
                single += 1
            if so_far + self.unknown > best[single]:
                best[single], origin[single], chosen[single] = so_far + self.unknown, start, -1
        ids, end = [], size
        while end:
            start, piece = origin[end], chosen[end]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(data[start:end])])
            end = start
        return ids[::-1]

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The texts of some lists of ids, without the space that encoding puts in front; null for null."""
        spelled = pa.ListArray.from_arrays(lists.offsets, self.surfaces.take(lists.values))
        texts = [t.decode("utf-8", "replace").replace(MARKER, " ").removeprefix(" ")
                 for t in pc.binary_join(spelled, b"").to_pylist()]
        return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids, see :meth:`decode_all`."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


def load_model(path: str) -> UnigramModel:
    """Read a SentencePiece model file with byte pieces.

    Where its scores are whole numbers, they are ranks, as BPE training writes
    them.  Pieces then get log probabilities by Zipf's law: -ln(r + 1) less a
    constant for the piece of rank r, counted from 0.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    scores = [model.get_score(i) for i in ids]
    if all(s <= 0 and s == int(s) for s, ok in zip(scores, usable) if ok):
        ranked = sorted((i for i in ids if usable[i]), key=lambda i: (-scores[i], i))
        total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
        scores = [0.0] * len(names)
        for rank, i in enumerate(ranked):
            scores[i] = -math.log(rank + 1) - total
    return UnigramModel(names, scores, [names.index(f"<0x{b:02X}>") for b in range(256)], usable)


_latest: dict[str, object] = {}


def _encoder(model: UnigramModel) -> Encoder:
    """One encoder for each worker and model, so later tasks find what earlier ones encoded."""
    if _latest.get("model") is not model:
        _latest.clear()
        _latest.update(model=model, encoder=Encoder(
            lambda parts: [array("i", model.segment(p.replace(" ", MARKER))).tobytes() for p in parts], max_parts=600_000))
    return _latest["encoder"]


def _encoded_batches(batches: Iterator[pa.RecordBatch], model: UnigramModel) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``text`` and ``pieces`` of batches with the first two."""
    encoder = _encoder(model)
    places = re.compile(f"(?<=[^ {MARKER}])(?=[ {MARKER}])|(?=\n)" if model.separable else r"(?!)")
    uneven = f"  |{MARKER}" if model.separable else ""
    for batch in pieces(batches, max_bytes=4 << 20):
        spaced = pa.array([f" {t}" if t else "" for t in batch.column("text").to_pylist()], pa.large_string())
        ids, offsets = encoder.ids(cut(spaced, " \n" if model.separable else "", uneven, places))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text"),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], ["doc_id", "text", "pieces"])


def encoded(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """``doc_id``, ``text`` and ``pieces`` (ids) of every document.

    Spaces, also one in front of the text, become markers; all else is encoded
    as it stands.  Null and empty texts have no pieces; repeated rows are
    encoded alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded_batches(batches, shared.value), f"doc_id {kind}, text string, pieces array<int>")


def decoded(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``decoded``, the text of ``pieces``.

    It equals the text, but for marker characters in it, which become spaces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", shared.value.decode_all(batch.column("pieces")))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(decode, f"{fields}, decoded string")


def encoded_and_checked(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces``, and whether they decode to the text (``round_trip``).

    Each batch is decoded where it was encoded, so texts travel to the workers once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_model(model_path))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded_batches(batches, shared.value):
            ids, text = batch.column("pieces"), pc.fill_null(batch.column("text"), "")
            same = pc.equal(shared.value.decode_all(ids), pc.replace_substring(text, MARKER, " "))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), ids, same],
                                             ["doc_id", "n_pieces", "pieces", "round_trip"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        check, f"doc_id {kind}, n_pieces long, pieces array<int>, round_trip boolean")
