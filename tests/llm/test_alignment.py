"""Token alignment against plain loops over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from birdstream.llm import alignment

# Made up for the test: blanks, odd spaces, special strings as plain text, markers, a long text and a word the models share.
TEXTS = [None, "", " ", "plain words here", "two  spaces\n\nand lines\r\n\tand tabs ", "\nfirst a line feed", "<|endoftext|> <s> </s> <0x0A>",
         "a ▁ marker", "漢字と仮名 é é    x", "\x00 zero", "plain words here", "internationalisation " * 30, "end\n"]


def plain_alignment(text, first, second):
    """Groups and links of one text, from the ends of its tokens."""
    if not text:
        return [], [], [], []
    from_letters = alignment.byte_letters()
    spaced = f" {text}"
    ids_a = first.encode(spaced, add_special_tokens=False).ids
    ids_b = second.encode(text)
    bytes_a = [bytes(from_letters[c] for c in first.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(bytes_a) != spaced.encode() or b"".join(bytes_b) != spaced.encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
    both = sorted(set(ends_a) & set(ends_b))
    groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
                      for start, end in zip([0, *both], both))
    links = [(dict(zip(ends_a, ids_a))[e], dict(zip(ends_b, ids_b))[e]) for e in both]
    return ids_a, ids_b, groups, links


@pytest.mark.parametrize("max_common", [1 << 20, 5, 0])
def test_groups_and_counts_equal_plain_loops(spark, max_common):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    expected = {i: plain_alignment(t, first, second) for i, t in enumerate(TEXTS)}
    counts = Counter(link for *_, links in expected.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    aligned = alignment.alignments(documents, *paths)
    for row in alignment.with_link_counts(aligned, max_common).collect():
        a, b, groups, links = expected[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["groups"] or []) == (len(a), len(b), groups)
        assert (row["n_links"], row["count_sum"]) == (len(links), sum(counts[x] for x in links))
        assert row["n_best"] == sum(counts[x] == most[x[1]] for x in links)
    assert alignment.with_link_counts(alignment.alignments(documents.limit(0), *paths)).count() == 0


def test_long_texts_and_groups_over_many_tokens():
    # A ends at 2, 5, 7, 9 and B at 3, 6, 9: one group whose pointers cross from side to side.
    last = alignment.last_of_group(np.array([2, 5, 7, 9]), np.array([3, 6, 9]))
    assert last.tolist() == [6] * 7
    a = np.arange(2, 40_002, 2)
    assert set(alignment.last_of_group(np.append(a, 40_001), np.append(a - 1, 40_001)).tolist()) == {40_001}
