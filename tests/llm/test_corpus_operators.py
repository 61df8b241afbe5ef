"""Corpus operators against plain Python, on odd rows and on empty tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

from birdstream.llm import (
    decontamination, language_model, ranking, rules, secret_scan, simhash, token_files, toxicity, unigram, url_lists,
)

SPACES = re.compile(r"[\x20\x09-\x0D]+")


DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("count", T.StringType())])

# Made up for the tests: copies, near copies, blanks, nulls, a very long text and a fake token.
WORDS = "a quick brown fox jumps over one lazy dog while seven small birds sing in the old garden near our house"
ODD = [
    (1, WORDS, "x"), (2, WORDS, None), (2, WORDS, None), (3, WORDS.upper(), "y"), (4, None, "z"), (5, "", "z"),
    (6, " \t\n ", "z"), (None, WORDS + " today", "n"), (7, "word " * 30_000, "long"), (8, "漢字と仮名 é  x  y\n\n<|endoftext|> end ", "u"),
    (9, 'token = "8f3a9c1be7d24f60a5b8" ' + WORDS, "s"), (10, "one", "short"), (11, "sole ▁ mark\x00", "m"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (7, 0, None), (99, None, 1), (10, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def words(text):
    return [w for w in SPACES.split(text or "") if w]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_rules_count_like_python(odd_documents, no_documents):
    rows = {r["doc_id"]: r for r in rules.quality_verdicts(odd_documents).collect()}
    for doc in odd_documents.collect():
        w = words(doc["text"])
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(i, i + 3)}
        row = rows[doc["doc_id"]]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert row["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert rules.quality_verdicts(no_documents).count() == 0


def test_label_model_finds_faults_without_labels():
    good, symbols = (1,) * len(rules.RULES), (-1,) + (1,) * (len(rules.RULES) - 1)
    model = rules.fit_label_model({good: 9_000, symbols: 800})
    assert model.posterior(good)[0] > 0.9 > 0.5 > model.posterior(symbols)[0]
    assert rules.fit_label_model({}).posterior(good)[0] > 0.5


def test_ranking_learns_preferences_and_keeps_all_columns(odd_documents, no_documents, labels):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    w = ranking.fit_preferences(x, x[:, 0] > 0)
    assert w[0] > 5 * abs(w[1])
    scores = ranking.scored_documents(odd_documents, labels).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in scores)
    kept = ranking.preferred_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert ranking.preferred_documents(odd_documents, labels.limit(0)).count() == odd_documents.count()
    assert ranking.scored_documents(no_documents, labels).count() == 0


def test_toxicity_on_held_out_texts(spark, odd_documents, no_documents, labels):
    # Made up for the test: "grobian" marks the toxic texts.
    fillers = ["green", "table", "river", "stone", "cloud", "paper", "window"]
    text = lambda i: " ".join(fillers[(i * k) % 7] for k in range(1, 9)) + (" grobian!" if i % 4 == 0 else "")
    documents = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, marks)
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in toxicity.toxicity_scores(documents, model).collect())
    assert toxicity.toxicity_scores(odd_documents, model).count() == odd_documents.count()
    assert toxicity.fit_toxicity(odd_documents, labels.where("toxic = 0")).intercept < 0
    assert toxicity.toxicity_scores(no_documents, toxicity.fit_toxicity(no_documents, labels)).count() == 0


def expected_spans(text):
    forms = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(forms)
                   for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least)
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)


def test_secret_spans(spark, odd_documents, no_documents):
    # Made up for the test: none of these is a real credential.
    texts = [None, "", "é漢 token: abcdef and PASSWD='abc' secret=" + "0123456789abcdef" * 2, "AKIA" + "A1" * 10 + " " + "f" * 23,
             "password: token: abcdefgh", "api_key = x1y2z3 " * 40]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.RandomnessModel((0.0,) * secret_scan.CHARS ** 2)
    rows = secret_scan.with_secret_spans(documents, model).select("text", secret_scan.listed(F.col("base_spans")).alias("s"))
    for row in rows.collect():
        assert row["s"] == expected_spans(row["text"])
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redacted(documents).collect()}
    assert clean[0] is None and clean[1] == "" and clean[2] == "é漢 [secret] and PASSWD='abc' [secret]"
    assert secret_scan.redacted(odd_documents).columns == odd_documents.columns
    assert secret_scan.scan(no_documents).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    names = [f"{a}_{b}_{c}" for a in ("read", "write", "count") for b in ("table", "document", "record") for c in ("value", "index")]
    ordinary = spark.createDataFrame([(n, False) for n in names], "value string, random boolean")
    digests = spark.range(2_000).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"), F.lit(True).alias("random"))
    samples = ordinary.crossJoin(spark.range(100)).drop("id").union(digests)
    model = secret_scan.fit_randomness(samples)
    held_out = spark.createDataFrame([("write_record_table_index", False), ("q7Zp0xLm3VtR9sKw2YbN8dFh", True)], "t string, random boolean")
    for row in held_out.withColumn("ratio", model.ratio(F.col("t"))).collect():
        assert (row["ratio"] > 0) == row["random"]


def test_url_lists_use_the_entries_in_force(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    entries = spark.createDataFrame([
        ("Example.com", "block", day(5)), ("example.com", "remove", day(10)), ("www.example.com/ok", "allow", day(6)),
        (None, "block", day(1)), ("example.com", "block", day(5))], "entry string, action string, listed_at timestamp")
    captures = spark.createDataFrame([
        (1, "http://www.example.com/a", day(4)), (2, "http://www.example.com/a", day(5)), (3, "https://www.example.com/ok/b?x", day(7)),
        (4, "http://example.com", day(10)), (5, None, day(7)), (6, "http://notexample.com/", day(7)), (2, "http://www.example.com/a", day(5)),
        (7, "nonsense", None)], "page_id long, url string, fetched_at timestamp").withColumn("blocked", F.lit("clash"))
    rows = sorted((r["page_id"], r["blocked"], r["list_entry"]) for r in url_lists.list_verdicts(captures, entries).collect()
                  if r["page_id"] != 5)
    assert [r[:2] for r in rows] == [(1, False), (2, True), (2, True), (3, False), (4, False), (6, False), (7, False)]
    assert url_lists.list_verdicts(captures, entries.limit(0)).count() == 8


@pytest.mark.parametrize("max_common", [0, 3, 1 << 20])
def test_language_model_base_is_exact(odd_documents, no_documents, max_common):
    training = odd_documents.where("doc_id < 9")
    keys = lambda t: words("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) + ["\n"]
    counts = Counter(w for r in training.collect() for w in keys(r["text"]))
    total = sum(counts.values())
    expected = sorted((len(k), sum(counts[w] > 0 for w in k), round(float(sum(np.log10(
        (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in k)), 6)) for k in (keys(r["text"]) for r in odd_documents.collect()))
    rows = language_model.score_texts(odd_documents, training, max_common=max_common).collect()
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == expected
    assert all(r["train_tokens"] == total and r["score"] <= 0 for r in rows)
    assert language_model.score_texts(no_documents, no_documents).count() == 0


@pytest.mark.parametrize("max_bits", [1 << 10, 1 << 8, 8])
def test_language_model_counts_what_the_filter_has_no_room_for(odd_documents, max_bits):
    training = odd_documents.where("doc_id < 9")
    scores = lambda bits: sorted(round(r["score"], 6) for r in language_model.score_texts(odd_documents, training, bits).collect())
    assert scores(max_bits) == scores(1 << 28)
    hinted = language_model.score_texts(odd_documents, training, max_bits, learnt=F.col("doc_id") < 9).collect()
    assert sorted(round(r["score"], 6) for r in hinted) == scores(1 << 28)


def test_language_model_knows_pairs_seen_once(spark):
    texts = lambda *rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    training = texts("red kite", "grey heron")
    seen, unseen = (r["score"] for r in language_model.score_texts(texts("red kite", "red heron"), training).orderBy("doc_id").collect())
    assert seen > unseen + 0.1


def plain_fingerprint(text):
    w = [x.encode() for x in words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_links_connect_all_within_four_bits(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.choice(64, rng.integers(0, 6), replace=False).astype(np.uint64), initial=np.uint64(0))
             for _ in range(1200)]
    values = np.unique(np.append(centres, centres[np.arange(1200) % 40] ^ np.array(flips, np.uint64)))
    reach = np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    while True:
        lower = np.array([reach[n].min() for n in near])
        if (lower == reach).all():
            break
        reach = lower
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    from birdstream.llm.components import connected_components

    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(frame)).collect()}
    groups = Counter(roots.get(int(v), int(v)) for v in values.view(np.int64))
    assert sorted(groups.values()) == sorted(Counter(reach.tolist()).values())


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r["doc_id"]: r for r in rows}
    for doc in odd_documents.collect():
        assert by_id[doc["doc_id"]]["fingerprint"] == f"{plain_fingerprint(doc['text']):016x}"
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 4, 5, 6)] == [1, 1, 1, 4, 4, 4]
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.where("doc_id in (2, 3, 5, 6)").count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0


def test_benchmark_items_in_long_texts(spark, odd_documents, no_documents):
    item = "Seven small birds sing in the OLD garden, near our house"
    items = spark.createDataFrame([(1, item), (2, "one"), (3, None), (None, item), (4, "no such words are in any text here")], "item_id long, text string")
    rows = decontamination.contained_items(odd_documents, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(1, 1), (2, 1), (3, 1), (9, 1), (10, 2)}
    kept = decontamination.without_benchmark_items(odd_documents, items)
    assert kept.columns == odd_documents.columns and kept.where("doc_id in (1, 2, 3, 9, 10)").count() == 0
    assert decontamination.contained_items(no_documents, items).count() == 0
    assert decontamination.contained_items(odd_documents, items.limit(0)).count() == 0


def test_code_lengths_are_best_within_the_limit():
    lengths = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 10)
    assert lengths.tolist() == [5, 5, 4, 3, 2, 1]
    limited = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3)
    assert limited.max() == 3 and sum(2.0 ** -limited) <= 1


def test_token_files_give_the_tokenizer_ids_back(odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = token_files.encode_corpus(odd_documents, path).collect()
    expected = Counter((d["doc_id"], tuple(plain.encode(d["text"] or "", add_special_tokens=False).ids + [2])) for d in odd_documents.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected
    ordered = sorted(rows, key=lambda r: r["start"])
    assert [r["start"] for r in ordered] == [0, *np.cumsum([r["n_tokens"] for r in ordered])[:-1].tolist()]
    assert [r["doc_id"] for r in ordered[1:]] == sorted(r["doc_id"] for r in ordered[1:])
    assert token_files.encode_corpus(no_documents, path).count() == 0


def test_segmentation_is_the_best_one():
    scores = {"▁a": -2.0, "b": -2.5, "ab": -3.0, "▁": -3.0, "a": -3.5, "▁ab": -4.4, "é": -2.0}
    names = list(scores) + [f"<0x{b:02X}>" for b in range(256)]
    model = unigram.UnigramModel(names, [*scores.values(), *[0.0] * 256], list(range(len(scores), len(names))), [True] * len(scores) + [False] * 256)

    def best(text):
        """Score of the best segmentation, by trying all."""
        if not text:
            return 0.0
        options = [s + best(text[len(p):]) for p, s in scores.items() if text.startswith(p)]
        return max([*options, model.unknown + best(text[1:])])

    for text in ("▁ab", "▁abab", "▁éaxb", "▁漢a", "bbab"):
        ids = model.segment(text)
        total = sum(scores[names[i]] for i in ids if i < len(scores))
        n_unknown = len([c for c in text if c not in "▁abé"])
        assert total + n_unknown * model.unknown == pytest.approx(best(text))
        assert model.decode(ids) == text.replace("▁", " ").removeprefix(" ")


def test_pieces_decode_to_the_texts(odd_documents, no_documents):
    path = tokenizer("piece_bpe_32k.model")
    rows = unigram.encoded_and_checked(odd_documents, path).collect()
    assert len(rows) == odd_documents.count() and all(r["round_trip"] for r in rows)
    model = unigram.load_model(path)
    by_id = {r["doc_id"]: r["pieces"] for r in rows}
    for doc in odd_documents.where("length(text) between 1 and 1000").collect():
        assert by_id[doc["doc_id"]] == model.segment("▁" + doc["text"].replace(" ", "▁"))
    assert unigram.encoded_and_checked(no_documents, path).count() == 0
