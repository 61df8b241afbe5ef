"""Finding secrets in texts: known forms, and strings too random to be words.

Known forms are patterns.  Everything else that looks like one long token is
judged by two Markov models over pairs of neighbouring characters, one of
random strings and one of ordinary identifiers: the sum of the log-likelihood
ratios of its pairs says how much likelier it is to be random.  All of it runs
as SQL expressions.  Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import hash_sample, let

# Known forms: name, pattern, group whose length counts, fewest characters in it.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
TOKEN = "[A-Za-z0-9+/_=-]"
FIRST, CHARS = 32, 96
REDACTED = "[secret]"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def running(values: Column, combine) -> Column:
    """Running totals of an array under an associative ``combine``, in n log n steps (up to 2^24 items)."""
    def doubled(a: Column, step: int) -> Column:
        return F.when(F.size(a) <= step, a).otherwise(F.transform(
            a, lambda x, i: F.when(i < step, x).otherwise(combine(F.get(a, i - step), x))))

    for k in range(24):
        values = let(values, partial(lambda step, a: doubled(a, step), 1 << k))
    return values


def spans_of(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, those with a long enough ``group`` only."""
    def placed(parts: Column, matches: Column, values: Column) -> Column:
        ends = running(F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(parts, i))), lambda x, y: x + y)
        spans = F.transform(ends, lambda end, i: F.when(F.length(F.get(values, i)) >= least, F.struct(
            (end - F.length(F.get(matches, i))).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"))))
        return F.filter(spans, lambda s: s.isNotNull())

    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    return let(F.split(text, pattern), lambda parts: F.when(F.size(parts) == 1, F.array().cast(SPAN)).otherwise(
        let(found(0), lambda matches: let(found(group), lambda values: placed(parts, matches, values))).cast(SPAN)))


def base_spans(text: Column) -> Column:
    """Spans of the known forms by start, then in the order of :data:`FORMS`."""
    return F.sort_array(F.concat(*[spans_of(text, kind, k, *form) for k, (kind, *form) in enumerate(FORMS)]))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random over ordinary, for each pair of neighbouring ASCII characters."""

    ratios: tuple[float, ...]

    def ratio(self, token: Column) -> Column:
        """Sum over the neighbouring characters of an ASCII token."""
        table = F.split(F.lit(",".join(f"{r:.5g}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
        return let(codes, lambda c: F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))), F.lit(0.0),
                                                lambda total, i: total + F.coalesce(
                                                    F.get(table, F.get(c, i - 1) * CHARS + F.get(c, i)), F.lit(0.0))))


def fit_randomness(samples: DataFrame, prior: float = 0.5) -> RandomnessModel:
    """Train from labelled samples: ``value`` and ``random`` (true for random strings).

    ``prior`` is added to the count of every character after every other, so
    unseen pairs count little; with no samples all ratios are zero.  Nulls and
    characters outside printable ASCII are ignored.  At most one count for each
    label and pair of characters reaches the driver.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c) - FIRST)
    pairs = samples.where("value is not null and random is not null").select("random", codes.alias("c")).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("c") - 1, F.lit(1))),
                                        lambda i: F.get("c", i - 1) * CHARS + F.get("c", i))).alias("pair"))
    inside = F.col("pair").between(0, CHARS * CHARS - 1)
    counts = {True: [prior] * CHARS ** 2, False: [prior] * CHARS ** 2}
    for row in pairs.where(inside).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    rows = {label: [sum(c[k:k + CHARS]) for k in range(0, CHARS ** 2, CHARS)] for label, c in counts.items()}
    chance = lambda label, pair: counts[label][pair] / rows[label][pair // CHARS]
    return RandomnessModel(tuple(math.log(chance(True, p) / chance(False, p)) for p in range(CHARS ** 2)))


def labelled_samples(documents: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Training samples from about ``max_documents`` documents.

    Ordinary: their tokens of six characters or more that are not of a known
    form.  Random: for each of them its digest, in hexadecimal and in Base64.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, "|".join(form[1] for form in FORMS), " ")
    tokens = hash_sample(documents, "doc_id", max_documents).select(
        F.explode(F.regexp_extract_all(plain, F.lit(TOKEN + "{6,}"), F.lit(0))).alias("value")).distinct()
    digest = F.sha2("value", 256)
    return tokens.select(F.explode(F.array(
        F.struct("value", F.lit(False).alias("random")),
        F.struct(F.substring(digest, 1, 20).alias("value"), F.lit(True).alias("random")),
        F.struct(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")).alias("value"), F.lit(True).alias("random")),
    )).alias("s")).select("s.*")


def with_secret_spans(documents: DataFrame, model: RandomnessModel, least: int = 20,
                      min_ratio: float = 15.0) -> DataFrame:
    """Add ``base_spans`` (known forms) and ``secret_spans`` (these and random strings) to documents.

    A random string is a token of ``least`` characters or more, or what known
    forms leave of one, whose log-likelihood ratio reaches ``min_ratio``.  Null
    and empty texts have no spans; all rows and other columns are kept as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = documents.withColumn("base_spans", base_spans(text))
    value = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    tokens = spans_of(text, "random", len(FORMS), TOKEN + f"{{{least},}}", 0, least)
    new = F.filter(F.flatten(F.transform(tokens, lambda s: _outside(s, F.col("base_spans"), least))), lambda s: model.ratio(value(s)) >= min_ratio)
    return known.withColumn("secret_spans", F.sort_array(F.concat("base_spans", new)))


def _outside(token: Column, known: Column, least: int) -> Column:
    """The parts of a token, of ``least`` characters or more, that no ``known`` span covers; these ascend by start."""
    part = lambda start, end: F.struct(start.alias("start"), token["rank"].alias("rank"), end.alias("end"), token["kind"].alias("kind"))
    added = lambda parts, start, end: F.when(end - start < least, parts).otherwise(F.concat(parts, F.array(part(start, end)))).cast(SPAN)
    begin = F.struct(token["start"].alias("reach"), F.array().cast(SPAN).alias("parts"))
    covering = F.filter(known, lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))
    return F.aggregate(covering, begin, lambda so_far, b: F.struct(
        F.greatest(so_far["reach"], b["end"]).alias("reach"), added(so_far["parts"], so_far["reach"], b["start"]).alias("parts")),
        lambda so_far: added(so_far["parts"], so_far["reach"], token["end"]))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined with commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def scan(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the count of each known form, and all spans as text."""
    found = with_secret_spans(documents.select("doc_id", "text"), fit_randomness(labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(form[0]) for form in FORMS],
                        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))


def redacted(documents: DataFrame) -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``[secret]``; all else stays as it is."""
    packed = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    found = with_secret_spans(packed, fit_randomness(labelled_samples(documents)))
    reach = running(F.transform("secret_spans", lambda s: s["end"]), lambda x, y: F.greatest(x, y))
    before = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
    clean = let(reach, lambda ends: F.concat(
        F.array_join(F.transform("secret_spans", lambda s, i: F.when((i > 0) & (s["start"] < before(ends, i)), "").otherwise(
            F.concat(F.substring("text", before(ends, i) + 1, s["start"] - before(ends, i)), F.lit(REDACTED)))), ""),
        F.substring("text", F.get(ends, F.size(ends) - 1) + 1, F.length("text"))))
    text = F.when(F.size("secret_spans") == 0, F.col("text")).otherwise(clean)
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
