"""Brute-force versions of the jobs in plain Python, for the tests.

They read the stored tables with pyarrow and follow the rules word by word
with Python's own JSON parser, sharing no code with the Spark jobs.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import regex

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
BAD = object()


class Num(str):
    """A JSON number, kept as written."""


def _no_constants(text):
    raise ValueError(f"not JSON: {text}")


def strict(value):
    """Parsed JSON, or BAD when the text is not exactly one strict JSON text."""
    if value is None:
        return BAD
    try:
        return json.loads(value, parse_int=Num, parse_float=Num, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return BAD


def is_str(x):
    return type(x) is str


def obj(value):
    o = strict(value)
    return o if isinstance(o, dict) else None


def readable(x):
    if isinstance(x, Num):
        n = int(Decimal(x))
    elif is_str(x) and re.fullmatch(r"-?[0-9]+", x):
        n = int(x)
    else:
        return None
    return n if INT64_MIN <= n <= INT64_MAX else None


def id_text(x, allow_bool=True):
    if is_str(x):
        return x if x != "" else None
    if isinstance(x, Num):
        return str(x)
    if allow_bool and isinstance(x, bool):
        return "true" if x else "false"
    return None


def post_id(o, allow_bool=True):
    if o is None or "id_str" not in o:
        return None
    return id_text(o["id_str"], allow_bool)


def author(o):
    if o is None or not isinstance(o.get("user"), dict):
        return None
    u = o["user"].get("id_str")
    return u if is_str(u) and u != "" else None


def user_followers(o):
    if o is None or not isinstance(o.get("user"), dict) or "followers_count" not in o["user"]:
        return None
    return readable(o["user"]["followers_count"])


def followers(o):
    f = user_followers(o)
    return 0 if f is None else f


def text_of(o):
    if o is None:
        return None
    t = o.get("text")
    return t if is_str(t) else None


def deleted(o):
    if o is None or not isinstance(o.get("delete"), dict) or not isinstance(o["delete"].get("status"), dict):
        return None
    d = o["delete"]["status"].get("id_str")
    return d if is_str(d) and d != "" else None


def term_tokens(s):
    return regex.findall(r"[\p{L}\p{Nd}_]+", s.lower())


def ascii_words(s):
    low = s.lower()
    if low == "":
        return [""]
    if not re.search(r"[A-Za-z0-9_]", low):
        return []
    return re.split(r"[^A-Za-z0-9_]+", re.sub(r"[^A-Za-z0-9_]+\Z", "", low))


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def load(data_dir, name):
    """Rows of a stored table as dicts; timestamps as naive UTC datetimes."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def clean_line(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


# --- per-record jobs -----------------------------------------------------------

def follower_counts(d):
    return [(r["partition"], r["offset"], followers(obj(r["value"]))) for r in load(d, "tweet_log")]


def tweet_ids(d):
    return [(r["partition"], r["offset"], post_id(obj(r["value"]))) for r in load(d, "tweet_log")]


def reason(value):
    if value is None:
        return "null_value"
    o = strict(value)
    if o is BAD:
        return "malformed_json"
    if not isinstance(o, dict) or "id_str" not in o:
        return "missing_id"
    if id_text(o["id_str"]) is None:
        return "invalid_id"
    return None


def bad_record_quarantine(d):
    out = []
    for r in load(d, "tweet_log"):
        why = reason(r["value"])
        out.append((r["partition"], r["offset"], why is None, why, post_id(obj(r["value"])) if why is None else None))
    return out


def important(d, threshold=10000):
    out = []
    for r in load(d, "tweet_log"):
        f = followers(obj(r["value"]))
        if f > threshold:
            out.append((r["partition"], r["offset"], r["timestamp"], r["key"], r["value"], f))
    return out


def message_kind_counts(d):
    kinds = defaultdict(list)
    for r in load(d, "tweet_log"):
        v = r["value"]
        o = strict(v)
        if v is None:
            k = "null"
        elif o is BAD:
            k = "malformed"
        elif not isinstance(o, dict):
            k = "other"
        elif "delete" in o:
            k = "delete"
        elif "limit" in o:
            k = "limit"
        elif "id_str" in o or "user" in o or "text" in o:
            k = "post"
        else:
            k = "other"
        kinds[k].append(v)
    return [(k, len(vs), len({v for v in vs if v is not None})) for k, vs in kinds.items()]


def typed_statuses(d):
    out = []
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        pid = post_id(o)
        if pid is None:
            continue
        ms = readable(o["timestamp_ms"]) if "timestamp_ms" in o else None
        created = datetime(1970, 1, 1) + timedelta(milliseconds=ms) if ms is not None else None
        out.append((r["partition"], r["offset"], pid, author(o), user_followers(o), text_of(o), created))
    return out


def route(d, process_deletes=True):
    out = []
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        if deleted(o) is not None:
            if process_deletes:
                out.append(("twitter_delete_connect", r["partition"], r["offset"], r["key"], r["value"]))
        elif post_id(o) is not None:
            out.append(("twitter_status_connect", r["partition"], r["offset"], r["key"], r["value"]))
    return out


# --- terms --------------------------------------------------------------------------

def effective_terms(d):
    groups = defaultdict(list)
    for r in load(d, "track_terms"):
        if r["enabled"] and r["term"] is not None:
            name = " ".join(term_tokens(r["term"]))
            if name:
                groups[(r["pipeline"], name)].append(r)
    return [(p, t, sorted(x["term_id"] for x in rs), min(x["added_at"] for x in rs)) for (p, t), rs in groups.items()]


def pipeline_terms(d, pipeline="producer"):
    return sorted({t for p, t, _, _ in effective_terms(d) if p == pipeline})


def matches(o, names):
    t = text_of(o)
    if t is None:
        return []
    toks = set(term_tokens(t))
    return sorted(n for n in names if set(n.split(" ")) <= toks)


def matched_terms(d, pipeline="producer"):
    names = pipeline_terms(d, pipeline)
    out = []
    for r in load(d, "tweet_log"):
        m = matches(obj(r["value"]), names)
        if m:
            out.append((r["partition"], r["offset"], m))
    return out


def term_hourly_counts(d, pipeline="producer"):
    names = pipeline_terms(d, pipeline)
    recs, posts = Counter(), defaultdict(set)
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        for n in matches(o, names):
            recs[(n, hour(r["timestamp"]))] += 1
            sid = o.get("id_str")
            if is_str(sid):
                posts[(n, hour(r["timestamp"]))].add(sid)
    return [(n, h, c, len(posts[(n, h)])) for (n, h), c in recs.items()]


# --- authors --------------------------------------------------------------------------

def author_rows(d):
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        a = author(o)
        if a is not None:
            yield a, o, r


def author_activity(d):
    g = defaultdict(list)
    for a, o, r in author_rows(d):
        g[a].append((o, r))
    out = []
    for a, rows in g.items():
        counts = [user_followers(o) for o, _ in rows if user_followers(o) is not None]
        posts = {post_id(o, False) for o, _ in rows} - {None}
        ts = [r["timestamp"] for _, r in rows]
        out.append((a, len(rows), len(posts), min(counts) if counts else None, max(counts) if counts else None, min(ts), max(ts)))
    return out


def important_by_author(d, threshold=10000):
    g = defaultdict(list)
    for a, o, r in author_rows(d):
        f = followers(o)
        if f > threshold:
            g[a].append((f, r["timestamp"]))
    return [(a, len(v), min(f for f, _ in v), max(f for f, _ in v), min(t for _, t in v), max(t for _, t in v))
            for a, v in g.items()]


def author_latest_followers(d):
    best = {}
    for a, o, r in author_rows(d):
        f = user_followers(o)
        if f is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if a not in best or k > best[a][0]:
            best[a] = (k, f)
    return [(a, f, k[0]) for a, (k, f) in best.items()]


def threshold_crossings(d, threshold=10000):
    g = defaultdict(dict)
    for a, o, r in author_rows(d):
        f = user_followers(o)
        if f is not None:
            g[a][(r["timestamp"], r["partition"], r["offset"])] = f
    out = []
    for a, rows in g.items():
        prev = None
        for k in sorted(rows):
            f = rows[k]
            if prev is not None and f > threshold and prev <= threshold:
                out.append((a, k[1], k[2], k[0], f, prev))
            prev = f
    return out


def author_burst_sessions(d, gap=timedelta(minutes=5), min_records=20):
    g = defaultdict(dict)
    for a, o, r in author_rows(d):
        g[a][(r["topic"], r["partition"], r["offset"])] = r["timestamp"]
    out = []
    for a, rows in g.items():
        ts = sorted(rows.values())
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                if n >= min_records:
                    out.append((a, start, last, n))
                start, n = t, 0
            n += 1
            last = t
        if n >= min_records:
            out.append((a, start, last, n))
    return out


def top_authors(d, k=20):
    total = len(load(d, "tweet_log"))
    c = Counter(a for a, _, _ in author_rows(d))
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, a, n, n / total) for i, (a, n) in enumerate(ranked)]


def key_value_consistency(d):
    g = defaultdict(lambda: [0, 0])
    for r in load(d, "tweet_log"):
        if r["key"] is None:
            continue
        ok = author(obj(r["value"])) == r["key"]
        g[r["key"]][0 if ok else 1] += 1
    return [(k, a + b, a, b) for k, (a, b) in g.items()]


def exact_distinct_authors(d):
    g = defaultdict(set)
    for a, o, r in author_rows(d):
        g[hour(r["timestamp"])].add(a)
    return {h: len(s) for h, s in g.items()}


# --- reports on the log --------------------------------------------------------------------

def daily_post_stats(d, threshold=10000):
    g = defaultdict(lambda: [0, set(), set(), 0])
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        e = g[r["timestamp"].date()]
        e[0] += 1
        if post_id(o, False) is not None:
            e[1].add(post_id(o, False))
        if author(o) is not None:
            e[2].add(author(o))
        e[3] += followers(o) > threshold
    return [(day, e[0], len(e[1]), len(e[2]), e[3]) for day, e in g.items()]


def important_share_hourly(d, threshold=10000):
    g = defaultdict(lambda: [0, 0])
    for r in load(d, "tweet_log"):
        e = g[hour(r["timestamp"])]
        e[0] += 1
        e[1] += followers(obj(r["value"])) > threshold
    return [(h, a, b, b / a) for h, (a, b) in g.items()]


def follower_threshold_sweep(d, thresholds=(1000, 10000, 100000, 1000000)):
    fs = [followers(obj(r["value"])) for r in load(d, "tweet_log")]
    return [(t, sum(f > t for f in fs), sum(f > t for f in fs) / len(fs)) for t in thresholds]


def redelivery_report(d):
    g = defaultdict(dict)
    for r in load(d, "tweet_log"):
        pid = post_id(obj(r["value"]), False)
        if pid is not None:
            g[pid][(r["partition"], r["offset"])] = (r["value"], r["timestamp"])
    out = []
    for pid, rows in g.items():
        if len(rows) > 1:
            versions = len({v for v, _ in rows.values()})
            ts = [t for _, t in rows.values()]
            out.append((pid, len(rows), versions, len(rows) - versions, min(ts), max(ts)))
    return out


def reject_reason_hourly(d):
    c = Counter()
    for r in load(d, "tweet_log"):
        why = reason(r["value"])
        if why is not None:
            c[(hour(r["timestamp"]), why)] += 1
    return [(h, w, n) for (h, w), n in c.items()]


def rate_limit_losses(d):
    g = defaultdict(list)
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        if o is None or not isinstance(o.get("limit"), dict):
            continue
        t = o["limit"].get("track")
        if isinstance(t, Num) and re.fullmatch(r"-?[0-9]+", t) and INT64_MIN <= int(t) <= INT64_MAX:
            g[hour(r["timestamp"])].append(int(t))
    return [(h, len(v), min(v), max(v)) for h, v in g.items()]


def retweet_sources(d):
    g = defaultdict(list)
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        if o is None:
            continue
        rid = o.get("id_str")
        rs = o.get("retweeted_status")
        if not (is_str(rid) and rid != "" and isinstance(rs, dict)):
            continue
        orig = rs.get("id_str")
        if not (is_str(orig) and orig != ""):
            continue
        u = rs.get("user")
        uid = u.get("id_str") if isinstance(u, dict) and is_str(u.get("id_str")) else None
        g[orig].append(((r["timestamp"], r["partition"], r["offset"]), uid, rid))
    out = []
    for orig, rows in g.items():
        best = max(rows, key=lambda x: x[0])
        out.append((orig, best[1], len({x[2] for x in rows}), min(x[0][0] for x in rows), max(x[0][0] for x in rows)))
    return out


def hashtag_counts(d):
    best = {}
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        pid = post_id(o, False)
        if pid is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if pid not in best or k > best[pid][0]:
            best[pid] = (k, o)
    c = Counter()
    for pid, (_, o) in best.items():
        ent = o.get("entities")
        tags = ent.get("hashtags") if isinstance(ent, dict) else None
        names = set()
        if isinstance(tags, list):
            for h in tags:
                if isinstance(h, dict) and is_str(h.get("text")) and h["text"].lower() != "":
                    names.add(h["text"].lower())
        c.update(names)
    return list(c.items())


def tweet_word_counts(d):
    c = Counter()
    for r in load(d, "tweet_log"):
        t = text_of(obj(r["value"]))
        if t is not None:
            c.update(ascii_words(t))
    return list(c.items())


def latest_tweet_versions(d):
    best = {}
    for r in load(d, "tweet_log"):
        pid = post_id(obj(r["value"]))
        if pid is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if pid not in best or k > best[pid][0]:
            best[pid] = (k, r["value"])
    return [(pid, v, k[0], k[1], k[2]) for pid, (k, v) in best.items()]


def final_index(d, allow_bool=True):
    best = {}
    for r in load(d, "tweet_index"):
        best[r["id"]] = ((r["src_timestamp"], r["src_partition"], r["src_offset"]), r["value"])
    for r in load(d, "tweet_log"):
        pid = post_id(obj(r["value"]), allow_bool)
        if pid is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if pid not in best or k > best[pid][0]:
            best[pid] = (k, r["value"])
    return {pid: (v, k[0], k[1], k[2]) for pid, (k, v) in best.items()}


def index_apply_deletes(d):
    gone = {deleted(obj(r["value"])) for r in load(d, "tweet_log")} - {None}
    return [(pid, *row) for pid, row in final_index(d, False).items() if pid not in gone]


def index_upsert_diff(d):
    before = {r["id"]: (r["value"], r["src_timestamp"], r["src_partition"], r["src_offset"]) for r in load(d, "tweet_index")}
    out = []
    for pid, row in final_index(d, False).items():
        out.append((pid, "inserted" if pid not in before else ("unchanged" if before[pid] == row else "replaced")))
    return out


def index_consistency_check(d):
    rows = load(d, "tweet_index")
    coords = Counter((r["src_partition"], r["src_offset"]) for r in rows)
    out = []
    for r in rows:
        o = obj(r["value"])
        own = post_id(o, False) if o is not None else None
        out.append((r["id"], o is not None, own == r["id"], coords[(r["src_partition"], r["src_offset"])] > 1))
    return out


def delete_notice_audit(d):
    notices = defaultdict(list)
    archive = set()
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        did = deleted(o)
        if did is not None:
            notices[did].append(r["timestamp"])
        pid = post_id(o, False)
        if pid is not None:
            archive.add(pid)
    snap = {r["id"] for r in load(d, "tweet_index")}
    return [(i, len(ts), min(ts), i in snap, i in archive) for i, ts in notices.items()]


def bulk_index_actions(d):
    out = []
    for r in load(d, "tweet_log"):
        pid = post_id(obj(r["value"]))
        if pid is None:
            continue
        out.append((r["partition"], r["offset"], pid, r["value"]))
    return out


# --- feed files ----------------------------------------------------------------------------

def feed_to_topic(d, terms=("kafka", "bitcoin")):
    out = []
    for r in load(d, "feed_lines"):
        v = clean_line(r["line"])
        t = text_of(obj(v))
        if t is not None and set(term_tokens(t)) & set(terms):
            out.append((r["file_name"], r["line_no"], None, v))
    return out


def feed_to_important(d):
    out = []
    for f, n, _, v in feed_to_topic(d):
        c = followers(obj(v))
        if c > 10000:
            out.append((f, n, c, v))
    return out


def feed_file_audit(d):
    files = defaultdict(list)
    for r in load(d, "feed_lines"):
        files[r["file_name"]].append(r)
    out = []
    for f, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        lines = blank = crlf = ok = bad = rep = 0
        prev = None
        last_ok = None
        for r in rows:
            c = clean_line(r["line"])
            is_blank = re.fullmatch(r"[ \t\r]*", c) is not None
            good = strict(c) is not BAD
            lines += 1
            blank += is_blank
            crlf += r["line"].endswith("\r")
            ok += (not is_blank) and good
            bad += (not is_blank) and not good
            rep += (not is_blank) and prev is not None and r["line"] == prev
            prev = r["line"]
            last_ok = is_blank or good
        out.append((f, lines, blank, crlf, ok, bad, rep, last_ok))
    return out


def connector_statuses(d):
    out = []
    for r in load(d, "feed_lines"):
        v = clean_line(r["line"])
        o = obj(v)
        if o is None:
            continue
        sid = o.get("id_str")
        t = text_of(o)
        if not (is_str(sid) and sid != "") or t is None or "bitcoin" not in term_tokens(t):
            continue
        out.append((r["file_name"], r["line_no"], sid, author(o), user_followers(o), t))
    return out


def feed_topic_reconcile(d):
    feed = Counter(post_id(obj(clean_line(r["line"]))) for r in load(d, "feed_lines"))
    topic = Counter(post_id(obj(r["value"])) for r in load(d, "tweet_log"))
    ids = (set(feed) | set(topic)) - {None}
    return [(i, feed[i], topic[i], feed[i] > 0, topic[i] > 0) for i in ids]


# --- connector output ------------------------------------------------------------------------

def payload_of(o):
    if "schema" in o and "payload" in o:
        return o["payload"], True
    return o, False


def connect_status_table(d):
    best = {}
    for r in load(d, "connect_log"):
        if r["topic"] != "twitter_status_connect":
            continue
        o = obj(r["value"])
        if o is None:
            continue
        p, _ = payload_of(o)
        if not isinstance(p, dict):
            continue
        sid = p.get("id_str")
        if not (is_str(sid) and sid != ""):
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if sid not in best or k > best[sid][0]:
            best[sid] = (k, p)
    return {sid: (p, k[0]) for sid, (k, p) in best.items()}


def important_connect_statuses(d, threshold=10000):
    out = []
    for r in load(d, "connect_log"):
        if r["topic"] != "twitter_status_connect":
            continue
        o = obj(r["value"])
        if o is None:
            continue
        p, _ = payload_of(o)
        if not isinstance(p, dict):
            continue
        f = p.get("followers_count")
        if isinstance(f, Num) and int(Decimal(f)) > threshold:
            out.append((r["partition"], r["offset"], int(Decimal(f)), r["value"]))
    return out


def envelope_schema_drift(d):
    g = defaultdict(list)
    for r in load(d, "connect_log"):
        o = obj(r["value"])
        if o is None:
            continue
        if "schema" in o and "payload" in o:
            s = o["schema"] if isinstance(o["schema"], dict) else {}
            fields = s.get("fields") if isinstance(s.get("fields"), list) else []
            sig = f"{s.get('name')}:{s.get('version')}:" + ",".join(str(f.get("field")) for f in fields if isinstance(f, dict))
        else:
            sig = "bare:" + ",".join(sorted(o.keys()))
        g[(r["topic"], sig)].append(r["timestamp"])
    return [(t, s, len(ts), min(ts), max(ts)) for (t, s), ts in g.items()]


def connector_producer_reconcile(d):
    conn = Counter()
    for r in load(d, "connect_log"):
        if r["topic"] != "twitter_status_connect":
            continue
        o = obj(r["value"])
        if o is None:
            continue
        p, _ = payload_of(o)
        sid = p.get("id_str") if isinstance(p, dict) else None
        if is_str(sid) and sid != "":
            conn[sid] += 1
    prod = Counter(post_id(obj(r["value"]), False) for r in load(d, "tweet_log"))
    ids = (set(conn) | set(prod)) - {None}
    return [(i, conn[i], prod[i], conn[i] > 0, prod[i] > 0) for i in ids]


# --- text lines ------------------------------------------------------------------------------

def split_words(d):
    out = []
    for r in load(d, "text_lines"):
        if r["value"] is None:
            continue
        for i, w in enumerate(ascii_words(r["value"])):
            out.append((r["partition"], r["offset"], i, w))
    return out


def text_word_counts(d):
    c = Counter()
    for r in load(d, "text_lines"):
        if r["value"] is not None:
            c.update(ascii_words(r["value"]))
    return c


def top_words_hourly(d, k=10):
    g = defaultdict(Counter)
    for r in load(d, "text_lines"):
        if r["value"] is not None:
            g[hour(r["timestamp"])].update(w for w in ascii_words(r["value"]) if w != "")
    out = []
    for h, c in g.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]):
            out.append((h, i + 1, w, n))
    return out


def connect_envelope_decode(d):
    def scalar(p, k):
        v = p.get(k) if isinstance(p, dict) else None
        if v is None or isinstance(v, (dict, list)):
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    def number(p, k):
        v = p.get(k) if isinstance(p, dict) else None
        if isinstance(v, Num):
            n = int(Decimal(v))
            return n if INT64_MIN <= n <= INT64_MAX else None
        if is_str(v) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            return int(v)
        return None

    out = []
    for r in load(d, "connect_log"):
        o = obj(r["value"])
        if o is None:
            continue
        p, env = payload_of(o)
        status = r["topic"] == "twitter_status_connect"
        ms = number(p, "created_at" if status else "deleted_at")
        tags = p.get("hashtags") if isinstance(p, dict) else None
        version = None
        if env and isinstance(o["schema"], dict) and isinstance(o["schema"].get("version"), Num):
            version = int(o["schema"]["version"])
        out.append((
            r["topic"], r["partition"], r["offset"],
            "status" if status else ("delete" if r["topic"] == "twitter_delete_connect" else None),
            scalar(p, "id_str"), scalar(p, "user_id" if status else "user_id_str"), number(p, "followers_count"),
            scalar(p, "text"), datetime(1970, 1, 1) + timedelta(milliseconds=ms) if ms is not None else None,
            scalar(p, "lang"), [str(t) for t in tags] if isinstance(tags, list) else None, version,
        ))
    return out


def lowercase_text_lines(d):
    return [(r["partition"], r["offset"], r["key"], None if r["value"] is None else r["value"].lower())
            for r in load(d, "text_lines")]


def topic_replay_offsets(d, starts):
    return [tuple(r[c] for c in ("key", "value", "topic", "partition", "offset", "timestamp"))
            for r in load(d, "tweet_log") if r["offset"] >= starts.get(r["partition"], INT64_MIN)]


def bulk_sources(d):
    return [(p, o, i, re.sub(r"\r\n|\r|\n", " ", v)) for p, o, i, v in bulk_index_actions(d)]


def delete_lag(d):
    seen, gone = {}, {}
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        did = deleted(o)
        if did is not None:
            gone[did] = min(gone.get(did, r["timestamp"]), r["timestamp"])
        pid = post_id(o, False)
        if pid is not None:
            seen[pid] = min(seen.get(pid, r["timestamp"]), r["timestamp"])
    out = []
    for i in set(seen) & set(gone):
        lag = (gone[i] - seen[i]) // timedelta(milliseconds=1)
        out.append((i, seen[i], gone[i], lag))
    return out


def latest_posts(d):
    """id -> (order, parsed value, row) of its greatest record."""
    best = {}
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        pid = post_id(o)
        k = (r["timestamp"], r["partition"], r["offset"])
        if pid is not None and (pid not in best or k > best[pid][0]):
            best[pid] = (k, o, r)
    return best


def tags_of(o):
    ent = o.get("entities")
    tags = ent.get("hashtags") if isinstance(ent, dict) else None
    found = [h["text"].lower() for h in tags if isinstance(h, dict) and is_str(h.get("text"))] if isinstance(tags, list) else []
    return sorted(set(found) - {""})


def hashtag_trends_hourly(d):
    c = Counter((hour(k[0]), t) for k, o, _ in latest_posts(d).values() for t in tags_of(o))
    return [(h, t, n, 1 + sum(m > n for (g, _), m in c.items() if g == h)) for (h, t), n in c.items()]


def threads(parent):
    """(id, root, depth) by walking up from every post."""
    out = []
    for start in parent:
        at, seen = start, {start}
        while parent[at] in parent:
            at = parent[at]
            if at in seen:
                at = None
                break
            seen.add(at)
        out.append((start, at, len(seen) - 1 if at is not None else None))
    return out


def conversation_threads(d):
    named = {i: o.get("in_reply_to_status_id_str") for i, (_, o, _) in latest_posts(d).items()}
    return threads({i: p if is_str(p) else None for i, p in named.items()})


def purge_deleted_posts(d):
    rows = [(r, obj(r["value"])) for r in load(d, "tweet_log")]
    gone = {deleted(o) for _, o in rows} - {None}

    def ids(o):
        for part in (o, o.get("payload")):
            for post in (part, part.get("retweeted_status")) if isinstance(part, dict) else ():
                if isinstance(post, dict):
                    yield post_id(post)

    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return [tuple(r[c] for c in cols) for r, o in rows if o is None or not gone & set(ids(o))]


def republish_lost_posts(d):
    sent = {post_id(obj(r["value"])) for r in load(d, "tweet_log")}
    best = {}
    for r in load(d, "feed_lines"):
        line = clean_line(r["line"])
        pid = post_id(obj(line))
        k = (r["file_name"], r["line_no"])
        if pid is not None and pid not in sent and (pid not in best or k > best[pid][0]):
            best[pid] = (k, line)
    return [(pid, None, v, *k) for pid, (k, v) in best.items()]


def load_post_tables(d):
    gone = {deleted(obj(r["value"])) for r in load(d, "tweet_log")}
    string = lambda o, k: o[k] if isinstance(o, dict) and is_str(o.get(k)) else None
    out = []
    for i, (_, o, _) in latest_posts(d).items():
        if i in gone:
            continue
        full, ms = string(o.get("extended_tweet"), "full_text"), readable(o.get("timestamp_ms"))
        at = datetime(1970, 1, 1) + timedelta(milliseconds=ms) if ms is not None else None
        out.append((i, string(o.get("user"), "id_str"), user_followers(o), full if full is not None else string(o, "text"),
                    string(o, "lang"), at, string(o.get("retweeted_status"), "id_str"), tags_of(o)))
    return out


def important_word_counts(d):
    c = Counter()
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        if followers(o) > 10000 and text_of(o) is not None:
            c.update(ascii_words(text_of(o)))
    return list(c.items())


def feed_to_index(d):
    best = {r["id"]: (("", 0), r["value"]) for r in load(d, "tweet_index")}
    for r in load(d, "feed_lines"):
        line = clean_line(r["line"])
        o = obj(line)
        t, k = text_of(o), (r["file_name"], r["line_no"])
        if t is not None and {"kafka", "bitcoin"} & set(term_tokens(t)) and post_id(o) is not None:
            if post_id(o) not in best or k > best[post_id(o)][0]:
                best[post_id(o)] = (k, line)
    return [(i, v) for i, (_, v) in best.items()]


def search_index_by_terms(d):
    texts = {r["id"]: term_tokens(text_of(obj(r["value"]))) for r in load(d, "tweet_index") if text_of(obj(r["value"])) is not None}
    names = {" ".join(term_tokens(r["term"])) for r in load(d, "track_terms") if r["enabled"] and r["term"] is not None} - {""}
    return search_scores(texts, names)


def search_scores(texts, names):
    """(query, id, score) for texts as lists of tokens."""
    mean, out = sum(map(len, texts.values())) / max(len(texts), 1), []
    for name in names:
        scores = {}
        for token in set(name.split(" ")):
            held = {i: t.count(token) for i, t in texts.items() if token in t}
            for i, f in held.items():
                rarity = math.log(1 + (len(texts) - len(held) + 0.5) / (len(held) + 0.5))
                scores[i] = scores.get(i, 0) + rarity * f / (f + 1.2 * (0.25 + 0.75 * len(texts[i]) / mean))
        out += [(name, i, s) for i, s in scores.items()]
    return out


def retweet_pairs(d):
    """(retweeter, author) of every retweeting post in its latest version."""
    latest = {}
    for r in load(d, "tweet_log"):
        o = obj(r["value"]) or {}
        user, original = o.get("user"), o.get("retweeted_status")
        by = original.get("user") if isinstance(original, dict) else None
        ids = [o.get("id_str"), user.get("id_str") if isinstance(user, dict) else None, by.get("id_str") if isinstance(by, dict) else None]
        if all(is_str(i) and i for i in ids):
            latest[ids[0]] = max(latest.get(ids[0], ()), (r["timestamp"], r["partition"], r["offset"], *ids[1:]))
    return [row[3:] for row in latest.values()]


def influence(pairs):
    """Exact influence scores: the linear equations solved at once."""
    names = sorted({a for pair in pairs for a in pair})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for source, target in pairs:
        weights[place[target], place[source]] += 1
    sent = weights.sum(axis=0)
    passed = np.where(sent > 0, weights / np.where(sent > 0, sent, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def author_history(d, threshold=10000):
    """(user_id, version, *profile, valid_from, valid_to) per period of an author."""
    seen = defaultdict(dict)
    for r in load(d, "tweet_log"):
        o = obj(r["value"])
        if author(o) is not None and user_followers(o) is not None:
            u = o["user"]
            names = tuple(u.get(k) if is_str(u.get(k)) else None for k in ("screen_name", "name", "location"))
            verified = u.get("verified") if isinstance(u.get("verified"), bool) else None
            seen[author(o)][r["timestamp"], r["partition"], r["offset"]] = (*names, verified, user_followers(o) > threshold)
    out = []
    for user, profiles in seen.items():
        periods = []
        for place in sorted(profiles):
            if not periods or periods[-1][0] != profiles[place]:
                periods.append((profiles[place], place[0]))
        ends = [start for _, start in periods[1:]] + [None]
        out += [(user, n, *profile, start, end) for n, ((profile, start), end) in enumerate(zip(periods, ends), 1)]
    return out


def unify_posts(d):
    """(id, source, embedded, user_id, text) of the best capture of every post."""
    best = {}

    def capture(o, source, place, embedded, user=None):
        pid = post_id(o)
        if pid is None:
            return False
        extended = o.get("extended_tweet")
        full = extended.get("full_text") if isinstance(extended, dict) else None
        who = user if source == "connector" else o["user"].get("id_str") if isinstance(o.get("user"), dict) else None
        rank = (not embedded, ["connector", "feed", "index", "topic"].index(source), place)
        row = (pid, source, embedded, who if is_str(who) else None, full if is_str(full) else text_of(o))
        best[pid] = max(best.get(pid, (rank, row)), (rank, row), key=lambda x: x[0])
        return True

    def with_original(value, source, place):
        o = obj(value)
        if capture(o, source, place, False) and isinstance(o.get("retweeted_status"), dict):
            capture(o["retweeted_status"], source, place, True)

    for r in load(d, "tweet_log"):
        with_original(r["value"], "topic", (r["timestamp"], r["partition"], r["offset"]))
    for r in load(d, "tweet_index"):
        with_original(r["value"], "index", (r["src_timestamp"], r["src_partition"], r["src_offset"], r["id"]))
    for r in load(d, "feed_lines"):
        with_original(clean_line(r["line"]), "feed", (r["file_name"], r["line_no"]))
    for r in load(d, "connect_log"):
        o = obj(r["value"])
        if r["topic"] == "twitter_status_connect" and o is not None:
            p = payload_of(o)[0]
            if isinstance(p, dict):
                capture(p, "connector", (r["timestamp"], r["partition"], r["offset"]), False, p.get("user_id"))
    return [row for _, row in best.values()]


def suggest_track_terms(d):
    """(term, word, posts, score) for words over-represented in a term's posts."""
    best = {}
    for r in load(d, "tweet_log"):
        o, place = obj(r["value"]), (r["timestamp"], r["partition"], r["offset"])
        if post_id(o) is not None and text_of(o) is not None:
            best[post_id(o)] = max(best.get(post_id(o), (place, text_of(o))), (place, text_of(o)), key=lambda x: x[0])
    posts = [set(term_tokens(text)) for _, text in best.values()]
    names = {" ".join(term_tokens(r["term"])) for r in load(d, "track_terms") if r["enabled"] and r["term"] is not None} - {""}
    everywhere, out = Counter(w for p in posts for w in p), []
    for name in names:
        own = [p for p in posts if p.issuperset(name.split(" "))]
        for word, b in Counter(w for p in own for w in p if w not in name.split(" ")).items():
            if b * len(posts) > len(own) * everywhere[word]:
                here, share = b / len(own), everywhere[word] / len(posts)
                out.append((name, word, b, (here - share) * here / share))
    return out


def feed_to_status_table(d):
    """(id_str, user_id, followers_count, text) of the last bitcoin status per id in the feed."""
    best = {}
    for r in sorted(load(d, "feed_lines"), key=lambda r: (r["file_name"], r["line_no"])):
        o = obj(clean_line(r["line"]))
        if is_str((o or {}).get("id_str")) and o["id_str"] and "bitcoin" in term_tokens(text_of(o) or ""):
            best[o["id_str"]] = (o["id_str"], author(o), user_followers(o), text_of(o))
    return list(best.values())
