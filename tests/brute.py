"""Plain-Python versions of the jobs, for checking the Spark jobs on small
tables.  Each follows the job's documented rules directly, record by
record, with no Spark involved."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TOPIC = "social-posts"
UTC = dt.timezone.utc


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# --- parsing -----------------------------------------------------------------

FIELDS = [("id",), ("user",), ("user", "screen_name"), ("retweeted_status",),
          ("retweeted_status", "id"), ("retweeted_status", "user"),
          ("retweeted_status", "user", "screen_name"),
          ("retweeted_status", "user", "following"),
          ("retweeted_status", "retweet_count"), ("retweeted_status", "favorite_count")]
KINDS = ["id", "object", "string", "object", "id", "object", "string", "boolean", "int", "int"]
FIELD_NAMES = [".".join(f) for f in FIELDS]


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def kind_ok(v, kind: str) -> bool:
    if kind == "id":
        return is_int(v) or isinstance(v, str)
    if kind == "object":
        return isinstance(v, dict)
    if kind == "string":
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool)
    return is_int(v) and -2 ** 31 <= v < 2 ** 31


def field(doc, path):
    """(present, value) for a nested path, absent when a parent is not an object."""
    cur = doc
    for p in path[:-1]:
        cur = cur.get(p) if isinstance(cur, dict) else None
        if not isinstance(cur, dict):
            return False, None
    if not isinstance(cur, dict) or path[-1] not in cur:
        return False, None
    return True, cur[path[-1]]


def type_errors(doc: dict) -> list[str]:
    bad = []
    for name, path, kind in zip(FIELD_NAMES, FIELDS, KINDS):
        present, v = field(doc, path)
        if present and v is not None and not kind_ok(v, kind):
            bad.append(name)
    return bad


def parse_json(b):
    """(reason, doc) for a value."""
    if b is None:
        return "null", None
    if b.strip() == b"":
        return "empty", None
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(s)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", doc
    if type_errors(doc):
        return "type_error", doc
    return None, doc


def id_text(v):
    return None if v is None else str(v)


def post(doc: dict) -> dict:
    user = doc.get("user")
    rs = doc.get("retweeted_status")
    rs = rs if isinstance(rs, dict) else None
    ru = rs.get("user") if rs else None
    ru = ru if isinstance(ru, dict) else None
    u = user if isinstance(user, dict) else None
    return {
        "post_id": id_text(doc.get("id")),
        "has_user": u is not None,
        "friend_id": u.get("id") if u and is_int(u.get("id")) else None,
        "friend_screen_name": u.get("screen_name") if u else None,
        "created_at": doc.get("created_at"),
        "is_repost": rs is not None,
        "original_id": id_text(rs.get("id")) if rs else None,
        "original_created_at": rs.get("created_at") if rs else None,
        "author_id": ru.get("id") if ru and is_int(ru.get("id")) else None,
        "author_screen_name": ru.get("screen_name") if ru else None,
        "author_following": ru.get("following") if ru else None,
        "retweet_count": rs.get("retweet_count") if rs else None,
        "favorite_count": rs.get("favorite_count") if rs else None,
    }


def viewer_header(headers):
    for h in headers or []:
        if h["key"] == "viewer_id":
            t = h["value"].decode("utf-8", "replace") if h["value"] is not None else None
            if t is not None and t.isascii() and t.isdigit() and len(t) <= 19:
                v = int(t)
                return v if v < 2 ** 63 else None
            return None
    return None


def once(records: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def valid_posts(records, topic=TOPIC):
    """(record, post) for valid posts of the topic."""
    out = []
    for r in records:
        if topic is not None and r["topic"] != topic:
            continue
        reason, doc = parse_json(r["value"])
        if reason is None:
            out.append((r, post(doc)))
    return out


def candidates(records, topic=TOPIC):
    return [(r, p) for r, p in valid_posts(records, topic)
            if p["is_repost"] and p["author_following"] is False]


def cand_key(p):
    return (p["post_id"], p["friend_screen_name"], p["original_id"], p["author_screen_name"], p["retweet_count"], p["favorite_count"])


def nmax(values):
    vals = [v for v in values if v is not None]
    return max(vals) if vals else None


def nmin(values):
    vals = [v for v in values if v is not None]
    return min(vals) if vals else None


def sort_key_desc_nulls_last(v):
    return (v is None, -(v or 0))


def handle_key(h):
    return (h is None, h or "")


# --- who to follow -------------------------------------------------------------

def ranking(records, topic=TOPIC):
    groups = defaultdict(dict)
    for _, p in candidates(records, topic):
        groups[p["author_screen_name"]][cand_key(p)] = p
    rows = []
    for handle, cands in groups.items():
        rows.append({"screen_name": handle, "n": len(cands),
                     "max_retweet": nmax(p["retweet_count"] for p in cands.values()),
                     "max_favourite": nmax(p["favorite_count"] for p in cands.values())})
    rows.sort(key=lambda r: (sort_key_desc_nulls_last(r["max_retweet"]), handle_key(r["screen_name"])))
    for i, r in enumerate(rows, 1):
        r["position"] = i
    return rows


def repost_candidates(records, topic=TOPIC):
    out = set()
    for _, p in candidates(records, topic):
        out.add((p["post_id"], p["friend_screen_name"], p["original_id"], p["author_screen_name"], p["author_following"],
                 p["retweet_count"], p["favorite_count"]))
    return out


def author_reach(records, topic=TOPIC):
    friends, cands = defaultdict(set), defaultdict(set)
    for _, p in candidates(records, topic):
        h = p["author_screen_name"]
        cands[h].add(cand_key(p))
        if p["friend_screen_name"] is not None:
            friends[h].add(p["friend_screen_name"])
    return {h: (len(friends[h]), len(c)) for h, c in cands.items()}


def by_author_id(records, topic=TOPIC):
    groups = defaultdict(dict)
    latest = {}
    for r, p in candidates(records, topic):
        a = p["author_id"]
        if a is None:
            continue
        key = (p["post_id"], p["friend_screen_name"], p["original_id"], a, p["retweet_count"], p["favorite_count"])
        groups[a][key] = p
        stamp = (r["timestamp"], r["partition"], r["offset"])
        if a not in latest or stamp > latest[a][0]:
            latest[a] = (stamp, p["author_screen_name"])
    rows = []
    for a, c in groups.items():
        rows.append({"author_id": a, "latest_screen_name": latest[a][1], "n": len(c),
                     "max_retweet": nmax(p["retweet_count"] for p in c.values()),
                     "max_favourite": nmax(p["favorite_count"] for p in c.values())})
    rows.sort(key=lambda r: (sort_key_desc_nulls_last(r["max_retweet"]), r["author_id"]))
    for i, r in enumerate(rows, 1):
        r["position"] = i
    return rows


def latest_friends(follows) -> dict[int, set[int]]:
    latest = {}
    for f in follows:
        latest[f["viewer_id"]] = max(latest.get(f["viewer_id"], f["listed_at"]), f["listed_at"])
    out = defaultdict(set)
    for f in follows:
        if f["listed_at"] == latest[f["viewer_id"]]:
            out[f["viewer_id"]].add(f["friend_id"])
    return out


def per_viewer(records, follows, topic=TOPIC):
    friends = latest_friends(follows)
    groups = defaultdict(lambda: {"c": set(), "f": set(), "rt": [], "fav": []})
    for r, p in valid_posts(records, topic):
        v = viewer_header(r["headers"])
        a = p["author_id"]
        if v is None or a is None or a == v or a in friends.get(v, set()):
            continue
        g = groups[(v, a)]
        g["c"].add((p["post_id"], p["original_id"], a, p["retweet_count"], p["favorite_count"]))
        if p["friend_id"] is not None:
            g["f"].add(p["friend_id"])
        g["rt"].append(p["retweet_count"])
        g["fav"].append(p["favorite_count"])
    rows = defaultdict(list)
    for (v, a), g in groups.items():
        rows[v].append({"viewer_id": v, "author_id": a, "reposts": len(g["c"]),
                        "distinct_friends": len(g["f"]), "max_retweet": nmax(g["rt"]),
                        "max_favourite": nmax(g["fav"])})
    out = []
    for v, rs in rows.items():
        rs.sort(key=lambda r: (sort_key_desc_nulls_last(r["max_retweet"]), r["author_id"]))
        for i, r in enumerate(rs, 1):
            r["position"] = i
            out.append(r)
    return out


# --- topic health ------------------------------------------------------------

def partition_summary(records):
    groups = defaultdict(list)
    for r in once(records):
        groups[(r["topic"], r["partition"])].append(r)
    out = {}
    for k, rs in groups.items():
        out[k] = (len(rs), min(r["offset"] for r in rs), max(r["offset"] for r in rs),
                  len({r["key"] for r in rs if r["key"] is not None}),
                  sum(r["key"] is None for r in rs), sum(r["value"] is None for r in rs),
                  min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs))
    return out


def offset_gaps(records):
    offs = defaultdict(set)
    for r in records:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = set()
    for (t, p), s in offs.items():
        xs = sorted(s)
        for a, b in zip(xs, xs[1:]):
            if b - a > 1:
                out.add((t, p, a + 1, b - 1, b - a - 1))
    return out


def duplicate_deliveries(records):
    groups = defaultdict(list)
    for r in once(records):
        if r["value"] is not None:
            groups[(r["topic"], r["key"], r["value"])].append(r["offset"])
    return {(t, k.decode("utf-8", "replace") if k is not None else None,
             hashlib.sha256(v).hexdigest(), len(o), min(o), max(o))
            for (t, k, v), o in groups.items() if len(o) > 1}


def late_records(records, delay=600.0):
    parts = defaultdict(list)
    for r in once(records):
        parts[(r["topic"], r["partition"])].append(r)
    out = {}
    for k, rs in parts.items():
        rs.sort(key=lambda r: r["offset"])
        best = None
        for r in rs:
            if best is not None:
                lag = (best - r["timestamp"]).total_seconds()
                if lag > delay:
                    out[(k[0], k[1], r["offset"])] = lag
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    return out


def malformed(records):
    out = {}
    for r in once(records):
        reason, _ = parse_json(r["value"])
        if reason is not None:
            text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
            out[(r["topic"], r["partition"], r["offset"])] = (reason, text)
    return out


def type_error_fields(records):
    counts = Counter()
    for r in once(records):
        if r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict):
            for name in type_errors(doc):
                counts[name] += 1
    return dict(counts)


# --- follow graph ------------------------------------------------------------

def edges(follows):
    return {(v, f) for v, fs in latest_friends(follows).items() for f in fs if v != f}


def pagerank(es, d=0.85, source=None, iters=400):
    nodes = sorted({x for e in es for x in e})
    out = defaultdict(list)
    for a, b in es:
        out[a].append(b)
    n = len(nodes)
    if source is None:
        r = {x: 1.0 / n for x in nodes}
    else:
        r = {x: 0.0 for x in nodes}
        r[source] = 1.0
    for _ in range(iters):
        nr = {x: 0.0 for x in nodes}
        spill = 0.0
        for x, s in r.items():
            if out[x]:
                for y in out[x]:
                    nr[y] += d * s / len(out[x])
            else:
                spill += d * s
        for x in nodes:
            if source is None:
                nr[x] += (1 - d) / n + spill / n
        if source is not None:
            nr[source] += (1 - d) + spill
        r = nr
    return r


def components(es):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in es:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in es for x in e}
    comp = {x: find(x) for x in nodes}
    low = defaultdict(lambda: None)
    for x, c in comp.items():
        low[c] = x if low[c] is None else min(low[c], x)
    return {x: low[c] for x, c in comp.items()}


def friends_of_friends(es):
    out_n = defaultdict(set)
    for a, b in es:
        out_n[a].add(b)
    res = Counter()
    for v, fs in out_n.items():
        for f in fs:
            for c in out_n.get(f, ()):
                if c != v and c not in fs:
                    res[(v, c)] += 1
    return dict(res)


def current_follows(follows, changes):
    friends = latest_friends(follows)
    lt = {}
    for f in follows:
        lt[f["viewer_id"]] = max(lt.get(f["viewer_id"], f["listed_at"]), f["listed_at"])
    events = {e["event_id"]: e for e in changes}.values()
    last = {}
    for e in events:
        t = lt.get(e["viewer_id"])
        if t is not None and e["changed_at"] <= t:
            continue
        k = (e["viewer_id"], e["target_id"])
        if k not in last or (e["changed_at"], e["event_id"]) > (last[k]["changed_at"], last[k]["event_id"]):
            last[k] = e
    state = {(v, f): lt[v] for v, fs in friends.items() for f in fs}
    for k, e in last.items():
        if e["action"] == "follow":
            state[k] = e["changed_at"]
        else:
            state.pop(k, None)
    return state


# --- timelines ---------------------------------------------------------------

def timeline_post_id(text):
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None, None
    if isinstance(doc, dict) and is_int(doc.get("id")):
        return doc["id"], doc
    return None, None


def newest_posts(follows, timelines, cap=200, viewer=None):
    friends = latest_friends(follows)
    latest = {}
    for t in timelines:
        k = (t["viewer_id"], t["user_id"])
        latest[k] = max(latest.get(k, t["fetched_at"]), t["fetched_at"])
    out = []
    for v, fs in friends.items():
        if viewer is not None and v != viewer:
            continue
        for f in fs:
            k = (v, f)
            if k not in latest:
                continue
            posts = {}
            for t in timelines:
                if (t["viewer_id"], t["user_id"]) == k and t["fetched_at"] == latest[k]:
                    for p in t["posts"] or []:
                        if p is None:
                            continue
                        pid, _ = timeline_post_id(p)
                        if pid is not None:
                            posts[pid] = max(posts.get(pid, p), p)
            for pid in sorted(posts, reverse=True)[:cap]:
                out.append((v, f, pid, posts[pid]))
    return out


def crc_partition(key: bytes, parts=12):
    return zlib.crc32(key) % parts


def fetch_health(timelines, cap=200):
    rows = {}
    for t in timelines:
        k = (t["user_id"], t["viewer_id"], t["fetched_at"],
             None if t["posts"] is None else tuple(t["posts"]))
        rows[k] = t
    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    for t in rows.values():
        day = t["fetched_at"].astimezone(UTC).date()
        n = None if t["posts"] is None else sum(p is not None for p in t["posts"])
        o = out[day]
        o[0] += 1
        o[1] += t["posts"] is None
        o[2] += n == 0
        o[3] += (n or 0) > cap
        o[4] += n or 0
    return {k: tuple(v) for k, v in out.items()}


def post_time(text):
    try:
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y")
    except (TypeError, ValueError):
        return None


def repost_delays(records, topic=TOPIC):
    per = defaultdict(dict)
    for _, p in valid_posts(records, topic):
        if not p["is_repost"] or p["author_screen_name"] is None:
            continue
        a, b = post_time(p["created_at"]), post_time(p["original_created_at"])
        if a is None or b is None:
            continue
        per[p["author_screen_name"]][p["post_id"]] = int((a - b).total_seconds())
    out = {}
    for h, d in per.items():
        xs = sorted(d.values())
        out[h] = (len(xs), xs[0], xs[-1], xs[math.ceil(len(xs) / 2) - 1])
    return out
