"""Plain-Python parsers, written straight from the feed formats.

They work on whole files and single values with no Spark, so the tests can
check the distributed parsers against an independent reading.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

# ---------------------------------------------------------------- SQL dumps

INSERT = re.compile(r"^\s*(?:--[^\n]*\n\s*)*insert\s+into\s+(\w+)\s+values(.*)$", re.I | re.S)


def split_outside_quotes(text: str, sep: str) -> list[str]:
    parts, cur, quoted = [], [], False
    for ch in text:
        if ch == "'":
            quoted = not quoted
        if ch == sep and not quoted:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return parts


def tuples_of(body: str) -> list[str]:
    out, depth, cur, quoted = [], 0, [], False
    for ch in body:
        if ch == "'":
            quoted = not quoted
        if not quoted and ch == "(":
            depth += 1
            if depth == 1:
                cur = []
                continue
        if not quoted and ch == ")":
            depth -= 1
            if depth == 0:
                out.append("".join(cur))
                continue
        if depth >= 1:
            cur.append(ch)
    return out


def decode_value(raw: str):
    v = raw.strip()
    if v.startswith("'") and v.endswith("'") and len(v) >= 2:
        return v[1:-1].replace("''", "'")
    if v.upper() == "NULL":
        return None
    return v


def typed(value, kind):
    """(ok, typed value) for one decoded text value."""
    if value is None:
        return True, None
    try:
        if kind == "bigint":
            if not re.fullmatch(r"\s*[+-]?\d+\s*", value):
                return False, None
            n = int(value)
            return (-(2**63) <= n < 2**63), n
        if kind == "decimal":
            d = Decimal(value.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            return abs(d) < Decimal("100000000"), d
        if kind == "timestamp":
            return True, dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if kind == "date":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
                return False, None
            return True, dt.datetime.strptime(value, "%Y-%m-%d").date()
        return True, value
    except (ValueError, InvalidOperation):
        return False, None


DUMP_TABLES = {
    "transactions": [("transaction_id", "bigint"), ("customer_id", "bigint"), ("amount", "decimal"),
                     ("transaction_date", "timestamp"), ("product_id", "bigint")],
    "customers": [("customer_id", "bigint"), ("name", "string"), ("email", "string"), ("registration_date", "date")],
}


def parse_dump(dump_file: str, text: str):
    """(rows per table, rejects) for one dump file's full text."""
    rows = {t: [] for t in DUMP_TABLES}
    rejects = []
    for stmt in split_outside_quotes(text, ";"):
        m = INSERT.match(stmt)
        if not m or m.group(1).lower() not in DUMP_TABLES:
            continue
        table = m.group(1).lower()
        spec = DUMP_TABLES[table]
        for tup in tuples_of(m.group(2)):
            vals = [decode_value(v) for v in split_outside_quotes(tup, ",")]
            if len(vals) != len(spec):
                rejects.append((dump_file, table))
                continue
            if vals[0] is None:
                rejects.append((dump_file, table))
                continue
            out, ok = [dump_file], True
            for (name, kind), v in zip(spec, vals):
                good, tv = typed(v, kind)
                ok = ok and good
                out.append(tv)
            if ok:
                rows[table].append(tuple(out))
            else:
                rejects.append((dump_file, table))
    return rows, rejects


# -------------------------------------------------------------- access logs

LOG = re.compile(
    r'^(\d+\.\d+\.\d+\.\d+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] '
    r'"(.*?)" (\d+) (\d+) "(.*?)" "(.*?)"'
)


def parse_log_line(line: str):
    """The nine typed fields, or None when the line is rejected."""
    m = LOG.match(line)
    if not m:
        return None
    ip, when, _, request, status, size, referer, agent = m.groups()
    parts = request.split(" ")
    if len(parts) != 3:
        return None
    try:
        ts = dt.datetime.strptime(when, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    status_i, size_i = int(status), int(size)
    if status_i >= 2**31 or size_i >= 2**63:
        return None
    return (ip, ts, parts[0], parts[1], parts[2], status_i, size_i, referer, agent)


# --------------------------------------------------------------- post files


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def parse_post_file(file_name: str, body: str):
    """(posts, rejected element count, file rejected) for one file."""
    try:
        doc = json.loads(body)
    except ValueError:
        return [], 0, True
    if not isinstance(doc, dict) or not isinstance(doc.get("posts"), list):
        return [], 0, True
    posts, bad = [], 0
    for el in doc["posts"]:
        if not isinstance(el, dict) or el.get("post_id") is None:
            bad += 1
            continue
        likes = el.get("likes")
        likes = likes if isinstance(likes, int) and not isinstance(likes, bool) and -(2**31) <= likes < 2**31 else None
        tags = el.get("tags")
        tags = tuple(_text(t) for t in tags) if isinstance(tags, list) else None
        posts.append(
            (file_name, _text(el.get("post_id")), _text(el.get("user_id")), _text(el.get("content")),
             _text(el.get("timestamp")), likes, tags, _text(el.get("platform")))
        )
    return posts, bad, False


# ------------------------------------------------------------ click messages

CLICK_FIELDS = ["click_id", "ad_id", "user_id", "timestamp", "page_url", "campaign_id", "cost_per_click"]


def decode_click(value):
    """The seven click fields as text (or None), from a message value."""
    if value is None:
        return [None] * 7
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return [None] * 7
    if not isinstance(doc, dict):
        return [None] * 7
    out = []
    for f in CLICK_FIELDS:
        v = doc.get(f)
        if isinstance(v, float):
            v = repr(v)
        out.append(_text(v) if not isinstance(v, bool) else json.dumps(v))
    return out


EVENT_TIME = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?"
)


def event_time(text):
    """ISO-8601 event time to a naive UTC datetime, or None."""
    if text is None:
        return None
    m = EVENT_TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        ts = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + (int(digits[2:]) if len(digits) > 2 else 0)
        ts -= sign * dt.timedelta(minutes=minutes)
    return ts


def money(text, places="0.01"):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(places), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("100000000") else None
