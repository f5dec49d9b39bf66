"""Derived feed tables agree with plain-Python computations over the parsed feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tests import oracles
from vitrine import jobs

FOLDERS = ["sf0.01", "odd"]


def _logs(root):
    lines = pd.read_parquet(os.path.join(root, "access_lines.parquet"))
    return [p for p in (oracles.parse_log_line(x) for x in lines["line"]) if p is not None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_web_log_metrics(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    logs = _logs(root)
    want = {}
    for ip, ts, method, _, _, status, size, _, _ in logs:
        key = (ts.hour, method, status >= 400)
        n, b, ips = want.get(key, (0, 0, set()))
        want[key] = (n + 1, b + size, ips | {ip})
    got = {(r.hour, r.method, r.is_error): (r.request_count, r.total_bytes, r.unique_visitors)
           for r in jobs.log_hour_of_day_metrics(spark, root).collect()}
    assert got == {k: (n, b, len(i)) for k, (n, b, i) in want.items()}

    distinct = set(logs)
    assert jobs.distinct_log_entries(spark, root).count() == len(distinct)
    hourly = {}
    for ip, ts, _, _, _, status, size, _, _ in distinct:
        key = ts.replace(minute=0, second=0, microsecond=0)
        n, e, b, ips = hourly.get(key, (0, 0, 0, set()))
        hourly[key] = (n + 1, e + (status >= 400), b + size, ips | {ip})
    got_h = {r.timestamp: (r.year, r.month, r.day, r.hour, r.request_count, r.error_count, r.total_bytes, r.unique_visitors)
             for r in jobs.log_hourly_metrics(spark, root).collect()}
    assert got_h == {k: (k.year, k.month, k.day, k.hour, n, e, b, len(i)) for k, (n, e, b, i) in hourly.items()}

    months = {}
    for k, (n, e, b, _) in hourly.items():
        t = months.get((k.year, k.month), (0, 0, 0))
        months[(k.year, k.month)] = (t[0] + n, t[1] + e, t[2] + b)
    got_m = [(r.ordinal, r.year, r.month, r.total_requests, r.total_errors, r.total_bytes)
             for r in jobs.weblog_metrics(spark, root).orderBy("ordinal").collect()]
    assert got_m == [(i + 1, y, m, *months[(y, m)]) for i, (y, m) in enumerate(sorted(months))]


GOLD_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?")


def _gold_time(text):
    if text is None or not GOLD_TIME.fullmatch(text):
        return None
    body, zone = text, None
    if text.endswith("Z"):
        body = text[:-1]
    elif re.search(r"[+-]\d{2}:\d{2}$", text):
        body, zone = text[:-6], text[-6:]
    date, clock = re.split("[T ]", body)
    frac = "0"
    if "." in clock:
        clock, frac = clock.split(".")
    try:
        ts = dt.datetime.fromisoformat(f"{date}T{clock}").replace(microsecond=int(frac[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone:
        sign = -1 if zone[0] == "-" else 1
        ts -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return ts


POSITIVE = {"great", "love", "excellent", "happy", "perfect", "amazing", "good"}
NEGATIVE = {"awful", "bad", "broken", "late", "terrible", "hate", "poor"}


def _score(text):
    if text is None:
        return None
    tokens = [t.lower() for t in re.findall(r"[^\W\d_]+", text)]
    return sum(t in POSITIVE for t in tokens) - sum(t in NEGATIVE for t in tokens)


@pytest.mark.parametrize("folder", FOLDERS)
def test_post_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = pd.read_parquet(os.path.join(root, "post_files.parquet"))
    posts = []
    for name, body in zip(files["file_name"], files["body"]):
        posts.extend(oracles.parse_post_file(name, body)[0])
    best = {}
    for p in posts:
        key = (p[5] is not None, p[5] if p[5] is not None else 0, p[0])
        if p[1] not in best or key > best[p[1]][0]:
            best[p[1]] = (key, p)
    got = {r.post_id: r for r in jobs.gold_posts(spark, root).collect()}
    assert set(got) == set(best)
    for pid, (_, p) in best.items():
        r = got[pid]
        ts = _gold_time(p[4])
        assert (r.user_id, r.content) == (p[2], p[3])
        assert r.timestamp == ts, (p[4], r.timestamp, ts)
        assert (r.year, r.month, r.day, r.hour) == ((ts.year, ts.month, ts.day, ts.hour) if ts else (None,) * 4)
        assert r.tag_count == (len(p[6]) if p[6] is not None else 0)
        assert r.content_length == (len(p[3]) if p[3] is not None else None)
        assert r.sentiment_score == _score(p[3]), p[3]
    dedup = {r.post_id: r.likes for r in jobs.dedup_posts(spark, root).collect()}
    assert dedup == {pid: p[5] for pid, (_, p) in best.items()}


def _first_clicks(root):
    msgs = pd.read_parquet(os.path.join(root, "ad_click_messages.parquet")).sort_values(["broker_time", "partition", "offset"])
    out, seen = [], set()
    for p, o, v in zip(msgs["partition"], msgs["offset"], msgs["value"]):
        f = oracles.decode_click(v)
        if f[0] is not None:
            if f[0] in seen:
                continue
            seen.add(f[0])
        out.append(f)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    daily, totals = {}, {}
    for f in _first_clicks(root):
        ts = oracles.event_time(f[3])
        if f[5] is None or ts is None:
            continue
        c4 = oracles.money(f[6], "0.0001")
        c2 = oracles.money(f[6])
        k = (f[5], ts.year, ts.month, ts.day)
        n, s, m, users = daily.get(k, (0, Decimal(0), 0, set()))
        daily[k] = (n + 1, s + (c4 or 0), m + (c4 is not None), users | ({f[2]} if f[2] else set()))
        n, s, users, lo, hi = totals.get(f[5], (0, Decimal(0), set(), ts, ts))
        totals[f[5]] = (n + 1, s + (c2 or 0), users | ({f[2]} if f[2] else set()), min(lo, ts), max(hi, ts))
    got = {(r.campaign_id, r.year, r.month, r.day): (r.total_clicks, r.total_cost, r.unique_users, r.avg_cpc)
           for r in jobs.campaign_daily_metrics(spark, root).collect()}
    want = {k: (n, s if m else None, len(u), (s / m).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) if m else None)
            for k, (n, s, m, u) in daily.items()}
    assert got == want
    got_t = {r.campaign_id: (r.total_clicks, r.total_cost, r.unique_users, r.start_date, r.end_date)
             for r in jobs.campaign_totals(spark, root).collect()}
    assert got_t == {k: (n, s, len(u), lo, hi) for k, (n, s, u, lo, hi) in totals.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_transactions_json_records(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    serving = {r.transaction_id: r for r in jobs.serving_transactions(spark, root).collect()}
    records = jobs.export_transactions_json(spark, root).collect()
    assert len(records) == len(serving)
    for r in records:
        rec = json.loads(r.json)
        s = serving[r.transaction_id]
        assert rec["transaction_id"] == s.transaction_id and rec["customer_id"] == s.customer_id
        assert rec["amount"] == f"{s.amount:.2f}"
        t = s.transaction_date
        want_time = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "Z"
        assert rec["transaction_date"] == want_time
        assert rec["is_high_value"] is s.is_high_value


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_click_report_on_the_feed(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    msgs = pd.read_parquet(os.path.join(root, "ad_click_messages.parquet"))
    rows = []
    for p, o, b, v in zip(msgs["partition"], msgs["offset"], msgs["broker_time"], msgs["value"]):
        f = oracles.decode_click(v)
        ts = oracles.event_time(f[3])
        if ts is not None:
            rows.append((b.tz_convert("UTC").tz_localize(None).to_pydatetime(), int(p), int(o), ts))
    rows.sort()
    want, best = {}, None
    for _, p, o, ts in rows:
        if best is not None and ts < best - dt.timedelta(hours=1):
            want[(p, o)] = best - dt.timedelta(hours=1)
        best = ts if best is None else max(best, ts)
    got = {(r.partition, r.offset): r.watermark for r in jobs.late_click_report(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_sentiment_model_held_out_accuracy(spark, data_dir, folder):
    from vitrine.operators import sentiment_model
    from vitrine.operators.posts import dedup_posts

    root = os.path.join(data_dir, folder)
    posts = dedup_posts(jobs.social_posts(spark, root))
    labelled = sentiment_model.weak_labels(posts)
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = sentiment_model.train_sentiment_model(train)
    scored = sentiment_model.score_posts(model, test).join(test.select("post_id", "label"), "post_id").collect()
    assert scored
    correct = sum((r.positive_probability >= 0.5) == (r.label == 1.0) for r in scored)
    assert correct / len(scored) >= 0.8

    everything = jobs.advanced_sentiment(spark, root)
    assert everything.count() == posts.count()
    nulls = {r.post_id for r in posts.filter("content IS NULL").collect()}
    for r in everything.collect():
        assert (r.positive_probability is None) == (r.post_id in nulls)
        assert r.positive_probability is None or 0.0 <= r.positive_probability <= 1.0
