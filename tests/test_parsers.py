"""The distributed feed parsers agree with plain-Python readings of the same feeds."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from tests import oracles
from tests.compare import norm
from vitrine import jobs

FOLDERS = ["sf0.01", "odd"]


def _counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _dump_texts(root):
    lines = pd.read_parquet(os.path.join(root, "dump_lines.parquet"))
    for name, grp in lines.sort_values(["dump_file", "line_no"]).groupby("dump_file"):
        yield name, "\n".join(s[:-1] if s.endswith("\r") else s for s in grp["line"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_sql_dump_loads_match_whole_file_parse(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {"transactions": [], "customers": []}
    rejects = []
    for name, text in _dump_texts(root):
        rows, rej = oracles.parse_dump(name, text)
        for t in want:
            want[t].extend(rows[t])
        rejects.extend(rej)
    tx = jobs.ingest_sql_dump(spark, root)
    cu = jobs.ingest_sql_dump_customers(spark, root)
    assert _counter(map(tuple, tx.collect())) == _counter(want["transactions"])
    assert _counter(map(tuple, cu.collect())) == _counter(want["customers"])
    got_rej = Counter((r.dump_file, r.table_name) for r in jobs.dump_rejects(spark, root).collect())
    assert got_rej == Counter(rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_access_log_split_matches_line_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines = pd.read_parquet(os.path.join(root, "access_lines.parquet"))
    parsed = [oracles.parse_log_line(x) for x in lines["line"]]
    want = [p for p in parsed if p is not None]
    logs = jobs.web_logs(spark, root)
    assert _counter(map(tuple, logs.collect())) == _counter(want)
    rejected = jobs.reject_malformed_logs(spark, root)
    assert rejected.count() == sum(p is None for p in parsed)
    assert rejected.count() + logs.count() == len(lines)


@pytest.mark.parametrize("folder", FOLDERS)
def test_post_files_match_json_reader(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = pd.read_parquet(os.path.join(root, "post_files.parquet"))
    want, bad_el, bad_files = [], 0, 0
    for name, body in zip(files["file_name"], files["body"]):
        posts, bad, rejected = oracles.parse_post_file(name, body)
        want.extend(posts)
        bad_el += bad
        bad_files += rejected
    got = jobs.social_posts(spark, root)
    assert _counter(map(tuple, got.collect())) == _counter(want)
    report = {r.dataset: r for r in jobs.raw_ingest_batch(spark, root).collect()}
    assert report["posts"].rows_rejected == bad_el + bad_files


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_decoding_and_typing(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    msgs = pd.read_parquet(os.path.join(root, "ad_click_messages.parquet"))
    want = {}
    for p, o, v in zip(msgs["partition"], msgs["offset"], msgs["value"]):
        f = oracles.decode_click(v)
        cost = oracles.money(f[6])
        want[(int(p), int(o))] = (f[:6], oracles.event_time(f[3]), cost)
    got = jobs.typed_clicks(spark, root).collect()
    decoded = {(r.partition, r.offset): r for r in jobs.decode_click_messages(spark, root).collect()}
    assert len(got) == len(want)
    for r in got:
        fields, ts, cost = want[(r.partition, r.offset)]
        d = decoded[(r.partition, r.offset)]
        assert [d.click_id, d.ad_id, d.user_id, d.timestamp, d.page_url, d.campaign_id] == fields
        assert oracles.money(d.cost_per_click) == cost
        assert r.event_time == ts, (d.timestamp, r.event_time, ts)
        assert r.cost == cost
        band = "high" if cost is None or cost >= oracles.Decimal("0.70") else "medium" if cost >= oracles.Decimal("0.30") else "low"
        assert r.cost_category == band


@pytest.mark.parametrize("folder", FOLDERS)
def test_personal_data_counts_match_python_regex(spark, data_dir, folder):
    import re

    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    octet = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|0[0-9]{2})"
    ipv4 = re.compile(rf"(?<![0-9.]){octet}\.{octet}\.{octet}\.{octet}(?![0-9.])")
    root = os.path.join(data_dir, folder)
    want = {}
    for table, cols in (("shoppers", ["name", "email"]), ("access_lines", ["line"]), ("post_files", ["body"])):
        frame = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
        for c in cols:
            vals = [v for v in frame[c] if v is not None]
            want[f"{table}.{c}"] = (len(vals), sum(bool(email.search(v)) for v in vals), sum(bool(ipv4.search(v)) for v in vals))
    got = {r.column: (r.scanned, r.with_email, r.with_ipv4) for r in jobs.detect_personal_data(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_mobile_share_matches_parsed_lines(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines = pd.read_parquet(os.path.join(root, "access_lines.parquet"))
    per_day = {}
    for p in (oracles.parse_log_line(x) for x in lines["line"]):
        if p is None:
            continue
        n, m = per_day.get(p[1].date(), (0, 0))
        per_day[p[1].date()] = (n + 1, m + ("Mobile" in p[8]))
    got = {r.day: (r.request_count, r.mobile_requests, round(r.mobile_share, 9)) for r in jobs.mobile_traffic_share(spark, root).collect()}
    assert got == {d: (n, m, round(100.0 * m / n, 9)) for d, (n, m) in per_day.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_hour_profile_matches_first_deliveries(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    msgs = pd.read_parquet(os.path.join(root, "ad_click_messages.parquet")).sort_values(["broker_time", "partition", "offset"])
    firsts, seen = [], set()
    for v in msgs["value"]:
        f = oracles.decode_click(v)
        if f[0] is not None:
            if f[0] in seen:
                continue
            seen.add(f[0])
        firsts.append(f)
    want = {}
    for f in firsts:
        ts = oracles.event_time(f[3])
        if f[5] is None or ts is None:
            continue
        key = (f[5], ts.hour)
        n, cost, users = want.get(key, (0, None, set()))
        c = oracles.money(f[6])
        cost = cost if c is None else (c if cost is None else cost + c)
        if f[2] is not None:
            users = users | {f[2]}
        want[key] = (n + 1, cost, users)
    got = {(r.campaign_id, r.hour_of_day): (r.click_count, r.total_cost, r.unique_users) for r in jobs.campaign_hour_of_day_profile(spark, root).collect()}
    assert got == {k: (n, cost, len(u)) for k, (n, cost, u) in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_format_error_counts(spark, data_dir, folder):
    import re

    root = os.path.join(data_dir, folder)
    tx = pd.read_parquet(os.path.join(root, "purchases.parquet"))
    dates = [d for d in tx["transaction_date"] if not pd.isna(d)]
    cutoff = pd.Timestamp("2000-01-01", tz="UTC")
    msgs = pd.read_parquet(os.path.join(root, "ad_click_messages.parquet"))
    decoded = [oracles.decode_click(v) for v in msgs["value"]]
    stamps = [f[3] for f in decoded if f[3] is not None]
    costs = [f[6] for f in decoded if f[6] is not None]
    emails = [e for e in pd.read_parquet(os.path.join(root, "shoppers.parquet"))["email"] if e is not None]

    def bad_email(e):
        if re.search(r"\s", e) or e.count("@") != 1:
            return True
        local, domain = e.split("@")
        return not local or not re.search(r".\..", domain)

    want = {
        ("transactions", "transaction_date"): (len(dates), sum(d < cutoff for d in dates)),
        ("clicks", "timestamp"): (len(stamps), sum(oracles.event_time(t) is None for t in stamps)),
        ("clicks", "cost_per_click"): (len(costs), sum(oracles.money(c) is None for c in costs)),
        ("shoppers", "email"): (len(emails), sum(bad_email(e) for e in emails)),
    }
    got = {(r.dataset, r.column_name): (r.checked, r.format_errors) for r in jobs.quality_format_errors(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_encrypted_emails_decrypt_to_the_originals(spark, data_dir, folder):
    from vitrine.operators import governance

    root = os.path.join(data_dir, folder)
    enc = jobs.encrypt_columns(spark, root)
    back = governance.decrypt_column(enc, "email_encrypted", jobs.EXAMPLE_KEY, out="email").select("customer_id", "email")
    want = pd.read_parquet(os.path.join(root, "shoppers.parquet"))
    assert Counter(map(tuple, back.collect())) == Counter(zip(want["customer_id"], want["email"].where(want["email"].notna(), None)))
