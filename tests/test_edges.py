"""Edge cases on small rows built here, including odd and malformed ones."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests import oracles
from vitrine.functions import columns as C
from vitrine.operators import campaigns, governance, ordering, posts, quality, transactions, weblogs
from vitrine.sources import access_log, clicks, social_json


def test_amount_bands_and_high_value_flag(spark):
    df = spark.createDataFrame([(Decimal("49.99"),), (Decimal("50"),), (Decimal("100"),), (Decimal("100.01"),), (None,)], "amount decimal(10,2)")
    out = df.select(C.amount_band("amount").alias("b"), C.flag_above("amount", 100).alias("f")).collect()
    assert [r.b for r in out] == ["low", "medium", "high", "high", "high"]
    assert [r.f for r in out] == [False, False, False, True, False]


def test_cost_read_as_money_then_banded(spark):
    df = spark.createDataFrame([("0.29",), ("0.295",), ("0.70",), ("x",)], "c string")
    out = df.select(C.money("c").alias("m")).select("m", C.cost_band("m").alias("b")).collect()
    assert [r.b for r in out] == ["low", "medium", "high", "high"]
    assert out[3].m is None and out[1].m == Decimal("0.30")


def test_tag_counts_for_missing_and_empty_tags(spark):
    df = spark.createDataFrame(
        [("f", "p1", None, "x", None, 1, None, None), ("f", "p2", None, None, None, 1, [], None)],
        "file_name string, post_id string, user_id string, content string, timestamp string, likes int, tags array<string>, platform string",
    )
    silver = {r.post_id: r for r in posts.silver_posts(df).collect()}
    assert silver["p1"].hashtag_count == -1 and silver["p2"].hashtag_count == 0
    assert silver["p2"].content_length is None
    gold = {r.post_id: r for r in posts.gold_posts(df).collect()}
    assert gold["p1"].tag_count == 0 and gold["p2"].tag_count == 0


def _dump(spark, text, name="d.sql"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "dump_file string, line_no int, line string")


def test_only_one_whole_json_object_is_decoded(spark):
    # Made-up messages; all but the first two are no JSON object.
    texts = [
        '{"click_id":"a","cost_per_click":0.5,"more":[1]}', ' {"click_id":null}\n', '{"click_id":"a"} junk', '{"click_id":"a"}{"click_id":"b"}',
        '{"click_id":"a"},{"click_id":"b"}', '{"click_id":"a"},"x":{"click_id":"b"}', "{'click_id':'a'}", '{"click_id":"a"', '{"click_id":"a"}}',
        '{"click_id":"a"}]', '[{"click_id":"a"}]', '"text"', "5", "null", "", None, '{"click_id":"a", \'ad_id\':"b"}',
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset int, value string")
    found = {r.offset: r for r in clicks.decode_messages(rows, ["offset"]).collect()}
    assert len(found) == len(texts) and found[0].click_id == "a" and found[0].cost_per_click == "0.5"
    assert all(v is None for i, r in found.items() if i for v in r[1:])


def test_post_files_are_one_json_document(spark):
    # Made-up files; only the first is valid.
    post = '{"posts":[{"post_id":"1","likes":"x","tags":["a","A"]}]}'
    bodies = [post, post + " {}", post.replace('"', "'"), '{"posts":{"post_id":"1"}}', '{"posts":null}', post[:-1], "[" + post + "]"]
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_name string, body string")
    rows, rejects = social_json.parse_post_files(files)
    assert [(r.file_name, r.post_id, r.likes, r.tags) for r in rows.collect()] == [("0", "1", None, ["a", "A"])]
    assert sorted(r.file_name for r in rejects.collect()) == list("123456")


def test_addresses_with_any_white_space_are_invalid(spark):
    good = ["a@b.c", "é.x@shop.example"]
    bad = ["a@b.c\n", "a\u00a0b@c.d", "a@b.c\u2003", "a b@c.d", "a@b", "@b.c", "a@@b.c"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "email string")
    assert [r.email for r in rows.where(F.col("email").rlike(quality.EMAIL_FORMAT)).collect()] == good


def test_log_grammar_rejects_and_offsets(spark):
    good = '10.0.0.1 - - [01/Jan/2024:08:00:00 +0200] "GET /a HTTP/1.1" 200 12 "-" "Agent Mobile" tail'
    # Made-up malformed lines, one per rule.
    bad = [
        "",
        '2001:db8::1 - - [01/Jan/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "A"',
        '10.0.0.1 - bob [01/Jan/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "A"',
        '10.0.0.1 - - [01/Jan/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 - "-" "A"',
        '10.0.0.1 - - [01/Jan/2024:08:00:00 +0000] "GET /a" 200 12 "-" "A"',
        '10.0.0.1 - - [31/Feb/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "A"',
    ]
    df = spark.createDataFrame([("s", dt.datetime(2024, 1, 1), x) for x in [good] + bad], "source string, received_at timestamp, line string")
    logs, rejects = access_log.parse_access_log(df)
    rows = logs.collect()
    assert len(rows) == 1 and rows[0].timestamp == dt.datetime(2024, 1, 1, 8, 0) and rows[0].user_agent == "Agent Mobile"
    assert rejects.count() == len(bad)
    shifted, _ = access_log.parse_access_log(df, apply_offset=True)
    assert shifted.collect()[0].timestamp == dt.datetime(2024, 1, 1, 6, 0)
    flags = weblogs.request_flags(logs).collect()[0]
    assert flags.is_mobile is True and flags.is_error is False


def _tx(spark, rows):
    return spark.createDataFrame(rows, "transaction_id bigint, customer_id bigint, amount decimal(10,2), transaction_date timestamp, product_id bigint")


def test_end_date_means_midnight_and_empty_summary(spark):
    df = _tx(spark, [(1, 1, Decimal("5"), dt.datetime(2024, 1, 15, 0, 0), 1), (2, 1, Decimal("5"), dt.datetime(2024, 1, 15, 10, 30), 1)])
    kept = transactions.filter_transactions(df, end_date="2024-01-15", customer_id="", min_amount="0")
    assert [r.transaction_id for r in kept.collect()] == [1]
    empty = transactions.transaction_summary(transactions.filter_transactions(df, start_date="2030-01-01")).collect()[0]
    assert (empty.total_amount, empty.transaction_count, empty.avg_amount) == (Decimal("0.00"), 0, Decimal("0.00"))


def test_summary_means_round_half_even_and_half_up(spark):
    df = _tx(spark, [(1, 1, Decimal("0.01"), dt.datetime(2024, 1, 1), 1), (2, 1, Decimal("0.02"), dt.datetime(2024, 1, 1), 1)])
    assert transactions.transaction_summary(df).collect()[0].avg_amount == Decimal("0.02")
    df2 = _tx(spark, [(1, 1, Decimal("0.01"), dt.datetime(2024, 1, 1), 1), (2, 1, Decimal("0.00"), dt.datetime(2024, 1, 1), 1)])
    assert transactions.transaction_summary(df2).collect()[0].avg_amount == Decimal("0.00")
    assert transactions.customer_metrics(df2).collect()[0].avg_transaction_value == Decimal("0.01")


def test_rollup_unknown_granularity_means_month(spark):
    hourly = spark.createDataFrame(
        [(2024, 1, d, h, 1, 0, 10) for d in (1, 2) for h in (0, 1)] + [(2024, 2, 1, 0, 5, 1, 1)],
        "year int, month int, day int, hour int, request_count bigint, error_count bigint, total_bytes bigint",
    )
    out = weblogs.rollup(hourly, "week").orderBy("ordinal").collect()
    assert [(r.ordinal, r.month, r.total_requests) for r in out] == [(1, 1, 4), (2, 2, 5)]
    assert weblogs.rollup(hourly, "day").count() == 3


def test_campaign_derived_figures(spark):
    totals = spark.createDataFrame(
        [
            ("a", 8, Decimal("1.00"), 4, dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
            ("b", 0, Decimal("0.00"), 0, dt.datetime(2024, 1, 2, 11), dt.datetime(2024, 1, 2, 0)),
            ("c", 1000, Decimal("500.00"), 800, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59, 59)),
        ],
        "campaign_id string, total_clicks bigint, total_cost decimal(20,2), unique_users bigint, start_date timestamp, end_date timestamp",
    )
    got = {r.campaign_id: r for r in campaigns.performance_report(totals).collect()}
    assert got["a"].cost_per_click == Decimal("0.12") and got["a"].duration_days == 0
    assert got["b"].cost_per_click == Decimal("0.00") and got["b"].click_through_rate == 0.0 and got["b"].duration_days == -1
    assert got["c"].cost_per_click == Decimal("0.50") and got["c"].click_through_rate == 1.25 and got["c"].duration_days == 30


def test_positions_match_a_plain_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), rng.choice([None, "x", "y"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score int, tag string").repartition(13)
    got = ordering.with_position(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]
    page = ordering.page(df, [F.col("score").desc(), F.col("id").asc()], 3, 10).collect()
    assert [r.id for r in sorted(page, key=lambda r: r.position)] == [r[0] for r in want[20:30]]
    assert {r.total_count for r in page} == {3000}


def test_sentiment_tokens(spark):
    df = spark.createDataFrame([("p1", "I LOVE it! #love, but late-night delivery was bad."), ("p2", None), ("p3", "lovely")], "post_id string, content string")
    got = {r.post_id: r.sentiment_score for r in posts.post_sentiment(df).collect()}
    assert got == {"p1": 0, "p2": None, "p3": 0}


def test_encryption_round_trip_and_rekey(spark):
    key1, key2 = "0123456789abcdef0123456789abcdef", "fedcba9876543210fedcba9876543210"  # test keys only
    df = spark.createDataFrame([(1, "a@b.example"), (2, None), (3, "ünï@côde.example")], "id int, email string")
    enc = governance.encrypt_column(df, "email", key1, out="cipher")
    back = governance.decrypt_column(enc, "cipher", key1, out="plain").collect()
    assert [r.plain for r in back] == [r.email for r in back]
    rekeyed = governance.rekey_column(enc, "cipher", key1, key2)
    again = governance.decrypt_column(rekeyed, "cipher", key2, out="plain").collect()
    assert [r.plain for r in again] == ["a@b.example", None, "ünï@côde.example"]


def test_retention_cutoffs():
    assert governance.retention_cutoff("access_logs", "2024-04-01 00:00:00") == dt.datetime(2023, 4, 1)
    assert governance.retention_cutoff("raw", "2024-04-01 00:00:00") == dt.datetime(2024, 1, 2)
    assert governance.retention_cutoff("silver", "2024-02-29 00:00:00") == dt.datetime(2023, 2, 28)


def test_whole_end_day_option_and_weblog_facets(spark):
    df = _tx(spark, [(1, 1, Decimal("5"), dt.datetime(2024, 1, 15, 0, 0), 1), (2, 1, Decimal("5"), dt.datetime(2024, 1, 15, 23, 59), 1),
                     (3, 1, Decimal("5"), dt.datetime(2024, 1, 16, 0, 0), 1)])
    kept = transactions.filter_transactions(df, end_date="2024-01-15", whole_end_day=True)
    assert sorted(r.transaction_id for r in kept.collect()) == [1, 2]
    hourly = spark.createDataFrame(
        [(dt.datetime(2024, m, d, 3), 2024, m, d, 3, 1, 0, 1, 1) for m, d in ((1, 1), (1, 2), (2, 1))],
        "timestamp timestamp, year int, month int, day int, hour int, request_count bigint, error_count bigint, total_bytes bigint, unique_visitors bigint",
    )
    assert weblogs.weblog_facets(hourly, year=2024, month=1).count() == 2
    assert weblogs.weblog_facets(hourly, day=1).count() == 2


def test_strict_loads_fail_on_rejects(spark):
    import pytest

    from vitrine.sources import RejectedInput, require_clean

    # A made-up malformed log line.
    df = spark.createDataFrame([("s", dt.datetime(2024, 1, 1), "not a log line")], "source string, received_at timestamp, line string")
    _, rejects = access_log.parse_access_log(df)
    with pytest.raises(RejectedInput):
        require_clean(rejects, "web_logs")


def test_large_input_settings_keep_startup_values(spark):
    from vitrine.common import apply_large_input_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    changed = apply_large_input_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert "spark.sql.shuffle.partitions" not in changed
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key in changed:
            spark.conf.unset(key)


def test_odd_post_elements_and_bodies(spark):
    """Made-up files: an odd element is rejected alone, text after the document rejects the file."""
    post = '{"post_id": "%s", "likes": 3, "tags": ["B", "a"], "more": {"x": 1}}'
    bodies = {
        "elements": '{"posts": [5, "text", null, [%s], %s, {"post_id": null}, %s]}' % (post % "no", post % "p1", post % "p2"),
        "spaces": ' \n{"posts": [{"post_id": "p3", "likes": "many", "content": "caf\u00e9 \\"x\\""}]}\n ',
        "none": '{"posts": []}',
        "text": '{"posts": [%s]} more' % (post % "no"),
        "comma": '{"posts": [%s]}, {}' % (post % "no"),
        "bracket": '{"posts": [%s]}]' % (post % "no"),
        "brace": '{"posts": [%s]}}' % (post % "no"),
        "array": '[{"posts": [%s]}]' % (post % "no"),
        "number": '{"posts": 5}',
        "cut": '{"posts": [%s' % (post % "no"),
        "empty": "",
        "null": None,
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    accepted, rejected = social_json.parse_post_files(files)
    got = {r.post_id: (r.file_name, r.likes, r.tags, r.content) for r in accepted.collect()}
    assert got == {
        "p1": ("elements", 3, ["B", "a"], None),
        "p2": ("elements", 3, ["B", "a"], None),
        "p3": ("spaces", None, None, 'café "x"'),
    }
    whole = {"text", "comma", "bracket", "brace", "array", "number", "cut", "empty", "null"}
    assert sorted(r.file_name for r in rejected.collect()) == sorted([*whole, *["elements"] * 5])
    assert social_json.classify_posts(files).where("reason is null").count() == 3
