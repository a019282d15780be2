"""Tests for URL filtering. All hosts and filter lists are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from paymart.llm.url_filters import build_validity_intervals, with_list_verdict
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.samples import make_dataframe


def make_filter_entries(spark, *rows):
    entries_df = make_dataframe(
        spark, rows, list_name="string", pattern="string", action="string", second="int"
    )
    return entries_df.withColumn("effective_at", F.timestamp_seconds("second"))


def make_captures(spark, *rows):
    return make_dataframe(spark, rows, url="string", second="int").withColumn(
        "fetched_at", F.timestamp_seconds("second")
    )


@pytest.fixture(scope="module")
def intervals(spark):
    entries_df = make_filter_entries(
        spark,
        ("spam", "bad.test", "remove", 5),
        ("spam", "bad.test", "add", 10),
        ("spam", "bad.test", "add", 10),
        ("spam", "HTTP://Bad.Test./", " ADD", 15),
        ("spam", "bad.test", "remove", 20),
        ("spam", "bad.test", "remove", 30),
        ("spam", "bad.test", "add", 30),
        ("reviewed", "bad.test/ok", "add", 0),
        ("adult", "bad.test/ok", "add", 0),
        ("adult", "x.bad.test", "add", 35),
        *[
            (None, "a.test", "add", 0),
            ("spam", None, "add", 0),
            ("spam", "/path", "add", 0),
        ],
        *[
            ("spam", "a.test", None, 0),
            ("spam", "a.test", "pause", 0),
            ("spam", "a.test", "add", None),
        ],
    )
    return build_validity_intervals(
        add_conflicting_columns(entries_df, "valid_from", "listed")
    )


def test_builds_validity_intervals_from_entries(intervals):
    assert_rows_equal(
        intervals.select(
            "list_name",
            "pattern",
            F.unix_seconds("valid_from"),
            F.unix_seconds("valid_to"),
        ),
        [
            ("spam", "bad.test", 10, 20),
            ("spam", "bad.test", 30, None),
            ("reviewed", "bad.test/ok", 0, None),
            ("adult", "bad.test/ok", 0, None),
            ("adult", "x.bad.test", 35, None),
        ],
    )


def test_captures_match_entries_valid_at_fetch_time(spark, intervals):
    expected = [
        *[
            ("http://bad.test/", second, False, None, None)
            for second in (9, 20, 29, None)
        ],
        *[("http://bad.test/", second, True, "spam", 10) for second in (10, 10, 19)],
        ("https://user@WWW.Bad.Test:8080/a?b#c", 99, True, "spam", 30),
        ("bad.test/okay", 12, True, "spam", 10),
        ("http://bad.test/ok/page", 12, False, "reviewed", 0),
        ("http://x.bad.test/ok", 34, False, "reviewed", 0),
        ("http://x.bad.test/ok", 35, True, "adult", 35),
        ("http://" + "a." * 3000 + "bad.test" + "/b" * 3000, 12, True, "spam", 10),
        *[
            (url, 12, False, None, None)
            for url in ("notbad.test", "bad.test.example", "a.test/?bad.test")
        ],
        *[(url, 12, False, None, None) for url in (None, "", "://")],
    ]
    captures_df = add_conflicting_columns(
        make_captures(spark, *[row[:2] for row in expected]),
        "blocked",
        "pattern",
        "_capture",
    )
    verdicts_df = with_list_verdict(captures_df, intervals, ["reviewed"])
    rows = verdicts_df.withColumn("since", F.unix_seconds("listed_since")).collect()
    assert_rows_equal(
        [(row.url, row.second, row.blocked, row.list_name, row.since) for row in rows],
        expected,
    )
    assert_conflicting_columns_unchanged(rows, "_capture")


def test_blocks_urls_that_normalize_to_a_listed_pattern(spark):
    patterns = ["a.test/café/x+y", "b.test/one%2ftwo", "c.test/100%"]
    intervals_df = build_validity_intervals(
        make_filter_entries(
            spark, *[("spam", pattern, "add", 0) for pattern in patterns]
        )
    )
    blocked_urls = [
        "%41.test/caf%C3%A9/x%2By",
        "a.test/../b/%2e%2e/café/.//x+y/%ff",
        "b.test/one%2Ftwo",
        "c.test/%3100%",
    ]
    allowed_urls = [
        "a.test/café/x%20y",
        "a.test/café/x+y/..",
        "a.test/café%2Fx+y",
        "b.test/one/two",
        "b.test/one%252Ftwo",
    ]
    verdicts_df = with_list_verdict(
        make_captures(spark, *[(url, 1) for url in blocked_urls + allowed_urls]),
        intervals_df,
    )
    assert_rows_equal(
        verdicts_df.select("url", "blocked"),
        [(url, url in blocked_urls) for url in blocked_urls + allowed_urls],
    )


def test_verdicts_match_changelog_replay_with_skewed_hosts(spark, as_if_large):
    rng = random.Random(1)
    hosts = ["hot.test"] * 8 + ["cold.test", "other.test"]
    changes = [
        ("spam", rng.choice(hosts[:9]), rng.choice(["add", "remove"]), 3 * step)
        for step in range(300)
    ]
    fetches = [
        (f"http://{rng.choice(hosts)}/{page}", rng.randrange(-20, 950))
        for page in range(1500)
    ]

    def was_listed(url, second):
        return [
            action
            for _, host, action, time in changes
            if host in url and time <= second
        ][-1:] == ["add"]

    verdicts_df = with_list_verdict(
        make_captures(spark, *fetches),
        build_validity_intervals(make_filter_entries(spark, *changes)),
    )
    assert_rows_equal(
        verdicts_df.select("url", "second", "blocked"),
        [(*fetch, was_listed(*fetch)) for fetch in fetches],
    )


def test_empty_tables(spark, intervals):
    assert with_list_verdict(make_captures(spark), intervals).collect() == []
    unlisted_df = with_list_verdict(
        make_captures(spark, ("bad.test", 12)),
        build_validity_intervals(make_filter_entries(spark)),
    )
    assert collect_rows(unlisted_df, "blocked") == [(False,)]
