from datetime import date

from pyspark.sql import functions as F

from tastewire.llm.url_filter import classify_captures, build_validity_intervals
from tests.compare import get_final_plan, collect_rows

# Synthetic blocklist using reserved example domains.
BLOCKLIST_ENTRIES = [
    ("bad.example", "block", "2024-02-01"),
    ("HTTP://Bad.Example./", "Block", "2024-02-10"),
    ("bad.example", "remove", "2024-03-01"),
    ("bad.example", "block", "2024-05-01"),
    ("bad.example/docs", "allow", "2024-06-01"),
    ("*.good.bad.example", "allow", "2024-06-01"),
    ("tie.example", "allow", "2024-01-01"),
    ("tie.example", "block", "2024-01-01"),
    ("tie.example", "block", "2024-01-01"),
    ("always.example", "block", None),
    ("2.1", "block", None),
    (None, "block", "2024-01-01"),
    ("other.example", None, "2024-01-01"),
    ("other.example", "maybe", "2024-01-01"),
]
# The username and password in one of these URLs are dummy credentials.
CAPTURE_CASES = [
    ("http://bad.example/", "2024-01-31 23:59:59Z", "unlisted"),
    ("http://bad.example/", "2024-02-01 00:00:00Z", "block"),
    ("http://bad.example/", "2024-02-01 00:00:00Z", "block"),
    ("http://bad.example/", "2024-02-29 23:59:59Z", "block"),
    ("http://bad.example/", "2024-03-01 00:00:00Z", "unlisted"),
    (
        " HTTPS://user:secret@WWW.Bad.Example.:8080?next=/docs ",
        "2024-07-01 00:00:00Z",
        "block",
    ),
    ("bad.example//docs/a/b#top", "2024-05-31 00:00:00Z", "block"),
    ("bad.example//docs/a/b#top", "2024-06-01 00:00:00Z", "allow"),
    ("http://bad.example/docs2", "2024-07-01 00:00:00Z", "block"),
    ("http://a.good.bad.example/" + "long/" * 20_000, "2024-07-01 00:00:00Z", "allow"),
    ("http://notbad.example/bad.example", "2024-07-01 00:00:00Z", "unlisted"),
    ("http://bad.example@other.example/", "2024-07-01 00:00:00Z", "unlisted"),
    ("http://tie.example", "2024-07-01 00:00:00Z", "block"),
    ("http://always.example", "1969-07-01 00:00:00Z", "block"),
    ("http://192.0.2.1/", "2024-07-01 00:00:00Z", "unlisted"),
    ("http://[2001:db8::1]:80/", "2024-07-01 00:00:00Z", "unlisted"),
    ("http://bad.example/", None, "block"),
    (None, "2024-07-01 00:00:00Z", "invalid"),
    ("", None, "invalid"),
    ("not a url", "2024-07-01 00:00:00Z", "invalid"),
]


def entries(spark, rows=BLOCKLIST_ENTRIES):
    return spark.createDataFrame(
        rows, "pattern STRING, action STRING, listed_on STRING"
    )


def make_captures_df(spark, rows=CAPTURE_CASES):
    df = spark.createDataFrame(rows, "url STRING, fetched_at STRING, expected STRING")
    conflicting_columns = {
        name: F.lit(name)
        for name in ("host", "day", "action", "capture", "verdict", "dotted.name")
    }
    return df.withColumns(
        conflicting_columns | {"fetched_at": F.to_timestamp("fetched_at")}
    )


def test_builds_validity_intervals_from_entries(spark):
    assert collect_rows(
        build_validity_intervals(entries(spark)).filter("valid_from > '2000-01-01'")
    ) == [
        ("bad.example", "block", date(2024, 2, 1), date(2024, 3, 1)),
        ("bad.example", "block", date(2024, 5, 1), None),
        ("bad.example/docs", "allow", date(2024, 6, 1), None),
        ("good.bad.example", "allow", date(2024, 6, 1), None),
        ("tie.example", "block", date(2024, 1, 1), None),
    ]


def test_classifies_captures_using_blocklist_as_of_fetch_time(spark):
    classified_df = classify_captures(make_captures_df(spark), entries(spark))
    expected = sorted(
        (verdict, verdict, verdict in ("allow", "unlisted"), "action")
        for *_, verdict in CAPTURE_CASES
    )
    assert (
        collect_rows(classified_df.select("expected", "verdict", "kept", "action"))
        == expected
    )
    assert "EvalPython" not in get_final_plan(classified_df)


def test_handles_host_skew_and_blocklist_too_large_to_broadcast(spark, tight_limits):
    skewed_rows = [
        (f"http://bad.example/{page % 300}", "2024-02-05 00:00:00Z", "block")
        for page in range(600)
    ]
    classified_df = classify_captures(
        make_captures_df(spark, CAPTURE_CASES + skewed_rows + skewed_rows[:1] * 300),
        entries(spark),
    )
    assert (
        classified_df.filter("verdict = expected").count()
        == classified_df.count()
        == len(CAPTURE_CASES) + 900
    )


def test_empty_tables(spark):
    assert (
        collect_rows(classify_captures(make_captures_df(spark, []), entries(spark)))
        == []
    )
    verdicts_df = (
        classify_captures(make_captures_df(spark), entries(spark, []))
        .select("verdict")
        .distinct()
    )
    assert collect_rows(verdicts_df) == [("invalid",), ("unlisted",)]
