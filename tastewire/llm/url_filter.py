"""Point-in-time URL filtering: each capture is classified by the list entries in effect when it was fetched.

A filter list is a table of dated entries, ``(pattern, action, listed_on)``. A pattern is a host, which also matches its
subdomains, with an optional path, which also matches its subpaths. The action is ``block``, ``allow`` or ``remove``,
and applies from the start of that day in UTC until the pattern's next entry. Only built-in Spark functions are used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.once import let
from tastewire.llm.documents import quoted
from tastewire.operators.frames import skew_aware_join, salted_join
from tastewire.storage.scratch import materialize

# In ascending priority, used to resolve conflicting entries for the same pattern and day.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:]*)(?::\d*)?(/[^?#]*?)?\s*(?:[?#]|$)"
_MICROS_PER_DAY = 86_400_000_000
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days
_INTERVAL_BYTES = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_until)`` intervals in which each ``pattern`` has an ``action`` (SCD Type 2).

    ``valid_until`` is null for open intervals. Patterns are normalised like URLs. Entries that repeat the previous
    action, as daily snapshots do, do not start a new interval. An undated entry is treated as having always applied;
    entries without a host or a known action are ignored. Entries are first deduplicated to one per pattern and day,
    so each window partition is bounded by the number of days.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    actions = F.lit(list(ACTIONS))
    normalised = entries.filter(host != "").select(
        F.concat_ws("/", F.regexp_replace(host, r"^\*\.", ""), _split_path(path)).alias(
            "pattern"
        ),
        F.coalesce(
            F.col("listed_on").try_cast("date"), F.lit("1600-01-01").cast("date")
        ).alias("valid_from"),
        F.array_position(actions, F.lower(F.trim("action")))
        .cast("int")
        .alias("weight"),
    )
    daily_actions = normalised.filter(F.col("weight") > 0).groupBy(
        "pattern", "valid_from"
    )
    daily_actions = daily_actions.agg(
        F.element_at(actions, F.max("weight")).alias("action")
    )
    window = Window.partitionBy("pattern").orderBy("valid_from")
    changes = daily_actions.withColumn("before", F.lag("action").over(window)).filter(
        "NOT action <=> before"
    )
    intervals = changes.select(
        "pattern",
        "action",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_until"),
    )
    return intervals.filter(F.col("action") != "remove")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` against the filter list as of its ``fetched_at`` timestamp.

    ``verdict`` is ``block``, ``allow``, ``unlisted``, or ``invalid`` for a URL that is null or has no host. ``kept``
    is true for ``allow`` and ``unlisted``. ``pattern`` and ``valid_from`` identify the best match: the active entry
    with the longest host, then the longest path. Captures without a timestamp use the latest state of the list.
    All rows are preserved, including duplicates, and input columns with any of these four names are replaced.
    """
    intervals = materialize(build_validity_intervals(entries))
    host, path = _parse_host_and_path(F.col("url").cast("string"))
    day = F.floor(
        F.unix_micros(F.col("fetched_at").try_cast("timestamp")) / _MICROS_PER_DAY
    )
    # No pattern has more than max_depth path segments, so URLs that match up to that depth share a verdict.
    interval_bytes, max_depth = intervals.agg(
        F.sum(F.octet_length("pattern") + _INTERVAL_BYTES),
        F.max(F.regexp_count("pattern", F.lit("/"))),
    ).first()
    captures = captures.drop("verdict", "kept", "pattern", "valid_from")
    keyed_captures = captures.select(
        F.struct("*").alias("capture"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.concat_ws("/", F.slice(_split_path(path), 1, max_depth or 0)).alias("path"),
        F.coalesce(day, F.lit(_MAX_EPOCH_DAY)).alias("day"),
    )
    join_keys = ["host", "path", "day"]
    best_matches = materialize(
        _join_intervals_as_of(
            keyed_captures.select(join_keys).distinct(), intervals, interval_bytes or 0
        )
    )
    verdict = F.when(F.col("host") == "", "invalid").otherwise(
        F.coalesce("action", F.lit("unlisted"))
    )
    return salted_join(keyed_captures, best_matches, join_keys, "left").select(
        *(F.col(f"capture.{quoted(name)}") for name in captures.columns),
        verdict.alias("verdict"),
        verdict.isin("allow", "unlisted").alias("kept"),
        "pattern",
        "valid_from",
    )


def _join_intervals_as_of(
    capture_keys: DataFrame, intervals: DataFrame, interval_bytes: int
) -> DataFrame:
    """As-of join each ``(host, path, day)`` to the most specific matching pattern that is active on that day."""

    def build_domain_suffixes(labels: Column) -> Column:
        return F.transform(
            labels,
            lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
        )

    def build_path_prefixes(parts: Column) -> Column:
        return F.transform(
            parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/")
        )

    is_ip_address = F.col("host").rlike(r"^[\d.]+$|^\[")
    domains = F.when(is_ip_address, F.array("host")).otherwise(
        let(F.split("host", r"\."), build_domain_suffixes)
    )
    candidates = capture_keys.withColumn("domain", F.explode(domains))
    patterns = let(
        F.array_prepend(_split_path(F.col("path")), F.col("domain")),
        build_path_prefixes,
    )
    matches = skew_aware_join(
        candidates.withColumn("pattern", F.explode(patterns)),
        intervals,
        "pattern",
        interval_bytes,
    )
    is_expired = F.coalesce(F.unix_date("valid_until") <= F.col("day"), F.lit(False))
    active = matches.filter((F.unix_date("valid_from") <= F.col("day")) & ~is_expired)
    best_match = F.max_by(
        F.struct("pattern", "action", "valid_from"),
        F.struct(F.length("domain"), F.length("pattern")),
    )
    return (
        active.groupBy(capture_keys.columns)
        .agg(best_match.alias("entry"))
        .select(*capture_keys.columns, "entry.*")
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from ``url``.

    The host is lowercased, without userinfo, port or surrounding dots. It is empty if longer than 253 characters.
    """
    host = F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    return F.regexp_extract(host, "^.{1,253}$", 0), F.regexp_extract(
        url, _URL_PATTERN, 2
    )


def _split_path(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")
