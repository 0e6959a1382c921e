"""URL filters whose list entries hold for a time.

A list changes: hosts and paths are blocked, released and blocked again. Each
capture is judged by the entries in force when it was fetched. Dated entries
become validity intervals, intervals are cut at month ends, and captures meet
them by pattern and month, so a pattern's long history is never compared with
all captures of a busy host. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END_OF_TIME = "9999-01-01 00:00:00"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (pattern, listed_at, action) into intervals of each pattern.

    An entry holds from listed_at until the pattern's next entry. Action 'block'
    or 'allow' sets the pattern, any other action lifts it. Of entries with the same
    pattern and time the alphabetically last action counts. Entries without pattern
    or time are ignored. Patterns are hosts, or hosts followed by a path prefix of
    whole segments, and are compared in lower case without a leading ``www.``.
    """
    clean = (
        entries.select(
            F.regexp_replace(F.lower(F.trim("pattern")), r"^www\.|/+$", "").alias("pattern"),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
            F.lower("action").alias("action"),
        )
        .where("pattern <> '' and valid_from is not null")
        .groupBy("pattern", "valid_from")
        .agg(F.max("action").alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return clean.select(
        "pattern", "action", "valid_from", F.coalesce(following, F.lit(END_OF_TIME).cast("timestamp")).alias("valid_to")
    ).where("action in ('block', 'allow')")


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def url_patterns(url: Column) -> Column:
    """All patterns that could list a URL: its host and parent domains, and path prefixes of the host."""
    bare = F.lower(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", ""))
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/:]+)", 1), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    segments = F.filter(F.split(F.regexp_extract(bare, r"^[^/]+/(.*)$", 1), "/"), lambda part: part != "")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(segments)), lambda k: k > 0),
        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, k), "/")),
    )
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda pattern: pattern != "")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge captures (url, fetched_at) by the list entries active at fetch time.

    Adds verdict ('block', 'allow' or 'unlisted'), matched_pattern and listed_at.
    The longest active pattern decides. Every capture stays, repeated rows too; one
    without url or fetch time is unlisted. Other columns stay; the added ones replace
    columns of the same names. Intervals are cut to the months that captures span.
    """
    fetch_month = _month(F.col("fetched_at").cast("timestamp"))
    first_month = captures.select(F.min(fetch_month)).scalar()
    last_month = captures.select(F.max(fetch_month)).scalar()
    from_month = F.greatest(_month(F.col("valid_from")), first_month)
    to_month = F.least(_month(F.col("valid_to")), last_month)
    overlapping = validity_intervals(entries).where(from_month <= to_month)
    intervals = overlapping.select(
        F.col("pattern"),
        "action",
        "valid_from",
        "valid_to",
        F.explode(F.sequence(from_month, to_month)).alias("month"),
    )
    fetched = captures.select("url", "fetched_at").distinct()
    tried = fetched.select(
        "url",
        "fetched_at",
        fetch_month.alias("month"),
        F.explode(url_patterns(F.col("url"))).alias("pattern"),
    )
    active = tried.join(intervals, ["pattern", "month"]).where("fetched_at >= valid_from and fetched_at < valid_to")
    best = active.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "pattern", "action", "valid_from")).alias("best")
    )
    # Each capture travels as one struct, so that its columns can have any name.
    added = ("verdict", "matched_pattern", "listed_at")
    kept = captures.drop(*added).select(F.struct("*").alias("capture"))
    same = (F.col("capture.url") == F.col("url")) & (F.col("capture.fetched_at") == F.col("fetched_at"))
    return kept.join(best, same, "left").select(
        "capture.*",
        F.coalesce("best.action", F.lit("unlisted")).alias("verdict"),
        F.col("best.pattern").alias("matched_pattern"),
        F.col("best.valid_from").alias("listed_at"),
    )
