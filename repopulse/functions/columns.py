"""Scalar column expressions shared by the batch and streaming jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The newest day of the activity data; rows on this UTC day form the "latest" category.
LATEST_DAY = "2013-08-10"

LATEST = "latest"
ALL_TIME = "all time"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def day_category(ts: Column, latest_day: str = LATEST_DAY) -> Column:
    """'latest' when the instant falls on ``latest_day`` (UTC), else 'all time' (nulls included)."""
    day = _dt.date.fromisoformat(latest_day)
    return F.when(utc_date(ts) == F.lit(day), F.lit(LATEST)).otherwise(F.lit(ALL_TIME))


def repo_name_from_url(url: Column) -> Column:
    """Repository ``owner/name`` from a commit web link.

    The text after the host (the first '/' after '://') and before the last
    '/commit/'. Any host is accepted and case is kept; a missing '/commit/',
    a null link or an empty name give null.
    """
    name = F.regexp_extract(url, r"^.*?://[^/]*/(.*)/commit/", 1)
    return F.when(name != "", name)


def file_extension(filename: Column) -> Column:
    """Lower-cased text after the last '.' of the last path segment.

    Null when the segment has no '.', ends with '.', or the name is null.
    A dot-file such as '.gitignore' has 'gitignore' as its extension.
    """
    segment = F.substring_index(filename, "/", -1)
    ext = F.regexp_extract(segment, r"\.([^.]*)$", 1)
    return F.when(ext != "", F.lower(ext))


def key_value_message(name: Column, count: Column) -> Column:
    """UTF-8 bytes of 'repo_name=<name>, watch_count=<count>'; a null count is written None."""
    text = F.concat(
        F.lit("repo_name="),
        F.coalesce(name, F.lit("None")),
        F.lit(", watch_count="),
        F.coalesce(count.cast("string"), F.lit("None")),
    )
    return F.encode(text, "UTF-8")


# Instants in JSON text: ISO-8601 in UTC with microseconds, so no precision is lost.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def json_message(*cols: str) -> Column:
    """UTF-8 JSON object of the given columns in order; null fields are left out."""
    return F.encode(F.to_json(F.struct(*cols), JSON_OPTIONS), "UTF-8")


def email_address(email: Column) -> Column:
    """An address without outer white space and in lower case; null when nothing is left."""
    bare = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when(bare != "", bare)
