"""Operators on nested document collections: trimming fields and sorted extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The 29 link fields removed from dumped commit documents.
ACCOUNT_LINKS = [
    "url",
    "avatar_url",
    "html_url",
    "followers_url",
    "following_url",
    "gists_url",
    "starred_url",
    "subscriptions_url",
    "organizations_url",
    "repos_url",
    "events_url",
    "received_events_url",
]
COMMIT_LINK_PATHS = (
    ["url", "html_url", "comments_url", "commit.url", "commit.tree.url"]
    + [f"author.{f}" for f in ACCOUNT_LINKS]
    + [f"committer.{f}" for f in ACCOUNT_LINKS]
)

# The 64 link fields removed from dumped repository documents.
REPO_LINKS = (
    "html_url url forks_url keys_url collaborators_url teams_url hooks_url issue_events_url events_url assignees_url "
    "branches_url tags_url blobs_url git_tags_url git_refs_url trees_url statuses_url languages_url stargazers_url "
    "contributors_url subscribers_url subscription_url commits_url git_commits_url comments_url issue_comment_url "
    "contents_url compare_url merges_url archive_url downloads_url issues_url pulls_url milestones_url "
    "notifications_url labels_url git_url ssh_url clone_url svn_url"
).split()
REPO_LINK_PATHS = REPO_LINKS + [f"{account}.{f}" for account in ("owner", "organization") for f in ACCOUNT_LINKS]


def _struct_field(schema: StructType, name: str):
    for f in schema.fields:
        if f.name == name:
            return f
    return None


def _plan_drops(schema: StructType, paths: Sequence[str]) -> dict:
    """Nested dict of the fields to remove, keeping only paths that exist in ``schema``."""
    tree: dict = {}
    for path in paths:
        parts = path.split(".")
        node, st, ok = tree, schema, True
        for i, part in enumerate(parts):
            f = _struct_field(st, part) if isinstance(st, StructType) else None
            if f is None:
                ok = False
                break
            if i < len(parts) - 1:
                if not isinstance(f.dataType, StructType):
                    ok = False
                    break
                st = f.dataType
        if not ok:
            continue
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if node is None:
                break
        if node is not None:
            node[parts[-1]] = None
    return tree


def _rebuild(col: Column, st: StructType, drops: dict) -> Column | None:
    """The struct ``col`` without the ``drops`` fields; None when nothing would remain.

    The result is null when ``col`` is null, and field order is kept.
    """
    fields = []
    for f in st.fields:
        if f.name in drops and drops[f.name] is None:
            continue
        child = col.getField(f.name)
        if f.name in drops and isinstance(f.dataType, StructType):
            child = _rebuild(child, f.dataType, drops[f.name])
            if child is None:
                continue
        fields.append(child.alias(f.name))
    if not fields:
        return None
    return F.when(col.isNotNull(), F.struct(*fields))


def drop_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Remove dotted field paths from a collection in one projection.

    A path the schema lacks changes nothing; a struct left without fields is
    removed; a null struct stays null. Other fields keep their values and order.
    """
    drops = _plan_drops(df.schema, paths)
    cols = []
    for f in df.schema.fields:
        if f.name in drops and drops[f.name] is None:
            continue
        if f.name in drops and isinstance(f.dataType, StructType):
            c = _rebuild(F.col(f"`{f.name}`"), f.dataType, drops[f.name])
            if c is not None:
                cols.append(c.alias(f.name))
            continue
        cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def sort_key(df: DataFrame, key: str) -> Column:
    """The column for a dotted sort key; an unknown key is an error."""
    st = df.schema
    for part in key.split("."):
        if not isinstance(st, StructType) or _struct_field(st, part) is None:
            raise ValueError(f"unknown sort key {key!r}")
        st = _struct_field(st, part).dataType
    return F.col(key)


def sorted_extract(df: DataFrame, key: str, n: int, ascending: bool = True, tie_key: str = "_id.`$oid`") -> DataFrame:
    """The first ``n`` documents by ``key`` (nulls first when ascending), ties by ``tie_key``.

    Runs as a top-N over sort keys and ids alone; each task keeps at most ``n`` of them
    before the final merge. Whole documents only meet the chosen ids in a join, so
    ``tie_key`` must be unique. Adds ``position``, the 1-based place in that order.
    """
    keys = df.select(sort_key(df, key).alias("_key"), F.col(tie_key).alias("_tie"))
    order = [F.asc_nulls_first("_key") if ascending else F.desc_nulls_last("_key"), F.asc("_tie")]
    kept = keys.orderBy(*order).limit(n)
    places = kept.select("_tie", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"))
    return df.join(places, F.col(tie_key) == F.col("_tie")).drop("_tie")
