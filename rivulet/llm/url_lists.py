"""Judge web captures by the URL lists that were in force when they were fetched.

Dated list changes become validity intervals, and each capture is joined as of its fetch time to the
entries of its host, the domains above it and the folders of its path.  DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; NULL if there is none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), r"\.$", "")
    return F.when(host != "", host)


def patterns_of(url: Column) -> Column:
    """All list patterns that cover a URL: ``b.example``, ``example``, ``b.example/folder`` and so on."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."))
    places = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.size(folders)),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/"))))
    return F.concat(domains, F.coalesce(places, F.array().cast("array<string>")))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn list changes (list_name, pattern, listed, changed_at) into intervals [valid_from, valid_to).

    An entry holds from a change that lists it until the next one that doesn't; repeated listings merge
    into one interval, and ``valid_to`` is NULL while an entry is still listed.  Of changes at the same
    moment a removal wins.  Changes without a pattern, state or time are ignored.  Hosts are the same in
    any case, paths are not.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))
    entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    known = (changes.where("pattern IS NOT NULL AND listed IS NOT NULL AND changed_at IS NOT NULL")
             .groupBy("list_name", pattern.alias("pattern"), "changed_at").agg(F.min("listed").alias("listed")))
    turns = (known.withColumn("was", F.coalesce(F.lag("listed").over(entry), F.lit(False))).where("listed <> was")
             .withColumn("valid_to", F.lead("changed_at").over(entry)))
    return turns.where("listed").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to every capture (any columns, with url and fetched_at) whether a list covered it when fetched.

    ``host`` is the URL's host, ``blocked`` tells whether any entry was in force, ``n_entries`` how
    many, and ``list_name``, ``pattern`` and ``listed_since`` describe the most specific of them
    (longest pattern, then names in order).  Captures without a usable URL or time are never blocked.
    """
    asked = (captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
             .withColumn("pattern", F.explode(patterns_of(F.col("url")))))
    held = asked.join(validity_intervals(changes), "pattern").where(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    first = F.min(F.struct((-F.length("pattern")).alias("rank"), "pattern", "list_name", "valid_from"))
    found = (held.groupBy("url", "fetched_at").agg(F.count("*").alias("n_entries"), first.alias("entry")))
    added = {"host": host_of(F.col("url")), "blocked": F.col("n_entries").isNotNull(),
             "n_entries": F.coalesce("n_entries", F.lit(0)), "list_name": F.col("entry.list_name"),
             "pattern": F.col("entry.pattern"), "listed_since": F.col("entry.valid_from")}
    kept = [c for c in captures.columns if c not in added]
    return captures.select(*kept).join(found, ["url", "fetched_at"], "left").select(
        *kept, *(value.alias(name) for name, value in added.items()))
