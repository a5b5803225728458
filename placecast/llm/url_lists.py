"""URL lists with dates: every capture is judged by the entries that were active when it was fetched.

List changes (a domain or path is added to or removed from a category) become
validity intervals.  Each host takes the intervals of all its parent domains
once; captures then meet their host's intervals, as of their own fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def host_of(url: str) -> Column:
    """Lower-case host without a final dot; empty for null and for what is no absolute URL."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", ""), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """From changes (pattern, category, action "add" or "remove", changed_at) to intervals in which a pattern is listed.

    A pattern is a domain, or a domain and the start of a path.  An interval runs
    from an addition up to the next change of the same pattern and category
    (valid_to is null if there is none); of changes at one moment, a removal
    counts last.  Changes with a null pattern, action or time are ignored.
    """
    known = changes.where("pattern IS NOT NULL AND action IN ('add', 'remove') AND changed_at IS NOT NULL")
    ordered = Window.partitionBy("pattern", "category").orderBy("changed_at", "action")
    return (
        known.select(F.lower("pattern").alias("pattern"), "category", "action", "changed_at")
        .withColumn("valid_to", F.lead("changed_at").over(ordered))
        .where("action = 'add' AND (valid_to IS NULL OR valid_to > changed_at)")
        .select(
            F.substring_index("pattern", "/", 1).alias("domain"),
            F.regexp_extract("pattern", "/.*$", 0).alias("path"),
            "category", F.col("changed_at").alias("valid_from"), "valid_to",
        )
    )


def screen_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add host, blocked, category and listed_as to every capture; all rows and other columns stay.

    A capture is blocked if an entry for its host or a parent domain, whose path
    (if any) starts the capture's path, was active at its fetch time.  category
    and listed_as come from the most specific such entry (longest domain, then
    longest path, then first category).  Captures without a valid URL or fetch
    time are not blocked.  Columns of these names in ``captures`` are replaced.
    """
    captures = captures.drop("host", "blocked", "category", "listed_as", "_rules", "_found").withColumn("host", host_of(url))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = (
        captures.select("host").where("host <> ''").distinct()
        .select("host", F.explode(parents).alias("domain"))
        .join(validity_intervals(changes), "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("domain", "path", "category", "valid_from", "valid_to")).alias("_rules"))
    )
    when, path = F.col(fetched_at), F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), PATH, 1))
    active = F.filter(
        "_rules",
        lambda r: (r["valid_from"] <= when) & (r["valid_to"].isNull() | (when < r["valid_to"])) & F.startswith(path, r["path"]),
    )
    ranked = F.array_sort(F.transform(active, lambda r: F.struct(
        (-F.length(r["domain"])).alias("d"), (-F.length(r["path"])).alias("p"),
        r["category"].alias("category"), F.concat(r["domain"], r["path"]).alias("listed_as"),
    )))
    judged = captures.join(rules, "host", "left").withColumn("_found", F.try_element_at(ranked, F.lit(1)))
    return judged.select(
        *captures.columns, F.col("_found").isNotNull().alias("blocked"), "_found.category", "_found.listed_as"
    )
