"""URL filter rules for hosts with their subdomains and path prefixes.

A host is turned into a key of its labels in reverse, ``net.example.www.``.
All hosts under a rule's host then lie in one interval of keys that starts at
the rule's own key, and intervals nest or are disjoint.  Rules and the
distinct hosts of the pages are sorted together; a sweep over them keeps a
stack of open rules, one slot per number of labels, each with the rule opened
last.  A slot is still open while the host's key starts with the rule's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_rules(hosts: DataFrame, rules: DataFrame, salts: int = SALTS) -> DataFrame:
    """``host, open``: for each distinct host the rules whose host it is or
    lies under, outermost first; hosts without any are left out.

    The sweep runs in one part per top-level label and salt.  Hosts are spread
    over the salts and rules repeated in each, so no label's hosts meet in one
    task.
    """
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct("path", "verdict")).alias("paths"))
    deepest = by_host.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    key, top = host_key(F.col("host")), F.substring_index(host_key(F.col("host")), ".", 1)
    opened = by_host.select(
        key.alias("key"), top.alias("top"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
        F.lit(None).cast("string").alias("host"), F.size(F.split("host", r"\.")).alias("labels"),
        F.struct(key.alias("key"), "host", "paths").alias("rule"))
    met = hosts.select(
        key.alias("key"), top.alias("top"), F.pmod(F.xxhash64("host"), F.lit(salts)).cast("int").alias("salt"),
        "host", F.lit(None).cast("int").alias("labels"),
        F.lit(None).cast(opened.schema["rule"].dataType).alias("rule"))
    # At equal keys the rule comes before the host.
    sweep = (Window.partitionBy("top", "salt").orderBy("key", F.col("host").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stack = [F.last(F.when(F.col("labels") == n, F.col("rule")), ignorenulls=True).over(sweep)
             for n in range(1, deepest + 1)]
    if not stack:
        return met.select("host", F.array("rule").alias("open")).limit(0)
    swept = opened.unionByName(met).select("key", "host", F.array(*stack).alias("stack"))
    still = F.filter("stack", lambda rule: F.coalesce(F.startswith(F.col("key"), rule["key"]), F.lit(False)))
    return swept.where("host is not null").select("host", still.alias("open")).where(F.size("open") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per input row: ``id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the url's path starts with the rule's.  The
    longest fitting rule decides; of equally long ones that with the longer
    host, then the verdict that sorts last.  Without one the verdict is
    ``otherwise`` and ``rule`` null.  Null urls and urls without ``://`` have
    an empty host and path and fit no rule.  Repeated rows are judged alike.
    An empty rule table fits nothing.  Other columns are ignored.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    found = open_rules(split.select("host").where("host <> ''").distinct(), rules)
    fitting = F.flatten(F.transform("open", lambda rule: F.transform(
        F.filter(rule["paths"], lambda p: F.startswith(F.col("path"), p["path"])),
        lambda p: F.struct((F.length(rule["host"]) + F.length(p["path"])).alias("size"),
                           F.length(rule["host"]).alias("host_size"), p["verdict"].alias("verdict"),
                           F.concat(rule["host"], p["path"]).alias("rule")))))
    return (split.join(found, "host", "left").withColumn("best", F.array_max(fitting))
            .select("id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
