"""URL rules whose block decisions spread to pages that redirect to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.components import connected_components
from geotrends.sources import work_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (host, path, verdict): a rule covers the host, its subdomains and the paths that start with its own.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
CANONICAL = r"""(?is)^(?=.*\brel\s*=\s*["']?canonical\b).*?\bhref\s*=\s*["']?([^"'>\s]+)"""
REFRESH = r"""(?is)^(?=.*\bhttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'>\s]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; empty without one or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def plain_url(url: Column) -> Column:
    """The address that a URL requests: its host in lower case and no fragment."""
    return F.concat(F.regexp_extract(url, "^[^:/?#]*://", 0), url_host(url), url_path(url), F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1))


def absolute_url(target: Column, page: Column) -> Column:
    """A link's target as a full address, read from the page that it stands on."""
    path = F.regexp_extract(target, "^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(page), "^/(.*/)?", 1))
    path = F.when(path == "", url_path(page)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # A path that ends in a dot segment names a folder.
    parts = F.split(F.regexp_replace(path, r"(/[.][.]?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    plain = F.when(F.size(parts) > 1, F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise("")
    resolved = F.concat(F.regexp_extract(page, "^[^/?#]*://[^/?#]*", 0), plain, F.regexp_extract(target, "^[^?#]*(.*)", 1))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.lit("https:"), target))
            .when(target.startswith("#"), page).otherwise(resolved))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(source, target)``: addresses that a page's canonical link or refresh redirect names."""
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    named = F.transform(tags, lambda tag: F.concat(F.regexp_extract(tag, CANONICAL, 1), F.regexp_extract(tag, REFRESH, 1)))
    found = (pages.where(F.col(html).rlike("(?i)canonical|http-equiv"))
             .select(F.col(url).alias("source"), F.explode(F.array_distinct(named)).alias("target"))
             .where("target <> ''").distinct())
    return found.select("source", absolute_url(F.col("target"), F.col("source")).alias("target"))


def judge_urls(pages: DataFrame, redirects: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest rule that fits a URL decides.  A URL without a rule is blocked
    if one of its aliases is blocked by a rule and none is allowed by one;
    otherwise it is allowed.  Aliases are addresses connected by ``redirects``
    (columns ``source`` and ``target``), in any direction and over any number of
    steps; nothing else connects two addresses.  A null URL, or one
    without ``://``, has an empty host and path and no aliases.

    The rules are part of the query plan; a list of some hundreds is fine.
    Columns of ``pages`` with the result's names are replaced.
    """
    rules = RULES if rules is None else rules
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumns({"_match": matching_rule(F.col("host"), F.col("path"), rules), "_plain": plain_url(F.col(url))})

    work_root(pages.sparkSession)
    # Written once: links may have to be found in long pages.
    ends = redirects.select("source", "target").where(F.col("source").contains("://") & F.col("target").contains("://")).checkpoint()
    parts = connected_components(ends.select(plain_url(F.col("source")).alias("a"), plain_url(F.col("target")).alias("b")))
    known = judged.where("host <> ''").select("_plain", F.col("_match.verdict").alias("verdict")).union(
        ends.select(plain_url(F.col("target")), matching_rule(url_host(F.col("target")), url_path(F.col("target")), rules)["verdict"]))
    ruled = known.where("verdict is not null").groupBy("_plain").agg(F.min("verdict").alias("verdict"))
    # "allow" sorts before "block": the least verdict of a group gives explicit permission precedence.
    alias = F.coalesce("component", "_plain")
    spread = (ruled.join(parts.withColumnRenamed("node", "_plain"), "_plain", "left")
              .groupBy(alias.alias("_alias")).agg(F.min("verdict").alias("_spread")))
    by_plain = (parts.withColumnRenamed("node", "_plain").join(spread, F.col("component") == F.col("_alias"))
                .select("_plain", "_spread")
                .union(ruled.join(parts, ruled["_plain"] == parts["node"], "left_anti").select("_plain", "verdict"))
                .withColumnRenamed("_plain", "_key"))
    free = judged.where("_match is null").join(by_plain, F.col("_plain") == F.col("_key"), "left")
    columns = [F.col(f"`{c}`") for c in judged.columns if c not in ("rule", "verdict", "_match", "_plain")]
    return (judged.where("_match is not null").select(*columns, "_match.rule", "_match.verdict")
            .union(free.select(*columns, F.lit(None).cast("string").alias("rule"),
                               F.when(F.col("host") != "", F.col("_spread")).alias("verdict")).fillna("allow", ["verdict"])))


def judge_urls_job(spark: SparkSession, base: str) -> DataFrame:
    """Rule and verdict of every page under ``base``; redirects come from the pages' own HTML."""
    pages = spark.read.parquet(f"{base}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
