"""Block and allow rules for URLs, carried over to the other addresses of the same page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first :// up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """A URL without its scheme and fragment, which do not change the page; null where there is no ://."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(url_host(url), rest))


def completed(target: Column, url: Column) -> Column:
    """The full address of a link target on the page at ``url``; one with a scheme of its own stays as it is."""
    own, path = F.concat(F.lit("http://"), url_host(url)), F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"(?s)^/(.*/)?", 1))
    full = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # . stands for the folder itself and .. for the one around it
    parts = F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("#"), url).when(target.startswith("?"), F.concat(own, url_path(url), target))
            .otherwise(F.concat(own, F.lit("/"), F.array_join(kept, "/"), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): the canonical address that a page names and the one that it redirects to.

    ``pages`` has url and html.  Relative addresses are taken to be on the page's own host,
    and those without a leading slash in the folder of its path.
    """
    link = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'>\s]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'>\s]+)"
    found = pages.where("url is not null and html is not null").select(
        "url", F.explode(F.array(*[F.regexp_extract("html", p, 1) for p in (link, refresh)])).alias("target")).where("target <> ''")
    target = F.regexp_replace("target", "&amp;", "&")
    return found.select("url", completed(target, F.col("url")).alias("target"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block every page's URL: (page_id, host, path, rule, verdict).

    ``pages`` has page_id and url.  ``rules`` are (host, path, verdict) with the verdict allow or
    block; one fits its host and all subdomains where the URL's path starts with the rule's.
    The longest fitting rule decides, and allow wins between rules of one length.  ``links``
    holds (url, target) pairs of addresses that lead to one page.  A URL that no rule fits is
    blocked if a linked one, directly or through others, is blocked by a rule, unless a
    linked one is allowed by a rule; otherwise it is allowed.  Null URLs and those without ://
    have an empty host and path, fit no rule and are allowed.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    rules = rules.select(F.col("host").alias("suffix"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), (F.col("verdict") == "allow").alias("allow"),
        F.concat("host", "path").alias("rule"), F.col("path").alias("prefix")).alias("r"))
    judged = _ruled(pages.select("page_id", "url"), rules).withColumn("address", page_address(F.col("url")))

    edges = links.select(page_address(F.col("url")).alias("a"), page_address(F.col("target")).alias("b"))
    classes = connected_components(edges)
    members = _ruled(classes.select(F.concat(F.lit("http://"), "node").alias("url"), "node", "component"), rules)
    verdicts = members.where("best is not null").groupBy("component").agg(F.max("best.allow").alias("allowed"))
    aliases = classes.join(verdicts, "component").select(F.col("node").alias("address"), "allowed")
    allowed = F.coalesce("best.allow", "allowed", F.lit(True))
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.when(allowed, "allow").otherwise("block").alias("verdict"))


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path and the longest fitting rule.  Rules are looked up once for each host."""
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    of_host = (urls.select("host").distinct().where("host <> ''").select("host", F.explode(suffixes).alias("suffix"))
               .join(rules, "suffix").groupBy("host").agg(F.collect_list("r").alias("rules")))
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["prefix"]))
    return urls.join(of_host, "host", "left").withColumn("best", F.array_max(fitting)).drop("rules")
