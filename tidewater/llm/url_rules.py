"""Allow and block rules for urls, carried over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint, join_lookup
from tidewater.llm.components import connected_components

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
CANONICAL = r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PATH, 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains where the path starts with the rule's. Of equally
    long rules, one that allows goes first.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, own_host, own_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        rule = F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def page_name(url: Column) -> Column:
    """One name for the spellings of a page's url, or null without a host.

    Scheme, ``www.``, default port, fragment, tracking parameters, index file and closing
    slashes do not tell pages apart.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"(/index\.\w+)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_\w+|ref|fbclid|gclid)=[^&]*", "")
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), F.nullif(F.ltrim(query, F.lit("&")), F.lit(""))))


def _folded(path: Column) -> Column:
    """A path without ``.`` and ``..`` steps."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(path, "/")
    folded = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(folded, "/")).otherwise(path)


def linked_url(base: Column, link: Column) -> Column:
    """A link on the page ``base`` as a full url; null if it is empty or not to a page (``mailto:``)."""
    own = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    path, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.regexp_extract(url_path(base), r"(?s)^(.*)/", 1), F.lit("/"))
    query = F.regexp_extract(base, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return (
        F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), link)
        .when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*:") | (link == ""), F.lit(None))
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(own, _folded(path), rest))
        .when(link.startswith("?"), F.concat(own, url_path(base), link))
        .when(link.startswith("#"), F.concat(own, url_path(base), query, link))
        .otherwise(F.concat(own, _folded(F.concat(folder, path)), rest))
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    url: str = "url",
    html: str = "html",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A url's own rule decides. Without one, a page is blocked if it is an alias of a blocked
    url: another spelling of it, or joined to it by canonical links, refresh redirects and the
    rows of ``redirects`` (columns ``source`` and ``target``), in any number of steps. An alias
    that a rule allows clears the whole group. All other pages are allowed, also those without
    a url. Columns named as the results are replaced.
    """
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    rows = pages.select(F.struct("*").alias("_row"), url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"))
    rows = rows.withColumn("_rule", rule).withColumn("_name", page_name(F.col("_row").getField(url)))

    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL, 1), HREF, 1)
    links = pages.select(F.col(url).alias("source"), F.explode(F.array(canonical, F.regexp_extract(html, REFRESH, 1))).alias("target"))
    links = links.where("target != ''").withColumn("target", linked_url(F.col("source"), F.col("target")))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = links.select(page_name(F.col("source")).alias("a"), page_name(F.col("target")).alias("b"))
    groups = connected_components(edges).toDF("_name", "_root")

    ruled = pages.select(F.col(url).alias("url"))
    if redirects is not None:
        ruled = ruled.union(redirects.select("source")).union(redirects.select("target"))
    ruled = ruled.select(page_name(F.col("url")).alias("_name"), matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("v"))
    ruled = ruled.where("v is not null").groupBy("_name").agg(F.min("v").alias("v"))
    ruled = join_lookup(ruled, groups, ["_name"], "left").groupBy(F.coalesce("_root", "_name").alias("_root"))
    blocked = checkpoint(ruled.agg(F.min("v").alias("v")).where("v = 'block'").select("_root", F.lit(True).alias("_blocked")))

    rows = join_lookup(rows, groups, ["_name"], "left").withColumn("_root", F.coalesce("_root", "_name"))
    rows = join_lookup(rows, blocked, ["_root"], "left")
    alias = F.when(F.col("_blocked"), "block").otherwise("allow")
    found = {
        "host": F.col("_host"),
        "path": F.col("_path"),
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), alias),
    }
    return rows.select(*(F.col("_row").getField(c).alias(c) for c in pages.columns if c not in found), *(v.alias(c) for c, v in found.items()))
