"""Deciding which web pages may be used, by rules on host and path, and for all addresses of a page alike."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"://([^/?#]*)([^?#]*)(\??[^#]*)"
# A link tag that names the canonical address, or a meta tag that redirects.
TAG = r"(?i)<(?:link|meta)\b[^>]*>"
CANONICAL = r"(?i)\brel\s*=\s*[\"']?canonical\b"
REFRESH = r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"
HREF = r"(?i)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))"
REFRESH_TO = r"(?i)\burl\s*=\s*[\"']?([^\"'>\s]+)"


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _address(url: Column) -> Column:
    """The same text for addresses that differ only in scheme, fragment or the host's letter case."""
    return F.nullif(F.concat(host_of(url), path_of(url), F.regexp_extract(url, ADDRESS, 3)), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url``, ``to_url``: where a page says that it canonically lives, or sends its readers."""
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(TAG), F.lit(0))).alias("tag"))
    href = F.concat(*(F.regexp_extract("tag", HREF, k) for k in (1, 2, 3)))
    link = F.when(F.col("tag").rlike(CANONICAL), href).when(
        F.col("tag").rlike(REFRESH), F.regexp_extract("tag", REFRESH_TO, 1)
    )
    links = tags.select("url", F.replace(F.trim(link), F.lit("&amp;"), F.lit("&")).alias("link")).filter("link <> ''")
    # A link without a scheme is seen from its page: from the host, or from the page's folder.
    links = links.withColumns({"host": host_of(F.col("url")), "folder": F.regexp_replace(path_of(F.col("url")), "[^/]*$", "")})
    link, site = F.col("link"), F.concat(F.lit("http://"), "host")
    absolute = (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.coalesce(F.nullif("folder", F.lit("")), F.lit("/")), link))
    )
    return links.select(F.col("url").alias("from_url"), absolute.alias("to_url"))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, null if none fits.

    Of equally long rules the one with the longer host wins.  Rules become part
    of the expression, which suits a policy of up to some hundred rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        verdict = F.struct(F.lit(r.text).alias("rule"), F.lit("allow" if r.allow else "block").alias("verdict"))
        found = F.when(fits, verdict).otherwise(found)
    return found


def judge_pages(
    pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, redirects: DataFrame | None = None
) -> DataFrame:
    """A verdict for every page; a block reaches all addresses of the same page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` may add observed
    redirects as ``from_url`` and ``to_url``.  A page for which a rule fits gets that
    rule's verdict.  Any other page is blocked if an address that redirects or
    canonical links connect with it, in either direction and over any number of
    steps, is blocked by a rule; all else is allowed.  So an explicit allow always
    outranks a block that comes over links.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``blocked_as``, the blocked address behind a verdict that came over links.
    A null address, or one without ``://``, has an empty host and path, fits no
    rule and has no links.  Repeated pages are judged alike; an empty table gives
    an empty result; other columns of ``pages`` are ignored.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    edges = links.select(_address(F.col("from_url")).alias("a"), _address(F.col("to_url")).alias("b"))
    groups = connected_components(edges)

    # Linked addresses are judged whether or not they are pages of the table.
    address = F.concat(F.lit("http://"), "node")
    ruled = groups.withColumns({"host": host_of(address), "path": path_of(address)})
    ruled = ruled.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = ruled.filter("own.verdict = 'block'").groupBy("component").agg(F.min("node").alias("blocked_as"))
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), "blocked_as")

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), _address(url).alias("address"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "address", "left")
    inherited = F.when(F.col("own").isNull(), F.col("blocked_as"))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(inherited.isNotNull(), "block").otherwise("allow")).alias("verdict"),
        inherited.alias("blocked_as"),
    )
