"""URL filter: rules by host and path, carried over to aliases of the same page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.llm.components import connected_components
from fieldmark.llm.storage import stored

#: Parameters that only tell where a visitor came from.
TRACKING = ["utm_[a-z]+", "gclid", "fbclid", "msclkid"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct(rule, verdict); allow wins over block among equals."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def usual_address(url: Column) -> Column:
    """The address that sites redirect variants to: bare host over https, no fragment, closing slash or tracking parameters.

    All other parameters stay, as they often tell pages apart.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m|amp)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<=[?&])({'|'.join(TRACKING)})=[^&]*(&|\z)", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, F.regexp_replace(url_path(url), "/+$", ""), F.regexp_replace(query, r"[?&]+\z", "")))


def resolved(target: Column, url: Column) -> Column:
    """The absolute address that ``target`` means on the page ``url``; null for an empty target and for schemes without a host."""
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.concat(origin, url_path(url))
    folder = F.regexp_replace(url_path(url), r"[^/]*\z", "")
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    full = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    steps = F.split(F.regexp_replace(full, r"(/\.\.?)\z", "$1/"), "/")

    def walk(done: Column, step: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.array_append(done, step))

    plain = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when((target == "") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"(?s)^([^#]*)", 1), target))
        .otherwise(F.concat(origin, plain, rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of each page's canonical link, of its refresh redirect and of its usual address."""
    url, html = F.col("url"), F.col("html")
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*http-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    targets = F.array(*(resolved(t, url) for t in (canonical, redirect)), usual_address(url))
    return pages.select("url", F.explode(targets).alias("target")).where("url is not null and target is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. A page without one is blocked if a page
    that it reaches over ``links`` (url, target), in either direction and in any
    number of steps, is blocked by a rule, and allowed otherwise; so a page
    with a rule that allows it stays allowed even among blocked aliases. Null
    urls and those without a host are allowed. Links may name addresses that
    are no pages; rules count for these as well. Repeated rows stay.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    groups = stored(connected_components(links))
    node_rule = _matching_rule(rules, url_host(F.col("node")), url_path(F.col("node")))
    blocked = groups.where(node_rule["verdict"] == "block").select("component").distinct()
    aliases = stored(groups.join(stored(blocked), "component").select(F.col("node").alias("alias")))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"), _matching_rule(rules, host, path).alias("own"))
    verdict = F.coalesce("own.verdict", F.when(F.col("alias").isNotNull(), "block").otherwise("allow"))
    return judged.join(aliases, F.col("url") == F.col("alias"), "left").select("page_id", "host", "path", "own.rule", verdict.alias("verdict"))
