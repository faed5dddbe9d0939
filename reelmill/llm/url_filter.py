"""URL allow and block rules for pages, propagated across URL aliases.

A blocked site can still be reached at other URLs through redirects, canonical links and tracking
parameters. URLs connected by these edges are treated as one resource and share a verdict.
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from reelmill.llm.components import component_roots
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    rows = (struct(*map(lit, rule)) for rule in rules)
    rule_array = array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_by_alias, alias_group)`` for each page.

    A rule ``(verdict, host, path)`` matches URLs on its host or any subdomain by path prefix. The
    longest matching rule wins, and allow takes precedence on a tie. A page with no matching rule is
    blocked if a rule blocks one of its aliases and no rule allows any of them.

    Aliases come from a page's canonical link and meta refresh tag (if ``pages`` has ``html``), from its
    URL without tracking parameters, and from ``redirects`` (``url``, ``target_url``). Scheme and
    fragment are ignored. ``alias_group`` is the smallest normalized URL among a page's aliases.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Duplicate pages are preserved, and URLs and pages are never truncated. Rules and redirects
    containing nulls are ignored.
    """
    url = col("url").cast("string")
    html = col("html").cast("string") if "html" in pages.columns else lit("")
    links = array(
        _extract_link(html, _CANONICAL_TAG_PATTERN, "href"),
        _extract_link(html, _REFRESH_TAG_PATTERN, "url"),
    )
    parsed_pages = materialize(
        pages.select(
            "page_id", _normalize_url(url).alias("address"), links.alias("links")
        )
    )

    address = col("address")
    without_tracking = regexp_replace(
        regexp_replace(address, _TRACKING_PARAM_PATTERN, ""), "[?&]$", ""
    )
    targets = array_append(
        transform("links", lambda link: _resolve_link(link, address)), without_tracking
    )
    edges = parsed_pages.select("address", explode(targets).alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                _normalize_url(col("url")), _normalize_url(col("target_url"))
            )
        )
    roots = component_roots(edges)

    self_edges = parsed_pages.select(address, address).union(
        roots.select("root", "root")
    )
    memberships = roots.union(self_edges).toDF("address", "alias_group").dropna()
    addresses = materialize(
        memberships.groupBy("address").agg(F.min("alias_group").alias("alias_group"))
    )
    with_rules = materialize(
        addresses.join(_find_best_rules(addresses, rules), "address", "left")
    )

    by_group = with_rules.filter(col("rule").isNotNull()).groupBy("alias_group")
    blocked_groups = by_group.agg(
        (~bool_or("allows")).alias("group_is_blocked")
    ).filter("group_is_blocked")
    verdicts = lookup_join(
        with_rules, blocked_groups, "alias_group", "left", spread_by=["address"]
    )
    page_verdicts = lookup_join(
        parsed_pages.drop("links"), verdicts, "address", "left", spread_by=["page_id"]
    )
    blocked_by_alias = col("rule").isNull() & col("group_is_blocked").isNotNull()
    return page_verdicts.select(
        "page_id",
        coalesce(_extract_host(address), lit("")).alias("host"),
        coalesce(_path(address), lit("")).alias("path"),
        "rule",
        when(coalesce("allows", ~blocked_by_alias), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        blocked_by_alias.alias("blocked_by_alias"),
        "alias_group",
    )


def _find_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``allows`` flag for each address with a match.

    Addresses are joined to rules on host suffix, so the rule list can be arbitrarily large.
    """
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("ending"),
        col("path").alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    )
    max_depth = rules.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1
    host = _extract_host(col("address"))
    suffixes = array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_depth + 1)))
    )
    address_suffixes = addresses.select("address", explode(suffixes).alias("ending"))
    matches = lookup_join(
        address_suffixes, rules.dropna(), "ending", spread_by=["address"]
    ).filter(_path(col("address")).startswith(col("prefix")))
    rule = concat("ending", "prefix")
    best = F.max(struct(length(rule), "allows", rule.alias("rule"))).alias("best")
    return (
        matches.groupBy("address")
        .agg(best)
        .select("address", "best.rule", "best.allows")
    )


def _ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if the URL has no ``://``."""
    host, path_and_query = (
        regexp_extract(url, "://([^/?#]*)([^#]*)", group) for group in (1, 2)
    )
    return when(url.contains("://"), concat(_ascii_lower(host), path_and_query))


def _extract_host(address: Column) -> Column:
    return regexp_extract(address, "^[^/?]*", 0)


def _path(address: Column) -> Column:
    return regexp_extract(address, "^[^/?]*([^?]*)", 1)


def _extract_link(html: Column, tag_pattern: str, attribute: str) -> Column:
    """Extract the URL after ``attribute=`` in the first matching tag, or null if there is none."""
    tag = regexp_extract(html, tag_pattern, 0)
    value = regexp_extract(tag, rf"""(?i)\b{attribute}\s*=\s*["']?([^"'\s#]*)""", 1)
    return nullif(replace(value, lit("&amp;"), lit("&")), lit(""))


def _resolve_link(link: Column, base: Column) -> Column:
    """Resolve an absolute or relative link against the normalized URL ``base``."""
    base_dir = coalesce(
        nullif(regexp_extract(_path(base), "(?s)^.*/", 0), lit("")), lit("/")
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), _normalize_url(link))
        .when(link.startswith("//"), _normalize_url(concat(lit(":"), link)))
        .when(link.startswith("/"), concat(_extract_host(base), link))
        .when(link.startswith("?"), concat(_extract_host(base), _path(base), link))
        .otherwise(
            concat(_extract_host(base), base_dir, regexp_replace(link, r"^\./", ""))
        )
    )
