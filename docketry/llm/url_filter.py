"""URL filtering in pure Spark SQL, propagating blocks through redirects and canonical links."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from docketry.llm.components import find_star_components
from docketry.llm.corpus import ascii_lower, deduplicate_by_id
from docketry.llm.staging import Stage, staging, store
from docketry.operators.joins import skew_join

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Also match comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link.*\srel\s*=\s*(?:["'][^"']*)?\bcanonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_ATTRIBUTE_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s]+)"""


def create_rule_table(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """A short list of rules, such as `{"example.com/en/": "block"}`, as a table."""
    rule_array, action_array = (
        lit(list(values)).cast("array<string>")
        for values in (actions, actions.values())
    )
    rule_columns = inline(arrays_zip(rule_array, action_array)).alias("rule", "action")
    return spark.range(1, numPartitions=1).select(rule_columns)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `alias_group` and `blocked_by` per page.

    `pages` has `page_id`, `url` and `html`. `rules` has `rule` (a host followed by a path prefix)
    and `action` ("allow" or "block"). A rule matches URLs on its host or any subdomain whose path
    starts with the prefix. The longest matching rule wins, with ties going to "allow".

    URLs are aliases if they differ only in scheme, default port, fragment or tracking parameters,
    or are connected by any chain of canonical links, meta refresh tags and `redirects` (a crawler
    log of `source` and `target` URLs). A page that matches a rule gets that rule's verdict, so an
    explicit allow overrides any block on its aliases. Any other page is blocked if a rule blocks
    one of its aliases, crawled or not; `blocked_by` is then the first such URL in sort order.

    A URL that is null or lacks "://" has an empty host and path and no aliases, and is allowed.
    Null or empty HTML has no links, and long HTML is never truncated. Cycles and duplicate links
    are handled safely, and rules with a null or invalid field are ignored. Null and duplicate ids
    are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "url")
    with staging(pages.sparkSession) as stage:
        url = col("url").cast("string")
        links = _extract_alias_links(col("html").cast("string"))
        pages = stage(pages.select("page_id", url.alias("url"), links.alias("links")))
        edges = pages.selectExpr("url AS source", "explode(links) AS target")
        if redirects is not None:
            edges = edges.union(redirects.select("source", "target"))
        edges = stage(
            edges.withColumn("target", _resolve_url(col("source"), col("target")))
        )

        edge_urls = edges.selectExpr(
            "null", "explode(array(source, target))"
        ).distinct()
        urls_with_rules = _with_best_rule(
            pages.select("page_id", "url").union(edge_urls), rules, stage
        )
        urls_with_rules = stage(
            urls_with_rules.withColumn("node", _normalize_url(col("url")))
        )
        alias_edges = edges.select(
            *(_normalize_url(col(name)).alias(name) for name in edges.columns)
        )
        urls_with_groups = stage(
            skew_join(
                urls_with_rules,
                find_star_components(alias_edges, stage),
                ["node"],
                "left",
                spread_by="page_id",
            )
            .withColumn("alias_group", coalesce("component", "node"))
            .drop("component", "node")
        )
        blocked_urls_by_group = urls_with_groups.filter("action = 'block'").groupBy(
            "alias_group"
        )
        blocked_groups = stage(
            blocked_urls_by_group.agg(F.min("url").alias("blocked_by"))
        )
        crawled_pages = urls_with_groups.filter("page_id IS NOT NULL")
        return store(
            skew_join(
                crawled_pages,
                blocked_groups,
                ["alias_group"],
                "left",
                spread_by="page_id",
            ).selectExpr(
                "page_id",
                "host",
                "path",
                "rule",
                "coalesce(action, if(blocked_by IS NULL, 'allow', 'block')) AS verdict",
                "alias_group",
                "if(action IS NULL, blocked_by, null) AS blocked_by",
            )
        )


def _with_best_rule(urls: DataFrame, rules: DataFrame, stage: Stage) -> DataFrame:
    """Add `host`, `path` and the best matching `rule` and `action` to each `page_id` and `url`."""
    priority_expr = "struct(length(rule), action = 'allow', rule, action)"
    host = _extract_host(col("url")).alias("host")
    path = _extract_path(col("url")).alias("path")
    return (
        _find_matching_rules(urls, rules, stage)
        .unionByName(urls, allowMissingColumns=True)
        .groupBy("page_id", "url")
        .agg(expr(f"max({priority_expr}) AS best"))
        .select("page_id", "url", host, path, "best.rule", "best.action")
    )


def _find_matching_rules(urls: DataFrame, rules: DataFrame, stage: Stage) -> DataFrame:
    """Return `page_id`, `url`, `rule` and `action` for every rule that matches a URL.

    Each domain suffix of a URL is joined to that domain's distinct rule lengths, and only prefixes
    of those lengths are joined to the rules. This avoids a Cartesian product for hosts with
    millions of pages and rules.
    """
    rules = rules.filter("action IN ('allow', 'block') AND rule RLIKE '^[^/]'")
    rules = stage(rules.select("rule", "action").distinct())
    domain = substring_index("rule", "/", 1).alias("domain")
    rule_lengths = stage(
        rules.groupBy(domain).agg(collect_set(length("rule")).alias("lengths"))
    )
    (max_dots,) = rule_lengths.selectExpr(
        "coalesce(max(regexp_count(domain, '[.]')), 0)"
    ).first()

    url = col("url")
    row_key = "struct(page_id, url)"
    label_counts_expr = f"sequence(1, least(regexp_count(host, '[.]'), {max_dots}) + 1)"
    domains = (
        urls.withColumns({"host": _extract_host(url), "path": _extract_path(url)})
        .withColumn("labels", expr(f"explode({label_counts_expr})"))
        .selectExpr(
            "page_id", "url", "path", "substring_index(host, '.', -labels) AS domain"
        )
    )
    prefixes = (
        skew_join(domains, rule_lengths, ["domain"], "inner", spread_by=row_key)
        .selectExpr(
            "page_id",
            "url",
            "concat(domain, path) AS address",
            "explode(lengths) AS size",
        )
        .filter("size <= length(address)")
        .selectExpr("page_id", "url", "left(address, size) AS rule")
    )
    return skew_join(prefixes, rules, ["rule"], "inner", spread_by=row_key)


def _extract_host(url: Column) -> Column:
    return ascii_lower(coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit("")))


def _extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def _normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters; null if there is no host."""
    host = nullif(regexp_replace(_extract_host(url), r":(?:80|443)\z", ""), lit(""))
    query = regexp_replace(
        regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    path = coalesce(nullif(_extract_path(url), lit("")), lit("/"))
    return concat(host, path, regexp_replace(query, r"[?&]\z", ""))


def _extract_alias_links(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        url = when(
            tag.rlike(_CANONICAL_LINK_PATTERN),
            regexp_extract(tag, rf"(?i)\shref{_ATTRIBUTE_VALUE_PATTERN}", 1),
        )
        url = url.when(
            tag.rlike(_META_REFRESH_PATTERN),
            regexp_extract(tag, f"(?i)url{_ATTRIBUTE_VALUE_PATTERN}", 1),
        )
        return replace(url, lit("&amp;"), lit("&"))

    targets = transform(regexp_extract_all(html, lit(_TAG_PATTERN), 1), extract_target)
    return array_distinct(F.filter(targets, lambda url: url != ""))


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve `link` against `base_url` to an absolute URL."""

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base_url, f"^{pattern}", 0)

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"[^/]+/\z", "")
        dot_segment_path = when(segment.isin("..", "../"), parent).when(
            segment.isin(".", "./"), path
        )
        return dot_segment_path.otherwise(concat(path, segment))

    base_dir = concat(
        regexp_replace(_extract_path(base_url), r"/[^/]*\z", ""), lit("/")
    )
    segments = split(regexp_extract(link, "^[^?#]*", 0), "(?<=/)")
    path = aggregate(
        segments, when(link.startswith("/"), "").otherwise(base_dir), apply_segment
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(extract_base_prefix("[^:]*:"), link))
        .when(link.startswith("?"), concat(extract_base_prefix("[^?#]*"), link))
        .when(link.rlike(r"^(?:#|\z)"), base_url)
        .otherwise(
            concat(
                extract_base_prefix("[^:]*://[^/?#]*"),
                path,
                regexp_extract(link, "[?#].*", 0),
            )
        )
    )
