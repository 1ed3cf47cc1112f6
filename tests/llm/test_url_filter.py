import random
import re

import pyarrow.parquet as pq

from docketry.llm import queries
from docketry.llm.components import find_star_components
from docketry.llm.staging import store
from docketry.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    reference_connected_components,
    with_clashing_columns,
)

# All URLs in this module are synthetic.
SCHEMA = "page_id long, url string, html string"
COLUMNS = ("host", "path", "rule", "verdict")


def by_rules_alone(url, rules=queries.URL_RULES):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        for domain, _, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule), rules[rule] == "allow", rule),
        default=None,
    )
    return host, path, rule, rules.get(rule, "allow")


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://a.com?x=/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/1#/x",
        "http://m.example.com/en/",
        "http://example.com/EN/",
    ]
    urls += ["http://notexample.com/en/", "http://net/es/", "http://a.net:8/es/"]
    urls += [
        "http://Ä.net/fr/x",
        "http://a.net/fr",
        "http://" + "a." * 200_000 + "net/es/",
    ]
    urls += ["http://a.org/?to=http://b.net/es/", "http://a.org/" + "long/" * 50_000]
    html = [None, "", "<link <!-- <script " * 50_000]
    rows = [(i, url, html[i % 3]) for i, url in enumerate(urls)]
    pages_df = spark.createDataFrame(
        [*rows, rows[6], (7, "a", ""), (None, urls[7], "")], SCHEMA
    )
    rules_df = create_rule_table(
        spark, queries.URL_RULES | {"org/": "maybe", None: "block"}
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df).selectExpr("*", "1 host", "2 rule"), rules_df
    )
    assert collect_by_id(classified_df, *COLUMNS, key="page_id") == dict(
        enumerate(map(by_rules_alone, urls))
    )


def test_skewed_host_uses_longest_matching_rule(spark, as_if_large):
    rng = random.Random(2)

    def random_host_path(path_length_limit):
        host = rng.choice(
            ["big.test"] * 6 + ["a.big.test", "b.a.big.test", "test", "small.org"]
        )
        return (
            f"{host}/{''.join(rng.choices('aé/', k=rng.randrange(path_length_limit)))}"
        )

    rules = {random_host_path(7): rng.choice(["allow", "block"]) for _ in range(300)}
    urls = [f"http://{random_host_path(10)}" for _ in range(600)] + [
        "http://big.test/aa"
    ] * 300
    pages_df = spark.createDataFrame(
        [(i, url, None) for i, url in enumerate(urls)], SCHEMA
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([*rules.items()] * 2, ["rule", "action"])
    )
    expected = {i: by_rules_alone(url, rules) for i, url in enumerate(urls)}
    assert collect_by_id(classified_df, *COLUMNS, key="page_id") == expected


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    blocked_url = "http://bad.test/page"
    meta_refresh = "<META content='0; URL=//b.test/dir/1' HTTP-EQUIV=Refresh>"
    cases = [
        (
            "http://a.test/",
            make_canonical_link(f"{blocked_url}?utm_source=x#top"),
            "block",
        ),
        ("https://A.test:443", None, "block"),
        (
            "http://b.test/dir/1",
            "<link href='../top?a=1&amp;b=2' rel=canonical />",
            "block",
        ),
        ("http://c.test/", meta_refresh, "block"),
        ("http://good.test/", make_canonical_link(blocked_url), "allow"),
        (
            "http://d.test/",
            f"<!--{make_canonical_link(blocked_url)}--><script>'{make_canonical_link(blocked_url)}'</script>",
            "allow",
        ),
        ("http://e.test/", f'<link rel="stylesheet" href="{blocked_url}">', "allow"),
        ("http://f.test/1", make_canonical_link("/2") * 2, "allow"),
        ("http://f.test/2", make_canonical_link("1"), "allow"),
        ("http://tie.test/", make_canonical_link("#"), "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], SCHEMA
    )
    redirect_chain = [
        ("http://b.test/top?a=1&b=2", "http://short.test/x"),
        ("http://short.test/x", blocked_url),
    ]
    redirects_df = spark.createDataFrame(
        [*redirect_chain, (None, blocked_url), (blocked_url, None)],
        ["source", "target"],
    )
    rules_df = create_rule_table(
        spark, {"bad.test/": "block", "good.test": "allow", "tie.test/": "block"}
    )
    classified_df = classify_urls(
        pages_df,
        rules_df.union(create_rule_table(spark, {"tie.test/": "allow"})),
        redirects_df,
    )
    assert collect_by_id(classified_df, "verdict", "blocked_by", key="page_id") == {
        i: (verdict, blocked_url if verdict == "block" else None)
        for i, (*_, verdict) in enumerate(cases)
    }


def test_star_components_match_reference_on_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    components_df = find_star_components(
        spark.createDataFrame(edges, "source long, target long"), store
    )
    component_ids = reference_connected_components(range(400), edges)
    assert sorted(components_df.collect()) == [
        pair for pair in component_ids.items() if pair[0] != pair[1]
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], SCHEMA), create_rule_table(spark, {})
        ).collect()
        == []
    )


def test_query_applies_url_rules(spark, data_dir):
    rows = pq.read_table(
        data_dir / "sf0.1/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    classified_df = queries.url_verdicts(spark, str(data_dir / "sf0.1"))
    expected = {row["page_id"]: by_rules_alone(row["url"]) for row in rows}
    assert collect_by_id(classified_df, *COLUMNS, key="page_id") == expected
