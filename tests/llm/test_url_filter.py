"""Test the sorted prefix sweep against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from matwarden.llm.prefix_sweep import with_enclosing_prefixes
from matwarden.llm.queries import URL_RULES
from matwarden.llm.url_filter import judge_urls
from matwarden.sources.scratch import materialize
from tests.llm.made_up_texts import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, create_isolated_session

pytestmark = pytest.mark.side_by_side


def make_pages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, page_id="int64", url="string"))


def make_rules_df(spark, rows):
    return table(spark, rows, host="string", path="string", verdict="string")


def expected_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule[0] + rule[1]), len(rule[0]), rule[0] + rule[1], rule[2])
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:]


def test_example_urls_get_expected_verdicts(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "ftp://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org.example/es/": (
            "example.org.example",
            "/es/",
            None,
            "allow",
        ),
        "http://É.example.com/de/http://x": (
            "É.example.com",
            "/de/http://x",
            "com/de/",
            "block",
        ),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "http://example.org/ES/")]
    result_df = judge_urls(make_pages_df(spark, rows), spark.sql(URL_RULES))
    assert_same_rows(
        collect_rows(result_df), [(page_id, *cases[url]) for page_id, url in rows]
    )


def test_deeply_nested_rules_across_many_partitions(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randrange(1, 5)))
        return host, "".join(
            ["/", *rng.choices("/a😀", k=rng.randrange(6))][: rng.randrange(7)]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(700)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(2000)]
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "23"})
    result_df = judge_urls(
        make_pages_df(session, enumerate(urls)), make_rules_df(session, rules), "block"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(n, *expected_verdict(url, rules)) for n, url in enumerate(urls)],
    )


def test_skewed_key_is_spread_across_partitions(spark):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    keys_df = materialize(
        session.range(20_000).selectExpr("id AS row", "'crowded' AS key")
    )
    prefixes_df = session.sql(
        "VALUES ('crowd', 2), ('c', 1), ('crowdy', 3) AS t (prefix, value)"
    )
    result_df = with_enclosing_prefixes(keys_df, prefixes_df)
    partition_counts = collect_rows(
        result_df.groupBy("stack", spark_partition_id()).count()
    )
    assert all(
        stack == [1, 2] and row_count < 10_000
        for stack, _, row_count in partition_counts
    )


def test_incomplete_and_invalid_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
        ("A", None, "block"),
    ]
    pages_df = make_pages_df(spark, enumerate(["x://a", "x://b/", None]))
    verdicts = collect_rows(
        judge_urls(pages_df, make_rules_df(spark, rules)), "page_id", "verdict"
    )
    assert sorted(verdicts) == [(0, "block"), (1, "allow"), (2, "allow")]
    with pytest.raises(SparkRuntimeException, match="unknown verdict deny"):
        judge_urls(pages_df, make_rules_df(spark, [("a", "/", "deny")]))


def test_empty_pages_or_rules(spark):
    assert judge_urls(make_pages_df(spark, []), spark.sql(URL_RULES)).isEmpty()
    unmatched_df = judge_urls(
        make_pages_df(spark, [(1, "x://a/")]), make_rules_df(spark, [])
    )
    assert collect_rows(unmatched_df) == [(1, "a", "/", None, "allow")]
