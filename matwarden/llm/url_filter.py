"""URL allowlist and blocklist filtering, as two sort-merge range joins using only SQL functions.

With its labels reversed, a host is a prefix of all its subdomains, so the first join finds the rule
hosts that equal or are parent domains of each URL's host. For each of those, the second finds the
rule paths that are prefixes of the URL's path. The rules table can be any size and is never
broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    reverse,
    split,
    struct,
    when,
)

from matwarden.llm.expressions import ascii_lower, url_host, url_path
from matwarden.llm.prefix_sweep import with_enclosing_prefixes
from matwarden.operators.keyed import aggregate
from matwarden.sources.scratch import keeps_only_result, materialize

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"


@keeps_only_result
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule (host and path concatenated) takes precedence, with ties broken by the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    rows and null ids are preserved, other columns are ignored, and either input may be empty.

    Args:
        pages: ``page_id`` and ``url``.
        rules: the columns of `RULE_SCHEMA`. A null path matches every path. Rules without a host
            or a verdict are ignored, and a rule listed with both verdicts resolves to block.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    rules = materialize(_deduplicate_rules(rules))
    parsed_url = struct(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls_df = pages.select(
        monotonically_increasing_id().alias("row"), parsed_url.alias("address")
    )

    host_matches_df = with_enclosing_prefixes(
        materialize(urls_df.withColumn("key", _host_key("address.host"))),
        rules.select(
            _host_key("host").alias("prefix"), col("host").alias("value")
        ).distinct(),
    )
    exploded_hosts_df = host_matches_df.select(
        "row", "address", explode_outer("stack").alias("listed")
    )
    rule = concat("host", "path")
    ranked_rule = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    path_matches_df = with_enclosing_prefixes(
        materialize(
            exploded_hosts_df.select(
                "row", "address", _path_key("listed", "address.path")
            )
        ),
        rules.select(
            _path_key("host", "path").alias("prefix"), ranked_rule.alias("value")
        ),
    )
    best_match_df = aggregate(
        path_matches_df, ["row", "address"], best="max(try_element_at(stack, -1))"
    )
    verdict = coalesce("best.verdict", lit(default))
    return best_match_df.select("address.*", "best.rule", verdict.alias("verdict"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter("host <> '' AND verdict IS NOT NULL")
    unknown_verdict_error = raise_error(
        concat(lit("a rule has the unknown verdict "), "verdict")
    )
    normalized_df = valid_df.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
        .otherwise(unknown_verdict_error)
        .alias("blocks"),
    )
    verdict = when(bool_or("blocks"), BLOCK).otherwise(ALLOW)
    return aggregate(normalized_df, ["host", "path"], verdict=verdict)


def _host_key(host_col: str) -> Column:
    """``org.example.www.`` for ``www.example.org``; the last dot keeps ``myexample.org`` out."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key(host_col: str, path_col: str) -> Column:
    """Build a join key from host and path, separated by ``?``, which a URL host cannot contain."""
    return concat(coalesce(host_col, lit("")), lit("?"), path_col).alias("key")
