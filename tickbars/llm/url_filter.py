"""URL filtering against large lists of pattern rules.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token that occurs in
the fewest input URLs. An equi-join on a URL's tokens retrieves its candidate rules, and only their regular
expressions are evaluated. The cost per URL therefore scales with its token count rather than the number of rules.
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
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tickbars.operators.joins import broadcast_if_small
from tickbars.scratch import materialize

RULES_DDL = "pattern string, action string, priority int"

# An alphanumeric run that is delimited on both sides within a pattern, and so must be a whole token of the URL.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read long lists from files with the ``RULES_DDL`` schema."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules)).cast(
        f"array<struct<{RULES_DDL}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``pattern``, its ``priority`` and ``verdict``.

    A pattern is a host, which also matches its subdomains, followed by an optional path prefix, as in
    ``example.org/news/``. ``*`` matches any text within the host or the path, and ``^`` matches a token boundary,
    so ``*^casino^*`` matches ``my-casino.test`` but not ``casinos.test``. Host matching is ASCII case-insensitive.
    Precedence is highest priority, then longest pattern, then ``block``. If no rule matches, the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path, and long URLs are not truncated. Duplicate rows and
    null ids each get their own output row. Rules with a null pattern or action are ignored, and a null priority is
    treated as 0. Other columns are ignored, and either input may be empty.
    """
    host, path = (
        coalesce(regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    urls = urls.withColumn(
        "page", struct("page_id", concat("host", "path").alias("address"))
    )
    tokens = urls.select(
        "page",
        _explode_token_hashes(col("page.address"), "[A-Za-z0-9]+").alias("token"),
    )
    matches = tokens.join(index_rules(rules, tokens), "token").filter(
        regexp_like("page.address", col("regex"))
    )
    precedence = struct(
        "priority", length("pattern"), col("action") == "block", "pattern", "action"
    )
    best_matches = matches.groupBy("page").agg(F.max(precedence).alias("rule"))
    verdict = coalesce("rule.action", lit(default)).alias("verdict")
    urls_with_rule = urls.join(best_matches, "page", "left")
    return urls_with_rule.select(
        "page_id", "host", "path", "rule.pattern", "rule.priority", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and the hash of its rarest ``token``.

    A rule with no whole token is indexed by the empty token, which every URL has. The index is materialized so
    that Spark knows its size and broadcasts it only if it is small.
    """
    valid_rules = (
        rules.dropna(subset=["pattern", "action"])
        .select("pattern", "action", "priority")
        .fillna({"priority": 0})
    )
    host = _lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    # A leading wildcard already matches subdomains, and two adjacent wildcards would cause excessive backtracking.
    regex_prefix = when(host.startswith("*"), r"(?s)\A").otherwise(
        r"(?s)\A(?:[^/]*\.)?"
    )
    regex = concat(
        regex_prefix,
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    delimited_pattern = concat(host, when(path == "", "/").otherwise(path))
    rule_tokens = valid_rules.withColumn("regex", regex).withColumn(
        "token", _explode_token_hashes(delimited_pattern, _WHOLE_TOKEN_PATTERN)
    )
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    token_counts = (
        url_tokens.join(distinct_tokens, "token", "semi").groupBy("token").count()
    )
    frequency_key = struct(
        coalesce("count", lit(0)), col("token") == xxhash64(lit("")), "token"
    )
    grouped_by_rule = rule_tokens.join(token_counts, "token", "left").groupBy(
        "pattern", "action", "priority", "regex"
    )
    return materialize(
        grouped_by_rule.agg(min_by("token", frequency_key).alias("token")), "url-rules"
    )


def _explode_token_hashes(text: Column, token_pattern: str) -> Column:
    tokens = array_append(regexp_extract_all(text, lit(token_pattern), 0), "")
    return explode(array_distinct(transform(tokens, lambda token: xxhash64(token))))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(
        escaped, lit("^"), lit("(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))")
    )
    return replace(with_boundaries, lit("*"), lit(wildcard_regex))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
