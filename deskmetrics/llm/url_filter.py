"""URL filtering with allow and block rules on hosts and path prefixes.

Each URL is expanded into candidate rule keys: its host or a parent domain, paired with a prefix of
its path. A blocked Bloom filter of the rules drops nearly all non-matching keys map-side, and an
exact hash join then removes the false positives. If the rules are too large to broadcast, only the
Bloom filter hits are shuffled rather than every candidate key of every URL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
)

from deskmetrics.llm.bloom import MAX_BLOCKS, possible_hits
from deskmetrics.llm.tables import pack_rows, read_table, unpack_rows
from deskmetrics.llm.text import lower_ascii, null_to_empty
from deskmetrics.operators.joins import lookup
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.operators.sizing import is_small
from deskmetrics.sources.sinks import materialize, collect_aggregates

RULE_SCHEMA = "verdict string, host string, path string"
# Built-in rules for crawled pages.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Host and path truncated to the maximum rule depth and length. The verdict depends only on these.
_URL_MATCH_KEYS = ("site", "stem")
_RULE_KEYS = ("domain", "prefix")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Parse each row's ``url`` and add ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains by path
    prefix. The longest rule takes precedence, then the longer host, then "block" over "allow".
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule with a null path matches
    every path; one without a host or verdict is ignored. All rows are returned, including
    duplicates, and the four columns overwrite any of the same name. Either input may be empty.
    """
    normalized_rules = materialize(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            lower_ascii(col("host")).alias("domain"),
            null_to_empty("path").alias("prefix"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    rule_sizes = collect_aggregates(
        normalized_rules,
        depths=collect_set(_host_depth(col("domain"))),
        lengths=collect_set(length("prefix")),
    )
    host = lower_ascii(
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    ).alias("host")
    path = regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path")
    keyed_pages = pack_rows(pages, host, path).withColumns(
        {
            "site": substring_index("host", ".", -max(rule_sizes["depths"], default=1)),
            "stem": substring("path", 1, max(rule_sizes["lengths"], default=0)),
        }
    )
    candidate_keys = _expand_rule_keys(
        keyed_pages.select(*_URL_MATCH_KEYS), **rule_sizes
    )
    bloom_hits = materialize(
        possible_hits(
            candidate_keys, normalized_rules, _RULE_KEYS, max_blocks
        ).distinct()
    )
    build_side = (
        normalized_rules
        if is_small(normalized_rules)
        else normalized_rules.hint("shuffle_hash")
    )
    rule = concat(*_RULE_KEYS)
    precedence = struct(length(rule), length("domain"), rule.alias("rule"), "verdict")
    best_matches = materialize(
        lookup(bloom_hits, build_side, _RULE_KEYS)
        .filter("verdict IS NOT NULL")
        .groupBy(*_URL_MATCH_KEYS)
        .agg(F.max(precedence).alias("best"))
        .select(*_URL_MATCH_KEYS, "best.rule", "best.verdict")
    )
    return unpack_rows(
        lookup(keyed_pages, best_matches, _URL_MATCH_KEYS),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _expand_rule_keys(
    url_keys: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode each URL key into every ``domain`` and ``prefix`` of the given depths and lengths."""

    def explode_up_to(values: list[int], limit: Column) -> Column:
        return explode(F.filter(lit(values).cast("array<int>"), lambda n: n <= limit))

    return (
        url_keys.withColumn("depth", explode_up_to(depths, _host_depth(col("site"))))
        .withColumn("length", explode_up_to(lengths, length("stem")))
        .select(
            *_URL_MATCH_KEYS,
            expr("substring_index(site, '.', -depth)").alias("domain"),
            left("stem", "length").alias("prefix"),
        )
    )


def _host_depth(host: Column) -> Column:
    return size(split(host, r"\."))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every crawled page as allowed or blocked using the built-in crawl rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_df(spark, CRAWL_RULES, RULE_SCHEMA)
    ).drop("url")
