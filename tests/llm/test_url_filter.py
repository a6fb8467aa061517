import random

import pytest
from pyspark.sql.functions import col

from deskmetrics import cli
from deskmetrics.llm.__main__ import JOBS
from deskmetrics.llm.bloom import MAX_BLOCKS, possible_hits
from deskmetrics.llm.url_filter import (
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    url_verdicts,
)
from tests.llm.corpus import run_reference_sql, table, write_tables
from tests.support import assert_same_rows

URL_SCHEMA = "page_id bigint, url string"
# Synthetic URLs mapped to their expected host, path, rule and verdict.
EXPECTED_BY_URL = {
    "https://example.com/en/a?x=/": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "HTTP://Blog.Example.COM/en/#top": (
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/b": (
        "a.www.example.com",
        "/en/b",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "://É.net/fr/\n😊": ("É.net", "/fr/\n😊", "net/fr/", "block"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "http://"
    + "a." * 20_000
    + "net/es/": ("a." * 20_000 + "net", "/es/", "net/es/", "block"),
    "a.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.usefixtures("jvm_only")
def test_verdicts_match_expected_values_and_reference_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=table(spark, enumerate(EXPECTED_BY_URL), URL_SCHEMA)
    )
    verdicts = url_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        verdicts,
        [(page_id, *row) for page_id, row in enumerate(EXPECTED_BY_URL.values())],
    )
    assert_same_rows(verdicts, run_reference_sql(url_verdicts, data_dir))


def test_cli_verdicts_for_sample_pages_match_reference_sql(
    spark, medium_desk, tmp_path
):
    output_path = str(tmp_path / "verdicts")
    cli.main(["url_verdicts", medium_desk, "--save", output_path], JOBS)
    assert_same_rows(
        spark.read.parquet(output_path), run_reference_sql(url_verdicts, medium_desk)
    )


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_large_rule_set_matches_exactly_even_when_bloom_filter_is_saturated(
    spark, as_if_large, max_blocks
):
    rng = random.Random(5)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefg", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(600)
    ]
    url_parts = [generate_host_and_path() for _ in range(1000)] + [rules[0][1:]] * 500
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])
        )
    pages = table(
        spark, [(None, f"http://{host}{path}") for host, path in url_parts], URL_SCHEMA
    )
    verdicts = apply_url_rules(
        pages, table(spark, rules, RULE_SCHEMA), "block", max_blocks
    )
    assert_same_rows(verdicts.select("host", "path", "rule", "verdict"), expected)


def test_handles_edge_case_rules_and_extra_columns(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, ""),
        (None, "org", ""),
    ]
    pages = table(
        spark, [(1, "http://a.org"), (2, "http://b.org"), (3, None)], URL_SCHEMA
    )
    verdicts = apply_url_rules(pages, table(spark, rules * 2, RULE_SCHEMA))
    assert verdicts.columns == [*pages.columns, "path", "rule", "verdict"]
    assert_same_rows(
        verdicts.select("host", "verdict", "block"),
        [
            ("a.org", "block", "extra"),
            ("b.org", "allow", "extra"),
            ("", "allow", "extra"),
        ],
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            table(spark, [], URL_SCHEMA), table(spark, CRAWL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
    default_verdicts = apply_url_rules(
        table(spark, [(1, "http://a.net/es/")], URL_SCHEMA),
        table(spark, [], RULE_SCHEMA),
    )
    assert_same_rows(default_verdicts.select("rule", "verdict"), [(None, "allow")])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).select(col("id").cast("int"))
    candidate_ids = [
        row.id for row in possible_hits(spark.range(105_000), keys_df, ["id"]).collect()
    ]
    assert set(range(5000)) <= set(candidate_ids)
    assert len(candidate_ids) - 5000 < 500
