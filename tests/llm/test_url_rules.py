"""Tests for URL allow and block rules. All URLs are synthetic."""

import random
import re

import pytest

from staylake.llm import queries
from staylake.llm.url_rules import apply_url_rules
from staylake.session import settings
from staylake.sources.scans import create_local_df
from tests.llm.corpus import ascii_lowercase, in_order, stored


def brute_force_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lowercase(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(None, None))
    return host, path, rule, verdict


def run_judge_urls(spark, urls, rules, **options):
    pages_df = create_local_df(spark, list(enumerate(urls)), "page_id long, url string")
    rules_df = create_local_df(spark, rules, "host string, path string, verdict string")
    return in_order(apply_url_rules(pages_df, rules_df, **options), "page_id")


def assert_matches_brute_force(rules, rows, urls):
    for row, url in zip(rows, urls, strict=True):
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["rule"] and row["verdict"],
        ) == brute_force_verdict(url, rules)


def test_url_verdicts_match_brute_force_on_extract(spark, medium_extract):
    rows = in_order(queries.url_verdicts(spark, medium_extract), "page_id")
    assert_matches_brute_force(
        queries.URL_RULES,
        rows,
        [url for _, url in stored(medium_extract, "pages", "page_id", "url")],
    )
    assert len({row["rule"] for row in rows}) == 5


@pytest.mark.parametrize("broadcast_limit, prefix_bytes", [("10m", 4), ("-1", 1)])
def test_edge_case_urls_match_brute_force_despite_prefix_collisions(
    spark, broadcast_limit, prefix_bytes
):
    rng = random.Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    rules = [
        (
            random_string(["a.", "b.", "ab."], 2) + "net",
            random_string("/xé", 3),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    urls = [
        f"http://{random_string(['a.', 'B.', 'ab.', '.', 'É.', 'x'], 4)}net{random_string('//xéX?#', 5)}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.net/x",
        "://",
        "x://a.net://b.net/",
        "http://" + "a." * 20_000 + "net/" + "x/" * 20_000,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_matches_brute_force(
            rules,
            run_judge_urls(
                spark, urls, [*rules, (None, "/", "block")], prefix_bytes=prefix_bytes
            ),
            urls,
        )


def test_port_or_userinfo_does_not_bypass_block_rule(spark):
    urls = [
        "http://x.net:8080/a",
        "http://me@x.net./a",
        "http://x.net",
        "http://example.com//de/",
        "http://x.org:1/",
    ]
    rows = run_judge_urls(spark, urls, queries.URL_RULES)
    assert [(row["rule"], row["canonical_rule"], row["verdict"]) for row in rows] == [
        *[(None, "net/", "block")] * 3,
        (None, "example.com/de/", "block"),
        (None, None, "allow"),
    ]


def test_handles_empty_inputs_and_rejects_null_verdict(spark):
    assert [
        row["verdict"]
        for row in run_judge_urls(spark, ["http://a.net/", None], [], default="block")
    ] == ["block"] * 2
    assert run_judge_urls(spark, [], queries.URL_RULES) == []
    with pytest.raises(ValueError, match="verdict"):
        run_judge_urls(spark, [], [("net", "/", None)])


def test_output_columns_replace_input_columns_with_same_name(spark):
    pages_df = spark.sql(
        "SELECT 'http://a.net/' AS url, 1 AS host, 2 AS verdict, 3 AS _winner, 4 AS prefix"
    )
    rules_df = spark.sql(
        "SELECT 'NET' AS host, CAST(NULL AS string) AS path, 'block' AS verdict, 5 AS url"
    )
    row = apply_url_rules(pages_df, rules_df).first()
    assert (row.host, row.rule, row.verdict, row["_winner"], row.prefix) == (
        "a.net",
        "net",
        "block",
        3,
        4,
    )
