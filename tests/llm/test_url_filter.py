"""Test URL canonicalization, site rules and the Bloom-filtered blocklist. All URLs are synthetic."""

import posixpath
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from fundsieve.llm import __main__ as commands
from fundsieve.llm.bloom import BlockedBloomFilter
from fundsieve.llm.reports import url_verdicts
from fundsieve.llm.url_filter import canonical_url, classify_urls
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal
from tests.plans import get_plan_operators


def make_urls_df(spark, urls):
    return create_literal_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user:x@WWW.Site.Example.:443/a/./b/../%7ec//index.html#top": "site.example/a/~c",
        "http://m.site.example/A%2fb/?z=1&utm_source=feed&a=%41&": "site.example/A%2Fb?a=A&z=1",
        "http://site.example:8080/../100%?ref=x": "site.example:8080/100%",
        "http://m.example": "m.example/",
        "site.example/a": None,
        "http:///a": None,
        None: None,
    }
    assert_rows_equal(
        make_urls_df(spark, cases).select("url", canonical_url("url")), cases.items()
    )


def test_dot_segment_resolution_matches_normpath_at_any_depth(spark):
    segment_lists = [
        segments
        for n in range(1, 8)
        for segments in product(["a", "b", ".."], repeat=n)
    ]
    paths = [
        *("/" + "/".join(segments) for segments in segment_lists),
        "/x" * 60_000 + "/..",
        "/x/y/.." * 30_000,
    ]
    urls_df = make_urls_df(spark, [f"http://h{path}" for path in paths])
    start_time = time.monotonic()
    expected = enumerate(f"h{posixpath.normpath(path)}" for path in paths)
    assert_rows_equal(urls_df.select("page_id", canonical_url("url")), expected)
    assert time.monotonic() - start_time < 30


def test_very_long_and_malformed_urls_match_blocklist(spark):
    suffixes = [
        "a@" * 100_000 + "h",
        "h/" + "%41" * 100_000,
        "h?" + "a=1&" * 100_000,
        "h." * 100_000,
    ]
    suffixes += ["h" + "?" * 200_000, "h/%", "h/%%4"]
    urls_df = make_urls_df(spark, [f"http://{suffix}" for suffix in suffixes])
    assert_rows_equal(
        classify_urls(urls_df, urls_df).groupBy("verdict").count(), [("block", 7)]
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/x" * 2000
    cases = {
        "http://A.Example.ORG/en/12?x": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/#a://b.org/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "https://www.bad.example/a/#top": ("www.bad.example", "/a/", None, "block"),
        f"https://bad.example{long_path}": ("bad.example", long_path, None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark, [*["http://bad.example/a"] * 2, "http://example.org/en/21", "", None]
    )
    classified_df = url_verdicts(make_urls_df(spark, [*cases, *cases]), blocklist_df)
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert not any(
        "Python" in name or "Arrow" in name
        for name in get_plan_operators(classified_df)
    )


@pytest.mark.parametrize(("n_pages", "n_listed"), [(3000, 1000), (10, 0), (0, 10)])
def test_join_removes_false_positives_of_saturated_bloom_filter(
    spark, n_pages, n_listed
):
    url_expr = "concat('http://site.example/', id) AS url"
    pages_df = spark.range(n_pages).selectExpr(
        "id", url_expr, "1 AS Verdict", "2 AS row", "3 AS _hash"
    )
    classified_df = classify_urls(
        pages_df, spark.range(n_listed).selectExpr(url_expr), max_blocks=1
    )
    expected = [(n, 2, 3, "block" if n < n_listed else "allow") for n in range(n_pages)]
    assert_rows_equal(classified_df.select("id", "row", "_hash", "verdict"), expected)


def test_bloom_probe_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    bloom = BlockedBloomFilter(spark.range(8000), F.col("id"), 8000)
    candidates_df = bloom.probe(spark.range(108_000), F.col("id")).where("maybe_member")
    assert "Exchange" not in get_plan_operators(candidates_df)
    n_members, n_candidates = candidates_df.selectExpr(
        "count_if(id < 8000)", "count(*)"
    ).first()
    assert n_members == 8000 and 0 < n_candidates - n_members < 200


def test_blank_blocklist_entry_does_not_make_hostless_urls_join_candidates(
    spark, monkeypatch
):
    original_probe = BlockedBloomFilter.probe
    probe_results = []

    def probe_spy(*args):
        probe_results.append(original_probe(*args))
        return probe_results[-1]

    monkeypatch.setattr(BlockedBloomFilter, "probe", probe_spy)
    classify_urls(
        make_urls_df(spark, [None, "", "no host", "x://bad"]),
        make_urls_df(spark, ["", "x://bad"]),
    )
    assert_rows_equal(probe_results[0].where("maybe_member").select("host"), [("bad",)])


def test_cli_reads_blocklist_from_text_file(spark, tmp_path, monkeypatch):
    pages_df = make_urls_df(spark, ["http://good.example/", "http://bad.example/"])
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "list.txt").write_text("https://www.bad.example\n")
    cli_args = [
        f"--data={tmp_path}",
        f"--blocklist={tmp_path}/list.txt",
        f"--output={tmp_path}/out",
    ]
    monkeypatch.setattr(commands, "build_session", lambda: spark)
    commands.main(["url_verdicts", *cli_args])
    verdicts_df = spark.read.parquet(f"{tmp_path}/out").select("page_id", "verdict")
    assert_rows_equal(verdicts_df, [(0, "allow"), (1, "block")])
