"""Test URL filtering by rule, with host reputation as the fallback. All hosts are synthetic."""

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.url_filter import classify_urls, build_rule_table

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("allow", "Tied.test", "/"),
    ("block", "tied.test", "/"),
    ("block", None, "/"),
]


def run_url_filter(spark, urls, outcomes=(), rules=RULES):
    pages_df = spark.createDataFrame(list(urls), "page_id bigint, url string")
    labelled_df = spark.createDataFrame(list(outcomes), "url string, bad boolean")
    return classify_urls(
        with_conflicting_columns(pages_df), build_rule_table(spark, rules), labelled_df
    )


def history(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [(f"http://{host}/", n < num_bad) for n in range(num_bad + num_good)]


def test_parses_urls_and_applies_longest_matching_rule(spark, any_size):
    long_host = "a." * 50_000 + "net"
    cases = {
        "http://Example.COM/en/1?x=/#y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/es/a\nb#c": ("É.net", "/es/a\nb", "net/es/", "block"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "http://tied.test/": ("tied.test", "/", "tied.test/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        **dict.fromkeys(("example.com/en/", "", None), ("", "", None, "allow")),
    }
    pages = [*enumerate(cases), (None, ""), (None, "")]
    result_df = run_url_filter(spark, pages).drop("bad_share", "lower_bound")
    assert_same_rows(result_df, [(page_id, *cases[url]) for page_id, url in pages])


def classify_hosts(spark, hosts, *extra_outcomes) -> dict[str, str]:
    """Return each host's verdict, given outcomes for one bad domain and three good domains."""
    outcomes = [(None, True), ("http://h0.fair0.org/", None), *extra_outcomes]
    for n in range(8):
        outcomes += history(f"h{n}.spam.co.uk", 18 + n % 3, 2 - n % 3)
        for domain in ("fair0.org", "fair1.org", "fair.co.uk"):
            outcomes += history(f"h{n}.{domain}", n % 3, 20)
    result_rows = run_url_filter(
        spark, enumerate(f"http://{host}/" for host in hosts), outcomes
    ).collect()
    assert all(0 <= row.lower_bound < row.bad_share < 1 for row in result_rows)
    return {row.host: row.verdict for row in result_rows}


def test_unseen_hosts_inherit_reputation_of_homogeneous_domain(spark, as_if_large):
    expected = {
        "h1.spam.co.uk": "block",
        "user@h1.spam.co.uk.:8080": "block",
        "new.spam.co.uk": "block",
        "new.fair.co.uk": "allow",
        "slip.fair0.org": "allow",
        "unknown.invalid": "allow",
    }
    assert classify_hosts(spark, expected, *history("slip.fair0.org", 2, 0)) == expected


def test_strong_host_evidence_overrides_domain_prior_but_not_rules(spark):
    expected = {
        "rogue.fair0.org": "block",
        "new.fair0.org": "allow",
        "ruled.com": "allow",
    }
    outcomes = history("rogue.fair0.org", 150, 5) + history("ruled.com", 50, 0)
    assert classify_hosts(spark, expected, *outcomes) == expected


def test_single_host_posterior_matches_manual_calculation(spark):
    effective_count = 8
    for _ in ("host", "domain", "suffix"):
        effective_count *= 11 / (10 + effective_count)
    global_bad_share = (effective_count * 7 / 8 + 1) / (effective_count + 2)
    row = run_url_filter(
        spark, [(1, "http://a.org/")], history("a.org", 7, 1), rules=[]
    ).first()
    assert row.bad_share == pytest.approx((7 + 10 * global_bad_share) / (8 + 10))


def test_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()
