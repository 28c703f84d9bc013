"""Tests for the Shift-And automaton, checked against ``fnmatch``. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest

from feedmill.llm import url_filters
from feedmill.llm.queries import SITE_RULES
from feedmill.llm.url_filters import ALLOW, BLOCK, Rule
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from tests.support import values


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    )


@pytest.mark.parametrize("count", [0, 1, 10, 300])
def test_finds_first_matching_glob(count):
    rng = random.Random(count)
    globs = [
        "".join(rng.choices("aab🙂?*", k=rng.randrange(3, 12))) for _ in range(count)
    ]
    globs += ["", "a" * 150 + "*b"][:count]
    urls = ["".join(rng.choices("aab🙂z", k=rng.randrange(12))) for _ in range(800)]
    urls += ["a" * 149 + "b", "a" * 200 + "b"]
    expected = [
        [*(fnmatchcase(url, glob) for glob in globs), True].index(True) for url in urls
    ]
    assert (
        url_filters.find_first_match(url_filters.compile_globs(globs), urls).tolist()
        == expected
    )


def test_rule_precedence_and_wildcard_scope(pages):
    first_tier = [Rule(ALLOW, "A.test", "/?"), Rule(BLOCK, "a.test", "/x")]
    first_tier += [Rule(BLOCK, "test", "/*.exe")]
    urls = [
        "http://a.test/x",
        "http://bet.test/a/b.exe",
        "http://abet.test",
        "http://b.test/bet",
    ]
    second_tier = [Rule(BLOCK, "*bet*.test")]
    verdicts_df = url_filters.apply_url_rules(
        pages(urls), first_tier, second_tier, otherwise="ask"
    )
    assert values(verdicts_df, "page_id", "rule", "tier", "verdict") == [
        (0, "A.test/?", 0, ALLOW),
        (1, "test/*.exe", 0, BLOCK),
        (2, "*bet*.test", 1, BLOCK),
        (3, None, None, "ask"),
    ]


def test_handles_edge_case_rows(pages):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG",
        "x://org/",
        "x://badexample.org/es/",
    ]
    urls += ["x://a.EXAMPLE.org/es/"] * 2
    urls += ["x://com:80/de/", "x://É.com/DE/", "x://a.com?u=x://a.com/de/"]
    urls += ["x://a\n.com/de/\n#/fr/", "x://" + "a." * 30_000 + "example.org/en/123"]
    verdicts_df = url_filters.apply_url_rules(
        with_conflicting_columns(pages(urls)), SITE_RULES, otherwise=None
    )
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [
        brute_force.match_site_rule(url, SITE_RULES) for url in urls
    ]
    assert values(url_filters.apply_url_rules(pages([]), SITE_RULES)) == []
