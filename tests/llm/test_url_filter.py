"""Tests for URL rules and the character n-gram models (against a reference implementation). All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from deskline.llm.jobs import URL_RULES
from deskline.llm.url_filter import UrlRule, filter_urls, score_urls
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns

MATCHED_URL_CASES = [
    (
        "https://WWW.Example.com/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://awww.example.com/en/#://x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
]
UNMATCHED_URL_CASES = [
    ("http://example.com?/en/", "example.com", ""),
    ("http://example.com:80/en/", "example.com:80", "/en/"),
    ("http://É😀.net/es", "É😀.net", "/es"),
    ("http://a.org/" + "x" * 20_000, "a.org", "/" + "x" * 20_000),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def mean_log_likelihood(url: str, training_urls: list[str]) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * 4 + text.lower() + "\x03"
        return [padded[start : start + 5] for start in range(len(padded) - 4)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(5):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    log_likelihood = 0
    for ngram in extract_ngrams(url):
        prob = 1 / 256
        for char_counts in filter(
            None, (counts_by_context[ngram[start:-1]] for start in reversed(range(5)))
        ):
            prob = (char_counts[ngram[-1]] + len(char_counts) * prob) / (
                char_counts.total() + len(char_counts)
            )
        log_likelihood += math.log(prob)
    return log_likelihood / len(extract_ngrams(url))


def test_longest_matching_rule_applies_and_edge_case_urls_are_classified(session):
    urls_df = create_local_df(
        session,
        [
            row[:1]
            for row in [*MATCHED_URL_CASES, *MATCHED_URL_CASES, *UNMATCHED_URL_CASES]
        ],
        "url string",
    )
    classified_df = filter_urls(
        add_conflicting_columns(urls_df, "Verdict", "row", "fit"), URL_RULES
    )
    assert classified_df.columns == [
        "url",
        "row",
        "fit",
        "odd.name",
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "risk",
    ]
    rows = collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert_rows_equal([row for row in rows if row[3]], MATCHED_URL_CASES * 2)
    assert_rows_equal([row[:3] for row in rows if not row[3]], UNMATCHED_URL_CASES)
    assert {row[4] for row in rows} == {"allow", "block"}


def test_log_ratios_match_reference_and_unlabeled_urls_are_classified_correctly(
    shuffling,
):
    rng = random.Random(1)
    words_by_verdict = {
        "allow": ["news", "école", "science", "wiki😀"],
        "block": ["casino", "PILLS", "win-big", "xxx"],
    }
    verdict_by_url = {
        f"http://{rng.choice(words)}{rng.choice(words)}.test/{i}": verdict
        for i in range(70)
        for verdict, words in words_by_verdict.items()
    }
    labeled_urls = dict(list(verdict_by_url.items())[:110])
    unlabeled_urls = list(verdict_by_url)[110:]
    rows = [
        *labeled_urls.items(),
        *labeled_urls.items(),
        *((url, None) for url in unlabeled_urls),
    ]
    urls_df = create_local_df(shuffling, rows, "url string, verdict string")
    scores_by_url = {
        url: (log_ratio, risk)
        for url, log_ratio, risk in collect_sorted_rows(score_urls(urls_df))
    }

    def is_in_training_split(url: str) -> bool:
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 != 0
        )

    allowed_urls, blocked_urls = (
        [
            url
            for url in labeled_urls
            if labeled_urls[url] == verdict and is_in_training_split(url)
        ]
        for verdict in words_by_verdict
    )
    for url in unlabeled_urls:
        log_ratio, risk = scores_by_url[url]
        assert log_ratio == pytest.approx(
            mean_log_likelihood(url, blocked_urls)
            - mean_log_likelihood(url, allowed_urls),
            abs=1e-4,
        )
        assert (risk > 0.5) == (verdict_by_url[url] == "block")


def test_urls_are_allowed_without_training_data(session):
    urls_df = create_local_df(session, [("http://a.org/",)], "url string")
    assert collect_sorted_rows(filter_urls(urls_df, []), "rule", "verdict", "risk") == [
        (None, "allow", None)
    ]
    assert filter_urls(urls_df.filter("false"), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(urls_df, [UrlRule("maybe", "org", "/")])
