"""Tests for URL filtering rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from furlong.llm.queries import URL_RULES
from furlong.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    score_urls,
)
from furlong.operators import skew
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text

PAGE_SCHEMA = "page_id long, url string"

URLS_MATCHING_RULES = {
    "https://Shop.COM/x?y": ("shop.com", "/x", "com/", ALLOW),
    "http://a.example.com/en/1#top": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "x://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", BLOCK),
    "http://a.net/fr/"
    + "x" * 300_000: ("a.net", "/fr/" + "x" * 300_000, "net/fr/", BLOCK),
    None: ("", "", None, BLOCK),
    "": ("", "", None, BLOCK),
}
URLS_WITHOUT_RULES = {
    "http://a.com": ("a.com", ""),
    "http://a.com?x=/y": ("a.com", ""),
    "http://É.com:80/\nx": ("É.com:80", "/\nx"),
    "example.com/en/": ("", ""),
}


def test_applies_rules_and_handles_edge_case_urls(spark):
    pages = [(None, url) for url in [*URLS_MATCHING_RULES, *URLS_WITHOUT_RULES] * 2]
    rows = filter_urls(documents(spark, pages, PAGE_SCHEMA), URL_RULES).collect()
    assert len(rows) == len(pages)
    for row in rows:
        expected = URLS_MATCHING_RULES.get(row.url) or (
            *URLS_WITHOUT_RULES[row.url],
            None,
            ALLOW if row.acceptance >= 0.5 else BLOCK,
        )
        assert (row.host, row.path, row.rule, row.verdict) == expected
    assert_extra_columns_preserved(rows, "host")


def test_model_classifies_hosts_without_matching_rule(spark):
    rng = random.Random(0)
    tld_lang_pairs = [("good", "aa"), ("bad", "bb"), ("org", "aa"), ("org", "bb")]
    pages = [
        (
            page_id,
            f"http://{generate_text(rng, 1, lang)}.{tld}/"
            + "/".join(generate_text(rng, 3, lang).split()),
        )
        for page_id, (tld, lang) in enumerate(tld_lang_pairs)
        for _ in range(150)
    ]
    classified_df = filter_urls(
        documents(spark, pages, PAGE_SCHEMA),
        [UrlRule(ALLOW, "good", "/"), UrlRule(BLOCK, "bad", "/")],
    )
    unmatched_rows = classified_df.filter("rule is null").collect()
    assert Counter((row.page_id, row.verdict) for row in unmatched_rows) == {
        (2, ALLOW): 150,
        (3, BLOCK): 150,
    }
    assert (
        sum(abs(row.acceptance - (row.page_id == 2)) for row in unmatched_rows) / 300
        < 0.15
    )


def reference_witten_bell(training_urls: list[str], url: str, order: int) -> float:
    def extract_ngrams(text):
        padded = "^" * order + text + "$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    training_ngrams = [
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ]
    log_likelihood = 0.0
    for context, symbol in extract_ngrams(url):
        probability = 1 / 256
        for size in range(order + 1):
            successors = [
                char
                for prefix, char in training_ngrams
                if prefix[order - size :] == context[order - size :]
            ]
            if successors:
                probability = (
                    successors.count(symbol) + len(set(successors)) * probability
                ) / (len(successors) + len(set(successors)))
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_log_ratio_matches_reference_witten_bell_smoothing(spark):
    allowed = ["news.org/a", "newt.org/ab"]
    blocked = ["win.biz/77", "wins.org/7"]
    labelled = (
        [(url, ALLOW) for url in allowed * 2]
        + [(url, BLOCK) for url in blocked]
        + [("x.org", None), (None, BLOCK)]
    )
    model = fit_url_model(
        documents(spark, labelled, "url string, verdict string"), order=3
    )
    unseen = ["new.biz/a7", "q"]
    expected = [
        reference_witten_bell(allowed, url, 3) - reference_witten_bell(blocked, url, 3)
        for url in unseen
    ]
    assert list(model.log_ratio(pa.array(unseen))) == pytest.approx(expected)


def test_allows_unmatched_urls_when_a_class_has_no_training_examples(spark):
    pages_df = documents(
        spark, [(1, "http://a.net/es/"), (2, "http://a.org/")], PAGE_SCHEMA
    )
    assert sorted(
        filter_urls(pages_df, URL_RULES).select("page_id", "verdict").collect()
    ) == [(1, BLOCK), (2, ALLOW)]
    assert filter_urls(documents(spark, [], PAGE_SCHEMA), []).collect() == []


def test_training_counts_every_distinct_url(spark):
    allowed = [f"site.org/{i}" for i in range(25_000)]
    blocked = ["win.biz/77"]
    labelled = [(url, ALLOW) for url in allowed] + [(url, BLOCK) for url in blocked]
    model = fit_url_model(
        documents(spark, labelled, "url string, verdict string"), order=1
    )
    assert model.log_ratio(pa.array(["/7"]))[0] == pytest.approx(
        reference_witten_bell(allowed, "/7", 1)
        - reference_witten_bell(blocked, "/7", 1)
    )


def test_scores_match_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    urls = [(f"a.org/{i}", ALLOW if i % 3 else BLOCK) for i in range(90)] + [
        ("q", None),
        (None, None),
    ]
    pages_df = documents(spark, urls * 2, "url string, verdict string")
    expected = (
        score_urls(pages_df, fit_url_model(pages_df, order=1)).sort("url").collect()
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    actual = (
        score_urls(pages_df, fit_url_model(pages_df, order=1)).sort("url").collect()
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]
