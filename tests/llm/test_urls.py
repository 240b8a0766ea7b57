"""Tests for URL rules on hand-written cases and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from zoneflow.llm.plans import URL_RULES
from zoneflow.llm.urls import (
    SPAM_WORDS,
    UrlFilter,
    UrlRule,
    character_entropy,
    label_by_host_words,
    lexical_features,
    split_by_host,
)

LABELLED_SCHEMA = "url string, blocked boolean"

CASES = [
    (
        "https://WWW.Example.NET/en/a?b#c",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/y", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n1#://b/",
        "É.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("://a.org/fr/" + "x" * 50_000, "a.org", "/fr/" + "x" * 50_000, "org/fr/", "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(session, urls):
    return with_conflicting_columns(
        create_df(session, list(enumerate(urls)), "page_id long, url string")
    )


def generate_labelled_urls(seed: int, n: int) -> list[tuple[str, bool]]:
    rng, urls = random.Random(seed), []
    for i in range(n):
        name = generate_text(rng, 1)
        if i % 6 == 0:
            urls.append(
                (f"http://{rng.getrandbits(48):x}.example/{name}?a=1&b=2", True)
            )
        elif i % 6 == 1:
            urls.append((f"https://{name}.invalid/{name}/{i}", True))
        else:
            urls.append((f"https://{name}.example/{name}/{i}", False))
    return urls


@pytest.fixture(scope="module")
def untrained(session):
    return UrlFilter.fit(create_df(session, [], LABELLED_SCHEMA))


def test_longest_matching_rule_takes_precedence(session, untrained):
    result_df = untrained.judge(pages(session, [case[0] for case in CASES]), URL_RULES)
    assert [row[1:6] for row in result_df.orderBy("page_id").collect()] == CASES


def test_handles_tied_rules_duplicate_rows_and_empty_input(session, untrained):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/xy")]
    page_df = pages(session, ["http://a.org/xy"])
    assert [
        row.verdict for row in untrained.judge(page_df.union(page_df), rules).collect()
    ] == ["block"] * 2
    assert untrained.judge(pages(session, [])).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")


def test_model_classifies_unseen_urls_unless_a_rule_matches(session):
    train_rows = [
        *generate_labelled_urls(0, 600),
        (None, True),
        ("http://a.example/", None),
    ]
    url_filter = UrlFilter.fit(
        create_df(session, train_rows, LABELLED_SCHEMA), max_examples=300, n_trees=4
    )
    held_out = [
        *generate_labelled_urls(1, 200),
        ("https://trusted.invalid/trusted/1", False),
    ]
    urls = [url for url, _ in held_out] + [case[0] for case in CASES]
    result_df = url_filter.judge(
        pages(session, urls), [UrlRule("allow", "trusted.invalid")]
    )
    rows = result_df.orderBy("page_id").collect()
    assert [row.verdict == "block" for row in rows[:201]] == [
        blocked for _, blocked in held_out
    ]
    assert rows[200].score > 0.5 and all(0 <= row.score <= 1 for row in rows)


def test_character_entropy_and_host_word_labels(session):
    pages_df = pages(session, ["", "aaaa", "abab", "abca"]).orderBy("page_id")
    entropies = [
        row[0] for row in pages_df.select(character_entropy(F.col("url"))).collect()
    ]
    assert entropies == pytest.approx([0, 0, math.log2(2), 1.5])
    labelled_df = label_by_host_words(
        pages(session, ["http://top-CASINO7.example", "http://roads.example/ads"])
    )
    assert [row.blocked for row in labelled_df.orderBy(F.desc("url")).collect()] == [
        True,
        False,
    ]


def generate_random_urls(n: int) -> list[str | None]:
    rng = random.Random(2)
    hosts = [
        "example.net",
        "a.Example.com",
        "badexample.com",
        "net",
        "b.org",
        "x-ads7.é.org",
        "",
    ]
    parts = [
        "/",
        "/en/",
        "/de/",
        "/fr/",
        "Poker",
        "?",
        "a=1",
        "&",
        ";",
        "#",
        "%20",
        "@",
        "://",
        "é",
    ]
    suffixes = ("".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(n))
    urls = [
        rng.choice(["http://", "://", ""]) + rng.choice(hosts) + suffix
        for suffix in suffixes
    ]
    return urls + [case[0] for case in CASES]


def parse_host_and_path(url: str | None) -> tuple[str, str]:
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def reference_features(url: str) -> list[float]:
    def count_spam_words(text: str) -> int:
        return len(
            set(re.findall("[a-z]+", text.encode().lower().decode())) & set(SPAM_WORDS)
        )

    def count_segments(text: str, separator: str) -> int:
        return sum(map(bool, text.split(separator)))

    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    (host, path), query = (
        parse_host_and_path(url),
        url.partition("#")[0].partition("?")[2],
    )
    return [
        *map(count_spam_words, (host, path)),
        *map(len, (url, host, path, query, host.rpartition(".")[2])),
        *(
            count_segments(host, "."),
            count_segments(path, "/"),
            count_segments(query.replace(";", "&"), "&"),
        ),
        *(host.count("-"), url.count("%") + url.count("@")),
        *(
            sum(map(text.count, "0123456789")) / max(len(text), 1)
            for text in (url, host)
        ),
        *map(entropy, (url, host)),
    ]


def test_lexical_features_match_python_reference(session):
    features = F.array(
        [feature.cast("double") for feature in lexical_features().values()]
    )
    for url, actual in (
        pages(session, generate_random_urls(400)).select("url", features).collect()
    ):
        assert actual == pytest.approx(reference_features(url or ""), abs=1e-9), url


def test_rule_matching_agrees_with_brute_force_reference(session, untrained):
    def rule_matches(rule: UrlRule, host: str, path: str) -> bool:
        return (
            host == rule.host or host.endswith("." + rule.host)
        ) and path.startswith(rule.path)

    rows = untrained.judge(
        pages(session, generate_random_urls(2000)), URL_RULES
    ).collect()
    for row in rows:
        host, path = parse_host_and_path(row.url)
        matches = [
            (str(rule), rule.verdict)
            for rule in URL_RULES
            if rule_matches(rule, host, path)
        ]
        longest_match = max(
            matches, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            *longest_match,
        )
    assert {row.rule for row in rows} == {None, *map(str, URL_RULES)}


def test_classifies_held_out_hosts_despite_host_skew_in_training_data(
    session, untrained
):
    skewed_rows = [
        (f"https://portal.example/item?a={i}&b=2", False) for i in range(600)
    ]
    labelled_df = create_df(session, generate_labelled_urls(0, 600), LABELLED_SCHEMA)
    train_df, test_df = split_by_host(labelled_df)
    hosts = [
        {parse_host_and_path(row.url)[0] for row in df.collect()}
        for df in (train_df, test_df)
    ]
    assert hosts[0].isdisjoint(hosts[1]) and train_df.count() + test_df.count() == 600

    url_filter = UrlFilter.fit(
        train_df.union(create_df(session, skewed_rows, LABELLED_SCHEMA)),
        n_trees=4,
        watch_words=[],
    )
    metrics = url_filter.evaluate(test_df).first()
    assert sum(metrics[:4]) == test_df.distinct().count()
    assert metrics.caught > 20 and metrics.precision > 0.95 and metrics.recall > 0.95
    assert url_filter.importances()["host_watch_words"] == 0
    assert sum(url_filter.importances().values()) == pytest.approx(1)
    assert untrained.evaluate(labelled_df.limit(0)).first() == (0, 0, 0, 0, None, None)
    assert untrained.importances() == {}


def test_allows_hyphenated_hosts_despite_spurious_correlation_with_spam(
    session, data_root
):
    pages_df = session.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    url_filter = UrlFilter.fit(label_by_host_words(pages_df))
    expected = {
        "free-news": "allow",
        "www.cheap-books": "allow",
        "casino": "block",
        "viagra": "block",
    }
    result_df = url_filter.judge(
        pages(session, [f"https://{name}.example.com/en/1" for name in expected])
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == list(
        expected.values()
    )
