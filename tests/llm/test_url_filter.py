import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from lendhall.llm import jobs, presets
from lendhall.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.llm.support import make_pages_df, make_prose, query_duckdb
from tests.support import assert_same_rows, collect_column, sample_data_path

# All URLs are synthetic test data.
RULE_MATCH_CASES = [
    ("https://Shop.COM/Cart?x=/y#z", "shop.com", "/Cart", "com/", ALLOW),
    ("http://com/", "com", "/", "com/", ALLOW),
    ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", BLOCK),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("://É.net/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/", BLOCK),
    ("http://shop.com", "shop.com", "", None, None),
    ("http://shop.com?next=/", "shop.com", "", None, None),
    ("http://shop.com:80/", "shop.com:80", "/", None, None),
    ("http://telecom/", "telecom", "/", None, None),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://a.org/" + "😀z" * 20_000, "a.org", "/" + "😀z" * 20_000, None, None),
    ("shop.com/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_url(page_id: int, tld: str) -> str:
    words = (
        ["bet", "win", "xxx", "777", "-"]
        if page_id % 2
        else ["lib", "rary", "edu", "doc", "s"]
    )
    return f"http://{make_prose(page_id, 2, words).replace(' ', '')}.{tld}/{page_id}"


TRAINING_URLS = [
    make_url(page_id, "bad" if page_id % 2 else "good") for page_id in range(400)
]
TLD_RULES = [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]


def log_likelihood(train_texts: list[str], text: str, order: int) -> float:
    """Return the mean per-character log-likelihood of `text` using Witten-Bell interpolation."""

    def extract_ngrams(value: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + value + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_char_counts = defaultdict(Counter)
    for history, character in (
        ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
    ):
        for skip in range(order + 1):
            next_char_counts[history[skip:]][character] += 1
    log_probs = []
    for history, character in extract_ngrams(text):
        probability = 1 / 256
        for counts in filter(
            None, (next_char_counts[history[skip:]] for skip in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return mean(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_pages_df(
        spark, [(page_id, row[0]) for page_id, row in enumerate(RULE_MATCH_CASES)]
    )
    expected = [
        (page_id, *row[1:], row[0]) for page_id, row in enumerate(RULE_MATCH_CASES)
    ]
    assert_same_rows(apply_rules(pages_df, presets.URL_RULES), expected)


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    rules = [Rule(BLOCK, "com"), Rule(ALLOW, "com")]
    assert collect_column(
        apply_rules(make_pages_df(spark, [(1, "http://com/")]), rules), "verdict"
    ) == [BLOCK]
    with pytest.raises(ValueError, match="maybe"):
        apply_rules(make_pages_df(spark, []), [Rule("maybe", "com")])


def test_every_row_gets_a_verdict(spark):
    cases = [
        *enumerate(RULE_MATCH_CASES),
        (0, RULE_MATCH_CASES[0]),
        (7, RULE_MATCH_CASES[7]),
        (None, RULE_MATCH_CASES[8]),
    ]
    pages_df = make_pages_df(spark, [(n, row[0]) for n, row in cases])
    result_rows = filter_urls(pages_df, presets.URL_RULES).collect()
    assert_same_rows(
        [row[:4] for row in result_rows], [(n, *row[1:4]) for n, row in cases]
    )
    verdict_by_rule = {row[3]: row[4] for row in RULE_MATCH_CASES}
    for row in result_rows:
        assert row.verdict == (
            verdict_by_rule[row.rule] or (BLOCK if row.risk > 0.5 else ALLOW)
        )


def test_risk_scores_match_smoothed_likelihood_ratio(spark, many_partitions):
    model = fit_url_model(
        apply_rules(make_pages_df(spark, enumerate(TRAINING_URLS)), TLD_RULES), order=3
    )
    unseen_urls = [
        make_url(500, "info"),
        make_url(501, "info"),
        "http://üü.info/",
        None,
    ]
    unseen_urls += ["ftp://a.info/x?Bet=1#win", "bet.info/777", "x", "😀://😀.INFO/a"]
    blocked = TRAINING_URLS[1::2]
    allowed = TRAINING_URLS[::2]
    for row in filter_urls(
        make_pages_df(spark, enumerate(unseen_urls)), TLD_RULES, model
    ).collect():
        text = (unseen_urls[row.page_id] or "").replace("INFO", "info")
        log_ratio = log_likelihood(blocked, text, 3) - log_likelihood(allowed, text, 3)
        assert row.risk == pytest.approx(
            1 / (1 + math.exp(-model.slope * log_ratio - model.intercept))
        )


def test_model_classifies_urls_without_matching_rule(spark):
    unseen_urls = [make_url(page_id, "info") for page_id in range(400, 600)]
    unmatched_df = filter_urls(
        make_pages_df(spark, enumerate(TRAINING_URLS + unseen_urls)), TLD_RULES
    ).filter("rule IS NULL")
    is_correct = [
        (row.verdict == BLOCK) == (row.page_id % 2 == 1)
        for row in unmatched_df.collect()
    ]
    assert len(is_correct) == 200 and mean(is_correct) >= 0.97


def test_scheme_query_and_fragment_are_learned_and_scored(spark):
    train_urls = [f"ftp://a.bad/{n}?bet=777#xxx" for n in range(100)]
    train_urls += [f"https://a.good/{n}?library=edu#docs" for n in range(100)]
    blocked = [
        "ftp://b.info/",
        "x://b.info/?bet=777",
        "x://b.info/#xxx",
        "b.info?bet=777",
    ]
    allowed = [
        "https://b.info/",
        "x://b.info/?library=edu",
        "x://b.info/#docs",
        "b.info?library",
    ]
    result_df = filter_urls(
        make_pages_df(spark, enumerate(blocked + allowed + train_urls)), TLD_RULES
    )
    risks = {row.page_id: row.risk for row in result_df.collect()}
    assert all(risks[n] > risks[n + len(blocked)] for n in range(len(blocked)))


def test_allows_all_urls_without_training_data(spark):
    assert collect_column(
        filter_urls(make_pages_df(spark, [(1, "http://a.org/")]), TLD_RULES), "verdict"
    ) == [ALLOW]
    assert filter_urls(make_pages_df(spark, []), TLD_RULES).isEmpty()


def test_job_classifies_every_page_by_longest_rule_with_model_fallback(spark):
    data_dir = sample_data_path("sf0.01")
    urls = dict(query_duckdb(data_dir, "SELECT page_id, url FROM pages"))
    result_rows = jobs.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in result_rows) == sorted(urls)
    for row in result_rows:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        host = host.encode().lower().decode()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in presets.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.rule is None or row.verdict == matching_rules[row.rule]
    assert {row.verdict for row in result_rows if row.rule is None} == {ALLOW, BLOCK}
