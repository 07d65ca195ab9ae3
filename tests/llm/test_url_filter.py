"""Test URL rules against SQL, and segmentation and naive Bayes against reference implementations.

All hostnames are fictional.
"""

import itertools
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import jobs, jobs_sql
from plumbline.llm.segmentation import viterbi
from plumbline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from plumbline.sources.tables import create_small_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import to_sorted_tuples, table

WORDS = "best online bonus spins garden tools news daily roads ro example com org guide".split()


def run_url_filter(spark, rows, **kwargs):
    word_counts_df = create_small_df(
        spark, [(word, 50) for word in WORDS], "word string, n long"
    )
    pages_df = table(spark, rows, "page_id long, url string")
    return (
        classify_urls(pages_df, word_counts_df, **kwargs).orderBy("page_id").collect()
    )


@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.floats(0.1, 12), max_size=8
    ),
)
def test_viterbi_finds_minimum_cost_segmentation(text, costs):
    def compute_cost(words):
        return sum(
            min(costs.get(word, math.inf), 3 + len(word) * math.log(10))
            for word in words
        )

    split_points = range(1, len(text))
    boundary_sets = (
        boundaries
        for n in range(len(text))
        for boundaries in itertools.combinations(split_points, n)
    )
    segmentations = (
        [text[a:b] for a, b in itertools.pairwise([0, *boundaries, len(text)])]
        for boundaries in boundary_sets
    )
    candidates = itertools.product(range(len(text)), costs)
    matches = [
        (start, len(word), costs[word])
        for start, word in candidates
        if text.startswith(word, start)
    ]
    actual = viterbi(text, matches, 3)
    assert "".join(actual) == text and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, segmentations))
    )


def test_model_learns_words_cooccurring_with_blocked_words(spark):
    hosts = ["bestonlinecasino", "casinobonus", "casinospins", "bonusspinscasino"]
    hosts += [
        "spinsbonus-casino",
        "spinsbonus",
        "gardentools",
        "dailynews",
        "bestgardenguide",
    ]
    hosts += ["dailyroads", "xq7"]
    urls = [f"http://{host}.example.com/" for host in hosts]
    urls += [f"http://dailynews.example.com/{page}" for page in range(200)]
    urls.append("http://example.com/online%20casino/bonus")
    verdicts = run_url_filter(spark, enumerate(urls), blocked_words=["casino", "ads"])
    assert verdicts[0].words == ["best", "online", "casino", "example", "com"]
    assert verdicts[9].words == ["daily", "roads", "example", "com"]

    examples = [row.words for row in [*verdicts[: len(hosts)], verdicts[-1]]]
    blocked_counts = Counter(itertools.chain(*examples[:5])) + Counter(casino=1, ads=1)
    allowed_counts = Counter(itertools.chain(*examples[5:]))

    def estimate_likelihood(counts, word):
        prior = (blocked_counts + allowed_counts)[word] / (
            blocked_counts + allowed_counts
        ).total()
        return (counts[word] + 10 * prior) / (counts.total() + 10)

    for row in verdicts:
        log_likelihood_ratio = sum(
            math.log(
                estimate_likelihood(blocked_counts, word)
                / estimate_likelihood(allowed_counts, word)
            )
            for word in row.words
        )
        assert row.log_odds == pytest.approx(math.log(6 / 8) + log_likelihood_ratio)
    assert [row.page_id for row in verdicts if row.verdict == BLOCK] == [
        *range(6),
        len(urls) - 1,
    ]


def test_job_matches_sql_and_blocks_spam_hosts(spark, medium_dir):
    verdicts_df = jobs.url_verdicts(spark, medium_dir)
    expected = run_sql(jobs_sql.URL_RULE_MATCHES, medium_dir)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    model_verdicts = verdicts_df.where("rule IS NULL").toPandas()
    should_block = model_verdicts.host.str.contains("adult|spam|pills|ads-|casino|bets")
    assert should_block.any() and should_block.equals(model_verdicts.verdict == BLOCK)


def test_rule_matching_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "a.net/en/": ("", "", None, ALLOW),
        "http://": ("", "", None, ALLOW),
        "HTTP://A.Example.NET/en/x?y=/z#w": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, ALLOW),
        "x://É.internet/\n": ("É.internet", "/\n", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        f"http://a.org/{'news' * 5000}": ("a.org", f"/{'news' * 5000}", None, ALLOW),
    }
    rules = [
        *jobs.URL_RULES,
        UrlRule(ALLOW, "tie.org", "/"),
        UrlRule(BLOCK, "tie.org", "/"),
    ]
    rows = [*enumerate(cases), (0, None), (None, None)]
    verdicts = run_url_filter(spark, rows, rules=rules)
    assert to_sorted_tuples(row[:5] for row in verdicts) == to_sorted_tuples(
        (i, *cases[url]) for i, url in rows
    )


def test_handles_empty_table(spark):
    assert run_url_filter(spark, [], blocked_words=[]) == []
