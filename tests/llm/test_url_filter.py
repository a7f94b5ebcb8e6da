"""Test URL rules on handwritten cases and the classifier on unseen hosts. All URLs are synthetic."""

import random

import pytest

from quotawatch.llm import jobs
from quotawatch.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.llm.corpora import write_data_dir, table, with_conflicting_columns, words
from tests.support import executed_plan, collect_rows

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"

RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "net", "/es/"),
    Rule(BLOCK, "net", "/es/"),
]


def generate_labelled_urls(seed, count):
    rng, rows = random.Random(seed), []
    for index in range(count):
        host, page = words(rng, 2)
        spam_keyword = rng.choice(["casino", "pills", "bets"]) if index % 3 == 0 else ""
        in_host = rng.random() < 0.5
        url = f"http://{host}{spam_keyword * in_host}.example.org/{page}/{spam_keyword * (not in_host)}{index}"
        rows.append((url, bool(spam_keyword)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(seed=1, count=600) + [
        (None, True),
        ("http://a.example.org/", None),
    ]
    return fit_url_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "label")
    )


def test_unseen_urls_are_classified_without_a_shuffle(spark, model):
    classified_df = classify_urls(
        table(spark, generate_labelled_urls(seed=2, count=300), LABELLED_SCHEMA), model
    )
    verdicts = collect_rows(classified_df, "blocked", "verdict")
    assert sum(blocked == (verdict == BLOCK) for blocked, verdict in verdicts) >= 295
    assert "Exchange" not in executed_plan(classified_df)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    long_path = "/" + "then/" * 40_000
    cases = [
        (
            "http://WWW.Example.com/en/#y",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://example.com/EN/casino", "example.com", "/EN/casino", "com/", ALLOW),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://example.com?to=http://net/es/", "example.com", "", None, ALLOW),
        ("://net/es/\nx", "net", "/es/\nx", "net/es/", BLOCK),
        ("http://É.com:80/", "É.com:80", "/", None, ALLOW),
        (
            "http://casino.example.org/pills",
            "casino.example.org",
            "/pills",
            None,
            BLOCK,
        ),
        (f"http://a.com{long_path}", "a.com", long_path, "com/", ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages = table(spark, [case[:1] for case in cases], "url STRING")
    pages = with_conflicting_columns(pages, "host", "rule", "block_probability")
    classified_df = classify_urls(pages, model, RULES)
    assert (
        collect_rows(classified_df, "url", "host", "path", "rule", "verdict") == cases
    )
    assert set(collect_rows(classified_df, "features", "probability")) == {
        ("mine", "mine")
    }


@pytest.mark.parametrize(
    "rows, verdict", [([], ALLOW), ([("http://a.org/", True)], BLOCK)]
)
def test_insufficient_labels_produce_constant_verdict(spark, rows, verdict):
    model = fit_url_model(table(spark, rows, LABELLED_SCHEMA))
    pages = table(spark, [("http://b.org/",)], "url STRING")
    assert collect_rows(classify_urls(pages, model), "verdict") == [(verdict,)]


def test_job_trains_on_stored_labels(spark, tmp_path):
    labels_path = str(tmp_path / "labels")
    table(spark, generate_labelled_urls(seed=3, count=300), LABELLED_SCHEMA).coalesce(
        1
    ).write.parquet(labels_path)
    pages = [(1, "http://casino.example.org/"), (2, "http://than.example.org/on/1")]
    classified_df = jobs.url_verdicts(
        spark, write_data_dir(spark, tmp_path, pages=pages), labels_path
    )
    assert collect_rows(classified_df.orderBy("page_id"), "verdict") == [
        (BLOCK,),
        (ALLOW,),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert classify_urls(table(spark, [], "url STRING"), model, RULES).collect() == []
