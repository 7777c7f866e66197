"""Tests for URL filtering. The URLs and their labels are synthetic."""

import random
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hextrail.llm import plans
from hextrail.llm.url_examples import generate_training_urls
from hextrail.llm.url_filter import Rule, UrlModel, classify_urls
from tests.llm.corpora import create_df, to_lower_bytes, generate_text, read_rows
from tests.support import assert_same_rows

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs with mostly unique hosts. 20% are blocked, indicated by a host or path keyword."""
    rng, urls = random.Random(seed), []
    for index in range(count):
        blocked = index % 5 == 0
        words = [
            rng.choice(
                ["casino", "pills", "betting"]
                if blocked
                else ["news", "library", "garden"]
            ),
            "page",
        ]
        rng.shuffle(words)
        urls.append(
            (
                f"https://{words[0]}{generate_text(rng.getrandbits(32), 1)}.example.org/{words[1]}/{index}",
                blocked,
            )
        )
    return urls


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows = [
        *generate_labelled_urls(1, 900),
        (None, True),
        ("https://example.org/", None),
    ]
    return UrlModel.fit(create_df(spark, rows * 2, LABELLED), max_examples=600)


def test_classifies_unseen_urls_by_lexical_features(spark, model):
    urls, blocked = zip(*generate_labelled_urls(2, 300), strict=True)
    rows = classify_urls(create_df(spark, enumerate(urls), PAGES), model).collect()
    assert sum((row.verdict == "block") == blocked[row.page_id] for row in rows) >= 297


def test_scoring_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        classify_urls(
            create_df(spark, [(1, "http://casino.example.org/page/1")], PAGES), model
        )
        .first()
        .verdict
        == "block"
    )


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(
    spark, model
):
    long_path = "/news" * 20_000
    cases = [
        (
            "https://WWW.Example.COM/en/1?x=/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/#top",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://casino-example.com/en/",
            "casino-example.com",
            "/en/",
            "com/",
            "allow",
        ),
        (
            "http://casino.com?next=http://example.com/en/",
            "casino.com",
            "",
            None,
            "block",
        ),
        (
            "http://news.example.com:80/en/\nÉ",
            "news.example.com:80",
            "/en/\nÉ",
            None,
            "allow",
        ),
        (f"x://É{long_path}", "É", long_path, None, "allow"),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages_df = create_df(
        spark,
        [(None, case[0], "clash", 0.0) for case in cases],
        f"{PAGES}, host string, probability double",
    )
    assert_same_rows(
        classify_urls(pages_df, model, RULES).drop("block_probability"),
        [(None, *case[1:]) for case in cases],
    )
    assert classify_urls(pages_df.limit(0), model, RULES).collect() == []


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], "allow"), ([("a://b", False)], "allow"), ([("a://b", True)], "block")],
)
def test_verdict_is_constant_with_fewer_than_two_classes(spark, rows, verdict):
    constant_model = UrlModel.fit(create_df(spark, rows, LABELLED))
    assert (
        classify_urls(
            create_df(spark, [(1, "http://example.org/")], PAGES), constant_model
        )
        .first()
        .verdict
        == verdict
    )


def test_rule_order_breaks_length_ties(spark, model):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/en")]
    pages_df = create_df(spark, [(1, "http://a.org/en")], PAGES)
    assert [
        classify_urls(pages_df, model, ordered_rules).first().rule
        for ordered_rules in (rules, rules[::-1])
    ] == ["a.org/", "org/en"]


def test_model_fit_on_builtin_examples_generalizes_to_held_out_sites(
    spark, record_property
):
    labelled_df, predictions = (
        generate_training_urls(spark)
        .withColumn("fold", F.pmod(F.crc32("site"), F.lit(5)))
        .checkpoint(),
        [],
    )
    for fold in range(5):
        model = UrlModel.fit(labelled_df.filter(F.col("fold") != fold))
        held_out_df = labelled_df.filter(F.col("fold") == fold).withColumnRenamed(
            "blocked", "page_id"
        )
        predictions += [
            (row.page_id, row.verdict)
            for row in classify_urls(held_out_df, model).collect()
        ]
    recall, false_positive_rate = (
        predictions.count((label, "block"))
        / sum(blocked == label for blocked, _ in predictions)
        for label in (True, False)
    )
    record_property("recall and false alarms", (recall, false_positive_rate))
    assert recall >= 0.9 and false_positive_rate <= 0.1


def test_url_verdicts_plan_applies_all_five_rules(spark, city_tables, tmp_path):
    urls = [url for _, url in read_rows(city_tables, "pages", ("page_id", "url"))]
    urls += [
        "HTTP://WWW.example.com/en/",
        "http://net/fr/",
        "http://inet/fr/",
        "http://a.net/es",
        None,
    ]
    spark.createDataFrame(enumerate(urls), PAGES).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    rows = sorted(plans.url_verdicts(spark, str(tmp_path)).collect())
    for row, url in zip(rows, urls, strict=True):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = to_lower_bytes(host).decode(), slash + path
        domains = {
            ".".join(host.split(".")[start:]) for start in range(host.count(".") + 1)
        }
        host_rules = (rule for rule in plans.URL_RULES if rule.host in domains)
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (
            host,
            path,
            rule,
            matching_rules.get(
                rule, "block" if row.block_probability > 0.5 else "allow"
            ),
        )
    assert len({row.rule for row in rows}) == 6 and {
        row.verdict for row in rows if not row.rule
    } == {"allow", "block"}
