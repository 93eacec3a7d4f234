import math
import random
from collections import Counter, defaultdict

import pytest

from playcast.llm import frames, jobs
from playcast.llm.url_model import END_MARK, START_MARK, UrlModel, UrlTrainer
from playcast.llm.urls import ALLOW, BLOCK, apply_rules, filter_urls
from playcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support import physical_plan

RULE_SCHEMA = "rule string, verdict string"


def _make_pages_df(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "doc_id bigint, url string"
    )


def _make_synthetic_url(rng, is_good, domain):
    words = (
        ["wiki", "docs", "guide", "paper"]
        if is_good
        else ["casino", "win", "xxx", "bonus"]
    )
    return f"https://{rng.choice(words)}.{domain}/{'-'.join(rng.choices(words, k=6))}"


def _char_ngrams(url, order):
    padded = START_MARK * (order - 1) + url + END_MARK
    return [padded[start : start + order] for start in range(len(url) + 1)]


def _mean_log_likelihood(url, class_urls, other_urls, order=6, min_count=3):
    next_char_counts = defaultdict(Counter)
    for ngram in (
        ngram for example in set(class_urls) for ngram in _char_ngrams(example, order)
    ):
        for start in range(order):
            next_char_counts[ngram[start:-1]][ngram[-1]] += 1
    pooled_counts = Counter(
        "".join(example + END_MARK for example in {*class_urls, *other_urls})
    )
    log_likelihood = 0
    for ngram in _char_ngrams(url, order):
        prob = (pooled_counts[ngram[-1]] + 1) / (pooled_counts.total() + 1)
        for counts in (
            next_char_counts[ngram[start:-1]] for start in reversed(range(order))
        ):
            if counts.total() >= min_count:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(prob)
    return log_likelihood / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?q=/x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, None),
        "x://com/fr/\n://org/": ("com", "/fr/\n://org/", "com/fr/", ALLOW),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "http://telecom/de/": ("telecom", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = apply_rules(_make_pages_df(spark, list(expected)), jobs.URL_RULES)
    assert corpus.collect_by_doc_id(result, "url_rule") == list(expected.values())


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_scores_match_reference_implementation(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    good_urls, bad_urls = (
        [_make_synthetic_url(rng, is_good, "example") for _ in range(30)]
        for is_good in (True, False)
    )
    rows = [(url, True) for url in good_urls * 2] + [(url, False) for url in bad_urls]
    rows += [(None, True), ("ignored", None)]
    model = UrlTrainer().fit(
        create_small_dataframe(spark, rows, "url string, accepted boolean")
    )
    urls = [
        good_urls[0],
        bad_urls[0],
        bad_urls[0],
        "",
        None,
        "wiki😀\nwin",
        "http://" + "docs-" * 10_000,
    ]
    expected = [
        _mean_log_likelihood(url or "", good_urls, bad_urls)
        - _mean_log_likelihood(url or "", bad_urls, good_urls)
        for url in urls
    ]
    predictions = corpus.collect_by_doc_id(
        model.judge(_make_pages_df(spark, urls)), "url_model"
    )
    assert [row.score for row in predictions] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_dataframe_and_dict_rules_give_same_results(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def make_host_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "A", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )
        return (
            f"{host}/{''.join(rng.choices('x/😀', k=rng.randint(0, max_path_length)))}"
        )

    rules = {make_host_path(3, 2): rng.choice([ALLOW, BLOCK]) for _ in range(40)} | {
        "b": BLOCK
    }
    urls = [f"http://{make_host_path(4, 4)}" for _ in range(600)] + ["http://a.b"] * 300
    urls += [None, "", "http://" + "a." * 20_000 + "b/" + "x" * 50_000]
    pages = corpus.with_clashing_columns(_make_pages_df(spark, urls))
    rules_df = create_small_dataframe(
        spark, [*rules.items(), *rules.items(), (None, None)], RULE_SCHEMA
    )
    df_results, dict_results = (
        sorted(apply_rules(pages, rule_set).collect()) for rule_set in (rules_df, rules)
    )
    assert df_results == dict_results
    assert {row.url_rule.verdict for row in df_results} == {ALLOW, BLOCK, None}


def test_joins_large_single_host_blocklist_without_python_udfs(spark, capsys):
    rules_df = spark.range(50_000).selectExpr(
        "concat('a.test/', id, '/') rule", "'block' verdict"
    )
    rules_df = rules_df.union(
        create_small_dataframe(
            spark, [("a.test/", ALLOW), ("a.test/0/", ALLOW)], RULE_SCHEMA
        )
    )
    pages = spark.range(60_000).selectExpr(
        "concat('http://www.a.test/', id, '/page') url"
    )
    result = apply_rules(pages, rules_df)
    verdict_counts = dict(result.groupBy("url_rule.verdict").count().collect())
    assert verdict_counts == {BLOCK: 50_000, ALLOW: 10_000}
    assert "Python" not in physical_plan(result, capsys)


def test_accepts_empty_rules_table_and_rejects_unknown_verdicts(spark):
    pages = _make_pages_df(spark, ["http://a.test/"])
    rules_df = create_small_dataframe(spark, [("a/", "?")], RULE_SCHEMA)
    assert filter_urls(pages, rules_df.limit(0)).first().url_filter[:4] == (
        "a.test",
        "/",
        None,
        ALLOW,
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(pages, rules_df)


def test_falls_back_to_model_for_unmatched_hosts(spark):
    rng = random.Random(2)
    urls = [_make_synthetic_url(rng, n % 2, "other.test") for n in range(100)]
    urls += [
        _make_synthetic_url(rng, n % 5, "a.test" if n % 5 else "b.test")
        for n in range(300)
    ]
    urls += [_make_synthetic_url(rng, False, "a.test")]
    pages = corpus.with_clashing_columns(_make_pages_df(spark, urls))
    rows = sorted(filter_urls(pages, {"a.test/": ALLOW, "B.test": BLOCK}).collect())
    verdicts = [row.url_filter.verdict for row in rows]
    assert verdicts[:100] == [BLOCK, ALLOW] * 50 and verdicts[-1] == ALLOW
    assert [row.url_filter.chance for row in rows[:100]] == pytest.approx(
        [0, 1] * 50, abs=0.01
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_allows_all_urls_without_blocked_examples(spark):
    pages = _make_pages_df(spark, ["http://a.test/1", "http://b.test/2", None])
    rows = corpus.collect_by_doc_id(
        filter_urls(pages, {"a.test/": ALLOW}), "url_filter"
    )
    assert [row.verdict for row in rows] == [ALLOW] * 3
    assert filter_urls(pages.limit(0), {}).collect() == []


def test_job_applies_rules_and_model_fallback_without_python_udfs(
    spark, small_data, capsys
):
    result = jobs.url_verdicts(spark, small_data)
    rows = result.collect()
    assert len({row.page_id for row in rows}) == len(rows) == 250
    assert all(row.verdict == jobs.URL_RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {ALLOW, BLOCK}
    assert "Python" not in physical_plan(result, capsys)


@pytest.mark.parametrize("n_urls", [60, 0])
def test_model_save_load_round_trip(spark, tmp_path, n_urls):
    # Synthetic URLs.
    rows = [
        (f"http://{('spam', 'news')[n % 2]}.test/{n}", n % 2 == 1)
        for n in range(n_urls)
    ]
    fitted = UrlTrainer(order=4).fit(
        create_small_dataframe(spark, rows, "url string, accepted boolean")
    )
    fitted.save(spark, str(tmp_path))
    loaded = UrlModel.load(spark, str(tmp_path))
    assert (loaded.training, loaded.calibration) == (
        fitted.training,
        fitted.calibration,
    )
    unseen_df = create_small_dataframe(
        spark, [["http://news.test/x"], ["ftp://spam"], [None]], "url string"
    )
    assert set(loaded.judge(unseen_df).collect()) == set(
        fitted.judge(unseen_df).collect()
    )
