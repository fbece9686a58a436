"""Test URL rule matching against a linear scan and the Bloom filter cascade against exact membership."""

import random
import re

import pyarrow as pa

from sitebook.llm import bloom, queries, urls
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns
from tests.plans import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def expected_verdicts(
    rows: list[tuple], rules: list[tuple], default: str = "allow"
) -> list[tuple]:
    results = []
    for page_id, url in rows:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        results.append((page_id, host, path, rule, verdict))
    return sort_rows(results)


def test_sample_matches_reference_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rows = sample_rows(sample_dir, "pages", "page_id", "url")
    assert collect_sorted(verdicts_df) == expected_verdicts(rows, queries.URL_RULES)
    assert not re.search("Join|Exchange", get_physical_plan(verdicts_df))


def test_edge_case_urls_match_reference(spark):
    page_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "x://telecom/",
    ]
    page_urls += [
        "x://WWW.Example.COM/en/",
        "x://awww.example.com/en/a",
        "x://É.net/ES/",
    ]
    page_urls += [
        "x://a.net?/es/",
        "x://a.net/es#/",
        "x://a.net:80/es/",
        "x://.net/fr/\n?q",
    ]
    page_urls += [
        "x://a.org/?u=y://a.net/es/",
        "x://" + "a." * 100_000 + "net/es/" + "b" * 100_000,
    ]
    rows = [*enumerate(page_urls), (7, page_urls[7]), (None, page_urls[8])]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "host", "rule", "keys", "fitting"
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, make_df(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert collect_sorted(verdicts_df) == expected_verdicts(rows, queries.URL_RULES)


def test_large_rule_list_is_applied_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(urls, "RULES_PER_PASS", 200)
    rng = random.Random(0)

    def random_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, max_labels))
        )
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [(rng.choice(urls.VERDICTS), *random_host_and_path(4)) for _ in range(300)]
    rows = [(n, "http://" + "".join(random_host_and_path(5))) for n in range(2000)]
    edge_case_rules = [
        ("block", "E.F", None),
        (None, "a", "/"),
        ("allow", None, "/"),
        ("allow", "a.", "b/"),
    ]
    rows.append((-1, "http://e.f"))
    verdicts_df = urls.apply_url_rules(
        make_df(spark, rows, PAGES_SCHEMA),
        make_df(spark, rules + edge_case_rules, RULES_SCHEMA),
        "block",
    )
    assert collect_sorted(verdicts_df) == expected_verdicts(
        rows, [*rules, ("block", "e.f", "")], "block"
    )


def test_key_universe_stays_small_with_many_path_lengths(spark, monkeypatch):
    rng = random.Random(1)
    path = "/" + "".join(rng.choices("abé/ ", k=299))
    rules = [
        (
            rng.choice(urls.VERDICTS),
            "a." * (length % 3) + f"site{length}.test",
            path[:length],
        )
        for length in range(301)
    ]
    boundary_urls = [
        f"http://b.{host}{url_path}"
        for _, host, rule_path in rules
        for url_path in (
            rule_path[:-1],
            rule_path,
            rule_path[:-1] + "/x",
            path[: len(rule_path) + 1],
        )
    ]
    unmatched_urls = [f"http://a.a.other{n}.test{path}" for n in range(1000)]
    universe_sizes = []
    original_fn = urls.build_cascade
    monkeypatch.setattr(
        urls,
        "build_cascade",
        lambda *args: universe_sizes.append(args[1].count()) or original_fn(*args),
    )
    for page_urls in (boundary_urls, unmatched_urls):
        rows = list(enumerate(page_urls))
        verdicts_df = urls.apply_url_rules(
            make_df(spark, rows, PAGES_SCHEMA), make_df(spark, rules, RULES_SCHEMA)
        )
        assert collect_sorted(verdicts_df) == expected_verdicts(rows, rules)
    assert universe_sizes[-1] < 10 * len(unmatched_urls)


def test_cascade_eliminates_first_level_false_positives(spark):
    keys = [f"key {n}" for n in range(60_000)]
    universe_df = spark.range(len(keys), numPartitions=2).selectExpr(
        "concat('key ', id) AS key"
    )
    cascade = bloom.build_cascade(
        universe_df.where("endswith(key, '7')"), universe_df, len(keys)
    )
    is_member = [key.endswith("7") for key in keys]
    assert cascade.levels[0].may_hold(pa.array(keys)).sum() > sum(is_member)
    assert cascade.holds(pa.array(keys)).tolist() == is_member
    assert len(cascade.levels) > 2
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * sum(is_member)


def test_empty_tables(spark):
    rules_df = make_df(spark, queries.URL_RULES, RULES_SCHEMA)
    pages_df = make_df(spark, [(1, "x://a/b")], PAGES_SCHEMA)
    assert (
        collect_sorted(urls.apply_url_rules(make_df(spark, [], PAGES_SCHEMA), rules_df))
        == []
    )
    default_verdicts_df = urls.apply_url_rules(
        pages_df, make_df(spark, [], RULES_SCHEMA)
    )
    assert collect_sorted(default_verdicts_df) == [(1, "a", "/b", None, "allow")]
