import random
import re

import duckdb
import pyarrow as pa

from streamgauge.llm import queries, settings
from streamgauge.llm.url_filter import ALLOW, BLOCK, Automaton, Rule, apply_url_rules
from tests.llm.building import with_conflicting_columns


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")


def matches_url_pattern(pattern: str, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return "".join(
            {"*": ".*", "?": "."}.get(character, re.escape(character))
            for character in glob
        )

    rule_host, slash, rule_path = pattern.partition("/")
    return bool(
        re.fullmatch(rf"(.*\.)?{glob_to_regex(rule_host)}", host)
        and re.match(glob_to_regex(slash + rule_path), path)
    )


def test_glob_rules_match_reference_regex(spark):
    rng = random.Random(0)

    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    patterns = sorted(
        {
            generate_string("aabé.*?", 2, 5)
            + rng.choice(["", "/" + generate_string("aabé/*?", 0, 5)])
            for _ in range(150)
        }
    )
    rules = [Rule(rng.choice([ALLOW, BLOCK]), pattern) for pattern in patterns]
    assert Automaton(rules).words > 10
    urls = [
        f"http://{generate_string('abé.', 0, 7)}{rng.choice(['', '/' + generate_string('abé/', 0, 7)])}"
        for _ in range(1_500)
    ]
    result = apply_url_rules(pages(spark, urls), rules, default=BLOCK).collect()
    for row in result:
        matching_rules = (
            rule
            for rule in rules
            if matches_url_pattern(rule.pattern, row.host, row.path)
        )
        best_rule = min(
            matching_rules,
            key=lambda rule: (-len(rule.pattern), rule.verdict == ALLOW, rule.pattern),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best_rule.pattern, best_rule.verdict) if best_rule else (None, BLOCK)
        )
    assert len({row.rule for row in result}) > 40


def test_long_urls_match_same_rules_regardless_of_batch_size():
    rng = random.Random(1)
    automaton = Automaton(
        [
            Rule(BLOCK, f"net/*{''.join(rng.choices('abc?', k=size))}")
            for size in range(3, 40)
        ]
    )
    urls = [
        f".net//{''.join(rng.choices('abc', k=size))}" for size in range(0, 2_000, 40)
    ]
    unbatched_matches = [automaton.first_fit(pa.array([url]))[0] for url in urls]
    assert automaton.words > 10 and len(set(unbatched_matches)) > 5
    assert list(automaton.first_fit(pa.array(urls))) == unbatched_matches
    assert list(automaton.first_fit(pa.array(urls * 20))) == unbatched_matches * 20


def test_handles_edge_case_urls(spark):
    long_host = "a." * 100_000 + "net"
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/1": ("", "", None, ALLOW),
        "HTTP://WWW.Example.COM/en/?a=/b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/en/x://y": (
            "example.com",
            "/en/x://y",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://É.org/a.net/fr/\n": ("É.org", "/a.net/fr/\n", None, ALLOW),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        f"ftp://{long_host}/es/": (long_host, "/es/", "net/es/", BLOCK),
    }
    result = apply_url_rules(
        with_conflicting_columns(pages(spark, [*expected, *expected])),
        settings.URL_RULES,
    ).collect()
    assert len(result) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in result
    )


def test_handles_tied_rules_and_empty_inputs(spark):
    page_df = pages(spark, ["http://a.b/c"])
    assert (
        apply_url_rules(page_df, [Rule(ALLOW, "a.b/?"), Rule(BLOCK, "a.b/c")])
        .first()
        .verdict
        == BLOCK
    )
    assert apply_url_rules(page_df, []).first()[-2:] == (None, ALLOW)
    assert apply_url_rules(pages(spark, []), settings.URL_RULES).collect() == []


def test_url_verdicts_match_sql_on_sample_data(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(queries.url_verdicts(spark, sample_data).collect()) == sorted(
        expected
    )
