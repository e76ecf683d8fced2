import re
from random import Random

import pyarrow.parquet as pq
import pytest

from keepstep.llm import queries
from keepstep.llm.urls import TemplateSettings, UrlRule, filter_urls
from tests.llm.corpus import to_multiset, create_df

COLUMNS = "page_id url is_bad"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http:///es/",
        "http://org",
        "http://org/",
        "x://a.org?q=/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://É.example.org/en/12",
    ),
    *(
        "http://example.org:80/es/",
        "http://a.com/de",
        "http://a.com/de/#x",
        "http://a.com#/fr/",
        "a?u=b://c.com/fr/",
    ),
    *(
        "http://a.com/fr/\nx",
        "http://a.net/" + "deep/" * 20_000,
        "http://a.net/" + "9" * 100_000,
        "http://a.net//",
    ),
]


def brute_force(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_url_rules_match_brute_force(spark, sample_folder, tmp_path):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    ]
    rows += [(None, url, None) for url in EDGE_CASE_URLS] + rows[:3]
    create_df(spark, "page_id url html", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert result_df.schema.simpleString().startswith(
        "struct<page_id:bigint,host:string,path:string,rule:string,verdict:string"
    )
    actual = result_df.collect()
    assert {row.verdict for row in actual} == {"allow", "block"}
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in actual
    ) == to_multiset((page_id, *brute_force(url)) for page_id, url, _ in rows)


def test_templates_classify_unlabeled_urls(spark):
    rng = Random(13)
    sections = {
        "shop.net/news/{}": ("/*/{number}", 0.1),
        "shop.net/blog/{}": ("/*/{number}", 0.1),
        "shop.net/help/{}": ("/*/{number}", 0.1),
        "shop.net/tag/word{}x/feed.xml": ("/tag/*/feed.xml", 0.95),
        "other.net/tag/word{}x/feed.xml": ("/tag/*/feed.xml", 0.05),
        "users.net/name{}x/posts": ("/*/posts", 0.05),
        "users.net/name{}x/login": ("/*/login", 0.95),
    }
    rows, expected = [], {}
    for pattern, (template, bad_rate) in sections.items():
        for index in range(100):
            is_bad = rng.random() < bad_rate if index % 4 else None
            expected[len(rows)] = (template, "block" if bad_rate > 0.5 else "allow")
            rows.append((len(rows), "https://" + pattern.format(index), is_bad))
    actual = filter_urls(create_df(spark, COLUMNS, rows)).collect()
    assert {row.page_id: (row.template, row.verdict) for row in actual} == expected


@pytest.mark.parametrize("depth", [6, 500])
def test_templates_distinguish_path_branches_at_any_depth(spark, depth):
    prefix = "/deep" * depth
    sections = {"news": "*", "blog": "*", "help": "*", "tag": "tag"}
    rows, expected = [], {}
    for section, branch in sections.items():
        is_bad = section == "tag"
        page = "feed.xml" if is_bad else "index.html"
        for index in range(40):
            expected[len(rows)] = (
                f"{prefix}/{branch}/{{number}}/{page}",
                "block" if is_bad else "allow",
            )
            rows.append(
                (
                    len(rows),
                    f"https://a.net{prefix}/{section}/{index}/{page}",
                    is_bad if index % 4 else None,
                )
            )
    actual = filter_urls(create_df(spark, COLUMNS, rows)).collect()
    assert {row.page_id: (row.template, row.verdict) for row in actual} == expected


def test_single_bad_label_does_not_block_and_rule_overrides_template(spark):
    rows = [(page_id, f"http://good.net/{page_id}", False) for page_id in range(50)]
    rows += [(page_id, f"http://spam.net/{page_id}", True) for page_id in range(50, 80)]
    rows += [(99, "http://new.net/a/b/c/d", True)]
    result_df = filter_urls(
        create_df(spark, COLUMNS, rows),
        [UrlRule("allow", "spam.net", "/79")],
        TemplateSettings(max_depth=2),
    )
    assert {
        row.page_id for row in result_df.where("verdict = 'block'").collect()
    } == set(range(50, 79))
    assert result_df.where("page_id = 99").first().template.count("/") == 3


def test_allows_urls_without_labels_and_handles_empty_input(spark):
    assert (
        filter_urls(create_df(spark, COLUMNS, [(1, "http://a.net/x", None)]))
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(create_df(spark, COLUMNS, []), queries.URL_RULES).collect() == []
