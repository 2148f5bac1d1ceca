"""Tests for main text extraction and URL filtering on synthetic sites and the sample pages."""

import html
import random
import re

import pytest

from shoptrail.llm import queries, queries_sql, tables
from shoptrail.llm.site_templates import extract_main_text
from shoptrail.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpus import (
    generate_words,
    run_sql,
    sample_data_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic pages, some deliberately malformed, mapped to their expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text\n&amp; &lt;more&gt; &#233;&nbsp;&bogus;": "just text & <more> é &bogus;",
    "<p>un<b>bro</b>ken<br>line<p>next</i></p>last<li>a<li>b<td>c": "unbroken line next last a b c",
    "<title>T</title><script>'</p>'</script><style>p{}</style>"
    "<!-- c -->a<![x]><p hidden>no<p>b": "a b",
    "a<nav>menu</nav>b<form>find</form>c<aside>side</aside><footer>end": "a b c",
    "<header><h1>Site</h1></header>out<article><header><h1>Title</h1></header><p>Body text</p>"
    "<div class='ad-slot'>Buy</div><section id=userComments><article>First!</article></section>"
    "<p class=loaded>More</p></article><div role=complementary>Links</div>": "Title Body text More",
    "<form><div class='with-sidebar'><h1>Title</h1>A long text"
    "<div class=sidebar>x</div></div>": "Title A long text",
    "<b>" * 30_000 + "deep" + "</i>" * 30_000: "deep",
    "<p>word " * 30_000: " ".join(["word"] * 30_000),
    "cut <a href='": "cut",
}


def extract_page_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    rows = collect_sorted_rows(
        extract_main_text(
            with_conflicting_columns(pages_df, "host text counts n_chars")
        )
    )
    assert [row[1] for row in rows] == [url for url, _ in pages]
    assert all(len(text) == n_chars for _, _, text, n_chars, _ in rows)
    return [row[2] for row in rows]


def make_paragraph(seed: int) -> str:
    return " ".join(generate_words(12, seed))


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_sample_rows("pages", "sf0.1")
    ]
    actual_df = queries.page_texts(spark, sample_data_dir("sf0.1")).select(
        "page_id", "text"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_extraction_falls_back_to_markup_without_site_template(spark):
    assert extract_page_texts(
        spark, [(None, page) for page in SINGLE_PAGE_CASES]
    ) == list(SINGLE_PAGE_CASES.values())
    assert extract_page_texts(spark, []) == []


@pytest.mark.parametrize("lookup_bytes", [0, tables.LOOKUP_BYTES])
def test_removes_unmarked_boilerplate_per_host_and_keeps_duplicate_articles(
    spark, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(tables, "LOOKUP_BYTES", lookup_bytes)

    def make_page(page_number: int, body: str) -> str:
        return (
            f"<div><a href='/{page_number}'>Home</a> <a>About</a></div><div>{body}</div>"
            f"<div>Offer {page_number % 4}</div><p>All rights reserved</p>"
        )

    quotes = ["<p>A much quoted line</p>", "", ""]
    cases = [
        (
            "a.test",
            make_page(n, f"<p><b>So</b> {make_paragraph(n)}</p>{quotes[n % 3]}"),
            f"So {make_paragraph(n)} {quotes[n % 3][3:-4]}".strip(),
        )
        for n in range(24)
    ]
    cases += [
        (
            "a.test",
            make_page(0, f"<div>{make_paragraph(50)}</div>"),
            f"{make_paragraph(50)} Offer 0",
        )
    ] * 3
    cases += [
        (
            "b.test",
            make_page(0, "Alone"),
            "Home About Alone Offer 0 All rights reserved",
        )
    ]
    cases += [
        (
            "c.test",
            f"<article><p>{make_paragraph(n)}<p>Follow us</article>",
            make_paragraph(n),
        )
        for n in range(9)
    ]
    cases += [
        ("d.test", f"<article><p>{make_paragraph(0)}</article>", make_paragraph(0))
    ] * 9
    assert extract_page_texts(
        spark, [(f"http://{host}/", page) for host, page, _ in cases]
    ) == [text for *_, text in cases]


def test_sample_url_verdicts_match_sql_without_python_udfs(spark):
    verdicts_df = queries.url_verdicts(spark, sample_data_dir())
    assert_same_rows(verdicts_df, run_sql(queries_sql.URL_VERDICTS, sample_data_dir()))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_classify_urls_handles_edge_cases_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://É.WWW.Example.ORG/en/12?a=/es/": (
            "É.www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/#x": ("example.org", "/ES/", "org/", "allow"),
        "http://a.com?to=http://b.com/de/": ("a.com", "", None, "allow"),
        "://"
        + "a." * 20_000
        + "com/de/\n": ("a." * 20_000 + "com", "/de/\n", "com/de/", "block"),
    }
    urls_df = make_df(
        spark, [*enumerate(cases), (0, None)], "page_id BIGINT, url STRING"
    )
    rules = create_rule_table(spark, queries.URL_RULES)
    verdicts_df = classify_urls(
        with_conflicting_columns(urls_df, "host path rule verdict prefix"), rules
    )
    assert [row[1:] for row in collect_sorted_rows(verdicts_df)] == list(cases.values())
    assert classify_urls(urls_df.limit(0), rules).isEmpty()
    assert {
        row[3:]
        for row in collect_sorted_rows(
            classify_urls(urls_df, create_rule_table(spark, []), "block")
        )
    } == {(None, "block")}


@pytest.mark.parametrize("lookup_bytes", [0, tables.LOOKUP_BYTES])
def test_classify_urls_matches_brute_force_with_prefix_collisions_and_tied_rules(
    spark, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(tables, "LOOKUP_BYTES", lookup_bytes)
    rng = random.Random(0)

    def generate_host_and_path(min_length: int) -> tuple[str, str]:
        labels, letters = (
            rng.choices("abcd", k=rng.randint(min_length, 4)) for _ in range(2)
        )
        return ".".join(labels), "/" + "".join(letters)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(1)) for _ in range(500)
    ]
    urls = [generate_host_and_path(2) for _ in range(500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append(max(matching_rules)[2:] if matching_rules else (None, "allow"))
    rules = make_df(
        spark,
        [*rules, (None, "a", "/"), ("block", None, "/")],
        "verdict STRING, host STRING, path STRING",
    )
    urls_df = make_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in urls),
        "page_id BIGINT, url STRING",
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(classify_urls(urls_df, rules, prefix_bytes=1))
    ] == expected
