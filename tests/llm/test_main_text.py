"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carespine.llm.alignment import lcs_indices
from carespine.llm.html_lines import extract_text_lines
from carespine.llm.jobs import page_texts, read_corpus_table
from tests.llm.tables import assert_same_rows
from tests.support.compare import to_sorted_rows
from tests.support.sessions import configured, measure_max_task_share


def make_non_semantic_page(*article_lines):
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = ["Home | News", "We use cookies", *article_lines, "Imprint"]
    return "".join(f"<div>{line}</div>" for line in lines)


def collect_page_texts(spark, data_dir):
    return [row[2] for row in to_sorted_rows(page_texts(spark, data_dir))]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in to_sorted_rows(
        read_corpus_table(spark, sample_dir, "pages")
    ):
        article = re.search("(?s)<article>.*</article>", page)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)


def test_diffing_removes_host_boilerplate_without_semantic_markup(spark, folder):
    articles = [
        ["One", "Imprint"],
        ["Two", "Shared by chance"],
        ["Three", "Shared by chance"],
    ]
    articles += [["Copied"], ["Copied"]]
    pages = [
        (n, f"http://A.test/news/{n}", make_non_semantic_page(*lines))
        for n, lines in enumerate(articles)
    ]
    pages.append((9, "http://a.test.other/news/1", make_non_semantic_page("Alone")))
    single_page_text = "Home | News We use cookies Alone Imprint"
    assert collect_page_texts(spark, folder(pages=pages)) == [
        *map(" ".join, articles),
        single_page_text,
    ]


def test_large_host_avoids_skew_and_output_is_independent_of_partitioning(
    spark, folder
):
    pages = [
        (
            n,
            f"https://big.test/{n % 40}/{n}",
            make_non_semantic_page(f"Section {n % 40}", f"Story {n}"),
        )
        for n in range(200)
    ]
    data_dir = folder(pages=pages)
    for partitions in ("4", "67"):
        with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
            assert collect_page_texts(spark, data_dir) == [
                f"Story {n}" for n in range(200)
            ]
    assert measure_max_task_share(page_texts(spark, data_dir)) < 0.4


def test_removes_page_specific_boilerplate_by_markup(spark, folder):
    template = """<html><head><title>Tab {n}</title></head><body class="sidebar-left">
        <header>Site {n}</header><main><article><header><h1>Title {n}</h1></header>
        <p>The whole story, number <b>{n}</b>, at length.<p>Share this<div class="top-ad">Buy {n}
        </div><p>End {n}</article><section id="comments"><article>First {n}!</article></section>
        </main><aside>More {n}</aside><form>Name {n}</form><p hidden>Secret {n}"""
    pages = [(n, f"http://a.test/{n}", template.format(n=n)) for n in range(4)]
    expected = [
        f"Title {n} The whole story, number {n}, at length. End {n}" for n in range(4)
    ]
    assert collect_page_texts(spark, folder(pages=pages)) == expected


def test_falls_back_to_headline_container_without_semantic_markup(spark, folder):
    page = """<div>Offer {n}</div><div><div><h1>Title {n}</h1><p>By {n}</div><div><p>{story}</div>
        </div><div><p>Remark {n}</div>"""
    stories = [f"The story, number {n}, at some length." for n in range(2)]
    pages = [
        (n, f"http://a.test/{n}", page.format(n=n, story=stories[n])) for n in range(2)
    ]
    expected = [f"Title {n} By {n} {stories[n]}" for n in range(2)]
    assert collect_page_texts(spark, folder(pages=pages)) == expected


def test_preserves_text_shared_by_article_versions(spark, folder):
    page = "<article><p>The same long paragraph in each version.<p>v{}</article>"
    pages = [(n, f"http://a.test/story?v={n}", page.format(n)) for n in range(6)]
    expected = [f"The same long paragraph in each version. v{n}" for n in range(6)]
    assert collect_page_texts(spark, folder(pages=pages)) == expected


def test_preserves_text_shared_by_versions_without_article_tag(spark, folder):
    page = "<{0}><p>The same long paragraph in each version.<p>v{1}</{0}>"
    versions = [(tag, n) for tag in ("main", "div") for n in range(6)]
    pages = [
        (page_id, f"http://{tag}.test/story?v={n}", page.format(tag, n))
        for page_id, (tag, n) in enumerate(versions)
    ]
    expected = [f"The same long paragraph in each version. v{n}" for _, n in versions]
    assert collect_page_texts(spark, folder(pages=pages)) == expected


@pytest.mark.parametrize(
    "copies, partitions", [(5, "1"), (5, "23"), (1_000, "1"), (1_000, "23")]
)
def test_duplicate_groups_are_diffed_against_other_articles(
    spark, folder, copies, partitions
):
    story = "The same long paragraph in each version."
    articles = [("exact.test/m", ["Copied"])] * copies
    articles += [(f"near.test/m?v={n}", [story, f"v{n}"]) for n in range(copies)]
    articles += [("blank.test/m", [])] * copies
    for host in ("exact", "near", "blank"):
        articles += [(f"{host}.test/{path}", [f"Story {path}"]) for path in "abyz"]
    pages = [
        (n, f"http://{url}", make_non_semantic_page(*lines) if lines else None)
        for n, (url, lines) in enumerate(articles)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert collect_page_texts(spark, folder(pages=pages)) == [
            " ".join(lines) for _, lines in articles
        ]


def test_preserves_near_duplicate_pair_and_article_inside_form(spark, folder):
    story = "A long story. " * 30
    pages = [(n, f"http://a.test/{n}", f"<p>{story}<p>v{n}") for n in range(2)]
    pages.append((2, "http://b.test/", "<form>Search<article>Story</article></form>"))
    assert collect_page_texts(spark, folder(pages=pages)) == [
        f"{story}v0",
        f"{story}v1",
        "Story",
    ]


def test_handles_edge_case_pages(spark, folder):
    lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (1, None, "<p>a"),
        (2, "http://a.test/", None),
        (3, "", ""),
        (None, "?", "𠮷"),
    ]
    pages += [(4, "http://b.test/", "<p>" + "<p>".join(lines))] * 2
    texts = ["a", "", "", "𠮷", " ".join(lines), " ".join(lines)]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_same_rows(page_texts(spark, folder(pages=pages)), expected)
    assert page_texts(spark, folder(pages=[])).isEmpty()


@pytest.mark.parametrize(
    "page, lines",
    [
        ("a <b>b</b>c<br>d\n\te", ["a bc", "d e"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2", ["<p> &amp; é😀 1 < 2"]),
        ('<SCRIPT>x = "</p>"</script >a<!-- <p>b --><style>p{}</style>c', ["ac"]),
        ("<p title='1 > 0' x=y>a</i></div>b<svg/>c", ["a", "bc"]),
        ("a<script>never closed", ["a"]),
        ('a<p title="never closed', ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_text_lines(page, lines):
    assert [line for line, _ in extract_text_lines(page)] == lines


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(left, right)
    assert all(left[index] in remaining for index in indices)
