"""Tests for HTML main-text extraction by wrapper induction. Pages built here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetsight.llm import queries
from fleetsight.llm.html_extraction import (
    extract_main_text,
    extract_host_texts,
    simple_tree_matching,
)
from fleetsight.llm.html_tree import Element, Node
from tests.llm.corpus import (
    collect_by_id,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside></article>
        <section id=comments><article><p>{comment}</article></section></main>
        <footer>Bye</footer>""",
    "opaque": """<div class=a1>{menu}</div><div class=a2>We use biscuits</div><div class=a3>
        <div class=b1><h1>{title}</h1>{body}<p>Tell your friends</p>
        <div class=c1>{advert}</div></div><div class=b2>
        <div class=c2><p>{comment}</div><div class=c2><p>{comment}</div></div></div>""",
    "nameless": """<div><div>{menu}</div><div><h1>{title}</h1><div>{body}</div></div>
        <div><p>{advert}</p></div></div><div>All rights reserved</div>""",
    "table": """<form><table><tr><td colspan=2>Welcome<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{advert}<td><select><option>{comment}</select></table></form>""",
    "misnamed": """<body class=has-sidebar><div class="page with-sidebar">
        <div class=sidebar>{comment}</div>
        <div id=post-{number}><h1>{title}</h1>{body}</div></div>""",
    "discussed": """<div class=x><div class=x-header><h1>{title}</h1></div>{body}<div class=y>
        <div class=z><b>Ann</b><p>{comment}</div>
        <div class=z><b>Bo</b><p>{comment}</div></div></div>""",
    "flat": "<p>Welcome back</p><h1>{title}</h1>{body}<ul><li>{menu}</ul><p>Made by hand</p>",
}

TREE_STRATEGY = st.recursive(
    st.builds(Node, st.sampled_from("ab").map(Element), st.just([])),
    lambda trees: st.builds(
        Node, st.sampled_from("ab").map(Element), st.lists(trees, max_size=5)
    ),
)


def reference_tree_matching(left: Node, right: Node) -> int:
    if left.element != right.element:
        return 0
    dp = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
    for i, left_child in enumerate(left.children):
        for j, right_child in enumerate(right.children):
            match_score = dp[i][j] + reference_tree_matching(left_child, right_child)
            dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_score)
    return dp[-1][-1] + 1


@given(st.lists(TREE_STRATEGY, max_size=5), st.lists(TREE_STRATEGY, max_size=5))
def test_tree_matching_equals_reference_implementation(left_children, right_children):
    left = Node(Element("root"), left_children)
    right = Node(Element("root"), right_children)
    assert simple_tree_matching(left, right)[0] == reference_tree_matching(left, right)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    articles = [
        [generate_random_text((n, k), 5 if k == 0 else 40) for k in range(2 + n % 4)]
        for n in range(12)
    ]
    pages = [
        LAYOUTS[layout].format(
            number=n,
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            menu=f"<a href='/'>Home</a> <a href='/{n}'>{generate_random_text(n, 2)}</a>",
            advert=generate_random_text(("advert", n % 3), 10),
            comment=generate_random_text(("comment", n), 12),
        )
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    assert extract_host_texts(pages) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p>a &amp;lt; <b>b</b>c&#33;\n\t d<br>e", "a &lt; bc! d\ne"),
        (
            "<p title='a>b'>1 < 2<script>if (a<b) '</p>'</script><!-- <p>no --> ok",
            "1 < 2 ok",
        ),
        (
            "<title>no</title><p hidden>no<p>yes<button><span>no</span></button>!",
            "yes!",
        ),
        ("<div><button>never closed</div></span></div>plain<p class=", "plain"),
        ("<ul><li>one<ul><li>two</ul><li>three</ul>", "one\ntwo\nthree"),
        (
            "<div><p id=ab>short<p id=cd>much, much longer</div>",
            "short\nmuch, much longer",
        ),
        (
            "<h1>a</h1><table><tr><td>long cell<tr><td>b</table><h2>c</h2>",
            "a\nlong cell\nb\nc",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_handles_malformed_html(source, text):
    assert extract_host_texts([source]) == [text]


def test_duplicate_articles_are_not_treated_as_template():
    pages = [f"<nav>{n}</nav><div><p>{generate_random_text(1)}</div>" for n in range(9)]
    assert extract_host_texts(pages) == [generate_random_text(1)] * 9


def test_near_duplicates_keep_shared_headlines():
    pages = [
        f"<article><h1>Story {n % 2}</h1><p>{generate_random_text(n)}</article>"
        for n in range(12)
    ]
    assert extract_host_texts(pages) == [
        f"Story {n % 2}\n{generate_random_text(n)}" for n in range(12)
    ]


def test_extracts_articles_from_sample(spark, large_sample_dir):
    actual = collect_by_id(queries.page_texts(spark, large_sample_dir), "page_id")
    for page in sample(large_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual.pop(page["page_id"]).values())[1:] == (
            page["url"],
            text,
            len(text),
        )
    assert not actual


def test_edge_case_rows(spark):
    lines = [generate_random_text(n, 5) for n in range(20_000)]
    long_html = "".join(f"<div>{line}</div>" for line in lines)
    rows = [
        (None, None, "<p>a"),
        (1, "x", None),
        (2, "://h", long_html),
        *[(3, "://h", "b")] * 2,
    ]
    result_df = extract_main_text(
        add_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), cohort_pages=2
    )
    texts = [row.text for row in result_df.orderBy("page_id").collect()]
    assert texts == ["a", "", "\n".join(lines), "b", "b"]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_decodes_character_references_of_any_length():
    # Synthetic markup, deliberately malformed.
    page = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0; &#1114109;"
    assert extract_host_texts([page]) == ["A \ufffd \ufffd \U0010fffd"]
