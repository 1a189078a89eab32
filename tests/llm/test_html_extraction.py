"""Test wrapper inference and main text extraction on synthetic sites with known articles."""

import html
import re
from difflib import SequenceMatcher
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiscope.llm import html_extraction, jobs
from civiscope.llm.common_runs import find_common_runs
from civiscope.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
    read_wrapper,
)
from civiscope.llm.wrappers import generalise, build_page_wrapper
from tests.llm.corpora import make_dataframe, prose, read, sort_rows, generate_words

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head>
        <body><header><h2>{noise}</h2></header><nav><ul>{links}</ul></nav>
        <div id="cookieBanner">We use cookies</div>
        <main class="has-sidebar"><article><header><h1>{title}</h1></header>{paragraphs}
        <div class="ad-slot">{noise}</div><script>write("</article>")</script></article>
        <section id="comments">{comments}</section></main><aside>{noise}</aside>
        <form><label>{noise}</label></form><footer>{noise}</footer></body></html>""",
    "nameless": """<div class="a">The Daily Example</div><div class="b"><ul>{links}</ul></div>
        <div class="c"><div class="d"><h1>{title}</h1>{paragraphs}
        <div class="e">Tell your friends about us</div></div>
        <div class="f"><h3>Most read</h3><ul>{links}</ul></div><div class="g">{comments}</div></div>
        <div class="h">{noise}</div>""",
    "tables": """<table><tr><td class=l><ul>{links}</ul><td class=m><h1>{title}</h1>{paragraphs}
        <tr><td class=n>All rights reserved</table>""",
    "one-form": """<form id="page"><nav>{links}</nav><div><h1>{title}</h1>
        <div class="story">{paragraphs}</div></div></form>""",
}


def make_page(site: str, page_id: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected article text."""
    title = prose(f"{site}{page_id}", 6)
    menu = generate_words(page_id, 3 + page_id % 3)
    paragraphs = [prose(f"{site}{page_id}/{n}", 36) for n in range(1 + page_id % 4)]
    comment = '<div class="i"><div class="j">{}</div><p>{}</p></div>'
    page = TEMPLATES[site].format(
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(f'<li><a href="/{word}">{word}</a>' for word in menu),
        comments="".join(
            comment.format(n, prose(f"{page_id}:{n}", 40)) for n in range(page_id % 7)
        ),
        noise=prose(-page_id, 8),
    )
    return page, "\n".join([title, *paragraphs])


def make_slug(number: int) -> str:
    """Encode a number as a unique, letters-only slug."""
    return "x" + "".join("bcdfghjklm"[int(digit)] for digit in str(number))


def learn_wrapper(*pages: str):
    wrapper, *others = (build_page_wrapper(page)[0] for page in pages)
    for other in others:
        generalise(wrapper, other)
    return wrapper


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (
            ["<h1>a</h1><p>b</p>", "<h1>a</h1><p>c</p>"],
            "<h1>#constant</h1><p>#slot</p>",
        ),
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "(<h1>#constant</h1>)?<p>#slot</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</li>)+</ul>"),
        (["<ul></ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>#slot</li>)*</ul>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dd>e<dt>f<dd>g"],
            "(<dt>#slot</dt>(<dd>#slot</dd>)+)+",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    assert (
        str(learn_wrapper(*pages)) == str(learn_wrapper(*reversed(pages))) == expression
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n<b>b</b>c&nbsp;&amp;lt; &#233;&euro; </p>", "a bc &lt; é€"),
        ("<P title='1>0'>a<BR/>b<!-- <p>c --><p>1 < 2", "a\nb\n1 < 2"),
        ("<article><p>a<ul><li>b<li>c</ul>d</div></article>e", "a\nb\nc\nd"),
        ('<article><p><a href="x">a</a><p hidden>b<p>c<button>d</button>', "a\nc"),
        ("<p>a<script>never closed <p>b", "a"),
        ("<p>a <b class='cut off", "a"),
        (
            '<div class="sidebar-left"><h1>a</h1><p>bc</p><div id=ad>d</div></div>',
            "a\nbc",
        ),
        ("plain text", "plain text"),
        ("<nav>nothing else</nav>", ""),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="overlong reference"),
        pytest.param("<div>" * 5000 + "a<p>b", "a\nb", id="very deep"),
        pytest.param(
            "<h2>a<p>b</h2>" * 20_000, "\n".join("ab" * 20_000), id="very long"
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page, read_wrapper(None))
        == extract_page_text(page, learn_wrapper(page, page))
        == text
    )


def test_removes_unlabelled_boilerplate_only_when_wrapper_has_enough_pages():
    template = (
        "<article><h1>Diary</h1><p>Day {}</p><div>Tell your friends</div></article>"
    )
    pages = [template.format(day) for day in range(5)]
    assert extract_page_text(pages[0], learn_wrapper(*pages)) == "Diary\nDay 0"
    assert (
        extract_page_text(pages[0], learn_wrapper(*pages[:4]))
        == "Diary\nDay 0\nTell your friends"
    )


def test_removes_boilerplate_from_deeply_nested_pages(spark):
    body = (
        "<nav>Home{}</nav><p>Day {}</p><aside>Ad {}</aside><h4>Tell your friends</h4>"
    )
    pages = ["<div>" * 5000 + body.format("<div>" * 100, day, day) for day in range(5)]
    rows = [(day, "http://a.example/", page) for day, page in enumerate(pages)]
    actual = (
        extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert dict(actual) == {day: f"Day {day}" for day in range(5)}


def test_removes_boilerplate_among_thousands_of_siblings():
    # Derive tags from the Thue-Morse sequence so there are no tandem repeats to collapse.
    parities = [number.bit_count() % 2 for number in range(3001)]
    tags = [
        ("h2", "h3", "h4")[1 + curr - prev]
        for prev, curr in zip(parities, parities[1:])
    ]

    def render_page(day: int) -> str:
        texts = ["Tell your friends" if tag == "h4" else f"Day {day}" for tag in tags]
        blocks = "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts))
        return f"<article>{'<p>Today</p>' if day == 0 else ''}{blocks}</article>"

    actual = extract_page_text(
        render_page(1), learn_wrapper(*map(render_page, range(5)))
    )
    assert actual.split("\n") == ["Day 1" for tag in tags if tag != "h4"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=40), st.text("abce", max_size=40))
def test_find_common_runs_matches_difflib(left, right):
    expected = SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()[
        :-1
    ]
    assert find_common_runs(list(left), list(right)) == expected


tag_soup = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h2> </h2> <td> <br> <b> x y".split()),
    max_size=30,
).map(" ".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(tag_soup, min_size=1, max_size=4))
def test_preserves_article_text_and_order_in_malformed_html(bodies):
    pages = [f"<article>{body}</article>" for body in bodies]
    wrapper = learn_wrapper(*pages)
    for page in pages:
        assert extract_page_text(page, wrapper).split() == re.findall("[xy]", page)


def test_extraction_handles_multiple_sites_and_edge_cases(
    spark, each_join, tiny_arrow_batches
):
    cases = [
        (f"https://{site}.example/{page_id}", *make_page(site, page_id))
        for site in TEMPLATES
        for page_id in range(1, 15)
    ]
    cases += [("http://user@NAMELESS.example:8080?q", *make_page("nameless", 20))]
    cases += [("https://copies.example/", *make_page("semantic", 4))] * 12
    cases += [
        (None, *make_page("semantic", 3)),
        ("::", "", ""),
        ("//tables.example", None, ""),
    ]
    rows = [(None, url, page) for url, page, _ in cases]
    with patch.object(html_extraction, "_HOSTS_IN_MEMORY", 2):
        actual = extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA)).collect()
    assert sort_rows(row[1:] for row in actual) == sort_rows(cases)


def test_merges_all_host_pages_into_one_bounded_wrapper(spark):
    class_names = [
        "".join(word for word in generate_words(seed, 5) if word.isascii())
        for seed in range(300)
    ]
    rows = [
        (0, "http://a.example/", f'<div class="x{name}">text</div>')
        for name in class_names
    ]
    (wrapper_row,) = infer_wrappers(make_dataframe(spark, rows, PAGE_SCHEMA)).collect()
    wrapper = read_wrapper(wrapper_row.wrapper)
    assert (wrapper_row.host, wrapper.pages) == ("a.example", 300)
    assert len(list(wrapper.walk())) < 45
    assert extract_page_text('<div class="unseen">text</div>', wrapper) == "text"


@pytest.mark.parametrize("pages_per_name", [1, 2])
def test_removes_boilerplate_first_seen_after_many_distinct_ids(
    spark, each_join, pages_per_name
):
    cases = []
    for page_id in range(300):
        slugs = [
            make_slug(page_id // pages_per_name * 10 + offset) for offset in range(10)
        ]
        headings = "".join(f'<h2 id="{slug}">{slug} {page_id}</h2>' for slug in slugs)
        cases.append(
            (
                f"<main>{headings}</main>",
                "\n".join(f"{slug} {page_id}" for slug in slugs),
            )
        )
    late_template = '<article><h2 id="{}">Day {}</h2><div class="end">Tell your friends</div></article>'
    cases += [
        (late_template.format(make_slug(9000 + day), day), f"Day {day}")
        for day in range(5)
    ]
    rows = [
        (page_id, "http://a.example/", page) for page_id, (page, _) in enumerate(cases)
    ]
    pages_df = (
        make_dataframe(spark, rows, PAGE_SCHEMA)
        .coalesce(1)
        .sortWithinPartitions("page_id")
    )
    actual = (
        extract_main_text(pages_df.localCheckpoint()).select("html", "text").collect()
    )
    assert sort_rows(actual) == sort_rows(cases)


def test_job_extracts_article_text(spark, medium_dir):
    expected = []
    for page in read(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(jobs.main_texts(spark, medium_dir).collect()) == sort_rows(
        expected
    )
