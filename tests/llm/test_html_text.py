"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshelf.llm.html_blocks import Node
from tallyshelf.llm.html_text import (
    composite_density,
    extract_main_text,
    parse_main_text,
)
from tallyshelf.llm.queries import page_texts
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import read_rows, rows

PARAGRAPHS = [
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(40, 3),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(3, i)}</a>' for i in range(12))
ASIDE = generate_text(200, 4)
LAYOUTS = {
    "nothing declared": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div><div><a>Legal</a> 2025</div>",
    "headline apart": f"<div><ul>{LINKS}</ul></div><h1>Title</h1><div>{BODY}</div><div><a>Top</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td><a>Home</a></table>",
    "long comments": f'<article><h1>Title</h1>{BODY}</article><div id="userComments"><article>{ASIDE}</article></div>',
    "furniture inside": f'<article><header><h1>Title</h1></header><p class="ad x">{ASIDE}</p>{BODY}<form>Mail</form>',
    "declared wrapper": f'<form><div class="has-sidebar"><main><h1>Title</h1>{BODY}</main><aside>{ASIDE}</aside>',
    "site heading": f"<header><h1>Site</h1></header><p hidden>{ASIDE}<main><h1>Title</h1>{BODY}</main>",
    "sections": f"<article><h1>Title</h1>{BODY.replace('<p>', '<section><p>').replace('</p>', '</section>')}</article>",
    "bare notices": f"<div>{generate_text(25, 5)}</div><div><h1>Title</h1>{BODY}</div><div><p>{generate_text(15, 6)}</p></div>",
    "bare comments": f"<div><h1>Title</h1>{BODY}</div><div><div><a>Reader</a><p>{generate_text(70, 7)}</p></div></div>",
    "unnamed column": f'<div class="c1"><p>{generate_text(70, 7)}</p></div><div class="c2"><h1>Title</h1>{BODY}</div>',
    "notices around": f"<div>{generate_text(70, 7)}</div><h1>Title</h1><div>{BODY}</div><div>{generate_text(20, 6)}</div>",
    "menu inside": f"<article><h1>Title</h1><ul>{LINKS}</ul>{BODY}</article>",
    "nested comment": f"<article><h1>Title</h1>{BODY}<article><p>{ASIDE}</p></article></article>",
    "comment beside": f"<article><h1>Title</h1>{BODY}</article><article><p>{ASIDE}</p></article>",
    "inline advert": f'<article><h1>Title<span class="ad-slot">Buy</span></h1>{BODY}</article>',
    "two parts": "<div><h1>Title</h1><p>{}<p>{}</div><div>Buy now</div><div><p>{}<p>{}</div>".format(
        *PARAGRAPHS
    ),
    "lead apart": '<div><div class="a"><h1>Title</h1><p>{}</div><div class="b"><p>{}<p>{}<p>{}'.format(
        *PARAGRAPHS
    ),
    "boxed middle": "<div><h1>Title</h1><div><p>{}<p>{}<p>{}</div><p>{}</div><div>2025</div>".format(
        *PARAGRAPHS
    ),
}


def extract_article_text(markup):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_page_texts_query_extracts_article_text(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, medium_dir)) == sorted(expected)


def test_extracts_article_without_semantic_tags_or_classes(medium_dir):
    def strip_semantic_markup(markup):
        return re.sub(
            ' class="[^"]*"',
            "",
            re.sub(r"<(/?)(?:article|nav|footer)\b", r"<\1div", markup),
        )

    pages = [page["html"] for page in read_rows(medium_dir, "pages")]
    assert sum(
        parse_main_text(strip_semantic_markup(page)) == extract_article_text(page)
        for page in pages
    ) >= 0.98 * len(pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n") == ["Title", *PARAGRAPHS]


def test_density_threshold_keeps_second_dense_block_and_drops_links():
    page = f"<div>{BODY}</div><div><ul>{LINKS}</ul></div><div><p>{ASIDE[:300].strip()}</p></div>"
    assert parse_main_text(page).split("\n") == [*PARAGRAPHS, ASIDE[:300].strip()]


def test_composite_density_matches_manual_calculation():
    node = Node("div", None, chars=100, link_chars=20, tags=4, link_tags=2)
    assert composite_density(node, 0.1) == pytest.approx(
        25 * math.log(10) / math.log(math.log(25 + 10 + math.e))
    )


def test_handles_character_references_whitespace_and_inline_markup():
    page = (
        "<p> a&amp;b &#x41;&lt;p&gt;\n <b>bo</b>ld <a>link</a><script>x='</p>'</script><!-- c --> &#"
        + "9" * 5000
    )
    assert parse_main_text(page) == "a&b A<p> bold link \N{REPLACEMENT CHARACTER}"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> <![ <!-- < & x".split()
        )
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_parses_malformed_markup_without_blank_lines(fragments):
    assert "\n\n" not in parse_main_text("".join(fragments))


def test_handles_edge_case_pages_and_empty_input(frame):
    long_text = generate_text(100_000)
    cases = {None: "", "": "", f"<ul>{LINKS}": "", "bare": "bare"}
    cases |= {"<div>" * 20_000 + "deep": "deep", f"<p>{long_text}": long_text}
    pages_df = with_conflicting_columns(
        frame([(page, "old") for page in 2 * list(cases)], "html string, text string")
    )
    expected = 2 * [(text, len(text)) for text in cases.values()]
    assert rows(extract_main_text(pages_df), "text", "n_chars") == sorted(expected)
    assert extract_main_text(frame([], "html string")).isEmpty()
