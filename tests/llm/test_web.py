"""Tests for main-text extraction from web pages. All sites and pages are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.web.alignment import _are_similar, match_trees
from tallyhouse.llm.web.dom import parse_page, parse_layout
from tallyhouse.llm.web.wrappers import extract_main_text
from tallyhouse.operators import joins
from tests.llm.corpus import LONG_TEXT, SYLLABLES, documents, generate_text
from tests.support import assert_rows

MARKUP = "<p> </p> <div> </div> <li> <td> <h1> <svg> <b hidden> </b> <![x <!-- --> &# <a href> a <"


def line(seed: int, n_words: int = 25) -> str:
    return " ".join(generate_text(seed, n_words).split())


def generate_paragraphs(number: int) -> list[str]:
    return [line(100 * number + n) for n in range(1 + number % 4)]


def semantic_page(number: int) -> tuple[str, list[str]]:
    """Return HTML and expected text blocks for a page with semantic markup and varying sections."""
    body = [*generate_paragraphs(number), "A line that every article quotes."]
    html = f"""<!DOCTYPE html><title>Site</title><script>s = "</p><p>code"</script>
        <body class="has-sidebar"><header><h1>Site</h1><p>{line(number, 5)}</p></header>
        <nav><a href=/>{line(number, 2)}</a></nav><div id="cookieBanner">{line(number, 9)}</div>
        <form><div class="with-sidebar"><main><article>
        <header><h1>Title {number}</h1></header><h2>Summary</h2><p>{"<p>".join(body)}
        <div class="ad-slot">{line(number + 1)}</div><div class=box>Tell your friends!</div>
        <ul><li>Point {number}<li>Other <a href=/>point</a></ul>
        <section class=comments><article><p>{line(number + 2, 400)}</article></section>
        </article></main><aside>{line(number + 3)}</aside></div></form>
        <form><label>Name {number}</label></form><footer>{line(number + 4)}</footer>"""
    return html, [f"Title {number}", "Summary", *body, f"Point {number}", "Other point"]


def plain_page(number: int) -> tuple[str, list[str]]:
    """Return HTML and expected text blocks for a page built from plain divs.

    The longest text is boilerplate, which can only be detected by comparing pages.
    """
    banner = "<center>Special offer</center>" * (number % 3 == 0)
    body = "".join(f"<p>{text}</p>" for text in generate_paragraphs(number))
    html = f"""{banner}<div><a href=/>{line(number, 3)}</a></div><div><p>{line(1, 500)}</p></div>
        <div><h2>Title {number}</h2>{body}</div><div>{line(number, 4)}</div>"""
    return html, [f"Title {number}", *generate_paragraphs(number)]


def run_text_extraction(spark, rows: list[tuple]):
    pages = documents(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return extract_main_text(pages)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; <b>b</b>c&nbsp;&#233;<br>d\n\te </p>", ["a &lt; bc é d e"]),
        ("<div>a<p><b>b<p>c</div>d", ["a", "b", "c", "d"]),
        (
            "a<script>'</p>'</script>b<!-- c --><span hidden>d</span><style>e</style>",
            ["ab"],
        ),
        ("<p hidden>a<p>b<button>c</p><p>d", ["b", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"1 < 2 &#{'9' * 5000};", ["1 < 2 �"]),
    ],
    ids=[
        "references",
        "unclosed",
        "unseen",
        "unclosed unseen",
        "table",
        "deep",
        "junk",
    ],
)
def test_parse_page_extracts_text_blocks(html, expected):
    assert [block.text for block in parse_page(html)[1]] == expected


@given(st.lists(st.sampled_from(MARKUP.split(" "))).map(" ".join))
def test_layout_of_arbitrary_markup_contains_all_blocks_and_matches_itself(html):
    layout, blocks = parse_page(html)
    nodes = parse_layout(layout)
    assert all(block.node < len(nodes) for block in blocks)
    assert match_trees(nodes[0], nodes[0]) == [
        (node.number, node.number) for node in nodes
    ]


def test_match_trees_skips_inserted_element():
    left, right = (
        parse_layout(parse_page(html)[0])[0]
        for html in (
            "<div><h1>a</h1><p>b<p>c</div>",
            "<div>new</div><div><h1>a</h1><p>b</div>",
        )
    )
    assert match_trees(left, right) == [(0, 0), (1, 2), (2, 3), (3, 4)]


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_extracts_articles_with_per_host_wrappers(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    pages = [
        *(("https://large.example/", *semantic_page(n)) for n in range(300)),
        *((f"http://Plain.example:80/{n}", *plain_page(n)) for n in range(10, 22)),
        *[("https://mirror.example/", *semantic_page(1))] * 5,
        ("https://mirror.example/", *semantic_page(2)),
    ]
    assert_rows(
        run_text_extraction(
            spark, [(n, html, url) for n, (url, html, _) in enumerate(pages)]
        ),
        [(n, url, "\n".join(blocks)) for n, (url, _, blocks) in enumerate(pages)],
    )


def test_handles_edge_case_pages(spark):
    long_lines = LONG_TEXT.split("\n")
    pages = [
        (1, None, "http://a.example/", ""),
        (2, "", None, ""),
        (3, "Just  text", "not a url", "Just text"),
        (4, "<nav>Menu</nav><footer>End</footer>", "http://a.example/", ""),
        (5, f"<nav>Menu</nav><p>{'<p>'.join(long_lines)}", None, LONG_TEXT),
        *[(None, "<h1>Twice</h1><p>over", "http://b.example/", "Twice\nover")] * 2,
        *(
            (n, f"<article><h1>Copy</article>{line(n)}", "//c.example", "Copy")
            for n in (6, 7, 8)
        ),
    ]
    expected = [(page_id, url, text) for page_id, _, url, text in pages]
    assert_rows(run_text_extraction(spark, [page[:3] for page in pages]), expected)


def test_handles_empty_input(spark):
    assert run_text_extraction(spark, []).isEmpty()


def generate_large_page(number: int) -> tuple[str, list[str]]:
    """Return HTML and expected text blocks for a large page with a unique layout.

    The divs are boilerplate, which can only be detected by comparing pages.
    """
    names = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
    divs = "".join(f"<div class={name}>About {name}</div>" for name in names[:1500])
    first, last = line(number), line(number + 100)
    html = f"""<article><h1>Title {number}</h1><p class={names[number]}>{first}</p>{divs}
        <p class={names[number]}>{last}</p></article>"""
    return html, [f"Title {number}", first, last]


@pytest.mark.parametrize(
    "stubs", [[], ["", "<nav>Gone</nav>", "<nav>Gone</nav>"]], ids=len
)
def test_removes_boilerplate_when_host_layouts_are_large_and_distinct(spark, stubs):
    pages = [generate_large_page(n) for n in range(4)]
    layouts = {parse_page(html)[0] for html, _ in pages}
    assert len(layouts) == len(pages) and min(map(len, layouts)) > 16_384
    pages += [(html, []) for html in stubs]
    assert_rows(
        run_text_extraction(
            spark, [(n, html, "//a.example") for n, (html, _) in enumerate(pages)]
        ),
        [(n, "//a.example", "\n".join(blocks)) for n, (_, blocks) in enumerate(pages)],
    )


def reference_child_alignment(left, right) -> list[tuple[int, int]]:
    """Align two trees by dynamic programming over all child pairs; ties go to the earliest."""
    if not _are_similar(left, right):
        return []
    next_row = [[]] * (len(right.children) + 1)
    for left_child in reversed(left.children):
        row = [[]] * len(next_row)
        for j, right_child in reversed(list(enumerate(right.children))):
            pairs = reference_child_alignment(left_child, right_child)
            row[j] = max(
                pairs and pairs + next_row[j + 1], next_row[j], row[j + 1], key=len
            )
        next_row = row
    return [(left.number, right.number), *next_row[0]]


def test_tree_alignment_matches_reference():
    fragments = [
        "<div>a",
        "<div class='b c'>a",
        "<div class=b>a",
        "<p>a",
        *["</div>"] * 4,
    ]
    for seed in range(600):
        rng = random.Random(seed)
        original = rng.choices(fragments, k=rng.randint(0, 40) if seed % 50 else 900)
        mutated = list(original)
        for _ in range(rng.randint(1, 6)):
            start = rng.randint(0, len(mutated))
            mutated[start : start + rng.randint(0, 3)] = rng.choices(
                fragments, k=seed % 4
            )
        left, right = (
            parse_layout(parse_page("".join(page))[0])[0]
            for page in (original, mutated)
        )
        assert match_trees(left, right) == reference_child_alignment(left, right)


def test_removes_menus_and_footers_at_any_nesting_depth(spark):
    pages = [
        (f"//{make_page.__name__}.{depth}.example", "<div>" * depth + html, blocks)
        for make_page, depth in product((semantic_page, plain_page), (200, 5000))
        for html, blocks in map(make_page, range(10, 22))
    ]
    assert_rows(
        run_text_extraction(
            spark, [(n, html, url) for n, (url, html, _) in enumerate(pages)]
        ),
        [(n, url, "\n".join(blocks)) for n, (url, _, blocks) in enumerate(pages)],
    )
