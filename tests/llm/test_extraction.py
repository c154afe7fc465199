"""Tests for HTML article extraction. All pages, hosts and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlab.llm import jobs
from stationlab.llm.dom import parse_html
from stationlab.llm.extraction import extract_articles
from stationlab.llm.wrappers import extract_main_texts
from stationlab.session import create_small_dataframe
from tests.llm.support import edited, generate_prose, query, with_clashing_columns
from tests.support import assert_same_rows, to_tuples

LAYOUTS = {
    "semantic": """
        <header><h1>Made-up Times</h1></header><nav><a href=/>{noise}</a></nav>
        <div class=cookie-notice><p>We use cookies.</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad slot-3">{noise}</div>
        <footer>{noise}</footer></article>
        <section id=comments><article><p>{long}</article></section>
        </main><aside><p>{noise}</aside><form><label>Mail</label><button>Go</button></form>""",
    "unnamed": """
        <div><div>Welcome to us</div><div><a href=/a>{noise}</a> <a href=/b>More</a></div></div>
        <div><div><h1>{title}</h1>{body}<div>Tell your friends about us</div></div>
        <div><div>{noise}</div></div></div><div>{legal}</div>""",
    "opaque names": """
        <div class=k1>{legal}</div><div class=k2><h1>{title}</h1><div class=zq>{body}</div></div>
        <div class=uv><div class=w><p>{noise}</p></div><div class=w><p>{long}</p></div></div>""",
    "table": """
        <table><tr><td colspan=2>Made-up Times<tr><td><a href=/>Home</a><br><a href=/n>{noise}</a>
        <td><h1>{title}</h1>{body}<tr><td>{legal}</table>""",
    "framed": """
        <form><div class="page has-sidebar"><div id=story><h1>{title}</h1>{body}</div>
        <div class=sidebar><p>{long}</p></div></div></form>""",
    "untitled": """
        <div id=top>Made-up Times</div><div id=text><h2>{title}</h2>{body}</div>
        <div id=x>{noise}</div>""",
    "site title": """
        <div id=top><h1>Made-up Times</h1></div><div id=text><h2>{title}</h2>{body}</div>
        <div id=x>{noise}</div>""",
    "blog": """
        <div class=post><div class=post-header><h1>{title}</h1></div><div class=zq>{body}</div>
        </div><p>{noise}</p>""",
    "teasers": """
        <article><h1>{title}</h1>{body}</article>
        <div><article><h3><a href=/1>{noise}</a></h3><p>{noise}</article></div>""",
}
FRAGMENTS = re.findall(r"<[^>]*>|\w+", "".join(LAYOUTS.values())) + [
    "<",
    "&#",
    "<!--",
    " ",
]


def generate_article(seed: int) -> list[str]:
    return [
        generate_prose(seed, 5),
        *(generate_prose(100 * seed + n, 25) for n in range(1, 2 + seed % 4)),
    ]


def render_page(layout: str, seed: int, blocks: list[str]) -> str:
    title, *paragraphs = blocks
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    boilerplate = {
        "noise": generate_prose(-seed - 50, 6),
        "long": generate_prose(seed + 70, 150),
        "legal": generate_prose(0, 300),
    }
    return (
        f"<html><head><title>{title}</title></head><body>{layout}</body></html>".format(
            title=title, body=body, **boilerplate
        )
    )


def extract(*pages: str) -> list[str]:
    return extract_main_texts([parse_html(page) for page in pages])


@pytest.mark.parametrize("count", [2, 9])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout, count):
    seeds = range(1, count + 1)
    actual = extract(
        *(render_page(LAYOUTS[layout], seed, generate_article(seed)) for seed in seeds)
    )
    assert actual == ["\n".join(generate_article(seed)) for seed in seeds]


def test_extracts_div_paragraphs_of_uneven_length():
    blocks = [generate_prose(1, 5), generate_prose(2, 200), generate_prose(3, 5)]
    markup = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract(f"<div id=a>Made-up Times</div><div id=b>{markup}</div>") == [
        "\n".join(blocks)
    ]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    first, second = (
        render_page(LAYOUTS["unnamed"], seed, generate_article(seed)) for seed in (1, 2)
    )
    assert "Tell your friends" in extract(first)[0]
    assert "Tell your friends" not in extract(first, second)[0]


def test_removes_boilerplate_after_short_and_long_articles():
    articles = [
        [generate_prose(1000 * seed + n, 8) for n in range((10, 200)[seed % 2])]
        for seed in range(6)
    ]
    bodies = (
        "".join(f"<p class=text>{block}</p>" for block in blocks) for blocks in articles
    )
    actual = extract(
        *(f"<article>{body}<div>Tell your friends</div></article>" for body in bodies)
    )
    assert actual == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("frame", ["article", "main", "div"])
def test_keeps_article_text_with_links_or_boilerplate_like_ids(frame):
    layout = """<div><a href=/>Home</a></div><{frame}><h1>{}</h1><p>{}</p>
        <table><tr><td><a href=/a>{}</a><td>{}</table><h2 id=related-work>{}</h2>
        <ul><li><a href=/b>{}</a></ul><section id=binary-search><p>{}</p></section>
        <div><a href=/all>All stories</a></div><div class="wide ad">{noise}</div>
        <section id=comments><p>{noise}</p></section></{frame}>"""
    articles = [
        [generate_prose(10 * seed + n, 8) for n in range(7)] for seed in range(6)
    ]
    pages = (
        layout.format(*blocks, frame=frame, noise=generate_prose(n + 99, 6))
        for n, blocks in enumerate(articles)
    )
    assert extract(*pages) == ["\n".join(blocks) for blocks in articles]


def test_optional_nodes_do_not_shift_the_alignment():
    layouts = [LAYOUTS["unnamed"], "<div>Breaking: {noise}</div>" + LAYOUTS["unnamed"]]
    actual = extract(
        *(
            render_page(layouts[seed % 2], seed, generate_article(seed))
            for seed in range(1, 7)
        )
    )
    assert actual == ["\n".join(generate_article(seed)) for seed in range(1, 7)]


@pytest.mark.parametrize(("count", "is_template"), [(2, False), (8, True)])
def test_repeated_paragraph_is_boilerplate_only_with_enough_pages(count, is_template):
    articles = [
        [*generate_article(seed), "Thank you for reading."]
        for seed in range(1, count + 1)
    ]
    actual = extract(
        *(
            render_page(LAYOUTS["semantic"], n, blocks)
            for n, blocks in enumerate(articles)
        )
    )
    assert actual == [
        "\n".join(blocks[:-1] if is_template else blocks) for blocks in articles
    ]


@pytest.mark.parametrize("edits", [0, 1])
def test_keeps_article_duplicated_on_every_page_of_a_host(edits):
    articles = [
        [*generate_article(3)[:-1], edited(generate_article(3)[-1], seed, edits)]
        for seed in range(8)
    ]
    actual = extract(
        *(
            render_page(LAYOUTS["semantic"], n, blocks)
            for n, blocks in enumerate(articles)
        )
    )
    assert actual == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600;&nbsp;c</p>", "a &amp; <b> é😀 c"),
        ("<p> a\n\t <b>b</b>c <a href=/>link</a>.<p><b>d<br><p>e", "a bc link.\nd\ne"),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><p>a',
            "a",
        ),
        (
            "<ul><li>b<li>c<ol><li>d</ol>e</ul><table><tr><td>f<td>g</table>h",
            "b\nc\nd\ne\nf\ng\nh",
        ),
        (
            '<p hidden>no</p><div style="display: none">no</div><P title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<svg><svg><text>no</text></svg>no</svg><![odd]><p>a</div></p></p>b", "a\nb"),
        ("<div><button>never closed</div><p>a<noscript><p>no</noscript>b", "ab"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert extract(f"<article>{markup}</article>") == [text]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), max_size=4))
def test_malformed_html_does_not_raise(page_fragments):
    assert len(extract(*map("".join, page_fragments))) == len(page_fragments)


def test_extracts_exact_articles_from_sample_pages(spark, archive):
    expected = []
    for page_id, url, markup in to_tuples(query(archive, "FROM pages")):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.html_extraction(spark, archive), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows_and_skewed_host(spark):
    long_article = [generate_prose(seed, 20) for seed in range(5000)]
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (None, None, "plain 😀", "plain 😀"),
        *[(3, "no url", "<p>twice</p>", "twice")] * 2,
        (
            4,
            "http://b.example",
            render_page(LAYOUTS["semantic"], 1, long_article),
            "\n".join(long_article),
        ),
    ]
    for seed in range(10, 130):
        url = f"http://user@{'Big' if seed % 2 else 'big'}.example:80/{seed}"
        blocks = generate_article(seed)
        cases.append(
            (
                seed,
                url,
                render_page(LAYOUTS["unnamed"], seed, blocks),
                "\n".join(blocks),
            )
        )
    rows = [case[:3] for case in cases]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_articles(with_clashing_columns(pages_df)), expected)
    assert extract_articles(pages_df.limit(0)).isEmpty()
