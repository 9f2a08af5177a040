import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planwright.llm.extraction import extract_main_text
from planwright.llm.page import Page
from planwright.llm.queries import main_texts
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_extra_columns

MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
BOILERPLATE_HTML = f"""<!DOCTYPE html><HTML><head><title>T</title><style>p {{}}</style></head>
<body class="has-sidebar comments-open"><header><h1>Site</h1></header>{MENU_HTML}
<div id="cookie-bar">We use cookies.</div><div class="wrap"><div class="entry">
  <h2 id="related-work">Caf&eacute;  &amp;\n tea</h2><!-- <p>old</p> -->
  <P title="a > b">One<b>two</b><br>three&nbsp; &lt;i&gt; 1 < 2<script>x = "</div>"</script>
  <div class="ad-slot"><p>Buy</p></div><form><p>Mail<input></p></form><p hidden>No</p>
  <ol><li>First <span class="share">Share <span>this</span></span><li><a href="/y">Second</a></ol>
  Loose<button>Go</button> text</div>
<aside>{generate_text(1)}</aside><section id="comments"><div><p>{generate_text(2)}</p></div></section></div>
<footer>Imprint"""


def own_text(html: str | None) -> str:
    page = Page(html)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            BOILERPLATE_HTML,
            ["Café & tea", "Onetwo three <i> 1 < 2", "First", "Second", "Loose text"],
        ),
        (
            "<article><header><h1>T</h1></header><div><p>a<p>b</div><footer>c</article>",
            list("Tab"),
        ),
        (
            "<main><section><p>one two</section><section><p>three</section></main>",
            ["one two", "three"],
        ),
        (
            "<div class='layout-sidebar'><main><p>text</p></main><nav>menu</nav></div>",
            ["text"],
        ),
        (
            "<article>a</article><div class=comments><article>much longer</article></div>",
            ["a"],
        ),
        ("<article>a</article><aside><article>a teaser</article></aside>", ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", list("abc")),
        ("<nav>menu</nav><div class='ad'>advert</div><article></article>", []),
        (
            f"plain</p></div> &#{'9' * 5000}; <p>cut <a href='",
            ["plain", "\ufffd", "cut"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=range(11),
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert own_text(html) == "\n\n".join(blocks)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / div p li svg span script !-- a = ' class ad & #".split() + [" "]
        )
    )
)
def test_malformed_html_returns_trimmed_text(parts):
    text = own_text("".join(parts))
    assert text == text.strip()


def test_host_consensus_selects_article_when_boilerplate_is_longer(spark):
    def build_html(index: int, article: str, boilerplate: str) -> str:
        return f"<div class='k{index} x'><p>{article}</div><div class='y'><p>{boilerplate}</div>"

    rows = [
        (i, f"http://Host.example/{i}", build_html(i, generate_text(i), "hello"))
        for i in range(5)
    ]
    short_article_html = build_html(9, "Short.", generate_text(9))
    long_text = generate_text(8, 300_000)
    rows += [
        (5, "http://host.example/", short_article_html),
        (6, None, short_article_html),
        (7, "http://host.example/", f"<article>{long_text}</article>"),
        *[(None, "http://host.example/", None)] * 2,
    ]
    pages = with_extra_columns(table(spark, "pages", rows), "text", "host", "paths")
    expected = [(i, generate_text(i), True) for i in range(5)]
    expected += [
        (5, "Short.", True),
        (6, generate_text(9), False),
        (7, long_text, True),
        *[(None, "", False)] * 2,
    ]
    assert_rows(
        extract_main_text(pages).select("page_id", "text", "by_consensus"), expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text_blocks = (
            " ".join(unescape(re.sub("<br?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, text_blocks))

    expected_texts = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(small_dir, "pages")
    }
    result = main_texts(spark, small_dir).select("page_id", "text", "n_chars")
    assert_rows(
        result, [(page_id, text, len(text)) for page_id, text in expected_texts.items()]
    )
