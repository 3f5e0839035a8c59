import html
import re

import pytest

from cellmeter.llm import queries
from cellmeter.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import generate_text, read_table_columns, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

FIRST, SECOND, NOISE = (
    f"{generate_text(seed, 25)}, {generate_text(-seed, 25)}." for seed in (1, 2, 3)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(f"<li><a href='/{n}'>{generate_text(n, 6)}</a>" for n in range(9))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_columns(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><main>{BODY}</main><footer>{NOISE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>© Site</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br><br>{SECOND}</table>",
        f"<article>{BODY}<section id='comments'>{f'<article><p>{NOISE}</article>' * 9}</section>",
        f"<div class='has-sidebar'><main>{BODY}</main><div class=sideBar>{NOISE}</div></div>",
        f"<form><article>{BODY}</article></form><form><p>{NOISE}<button>Send</button></form>",
        f"<div class=a><p>{FIRST}</div><div class='ad-slot'>{NOISE}</div><div class=a>{SECOND}",
        f"<div><div><div><p>{FIRST}</p></div></div><div><div><p>{SECOND}</p></div></div></div>",
        f"<article><p>{FIRST}<aside>{NOISE}</aside><ul>{LINKS}</ul><p>{SECOND}</article>",
        f"<div>{BODY}<p hidden>{NOISE}<p style='display: none'>{NOISE}</div>",
        f"<div role=dialog>{NOISE}</div><script>a='</p>{NOISE}'</script><!-- <p>x -->{BODY}",
    ],
)
def test_removes_boilerplate(page):
    assert main_text(page) == f"{FIRST} {SECOND}"


def test_preserves_short_blocks_links_and_entities_in_article():
    page = f"""<article><header><h1>Ti<i>tle</i></h1></header>{BODY}<ul><li>a<li>b</ul>
        <p title="a > b">1 < 2 &amp;&#x20AC;&nbsp;\n<a href=x>see here</a>
        <table><td>c<td>d</table>"""
    assert main_text(page) == f"Title {FIRST} {SECOND} a b 1 < 2 &€ see here c d"


def test_prefers_short_article_with_headline_over_longer_generic_block():
    page = f"<div>{NOISE}</div><article><h1>Closed</h1><p>Back soon.</article>"
    assert main_text(page) == "Closed Back soon."


def test_selects_first_container_on_tie():
    page = "<section>.<main><p>one</p></main></section><section>.<main><p>two</p></main></section>"
    assert main_text(page) == "one"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b><p>x",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "</i>",
        "<li>",
        "&#1",
        "<",
    ],
)
def test_parses_malformed_and_deeply_nested_markup_in_linear_time(unit):
    assert main_text(f"<article>{BODY}{unit * 50_000}").startswith(f"{FIRST} {SECOND}")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    pages = [
        None,
        "",
        f"<nav>{NOISE}</nav>",
        f"&#{'9' * 5000};",
        "plain",
        "plain",
        f"<p>{long_text}",
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, zip(pages), "html string"), "text"
    )
    actual = [row.text for row in extract_main_text(pages_df).collect()]
    assert actual == [
        "",
        "",
        "",
        "\N{REPLACEMENT CHARACTER}",
        "plain",
        "plain",
        long_text,
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
