"""Test that article text is extracted exactly from several HTML layouts. All pages are synthetic."""

from html import escape

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_survive,
    text_of,
    with_clashing_columns,
)
from tests.support import create_df
from tierwatch.llm.markup import parse_page
from tierwatch.llm.templates import infer_templates, extract_main_text, nest_classes

SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p>b{{}}</style>
        <script>var t = "</p>";</script></head><body><header><h1>The Site</h1></header>
        <nav><ul><li><a href="/">{other}</a></ul></nav><!-- <p>{other} -->
        <div class="cookie-notice">{other}</div><main class="with-sidebar"><article>
        <header><h1>{title}</h1></header><div class=ad>{other}</div><div class="body">{body}</div>
        <form><label>{other}</label></form>
        <section id="comments"><article><p>{long}</article></section>
        </article></main><aside>{long}</aside><footer>&copy; {other}</footer>""",
    "named": """<BODY class="has-sidebar"><FORM action=x><DIV ID="siteHeader">{other}</DIV>
        <div class="story s{number}"><h1>{title}</h1>
        <div class="text" title="a > b">{body}</div></div>
        <div class="user-comments">{long}</div><div hidden>{other}</div></FORM></BODY>""",
    # In this layout, the article can only be separated from boilerplate by comparing pages.
    "opaque": """<div><a href="/">Home</a> | <a href="/x">{other}</a></div>
        <div><div>{other}</div><div><h1>{title}</h1>{body}<p>Thanks for reading us</p></div></div>
        <div><p>{fixed}</p></div>""",
    "tabled": """<table><tr><td>{fixed}<td><h2>{title}</h2>{body}<td>{other}</table>""",
}


def page(layout, page_id, url=None, paragraphs=None):
    """Return a `SCHEMA` row rendered with the given layout, and its expected main text."""
    title = f"Title {page_id} & <more>"
    paragraphs = paragraphs or [
        text_of(10 * page_id + n, 30) for n in range(2 + page_id % 3)
    ]
    body = "".join(
        f"<p>\n {text[:3]}<b>{text[3:].replace(' ', '  ')}</b>" for text in paragraphs
    )
    html = LAYOUTS[layout].format(
        title=escape(title),
        body=body,
        number=page_id,
        other=text_of(-page_id, 3),
        long=text_of(-page_id, 300),
        fixed=text_of(7777, 300),
    )
    url = url or f"https://{layout}.example/{page_id}"
    return (page_id, url, html), "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def site_pages():
    return [
        page(layout, 100 * k + n)
        for k, layout in enumerate(LAYOUTS, 1)
        for n in range(8)
    ]


def test_extracts_exact_article_text(either_spark, site_pages):
    no_url_row, no_url_text = page("semantic", 3)
    dup_row, dup_text = page("semantic", 4, "http://copies.example")
    cases = [
        *site_pages,
        site_pages[0],
        page("opaque", 1, "HTTP://me@Opaque.Example:80?q", ["Tiny"]),
        page("opaque", 2, paragraphs=[text_of(n, 50) for n in range(3000)]),
        page("named", 5, "http://lonely.example"),
        page("semantic", 6, "not a url"),
        ((3, None, no_url_row[2]), no_url_text),
        *(
            ((10 + n, dup_row[1], dup_row[2] + f"<nav>{n}</nav>"), dup_text)
            for n in range(5)
        ),
        ((20, "http://opaque.example", None), ""),
        ((None, "http://opaque.example", ""), ""),
        ((21, None, "just 1 < 2 &#x1F600;"), "just 1 < 2 😀"),
        ((22, None, "<div>" * 5000 + "deep</span></p><a href='cut"), "deep"),
    ]
    pages = with_clashing_columns(
        create_df(either_spark, SCHEMA, [row for row, _ in cases])
    )

    actual = extract_main_text(pages.withColumn("text", F.lit(1))).collect()

    assert len(actual) == len(cases)
    assert {row.page_id: row.text for row in actual} == {
        row[0]: text for row, text in cases
    }
    assert all(row.n_chars == len(row.text) for row in actual)
    assert_extra_columns_survive(actual)


def test_template_nests_repeated_elements_and_applies_to_unseen_pages(
    spark, site_pages
):
    templates = infer_templates(
        create_df(spark, SCHEMA, [row for row, _ in site_pages])
    )

    template = templates.filter("host = 'tabled.example'").first()
    paragraph_class, root_class = sorted(template.classes, key=lambda c: len(c.tokens))
    assert (
        root_class.nested_after is None
        and paragraph_class.nested_after in root_class.tokens
    )
    assert len(paragraph_class.tokens) == 2 and len(template.fixed_text) == 1
    row, text = page("opaque", 9)
    assert (
        extract_main_text(create_df(spark, SCHEMA, [row]), templates).first().text
        == text
    )


def test_removes_boilerplate_from_rare_layouts_on_large_host(spark):
    common = "<body><div class=story><p>{article}</div><div class=tail><p>{other}</div>"
    rare = "<body><div class=entry><p>{article}<p>Printed on recycled bits</div>"
    unique = (
        "<body><div class=left><p>{other}</div><div class=middle><p>{article}</div>"
    )
    pages = [
        (
            n,
            "http://big.example",
            html.format(article=text_of(n, 40 + n), other=text_of(-n, 4)),
        )
        for n, html in enumerate([common] * 60 + [rare] * 5 + [unique])
    ]
    df = create_df(spark, SCHEMA, pages)
    expected = {n: text_of(n, 40 + n) for n in range(66)}
    for templates in (None, infer_templates(df.filter("page_id < 65"))):
        actual = extract_main_text(df, templates).collect()
        assert {row.page_id: row.text for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    ("tokens", "valid"),
    [
        ([10, 20, 21, 20, 21, 11, 30, 31, 12], {1, 2, 3}),
        ([10, 20, 21, 21, 20, 11, 12], {1}),
        ([10, 20, 11, 21, 30, 31, 12], {1, 3}),
    ],
    ids=["nested", "out of order", "crossing"],
)
def test_only_ordered_and_nested_classes_are_valid(tokens, valid):
    occurrences = nest_classes(tokens, {token: token // 10 for token in tokens})
    assert {class_id for class_id, _, _, is_valid in occurrences if is_valid} == valid


def test_same_text_at_different_dom_path_gets_different_token():
    blocks = parse_page("<ul><li>a<li>a</ul><p>a<br>a").blocks
    assert blocks[0].token == blocks[1].token != blocks[2].token == blocks[3].token


def test_pages_are_joined_to_templates_once(spark_at_scale, capsys):
    pages, texts = zip(
        *(page("opaque", page_id) for page_id in range(1, 7)), strict=True
    )

    actual = extract_main_text(create_df(spark_at_scale, SCHEMA, pages))

    actual.explain()
    assert capsys.readouterr().out.count("Join ") == 1
    assert tuple(row.text for row in sorted(actual.collect())) == texts
