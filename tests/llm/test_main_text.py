"""Tests for parsing HTML into blocks and classifying the blocks of unseen pages."""

import pyarrow as pa
import pytest

from keepline.llm import main_text
from keepline.llm.html_blocks import CHROME, CONTENT, parse_blocks
from tests.llm.made_up import TextGenerator

SEMANTIC_TEMPLATE = (
    "<html><head><title>{0}</title></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{1}</div>"
    "<article><h1>{0}</h1>{body}</article><footer>&copy; {2}</footer></body></html>"
)
DIV_TEMPLATE = "<html><body><div><ul>{menu}</ul></div><div>{1}</div><div><h1>{0}</h1>{body}</div><div>&copy; {2}</div>"
BOILERPLATE_HEAVY_TEMPLATE = (
    "<body class='has-sidebar'><header><h1>{2}</h1></header><div id='cookieNotice'><p>{1}</p></div><main><article>"
    "<header><h1>{0}</h1><p>{2}</p></header>{body}<div class='share-bar'>{menu}</div><form><p>{1}</p></form>"
    "<section id='comments'><article><p>{1}</p><p>{2}</p></article></section></article></main><aside><p>{1}</p></aside>"
)


def make_page(generator, template, paragraphs=None):
    """Return a synthetic HTML page and its expected main text."""
    title = generator.prose(5)
    texts = [
        generator.prose(generator.randint(1, 60))
        for _ in range(paragraphs or generator.randint(1, 9))
    ]
    menu = "".join(
        f"<li><a href='/'>{word}</a></li>"
        for word in generator.words(generator.randint(3, 8))
    )
    html = template.format(
        title,
        generator.prose(12),
        generator.prose(8),
        menu=menu,
        body="".join(f"<p>{t}" for t in texts),
    )
    return html, "\n\n".join([title, *texts])


def make_pages_df(spark, pages, **extra_columns):
    columns = {
        "page_id": pa.array(range(len(pages)), pa.int64()),
        "html": pa.array(pages, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def extract_main_texts(spark, pages, labeller):
    return [
        text
        for (text,) in make_pages_df(spark, pages)
        .select(main_text.extract_main_text("html", labeller))
        .collect()
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;amp; &#233;<br>d <p><i>e<p>f",
            ["a bc &amp; é d", "e", "f"],
        ),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>x --><p hidden>x</p><![odd]>a < b",
            ["a < b"],
        ),
        (
            "<div>a<div>b</div>c</div></span><ul><li>d<li>e</ul><table><tr><td>f<td>g<tr><td>h",
            [*"abcdefgh"],
        ),
        ("<p>one <button>x</button> two</p>", ["one two", "x"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "not text", "unclosed", "button", "deep"],
)
def test_parses_html_into_text_blocks(html, expected):
    assert [block.text for block in parse_blocks(html)] == expected


@pytest.mark.parametrize(
    "embedded",
    [
        "<svg><path d='M0 0'/><g><text>icon</text></g></svg>",
        "<select><option>first<option>second</select>",
        "<noscript><div>Turn scripts on</div><hr></noscript>",
        "<video><source src='a'><p>No player</p></video>",
        "<picture><source srcset='a'><img src='b'></picture>",
    ],
    ids=["svg", "select", "noscript", "video", "picture"],
)
@pytest.mark.parametrize("tag", ["p", "h1", "li"])
def test_skips_embedded_content_without_splitting_block(tag, embedded):
    html = f"<{tag}>one {embedded} two</{tag}><p>three"
    assert [block.text for block in parse_blocks(html)] == ["one two", "three"]


def test_unclosed_svg_ends_with_parent_block():
    assert [
        block.text for block in parse_blocks("<p>one <svg><g>icon</p><p>two <svg><g>")
    ] == ["one", "two"]


@pytest.mark.parametrize(
    ("html", "zone"),
    [
        ("<article class='post tag-social category-search'><p>text", CONTENT),
        ("<form><div role='main'><p>text", CONTENT),
        ("<main><article class='comment tag-news'><p>text", CHROME),
        ("<main><div class='category-menu'><p>text", CHROME),
    ],
)
def test_topic_classes_and_page_wide_forms_do_not_mark_article_as_boilerplate(
    html, zone
):
    assert [block.zone for block in parse_blocks(html)] == [zone]


@pytest.fixture(scope="module")
def labeller(spark):
    generator = TextGenerator(19)
    pages = [make_page(generator, SEMANTIC_TEMPLATE)[0] for _ in range(60)] + [None, ""]
    return main_text.train(make_pages_df(spark, pages * 2, blocks=["x"] * 124))


@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_TEMPLATE, DIV_TEMPLATE, BOILERPLATE_HEAVY_TEMPLATE],
    ids=["as trained", "without marks", "crowded"],
)
def test_extracts_main_text_from_unseen_pages(spark, labeller, layout):
    generator = TextGenerator(20)
    pages, expected = zip(*(make_page(generator, layout) for _ in range(40)))
    assert extract_main_texts(spark, pages, labeller) == list(expected)


def test_long_page_is_not_truncated_and_empty_pages_return_empty_text(spark, labeller):
    html, expected = make_page(TextGenerator(21), SEMANTIC_TEMPLATE, paragraphs=3000)
    pages = [html, None, "", "<nav><ul><li><a href='/'>Home</a></ul></nav>"]
    assert extract_main_texts(spark, pages, labeller) == [expected, "", "", ""]


def test_main_text_labels_override_markup(spark):
    generator = TextGenerator(22)
    pages, articles = zip(*(make_page(generator, SEMANTIC_TEMPLATE) for _ in range(60)))
    bodies = [article.partition("\n\n")[2] for article in articles]
    labeller = main_text.train(
        make_pages_df(spark, pages[:40], wanted=bodies[:40]), main_text="wanted"
    )
    assert extract_main_texts(spark, pages[40:], labeller) == bodies[40:]


@pytest.mark.parametrize(
    ("around", "options"),
    [(150, {}), (30, {"run_blocks": None})],
    ids=["runs", "whole pages"],
)
def test_learns_to_extract_article_between_long_menu_and_footer(spark, around, options):
    generator = TextGenerator(23)

    def make_long_page():
        menu = "".join(
            f"<li><a href='/'>{word}</a>" for word in generator.words(around)
        )
        footer = "".join(f"<p>{generator.prose(8)}</p>" for _ in range(around))
        return make_page(
            generator,
            SEMANTIC_TEMPLATE.replace("{menu}", menu).replace(
                "<footer>", "<footer>" + footer
            ),
        )

    pages, articles = zip(*(make_long_page() for _ in range(40)))
    labeller = main_text.train(
        make_pages_df(spark, pages[:30], wanted=articles[:30]),
        main_text="wanted",
        **options,
    )
    assert extract_main_texts(spark, pages[30:], labeller) == list(articles[30:])
