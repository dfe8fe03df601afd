import html
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from wayfold.llm import queries
from wayfold.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from wayfold.llm.html_tokens import parse_page
from wayfold.llm.wrappers import Term, generalise

SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> <nav> <article> <h1> < > <!-- --> ' = &amp; &#0; x"
TAG_SOUP = st.lists(st.sampled_from(FRAGMENTS.split()), max_size=40).map("".join)


def build_wrapper(*pages):
    return reduce(generalise, (parse_page(page)[0] for page in pages))


def make_single_host_df(spark, htmls):
    rows = [(n, f"https://site.example/{n}", page) for n, page in enumerate(htmls)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def infer_single_host_wrapper(spark, htmls):
    return Term.loads(infer_wrappers(make_single_host_df(spark, htmls)).first().wrapper)


def make_class_name(number):
    return f"{number:b}".translate(str.maketrans("01", "xz"))


def unmarked_page(number):
    """Return a synthetic page without semantic markup, and its expected article text."""
    blocks = [
        generate_text(number, 4),
        *(generate_text(number * 9 + n, 12) for n in range(1, 3 + number % 3)),
    ]
    article = (
        f"<h2>{blocks[0]}</h2><div>Tell your friends</div><p>{'<p>'.join(blocks[1:])}"
    )
    links = "".join(
        f"<li><a href=/{n}>{generate_text(n + number, 9)}</a>" for n in range(9)
    )
    about = f"<div><h3>About us</h3><p>{generate_text(-1, 300)}</div>"
    page = f"<div><ul>{links}</ul></div><div>{article}</div>{about}<div>{number} visits</div>"
    return page, " ".join(blocks)


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    wrapper = build_wrapper(
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><p>one</p>",
        "<h1>Shop</h1><h2>Sale</h2><dl><dt>b<dd>2<dt>c<dd>3<dt>d<dd>4</dl><p>two</p>",
    )
    assert str(Term.loads(wrapper.dumps())) == (
        "<page><h1>#literal</>(<h2>#literal</>)?<dl>(<dt>#slot</><dd>#slot</>)+</><p>#slot</></>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>cut</b> &lt;i&gt;\n &#233;&amp;amp;<br>a<p>1 < 2",
            "uncut <i> é&amp; a 1 < 2",
        ),
        (
            '<script>a="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>no',
            "yes",
        ),
        (
            "<nav>a</nav><header>b</header><aside>c</aside><form>d</form><footer>e</footer>",
            "",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<div class=ad>x</div><p>b</article>y",
            "T a b",
        ),
        (
            "<main><p>a</p><section id=comments><article><p>a long reply</article></section>",
            "a",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>a</p><div class=sidebar>x</div>",
            "T a",
        ),
        (
            "<main><h2>a</h2><p>b<p>c<h2>d</h2><p>e<ul><li>f<li>g</ul><p hidden>x",
            "a b c d e f g",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "inline",
        "raw text",
        "furniture",
        "advert",
        "comments",
        "frames",
        "order",
        "depth",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page)
        == extract_page_text(page, build_wrapper(*[page] * 4))
        == text
    )


@pytest.mark.parametrize("n_body_words", [70, 2000])
@pytest.mark.parametrize(
    "frame", ["<main><h1>{}</h1>{}</main>", "<h1>{}</h1><div>{}</div><div>7"]
)
def test_keeps_lead_paragraph_next_to_longer_body(frame, n_body_words):
    articles = [
        (f"T{n}", generate_text(n, 30), generate_text(n + 9, n_body_words))
        for n in range(4)
    ]
    content_template = "<div class=lead>{}</div><div class=body>{}</div>"
    pages = [
        frame.format(title, content_template.format(*rest)) for title, *rest in articles
    ]
    for wrapper in (None, build_wrapper(*pages)):
        assert extract_page_text(pages[0], wrapper) == " ".join(articles[0])


def test_keeps_all_text_in_unclosed_divs():
    lines = [generate_text(n, 8) for n in range(50)]
    assert extract_page_text("".join(f"<div>{line}" for line in lines)) == " ".join(
        lines
    )


@pytest.mark.parametrize("depth", [200, 5000])
def test_handles_boilerplate_and_end_tags_at_any_depth(depth):
    # Deliberately malformed for the test: the nested divs are never closed.
    boilerplate = (
        "<nav>x</nav><div class=ad><div>x</div>x</div><p>b</p><footer>x</footer>"
    )
    page = f"<article><h1>T</h1>{'<div>' * depth}<p>a</p>{boilerplate}{'<div class=reply>x' * depth}"
    wrapper = Term.loads(build_wrapper(page, page).dumps())
    assert extract_page_text(page) == extract_page_text(page, wrapper) == "T a b"
    nested = f"<article><div class=ad>{'<div>' * depth}x{'</div>' * depth}x</div><p>a"
    assert extract_page_text(nested) == "a"


def test_detects_boilerplate_from_camel_case_class_names():
    names = "cookieNotice", "sideBar", "AdSlot", "readerComments", "leadText"
    divs = "".join(f"<div CLASS={name}>{name}</div>" for name in names)
    assert extract_page_text(f"<article><h1>T</h1>{divs}</article>") == "T leadText"


def test_decodes_character_references_with_thousands_of_digits():
    page = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#x{'0' * 5000}42;"
    assert extract_page_text(page) == "A \N{REPLACEMENT CHARACTER} B"


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_normalises_whitespace_for_malformed_html(pages):
    for text in (extract_page_text(page, build_wrapper(*pages[:3])) for page in pages):
        assert text == " ".join(text.split())


def test_generated_class_names_do_not_bloat_wrapper_or_drop_text(spark):
    names = [make_class_name(n) for n in range(500)]
    pages = [
        f"<article><h1>{name}</h1><div class={name}>in</div><p>{name}" for name in names
    ]
    wrapper = infer_single_host_wrapper(spark, pages)
    assert len(wrapper.dumps()) < 1.1 * len(
        infer_single_host_wrapper(spark, pages[:100]).dumps()
    )
    assert [extract_page_text(page, wrapper) for page in pages] == [
        f"{name} in {name}" for name in names
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_learns_every_template_when_host_has_many_layouts(spark, n_partitions):
    htmls = [
        f"<article><h1>T{n}</h1><div class={make_class_name(n // 3)}>Tell your friends</div><p>story {n}"
        for n in range(300)
    ]
    result_df = extract_main_text(
        make_single_host_df(spark, htmls).repartition(n_partitions, "page_id")
    )
    texts = [row.text for row in sorted(result_df.collect())]
    assert (
        sum(
            text != f"T{n} story {n}" for n, text in zip(range(300), texts, strict=True)
        )
        == 0
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.html_extraction(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_extraction_without_semantic_markup_requires_wrapper(
    spark, max_broadcast_bytes
):
    htmls, texts = zip(*map(unmarked_page, range(1, 13)))
    rows = [(n, f"https://Site.example:80/{n}", page) for n, page in enumerate(htmls)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    result_df = extract_main_text(pages, max_broadcast_bytes=max_broadcast_bytes)
    assert tuple(row.text for row in result_df.orderBy("page_id").collect()) == texts
    assert extract_page_text(htmls[0]) != texts[0]
    [(host, wrapper)] = infer_wrappers(pages).collect()
    assert (host, Term.loads(wrapper).n_pages) == ("site.example", 12)


def test_handles_invalid_long_and_duplicate_rows_with_column_collisions(spark):
    rows = [
        (1, None, None),
        (2, "::", ""),
        *[(None, None, "<p>a")] * 2,
        (3, "x", "<p>b" * 50_000),
    ]
    colliding_columns = "1 AS text", "2 AS host", "3 AS wrapper"
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *colliding_columns)
    actual = sorted(row.text for row in extract_main_text(pages).collect())
    assert actual == ["", "", "a", "a", " ".join("b" * 50_000)]
    assert extract_main_text(pages.limit(0)).count() == 0
