import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmrisk.llm.extraction import ContentExtractor, feature_weight
from firmrisk.llm.html_tokens import tokenize_page
from firmrisk.session import create_small_dataframe
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">section {number}</a></li>' for number in range(6)
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


def generate_text_blocks(seed: int) -> list[str]:
    return [
        generate_text(1 + seed % 5, seed),
        *[generate_text(1 + (seed * 31 + i * 17) % 60, seed + i) for i in range(5)],
    ]


def generate_html_page(seed: int, content_tag: str = "article") -> str:
    """Generate a synthetic page where only learned weights can distinguish the link lists and teaser from the article."""
    title, *paragraphs = generate_text_blocks(seed)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<html><head><title>{title}</title></head><body><div><ul>{NAV_LINKS_HTML}</ul></div><div>{generate_text(25, -seed)}</div>"
        f"<{content_tag}><h1>{title}</h1>{body}</{content_tag}><div><h4>More</h4><ul>{NAV_LINKS_HTML}</ul></div></body></html>"
    )


@pytest.fixture(scope="module")
def extractor(spark):
    return ContentExtractor.fit(
        create_pages_df(
            spark, [(seed, None, generate_html_page(seed)) for seed in range(60)]
        ),
        max_pages=50,
    )


def extract_texts(spark, extractor, pages: list[str | None]) -> list[str]:
    rows = extractor.extract(
        create_pages_df(
            spark, [(page_id, None, html) for page_id, html in enumerate(pages)]
        )
    ).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in sorted(rows)]


def test_words_score_positive_and_tags_negative(extractor):
    weights = {
        feature: feature_weight(extractor.counts, feature)
        for feature in extractor.counts
    }
    assert all(
        (weight > 0) == feature.startswith("word") and weight
        for feature, weight in weights.items()
    )
    assert weights["word plain p"] > 0.99 > 0.01 > weights["word link li"]


def test_weights_generalize_to_unlabelled_held_out_pages(spark, extractor):
    seeds = range(100, 140)
    pages = [generate_html_page(seed, "div") for seed in seeds]
    expected = ["\n".join(generate_text_blocks(seed)) for seed in seeds]
    assert extract_texts(spark, extractor, pages) == expected
    assert extract_texts(spark, ContentExtractor(), pages) != expected


def test_removes_boilerplate_around_and_inside_article(spark, extractor):
    first = generate_text(40, 1)
    second = generate_text(40, 2)
    noise = generate_text(300, 3)
    html = (
        f'<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice"><p>{noise}</div>'
        f'<article><p>{first}<div class="ad slot">Buy now</div><form><label>Mail <input></label></form>'
        f'<script>var t = "</p>";</script><!-- <p>old</p> --><p hidden>secret<p>{second}</article>'
        f'<section class="comments"><article><p>{noise}</p></article></section><aside>{noise}</aside><footer>{noise}'
    )
    assert extract_texts(spark, extractor, [html]) == [f"{first}\n{second}"]


def test_decodes_entities_and_separates_blocks_with_newlines(spark, extractor):
    cases = {
        "<p> caf&eacute; &amp;\n <B>bo</B>ld &#x1F642; &lt;p&gt;": "café & bold 🙂 <p>",
        "<p> 1 < 2 </p><p></p><P title='a>b'>next": "1 < 2\nnext",
        "<p><b>first line<br>second</i></div> line<p>unclosed <a href='x": "first line\nsecond line\nunclosed",
        "just text": "just text",
        f"a&#{'9' * 5_000};b": "a\N{REPLACEMENT CHARACTER}b",
        "<nav>menu only</nav><style>p {}": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, extractor, list(cases)) == list(cases.values())


def test_long_and_deeply_nested_pages_are_not_truncated(spark, extractor):
    paragraphs = [generate_text(10, seed) for seed in range(10_000)]
    pages = [
        "<p>" + "<p>".join(paragraphs),
        "<div>" * 30_000 + "</b>" * 30_000 + "deep",
        "<a " * 30_000,
    ]
    assert extract_texts(spark, extractor, pages) == ["\n".join(paragraphs), "deep", ""]


@given(
    st.lists(
        st.sampled_from(
            [*'<>/=" &', "p", "li", "nav", "main", "script", "<!--", "<p>", "</p>"]
        )
    )
)
def test_arbitrary_markup_yields_known_features(fragments):
    assert all(
        feature_weight({}, token.feature) <= 1
        for token in tokenize_page("".join(fragments))
    )


def test_handles_nulls_duplicates_and_empty_input(spark, extractor):
    rows = [(None, None, None), (1, "u", "<p>a</p>"), (1, "u", "<p>a</p>")]
    actual = extractor.extract(create_pages_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        [(None, None, "", 0), (1, "u", "a", 1), (1, "u", "a", 1)]
    )
    assert (
        ContentExtractor.fit(create_pages_df(spark, []))
        .extract(create_pages_df(spark, []))
        .collect()
        == []
    )
