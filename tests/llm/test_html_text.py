import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tillhouse.llm.html_text import extract_article_text, extract_articles

# Synthetic paragraphs with enough length and stop words to be classified without context from adjacent blocks.
FIRST_PARAGRAPH = (
    "The river rose in the night and by the morning it was at the doors of the mill. "
    * 3
).strip()
SECOND_PARAGRAPH = (
    "It took the town a week to clear the mud from the streets that lie on the bank. "
    * 3
).strip()
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def test_short_blocks_inherit_label_from_adjacent_blocks():
    page = f"""<div>{MENU_HTML}</div><div>Log in</div><div>{MENU_HTML}</div>
        <h1>The flood</h1><div><p>{FIRST_PARAGRAPH}<p>Nobody was hurt.<p>{SECOND_PARAGRAPH}<p>It is dry now.</div>
        <div>All rights reserved</div><div>{MENU_HTML}</div>"""
    assert extract_article_text(page).split("\n") == [
        "The flood",
        FIRST_PARAGRAPH,
        "Nobody was hurt.",
        SECOND_PARAGRAPH,
        "It is dry now.",
    ]


def test_drops_long_blocks_with_no_stop_words_or_high_link_density():
    page = f"<div>{'cheap flights hotels cars ' * 12}</div><p>{FIRST_PARAGRAPH}</p><div><a href='/more'>{SECOND_PARAGRAPH}</a></div>"
    assert extract_article_text(page) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><p>{}</p><input></form>",
        '<div class="cookie-notice">{}</div>',
        '<p class="ad">{}',
        "<div id=comments><article><p>{}</p></article></div>",
        "<div hidden>{}</div>",
        '<script>var end = "</p>{}";</script>',
        "<!-- <p>{} -->",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_drops_boilerplate_elements_containing_prose(furniture, wrapper):
    page = f"<header>{SECOND_PARAGRAPH}</header><{wrapper}><p>{FIRST_PARAGRAPH}</p>{furniture.format(SECOND_PARAGRAPH)}<p>{FIRST_PARAGRAPH}</p></{wrapper}>"
    assert extract_article_text(page) == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_drops_comments_and_notices_with_obfuscated_class_names(wrapper):
    listing = "x | " * 40 + "y"
    page = f"""<{wrapper}><div class="k1"><p>{SECOND_PARAGRAPH}</div><h1>The flood</h1>
        <div class="k2"><p>{FIRST_PARAGRAPH}<p>{listing}<p>{FIRST_PARAGRAPH}</div><div class="k3">{MENU_HTML}</div><div class="k2">{SECOND_PARAGRAPH}</div>
        <div class="k4"><h2>Readers say</h2>{f'<div class="k5"><b>Kim</b><p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}</div>' * 9}</div>"""
    assert extract_article_text(page).split("\n") == [
        "The flood",
        FIRST_PARAGRAPH,
        listing,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_extracts_exactly_the_content_blocks_of_article_element():
    page = f"""<body class="sidebar"><div class="has-sidebar"><p>{FIRST_PARAGRAPH}</p>
        <article><header><h1><a href="/self">Title</a></h1></header>
        <p>Ok.</p><pre>{"x | " * 40}y</pre>{MENU_HTML}</article>"""
    assert extract_article_text(page).split("\n") == ["Title", "Ok.", "x | " * 40 + "y"]


@pytest.mark.parametrize(
    "layout",
    [
        "<form>{menu}<article>{body}</article></form>",
        '<div class="content-sidebar-wrap">{menu}<article>{body}</article></div>',
        '{menu}<article class="post comments-open">{body}</article>',
        '<form>{menu}<div id="content">{body}</div></form>',
    ],
)
def test_finds_article_inside_boilerplate_like_wrapper(layout):
    body = f'<h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{SECOND_PARAGRAPH}</div><form><p>{SECOND_PARAGRAPH}</form>'
    assert (
        extract_article_text(layout.format(menu=MENU_HTML, body=body))
        == f"The flood\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize("wrapper", ["aside", "div class=related"])
def test_prefers_untagged_article_over_teaser_with_title(wrapper):
    page = f"<div><h1>The flood</h1><p>{FIRST_PARAGRAPH}</div><{wrapper}><article><h1>Read on</h1><p>{SECOND_PARAGRAPH}</article>"
    assert extract_article_text(page) == f"The flood\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "beside",
    [
        "<article><p>{0} {0}</article>",
        "<section><article><h1>Read on</h1><p>Mud.</article></section>",
    ],
)
def test_drops_comments_and_teasers_tagged_as_articles(beside):
    page = f"<article><h1>The flood</h1><p>{FIRST_PARAGRAPH}</article>{beside.format(SECOND_PARAGRAPH) * 3}"
    assert extract_article_text(page) == f"The flood\n{FIRST_PARAGRAPH}"


def test_keeps_all_posts_on_index_page():
    page = f"<article><h2>Monday</h2><p>{FIRST_PARAGRAPH}</article><article><h2>Friday</h2><p>{SECOND_PARAGRAPH}</article>"
    assert extract_article_text(page).split("\n") == [
        "Monday",
        FIRST_PARAGRAPH,
        "Friday",
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("inner", "kept"),
    [
        (
            '<section id="social-impact"><h2>Effects</h2><p>Few left.</p></section>',
            ["Effects", "Few left."],
        ),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<p>It closed at <span class="share-price">42 dollars</span> today',
            ["It closed at 42 dollars today"],
        ),
        (
            '<p>It was the first <i class="ad">advert</i> on the radio',
            ["It was the first advert on the radio"],
        ),
        (
            "<article><p>Ten: rain.</article><article><p>Noon: more rain.</article>",
            ["Ten: rain.", "Noon: more rain."],
        ),
        (
            "<p>See <a href=x>the full report of the committee</a>.</p>",
            ["See the full report of the committee."],
        ),
        (
            f'<div class="commentList"><p>{SECOND_PARAGRAPH}</div><div class="adSlot">{SECOND_PARAGRAPH}</div>',
            [],
        ),
        (
            '<p><span class="sponsored">Buy boots now!</span></p><div class="share-widget-7">Share</div>',
            [],
        ),
        (
            f"<section><h2>2 Comments</h2>{f'<article><p>{SECOND_PARAGRAPH}</article>' * 2}</section>",
            [],
        ),
    ],
)
def test_evaluates_class_names_ids_and_links_per_block(inner, kept):
    page = f'{MENU_HTML}<article class="post comments-open"><h2>The flood</h2><p>{FIRST_PARAGRAPH}</p>{inner}<p>{FIRST_PARAGRAPH}</p></article>'
    assert extract_article_text(page).split("\n") == [
        "The flood",
        FIRST_PARAGRAPH,
        *kept,
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize("title", [["The flood"], []])
def test_finds_untagged_article_inside_page_wide_form(title):
    heading = "".join(f"<h1>{text}</h1>" for text in title)
    page = f'<form>{MENU_HTML}<div>{heading}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class="sidebar"><p>{FIRST_PARAGRAPH}</div></form>'
    assert extract_article_text(page).split("\n") == [
        *title,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "paragraph",
    [
        "Река поднялась ночью, и к утру вода стояла у дверей мельницы. " * 4,
        "河水在夜里上涨，淹到了磨坊门口。" * 3,
    ],
)
def test_detects_prose_by_length_for_languages_without_stop_word_list(paragraph):
    page = f"<div>{MENU_HTML}</div><div><h1>1910</h1><p>{paragraph}<p>{paragraph}</div><div>{MENU_HTML}</div><p>© 2020"
    assert extract_article_text(page).split("\n") == ["1910", *[paragraph.strip()] * 2]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_selects_first_candidate_on_length_tie(tag):
    page = f'<{tag} class="k1"><p>{FIRST_PARAGRAPH}</{tag}>{MENU_HTML}<{tag} class="k2"><p>{FIRST_PARAGRAPH.replace("mill", "barn")}</{tag}>'
    assert extract_article_text(page) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p> a &amp;\n\tb&nbsp;&#x63; &lt;i&gt; &amp;amp; </p>", "a & b c <i> &amp;"),
        ("<p>un<b>bro</b>ken<br>line<br> <br>next", "unbroken line\nnext"),
        ('<P title="a > b">1 < 2</span></P><p>cut <a href="/unfinis', "1 < 2\ncut"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=["references", "inline tags", "broken markup", "huge reference"],
)
def test_strips_markup_and_decodes_character_references(inner, text):
    assert extract_article_text(f"<article>{inner}") == text


TAGS = [
    f"<{slash}{tag}>"
    for tag in "a b br div h1 li main nav p td script".split()
    for slash in ("", "/")
]


@given(
    st.lists(
        st.sampled_from(
            [
                *TAGS,
                "<a href=x>",
                "<article>",
                "<!--",
                "<p id='",
                "&nbsp;",
                "x ",
                FIRST_PARAGRAPH,
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=1500)
def test_malformed_html_produces_trimmed_lines_without_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert "<" not in text and all(
        line and line == " ".join(line.split()) for line in text.splitlines()
    )


def test_parses_long_deeply_nested_page_without_truncation():
    assert extract_article_text("<article>" + "<div><b>word " * 50_000) == "\n".join(
        ["word"] * 50_000
    )


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    input_rows = [
        (1, None, "old"),
        (None, "", "old"),
        (2, MENU_HTML, None),
        *[(3, f"<p>{FIRST_PARAGRAPH}", "old")] * 2,
    ]
    pages_df = spark.createDataFrame(
        input_rows, "page_id long, html string, text string"
    )
    assert rows(extract_articles(pages_df), "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, FIRST_PARAGRAPH),
        (3, FIRST_PARAGRAPH),
        (None, ""),
    ]
    assert extract_articles(pages_df.filter("page_id > 3")).collect() == []
