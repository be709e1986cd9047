"""Test markup-based text extraction on individual synthetic pages."""

import pytest

from tests.llm.corpus import generate_text
from tripledger.llm.markup import page_stream

BLOCKS = ["The title", generate_text(1, 40), generate_text(2, 40)]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*BLOCKS)


def extract_blocks(html):
    return page_stream(html)[1].split("\n")[1::2]


@pytest.mark.parametrize(
    "furniture",
    [
        "<ul><li><a href=/>Home</a><li><a href=/about/>About us</a></ul>",
        "<form action=/search/>Find anything</form>",
        "<div class=ad data-target = /shop/>Buy now</div>",
    ],
)
def test_trailing_slash_in_unquoted_url_does_not_close_element(furniture):
    assert extract_blocks(furniture + ARTICLE_HTML) == BLOCKS


@pytest.mark.parametrize(
    "empty",
    [
        "<nav/>",
        "<nav id=top />",
        '<svg id="a=b"/>',
        "<nav id='top'/>",
        "<video muted/>",
    ],
)
def test_self_closing_element_does_not_hide_following_text(empty):
    assert extract_blocks(empty + "<p>Before</p>" + ARTICLE_HTML) == ["Before", *BLOCKS]


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_short_text_outside_wrapper_does_not_replace_wrapped_article(wrapper):
    inner_html = f"<div>{ARTICLE_HTML}</div><aside>Elsewhere</aside>"
    assert (
        extract_blocks(
            f"<p>Since 1999</p><{wrapper}>{inner_html}</{wrapper.split()[0]}>"
        )
        == BLOCKS
    )


def test_boilerplate_with_heading_does_not_replace_short_article():
    comments_html = f"<div class=comments>{ARTICLE_HTML}</div>"
    assert extract_blocks("<article>Brief</article>" + comments_html) == ["Brief"]
    assert extract_blocks("<h1>Title</h1><p>Brief</p>" + comments_html) == [
        "Title",
        "Brief",
    ]
    assert extract_blocks(f"<p>{generate_text(3, 40)}</p>" + comments_html) == [
        generate_text(3, 40)
    ]
