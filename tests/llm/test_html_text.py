"""Test main text extraction against the articles used to build each page."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, collect_sorted, generate_text, table
from tripledger.llm import queries
from tripledger.llm.html_text import replicate_to_shards, extract_main_text
from tripledger.llm.markup import page_stream
from tripledger.llm.page_shard import build_suffix_array

HTML_FRAGMENTS = [
    *"<>/!-[]&#;\"'= ap\n",
    "<script>",
    "<![",
    "&#9999999",
    "<h1>",
    "<div>",
    "</div>",
]


def extract_texts(spark, htmls, url_template="https://site.example/{}", **options):
    rows = [
        (n, url_template and url_template.format(n), html)
        for n, html in enumerate(htmls)
    ]
    return [
        row.text
        for row in collect_sorted(
            extract_main_text(table(spark, rows, PAGES_SCHEMA), **options)
        )
    ]


def make_non_semantic_page(page_number, body):
    """Wrap ``body`` in site boilerplate that has no semantic tags or class names."""
    return (
        f"<div><div>{generate_text('motto', 9)}</div><div>Advertisement</div></div><div>{body}</div>"
        f"<div><p>Page {page_number} of {generate_text('legal', 14)}</p></div>"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("bare  text\n", "bare text"),
        ("<p>a<b>b</b><i>c<p>d<br>e</p>f", "abc d e f"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2",
            "<b> &amp; é😀 &bogus; 1 < 2",
        ),
        (
            '<title>t</title><p>a<script>x="</p>"</script><!-- <p>c -->b<style>p{}</style>',
            "ab",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>c",
            "a",
        ),
        (
            "<div>teaser</div><article><header><h1>t</h1></header><p>a</article>rest",
            "t a",
        ),
        (
            '<main><p class="ad-slot">x<p>a</p><div id="readerComments"><article>c</article>',
            "a",
        ),
        ('<body class="sidebar"><p class="shadow">a<p class="site-header">x', "a"),
        (
            '<div class="has-sidebar thread"><p>a</p><p hidden>x<p style="display: none">y',
            "a",
        ),
        (
            "<ul><li class=promo>x<li><a>Home</a><li>see <a>this</a> here</ul>",
            "see this here",
        ),
        (
            "<P title='a>b' CLASS=x>a<iframe/><script src=x />b<![if x]>c<!-->d<!-- open",
            "a bcd",
        ),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";" + "<a " * 100_000, "A\ufffd"),
        (
            "<div class=a>x</div><div class=b><h1>t</h1><p>one<p>two</div><div>y</div>",
            "t one two",
        ),
        (
            "<section><h1>t</h1><p>one<p>two</section><section><p>z</section>",
            "t one two z",
        ),
        (
            "<h1>title</h1><p>a long story</p><article>x</article>",
            "title a long story x",
        ),
        (
            "<form><div class=content-sidebar><h1>t</h1>a<div class=sidebar>x</div></form>",
            "t a",
        ),
        ("<header><h1>site</h1></header><footer>x</footer>", ""),
        ("<article><div><h1>t</h1><p>one<p>two</div><p>z</article>", "t one two z"),
        (
            "<h2 id=related-work>h</h2><pre>x <span class=comment># y</span></pre>",
            "h x # y",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_content_from_markup(html, text):
    assert " ".join(page_stream(html)[1].split("\n")[1::2]) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_input_produces_well_formed_stream(html):
    lines = page_stream(html)[1].split("\n")
    assert len(lines) % 2 and all(token for line in lines for token in line.split(" "))


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 50))
def test_suffix_array_matches_naive_sort(symbols, depth):
    expected = sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )
    assert build_suffix_array(np.array(symbols), depth)[0].tolist() == expected


@pytest.mark.parametrize("shard_pages", [3, 512])
def test_host_boilerplate_threshold_is_exact_regardless_of_shard_size(
    spark, shard_pages
):
    at_threshold = generate_text("offer", 8)
    below_threshold = generate_text("quote", 8)
    signature = generate_text("signed", 7)
    pages, articles = [], []
    for n in range(40):
        article = (
            f"The {generate_text(n, 30)}"
            + f" {below_threshold} {generate_text(-n, 8)}" * (n < 11)
        )
        pages.append(
            make_non_semantic_page(
                n, f"<p>{article} {signature}" + f"<h6>{at_threshold}" * (n >= 28)
            )
        )
        articles.append(article)
    assert extract_texts(spark, pages, shard_pages=shard_pages) == articles


def test_boilerplate_only_page_is_empty_and_duplicates_keep_their_article(spark):
    articles = [
        *[generate_text("copied", 30)] * 4,
        *(generate_text(n, 30) for n in range(5)),
        "",
    ]
    pages = [
        make_non_semantic_page(n, f"<p>{article}</p>")
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == articles
    assert extract_texts(spark, [f"<p>{articles[0]}"] * 5) == articles[:1] * 5


def test_article_element_text_is_removed_only_if_on_nearly_every_page(spark):
    quote = generate_text("quote", 12)
    boilerplate = generate_text("plea", 8)
    articles = [generate_text(n, 40) + f" {quote}" * (n % 2) for n in range(10)] + [
        "two words"
    ]
    pages = [
        f"<article><p>{article}</p><p>{boilerplate}</p></article>"
        for article in articles
    ]
    assert extract_texts(spark, pages) == articles


def test_preserves_near_duplicate_article_elements_on_same_host(spark):
    articles = [
        f"{generate_text('a', 40)} edit{n} {generate_text('b', 40)}" for n in range(4)
    ]
    assert (
        extract_texts(spark, [f"<article>{article}</article>" for article in articles])
        == articles
    )


@pytest.mark.parametrize("url", [None, "https://site{}.example/"])
def test_pages_from_different_or_unknown_hosts_are_not_compared(spark, url):
    texts = [f"{generate_text('shared', 10)} {generate_text(n, 10)}" for n in range(4)]
    assert extract_texts(spark, texts, url) == texts


def test_deduplicates_identical_page_rows(spark):
    text = generate_text(1, 20)
    other_text = generate_text(2, 20)
    rows = [
        *[(1, "http://a/", text)] * 30,
        (2, "http://a/", other_text),
        (None, None, None),
    ]
    actual_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert_same_rows(actual_df, [rows[0], rows[-2], (None, None, "")])


def test_extracts_heading_and_document_from_sample_pages(
    spark, sample_dir, sample_docs
):
    texts = {" ".join(doc["text"].split()) for doc in sample_docs}
    results = queries.main_texts(spark, sample_dir).collect()
    assert len(results) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    for row in results:
        assert row.n_chars == len(row.text)
        assert any(row.text[heading_length:] in texts for heading_length in range(70))


def test_single_run_of_large_host_is_replicated_once_per_shard_across_tasks(spark):
    runs_df = table(
        spark,
        [("example.org", 100_001, "a run")],
        "host string, shards int, run string",
    )
    replicas = replicate_to_shards(runs_df.distinct()).selectExpr(
        "shard", "spark_partition_id() AS task"
    )
    replicas = replicas.toArrow()
    assert sorted(replicas["shard"].to_pylist()) == list(range(100_001))
    assert max(Counter(replicas["task"].to_pylist()).values()) < 100_001 / 3
