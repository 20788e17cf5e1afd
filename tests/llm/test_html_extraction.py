import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmill.llm import html_blocks, html_extraction
from churnmill.llm.html_extraction import (
    TemplateSettings,
    _extract_page_text,
    extract_content_blocks,
    extract_main_text,
    find_template_shingles,
)
from churnmill.llm.queries import page_texts
from churnmill.llm.suffix_array import count_pages_per_ngram, build_suffix_array
from churnmill.llm.tables import SCHEMAS, read_table
from tests.helpers import make_df, rows_moved, collect_tuples
from tests.llm.samples import replace_words, generate_text, with_clashing_columns

STORY = generate_text("story", 40)


def extract_page_text(page):
    blocks = extract_content_blocks(page)
    return _extract_page_text(blocks, *np.zeros((2, len(blocks)), bool))


def make_unmarked_page(page_id, body=None):
    """Build a synthetic page whose boilerplate can only be detected by repetition, not by markup."""
    paragraphs = body or [generate_text((page_id, part), 25) for part in range(2)]
    return (
        "<div>Welcome to the finest made-up news on the web</div><div>Home</div><div>Sport</div><div>About us</div>"
        f"<p>{paragraphs[0]}</p><p>Read on after this message from our kind supporters</p><p>{paragraphs[1]}</p>"
        f"<div>This page has been served with pride and care by machine {page_id}</div>"
    )


def test_extracts_article_text_from_corpus_pages(spark, extract):
    expected = []
    for page_id, url, page_html in collect_tuples(read_table(spark, extract, "pages")):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(page_texts(spark, extract)) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup, 1 < 2 &amp; 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        (
            "<P>a<B>b</b>\n c&#233;&euro;<br>d<br> <BR/>e<p>&lt;p&gt;",
            "ab cé€ d\n\ne\n\n<p>",
        ),
        (
            "<title>t</title><script>if (a<b) w('</p>')</script><style>p{}</style><!-- <p>x</p> -->y",
            "y",
        ),
        (
            '<p title="a > b">x</p><p hidden>y</p><p style="display: none">y</p>z<!-- never closed',
            "x\n\nz",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<nav>m</nav><header>h</header><p>x</p><aside>s</aside><form>f</form><footer>f",
            "x",
        ),
        (
            '<div id="cookieNotice">n</div><p class="lead shadow">x</p><div class="ad-slot">a</div>',
            "x",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>see <a href="/">it</a> now',
            "see it now",
        ),
        (
            "<article><header><h1>T</h1></header><p>x</p><article>reply</article></article><p>else</p>",
            "T\n\nx",
        ),
        (
            f'<p>{STORY}</p><div class="comments"><article>{generate_text(1, 90)}</article></div>',
            STORY,
        ),
        (
            f'<form><div class="has-sidebar"><main><p>{STORY}</p><aside>s</aside></main></div></form>',
            STORY,
        ),
        (
            f"<div><div><h1>T</h1></div><div><p>{STORY}</p></div></div><div><p>a reader says</p></div>",
            f"T\n\n{STORY}",
        ),
        (
            "a<noscript/>b<SCRIPT src='>'>x</scripts><p>y</Script >c<titles>d<style>never closed",
            "abc\n\nd",
        ),
        (
            "<p> a b </p><p>a  b</p><p>a\tb&nbsp;c\u2003d\u200be</p><p> \n </p>",
            "a b\n\na b\n\na b c d\u200be",
        ),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_text_based_on_markup(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <h1> <a href= ' \" <!-- <svg <br> <article> </div> <li> & x".split()
        )
    )
)
@settings(database=None, deadline=None)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_repeated_start_tag_is_classified_once_per_parent(monkeypatch):
    classified_tags = []
    original_nested = html_blocks._nested
    monkeypatch.setattr(
        html_blocks,
        "_nested",
        lambda *args: classified_tags.append(args[1]) or original_nested(*args),
    )
    sources = [
        f'<div class="ad"><p>buy {n}</p></div><div><p>story {n}</p></div>'
        for n in range(50)
    ]
    pages = html_extraction._TokenStream(
        pa.array([*sources, sources[0], None, ""])
    ).pages
    assert [[block.text for block in page] for page in pages] == [
        *([f"story {n}"] for n in [*range(50), 0]),
        [],
        [],
    ]
    assert classified_tags == ["div", "p", "div", "p"]


def test_removes_boilerplate_across_shards_of_same_host_only(spark, either_plan):
    rows = [
        (
            page_id,
            f"https://user@News.example:80/{page_id}",
            make_unmarked_page(page_id),
        )
        for page_id in range(90)
    ]
    edge_rows = [
        (90, "http://other.example/", make_unmarked_page(90)),
        (91, None, None),
        (92, "https://news.example", ""),
    ]
    edge_rows += [(None, None, make_unmarked_page(n)) for n in range(3)]
    pages_df = with_clashing_columns(
        make_df(spark, SCHEMAS["pages"], [*rows, *[rows[0]] * 30, *edge_rows]),
        "text",
        "blocks",
    )
    texts = collect_tuples(
        extract_main_text(pages_df, TemplateSettings(shard_pages=32)), "page_id", "text"
    )

    assert texts[30:120] == [
        (n, f"{generate_text((n, 0), 25)}\n\n{generate_text((n, 1), 25)}")
        for n in range(90)
    ]
    assert texts[:30] == [texts[30]] * 30
    assert [text[:7] for _, text in texts[120:]] == [
        "Welcome",
        "",
        "",
        "Welcome",
        "Welcome",
        "Welcome",
    ]


@pytest.mark.parametrize("shard_pages", [5, 120, 1_000])
def test_detects_template_at_threshold_for_any_shard_size(spark, shard_pages):
    def make_page(page_id):
        notes = [
            note
            for note, n_pages in (("just a fifth here", 50), ("one page too few", 49))
            if page_id < n_pages
        ]
        return "".join(
            f"<p>{text}<p>{page_id} and {page_id}"
            for text in (*notes, generate_text(page_id, 12))
        )

    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, "http://a.example/", make_page(page_id)) for page_id in range(248)],
    )
    assert (
        collect_tuples(
            find_template_shingles(pages_df, TemplateSettings(shard_pages=shard_pages)),
            "n_pages",
        )
        == [(50,)] * 2
    )


def test_removes_article_boilerplate_but_keeps_quotations_and_reprints(spark):
    boilerplate = "Please share this story with all your friends"
    quotation = generate_text("quotation", 15)
    articles = [
        f"<article><p>{generate_text(n, 40)}<p>{quotation if n < 4 else ''}<p>{boilerplate}</article>"
        for n in range(10)
    ]
    reprints = [f"<article><p>{STORY}<p>edition {n}</article>" for n in range(10)]
    rows = [
        (n, f"//host{n // 10}.example", page)
        for n, page in enumerate([*articles, *reprints])
    ]
    texts = dict(
        collect_tuples(
            extract_main_text(make_df(spark, SCHEMAS["pages"], rows)), "page_id", "text"
        )
    )
    assert (texts[0], texts[10]) == (
        f"{generate_text(0, 40)}\n\n{quotation}",
        f"{STORY}\n\nedition 0",
    )


def test_removes_low_frequency_long_repeats_but_keeps_reprints(spark, monkeypatch):
    # Use shards of about four pages, so most repeated spans occur on only one page per shard.
    monkeypatch.setattr(html_extraction, "WELL_MIXED_PAGES", 1)
    notice = "This story was brought to you by our paying members"
    cases = [
        (
            make_unmarked_page(n),
            f"{generate_text((n, 0), 25)}\n\n{generate_text((n, 1), 25)}",
        )
        for n in range(20)
    ]
    cases += [
        (
            f"<article><p>{generate_text(n, 40)}<p>{notice if n < 90 else ''}</article>",
            generate_text(n, 40),
        )
        for n in range(140)
    ]
    cases += [
        (f"<p>{STORY}<p>edition {n}", f"{STORY}\n\nedition {n}") for n in range(25)
    ]
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(n, "//a.example", page) for n, (page, _) in enumerate(cases)],
    )
    texts = collect_tuples(
        extract_main_text(pages_df, TemplateSettings(shard_pages=4)), "page_id", "text"
    )
    assert texts == [(n, text) for n, (_, text) in enumerate(cases)]


def test_long_repeats_are_counted_by_distinct_page_per_host(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "WELL_MIXED_PAGES", 1)
    notices = [
        generate_text("notice", 15),
        " ".join(["la"] * 30),
        generate_text("notice", 15),
    ]
    rows, expected = [], []
    for host, n_notice_pages in (("//a.example", 20), ("//b.example", 19)):
        for n in [*range(120), 0, 0]:
            blocks = [generate_text(n, 100), *(notices if n < n_notice_pages else [])]
            expected.append(
                (len(rows), blocks[0] if n_notice_pages == 20 else "\n\n".join(blocks))
            )
            rows.append(
                (
                    len(rows),
                    host,
                    f"<!-- {len(rows)} --><article><p>{'<p>'.join(blocks)}</article>",
                )
            )
    pages_df = make_df(spark, SCHEMAS["pages"], rows * 2)
    assert collect_tuples(
        extract_main_text(pages_df, TemplateSettings(shard_pages=8)), "page_id", "text"
    ) == sorted(expected * 2)


def test_large_host_with_unique_text_shuffles_few_rows(spark, tmp_path):
    stories = [generate_text(n, 400) for n in range(400)]
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(n, "//a.example", f"<p>{story}") for n, story in enumerate(stories)],
    )
    with rows_moved(spark, tmp_path) as row_counts:
        assert collect_tuples(extract_main_text(pages_df), "page_id", "text") == list(
            enumerate(stories)
        )
    assert row_counts["shuffled"] < 2 * len(stories)


def test_near_duplicates_are_not_materialised_per_word(spark, tmp_path):
    n_copies, n_words = 60, 1_000
    stories = [
        replace_words(generate_text("reprint", n_words), [500], n)
        for n in range(n_copies)
    ]
    rows = [
        (n, "//a.example", f"<article><p>{story}</article>")
        for n, story in enumerate(stories)
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], rows)
    with rows_moved(spark, tmp_path) as row_counts:
        assert collect_tuples(extract_main_text(pages_df), "page_id", "text") == list(
            enumerate(stories)
        )
    assert row_counts["written"] < n_copies * n_words / 2


@pytest.mark.parametrize("depth", [1, 2, 3, 6, 300])
def test_suffix_array_and_ngram_page_counts_match_brute_force(depth):
    rng = random.Random(depth)
    streams = [
        [*rng.choices(range(2), k=rng.randrange(40)), 2 + page_id]
        for page_id in range(6)
    ]
    tokens = [token for stream in streams for token in stream]
    page_ids = [page_id for page_id, stream in enumerate(streams) for _ in stream]
    ngrams = [tokens[start : start + depth] for start in range(len(tokens))]
    assert build_suffix_array(np.array(tokens), depth)[0].tolist() == sorted(
        range(len(tokens)), key=ngrams.__getitem__
    )

    content_tokens = [token for stream in streams for token in stream[:-1]]
    starts, counts = count_pages_per_ngram(
        np.array(content_tokens),
        np.array([len(stream) - 1 for stream in streams]),
        depth,
    )
    expected = Counter(
        ngram
        for ngram, _ in {
            (tuple(gram), page_id)
            for gram, page_id in zip(ngrams, page_ids)
            if max(gram) < 2
        }
    )
    assert {
        tuple(content_tokens[start : start + depth]): count
        for start, count in zip(starts, counts)
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, SCHEMAS["pages"], [])).count() == 0
