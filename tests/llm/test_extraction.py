"""Tests for leaf block parsing and main text extraction on synthetic pages with layouts unseen in training."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from careledger.llm.element_names import BoilerplateHint
from careledger.llm.extraction import (
    ExtractorTrainingConfig,
    MainTextExtractor,
    labels_from_markup,
    labels_from_text,
)
from careledger.llm.html_blocks import Page
from careledger.llm.page_features import extract_page_features
from careledger.llm.page_layouts import layout_pages
from tests.llm.corpora import prose, collect_row_counts

ONE, TWO, THREE, CHATTER = (
    f"{prose(seed, length)}." for seed, length in ((1, 60), (2, 35), (3, 80), (4, 70))
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"

PAGES = {
    "news site": (
        f"""<title>River rises | The Post</title><div id="cookieBanner"><p>We use cookies. {CHATTER}</p></div>
        <header><h1><a href=/>The Post</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><header><h1>River rises</h1></header><p>{ONE}<aside><p>{CHATTER}</aside>
        <div class="ad-slot">Buy boats now.</div><h2>What next</h2><p>{TWO}</p><ul><li>Sand<li>Bags</ul><p>Yes.</p>
        <footer>Filed under weather.</footer></article>
        <section id="comments"><h3>2 comments</h3><article><p>{CHATTER}</article>
        <article><p>{CHATTER}</article></section>
        </main><form><p>Sign up for our letter.</p><input><button>Go</button></form><footer>&copy; The Post</footer>""",
        ["River rises", ONE, "What next", TWO, "Sand", "Bags", "Yes."],
    ),
    "blog with class names": (
        f"""<body class="has-sidebar"><form id="page"><div class="layout with-sidebar"><div id="menu">{NAV_LINKS_HTML}</div>
        <div class="post"><h1 class="post-title">A &lt;b&gt; day</h1><div class="entry-content"><p>{ONE}</p>
        <blockquote>{TWO}</blockquote><pre>x = 1</pre><div class="share"><a href=#>Share</a> <a href=#>Print</a></div>
        </div><div class="post-comments"><div><p>{CHATTER}</p></div></div></div>
        <div class="sidebar"><h3>About me</h3><p>{CHATTER}</p></div></div>
        <div class="site-footer">Imprint</div></form>""",
        ["A <b> day", ONE, TWO, "x = 1"],
    ),
    "no names at all": (
        f"""<title>Harvest</title><div class=a1>{NAV_LINKS_HTML}</div><div class=a2><h1>Harvest</h1><p>{ONE}</p><p>{TWO}</p>
        <p>{THREE}</p></div><div class=a3><h4>More</h4>{NAV_LINKS_HTML}</div>
        <div class=a4>© 2020 Farm. All rights reserved.</div>""",
        ["Harvest", ONE, TWO, THREE],
    ),
    "table layout": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Harvest</h1><p>{ONE}<p>{THREE}<tr><td>© Farm | <a href=/>Contact</a></table>",
        ["Harvest", ONE, THREE],
    ),
    "short post with a long thread": (
        f"""<article class="post comments-open"><h1>Harvest</h1><p>{TWO}</article>
        <ol class="commentlist"><li class="comment"><p>{ONE}<li class="comment"><p>{CHATTER}<p>{THREE}</ol>""",
        ["Harvest", TWO],
    ),
    "bare paragraphs": (f"<p>{ONE}</p><p>{TWO}</p>", [ONE, TWO]),
    "no markup": (ONE, [ONE]),
    "one short article": ("<article><p>Hi</p></article>", ["Hi"]),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><aside><p>{CHATTER}</aside><footer>{CHATTER}</footer>",
        [],
    ),
    "post filed under a word for furniture": (
        f"""<h1>The Post</h1><nav>{NAV_LINKS_HTML}</nav><article class="post category-social"><h2>Friends</h2><p>{ONE}<p>{TWO}
        </article><footer>© The Post</footer>""",
        ["Friends", ONE, TWO],
    ),
    "the same in plain boxes": (
        f"""<title>Friends - The Post</title><div id=kopf><h1>The Post</h1>{NAV_LINKS_HTML}</div>
        <div class="beitrag advertising-history"><h2>Friends</h2><p>{ONE}<p>{TWO}</div><div id=fuss>© The Post</div>""",
        ["Friends", ONE, TWO],
    ),
    "adverts and terms within paragraphs": (
        f"""<article><h1>Harvest</h1><p>{ONE} <span class="ad">Buy boats now!</span> {TWO}</p>
        <p>The <em class="latin">zea</em> <span class="social-class">mays</span>, {THREE}<small class=sponsored> Hats
        on sale</small></p></article>""",
        ["Harvest", f"{ONE} {TWO}", f"The zea mays, {THREE}"],
    ),
    "prose with misleading names": (
        f"""<nav>{NAV_LINKS_HTML}</nav><main><h1>Lunch</h1><p>{ONE}</p><h2 id="cookie-recipes">Biscuits</h2>
        <p class="side-note">{TWO}</p><ul class="tasting-menu"><li>Soup<li>Fish</ul>
        <table class="share-prices"><tr><td>Flour<td>3</table><p class="ad">Buy boats now.</p><p>{THREE}</p></main>""",
        ["Lunch", ONE, "Biscuits", TWO, "Soup", "Fish", "Flour", "3", THREE],
    ),
    "headline and body in boxes of their own": (
        f"""<div class=haut>{NAV_LINKS_HTML}</div><div><div class=chapeau><h1>Harvest</h1><p>{TWO}</p></div>
        <div class=corps><div class=bloc><p>{ONE}</p></div><div class=bloc><p>{THREE}</p></div></div></div>
        <div class=colonne><h3>Sur nous</h3><p>{CHATTER}</p></div>""",
        ["Harvest", TWO, ONE, THREE],
    ),
    "comments within the article": (
        f"""<article><h1>Harvest</h1><p>{ONE}<p>{TWO}<section id="discussion"><h2>Readers</h2>
        <div><p><a href=/ana>Ana</a></p><p>{CHATTER}</p></div><div><p><a href=/rui>Rui</a></p><p>{THREE}</p></div>
        </section><div class="comments"><h3>More</h3><p>{CHATTER}</p></div></article>""",
        ["Harvest", ONE, TWO],
    ),
    "named inserts between paragraphs": (
        f"""<article><h1>Harvest</h1><p>{ONE}</p><div class="cookie-banner"><p>We use cookies. {TWO}</p></div>
        <p>{TWO}</p><div class="related"><h3>Read more</h3><p>{CHATTER}</p></div>
        <div class="newsletter"><p>Get our letter.</p></div><p>{THREE}</p>
        <div class="social">Share this story</div></article>""",
        ["Harvest", ONE, TWO, THREE],
    ),
    "manual": (
        f"""<title>Installing</title><div class="sphinxsidebar"><h3>Contents</h3>{NAV_LINKS_HTML}</div><div role="main">
        <div class="section" id="installing"><h1>Installing</h1><p>{TWO}</p><div class="section" id="search-paths">
        <h2>Paths</h2><p>{ONE}</p>
        <div class="highlight"><pre><span class="k">make</span> <span class="n">all</span></pre>
        </div></div><div class="section" id="menu"><h2>The menu</h2><p>{THREE}</p></div></div></div>
        <div class="footer">© Us</div>""",
        ["Installing", TWO, "Paths", ONE, "make all", "The menu", THREE],
    ),
    "teasers before the story": (
        f"""<title>Harvest</title><div><article><h2><a href=/1>Rain</a></h2><p>{CHATTER}</article>
        <article><h2><a href=/2>Sun</a></h2><p>{THREE}</article></div>
        <article><h1>Harvest</h1><p>{ONE}<p>{TWO}</article>""",
        ["Harvest", ONE, TWO],
    ),
    "text broken by line breaks": (
        f"""<div id=top>{NAV_LINKS_HTML}</div><div id=story><h1>Harvest</h1>{ONE}<br><br>{TWO}
        <div class=ads>Buy boats.</div>{THREE}</div><div id=bottom>© Farm</div>""",
        ["Harvest", f"{ONE} {TWO}", THREE],
    ),
    "flat page": (
        f"""{NAV_LINKS_HTML}<h1>Harvest</h1><p>{ONE}</p><div class="ad">Buy boats.</div><h2>Later</h2><p>{TWO}</p>
        <div id="comments"><p>{CHATTER}</p><p>{THREE}</p></div><footer>© Farm</footer>""",
        ["Harvest", ONE, "Later", TWO],
    ),
    "menu without an end tag": (
        f"<nav>{NAV_LINKS_HTML}<div><h1>Harvest</h1><p>{ONE}<p>{TWO}</div>",
        ["Harvest", ONE, TWO],
    ),
    "boxed remark": (
        f"""<main><h1>Harvest</h1><p>{ONE}</p><div class="callout"><p>{TWO}</p></div><p>{THREE}</p></main>""",
        ["Harvest", ONE, TWO, THREE],
    ),
}
THREADS = {
    "flat": f"<p>{CHATTER}</p><p>{THREE}</p>",
    "single": f"<h3>Leser</h3><p>{CHATTER}</p>",
    "boxed": f"<h2>Leser</h2><div><b>Ana</b><p>{CHATTER}</p></div><div><b>Rui</b><p>{THREE}</p><p>{CHATTER}</p></div>",
}


@pytest.fixture(scope="module")
def extractor() -> MainTextExtractor:
    return ExtractorTrainingConfig().fit()


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c<br>d&nbsp;&amp;amp;&#233;&#x1F600; </p>tail",
            ["a bc d &amp;é😀", "tail"],
        ),
        ("<p><b>one<br><p>two</b></i></div>three", ["one", "two", "three"]),
        (
            '<script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<p>a<i hidden>no</i><svg><title>no</title><path/></svg>b<div style='display: none'><p>no</div>",
            ["ab"],
        ),
        ("<p hidden>no<p>yes<li hidden>no<li>too", ["yes", "too"]),
        ("<![if x]><![CDATA[no]]><![?]><?php no ?>1 < 2", ["1 < 2"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_leaf_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from(
            "<p>|</p>|<a href=x>|</a>|<li>|<td>|<b>|</b>|<svg>|<h1>|<|<!|&| |x".split(
                "|"
            )
        )
    )
)
def test_handles_arbitrary_tag_soup(extractor, parts):
    (text,) = extractor.main_texts(["".join(parts)])
    assert text == text.strip()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text(extractor, layout):
    html, blocks = PAGES[layout]
    assert extractor.main_texts([html]) == ["\n\n".join(blocks)]


@pytest.mark.parametrize(
    "others",
    ["", f"<section id=methods><h2>Methods</h2><p>{THREE}</p></section>"],
    ids=range(2),
)
@pytest.mark.parametrize(
    "name",
    "results discussion related-work side-effects search-strategy consent".split(),
)
def test_keeps_article_section_regardless_of_id(extractor, name, others):
    section = f'<section id="{name}"><h2>Findings</h2><p>{TWO}</p></section>'
    html = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>A trial</h1><p>{ONE}</p>{others}{section}</article><footer>© Us</footer>"
    blocks = ["A trial", ONE, *(["Methods", THREE] if others else []), "Findings", TWO]
    assert extractor.main_texts([html]) == ["\n\n".join(blocks)]


@pytest.mark.parametrize("thread", THREADS)
@pytest.mark.parametrize("name", ["kommentare", "comentarios", "отзывы"])
def test_removes_comments_with_unseen_class_names(extractor, name, thread):
    assert extractor.names.hint("div", (name,)) == BoilerplateHint.UNKNOWN
    article = f"<div><h1>Ernte</h1><p>{ONE}</p><p>{TWO}</p></div>"
    html = f'<div>{NAV_LINKS_HTML}</div>{article}<div class="{name}">{THREADS[thread]}</div>'
    assert extractor.main_texts([html]) == ["\n\n".join(["Ernte", ONE, TWO])]


def test_learns_new_class_name_from_manual_labels(spark):
    def make_labelled_page(seed: object, class_name: str) -> tuple[str, list[str]]:
        paragraphs = [f"{prose((seed, index), 30)}." for index in range(3)]
        html = f"<article><p>{paragraphs[0]}<p class={class_name}>{paragraphs[1]}<p>{paragraphs[2]}</article>"
        return html, "\n\n".join(
            paragraphs[::2] if class_name == "werbung" else paragraphs
        )

    training_rows = [
        make_labelled_page((seed, name), name)
        for seed in range(10)
        for name in ("werbung", "absatz")
    ]
    extractor = ExtractorTrainingConfig(layout_pages=0).fit(
        labelled=spark.createDataFrame(training_rows, "html string, text string")
    )
    htmls, expected_texts = zip(
        make_labelled_page("new", "werbung"), make_labelled_page("new", "absatz")
    )
    assert extractor.main_texts(htmls) == list(expected_texts)


def test_block_label_accuracy_on_held_out_layouts(extractor):
    pages = [(Page(html), text) for html, text in layout_pages(200, seed=1)]
    predictions = np.concatenate(
        extractor.field.decode(
            [extract_page_features(page, extractor.names) for page, _ in pages]
        )
    )
    assert (
        np.mean(
            predictions == np.concatenate([labels_from_text(*page) for page in pages])
        )
        > 0.98
    )


def test_labels_from_markup_requires_unambiguous_markup():
    assert labels_from_markup(
        Page(f"<div>Menu</div><article><h1>Title</h1><p>{ONE}</article>")
    ) == [False, True, True]
    assert labels_from_markup(Page(PAGES["news site"][0])) is None
    assert labels_from_markup(Page(PAGES["no names at all"][0])) is None


def test_manual_labels_override_defaults(spark):
    html = f"<article><p>{ONE}</article><aside><p>{TWO}</aside>"
    labelled_df = spark.createDataFrame(
        pa.table({"html": [html, html, None], "text": [TWO, None, ONE]})
    )
    assert ExtractorTrainingConfig(layout_pages=0).fit(labelled=labelled_df).main_texts(
        [html]
    ) == [TWO]


def test_extract_returns_text_for_every_row(spark, extractor):
    long_html = f"<article>{f'<p>{ONE} 😀' * 5000}</article>"
    data = {
        "page_id": [1, 1, None, 3, 4],
        "url": ["a", "a", None, "c", "d"],
        "html": [TWO, TWO, long_html, None, ""],
    }
    pages_df = spark.createDataFrame(pa.table(data)).withColumns(
        {"text": lit("extra"), "n_chars": lit("extra")}
    )
    texts = [TWO, TWO, "\n\n".join([f"{ONE} 😀"] * 5000), "", ""]
    expected = Counter(zip(data["page_id"], data["url"], texts, map(len, texts)))
    assert (
        collect_row_counts(
            extractor.extract(pages_df), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
    assert (
        ExtractorTrainingConfig(layout_pages=0)
        .fit(crawl=pages_df.limit(0))
        .extract(pages_df.limit(0))
        .isEmpty()
    )
