"""Test article extraction on synthetic sites with different page templates."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows
from tillsight.llm.extraction import extract_main_text
from tillsight.llm.kernels.wrappers import extract_articles
from tillsight.plans import joins

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <h1> <![ <article> x <svg> &#".split()
NOTICE = prose("notice", 120)

LAYOUTS = {
    "semantic": (
        "<head><title>{title}</title><script>var end = '</p>';</script></head><body>"
        "<header><h1>The Site</h1></header><nav>{links}</nav><div class=ad>{advert}</div>"
        "<article><header><h1>{title}</h1></header>{body}<form>Sign up {advert}</form>"
        "<section id=comments><article><p>{comment}</article></section></article>"
        "<aside><p>{comment}</aside><footer>{advert}"
    ),
    "meaningless classes": (
        "<div class=a><p>{notice}</p></div><div class=b><div class=c>{links}</div>"
        "<div class=d><h1>{title}</h1><div class=e>Print this page</div>{body}</div>"
        "<div class=f><div class=g><p>{comment}</p></div><div class=g><p>{advert}</p></div></div>"
        "</div><div class=h>{advert}</div>"
    ),
    "bare divs": (
        "<div>{links}</div><div><p>{notice}</p></div><div><h1>{title}</h1><div>{body}"
        "<p>Thanks for reading.</p></div></div><div><p>{advert}</p></div>"
    ),
    "split by adverts": (
        "<div class=nav-offset><div class=post-header><h1>{title}</h1></div>"
        "<div class=part>{opening}<div class=i>{offer}</div></div><div class=j>{advert}</div>"
        "<div class=part>{rest}</div></div><div class=k><p>{comment}</p></div>"
    ),
    "table in a form": (
        "<form><table><tr><td>{links}<td class=has-sidebar><h1>{title}</h1>{body}<ul>{links}</ul>"
        "<td>{advert}<tr><td>Made by the site</table></form>"
    ),
}


def page(layout, n, n_offers=3):
    """Return the HTML of a synthetic page and its expected article text."""
    paragraphs = [prose((n, part), 25) for part in range(2 + n % 4)]
    html = LAYOUTS[layout].format(
        title=prose((n, "title"), 4),
        body="".join(f"<p>{text}</p>\n" for text in paragraphs),
        links="".join(
            f"<li><a href=/>{prose((n, k), 3)}</a>" for k in range(3 + n % 3)
        ),
        advert=prose((n, "advert"), 8),
        comment=prose((n, "comment"), 30),
        notice=NOTICE,
        opening=f"<p>{paragraphs[0]}</p>",
        rest="<br><br>".join(paragraphs[1:]),
        offer=prose(n % n_offers, 6),
    )
    return html, " ".join([prose((n, "title"), 4), *paragraphs])


def extract_texts(*pages):
    cohort = pa.table(
        {"page_id": range(len(pages)), "url": [""] * len(pages), "html": pages}
    )
    return extract_articles(cohort)["text"].to_pylist()


def extract_texts_by_host(spark, hosts, **kwargs):
    pages = [
        (host, html) for host, host_pages in enumerate(hosts) for html in host_pages
    ]
    rows = [
        (n, f"https://site{host}.example/{n}", html)
        for n, (host, html) in enumerate(pages)
    ]
    extracted_df = extract_main_text(spark.createDataFrame(rows, SCHEMA), **kwargs)
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def test_extracts_every_layout_when_hosts_are_split_into_cohorts(spark):
    page_specs = [
        (host, layout, n) for host, layout in enumerate(LAYOUTS) for n in range(60)
    ]
    rows = [
        (page_id, f"https://site{host}.example/{n}", page(layout, n)[0])
        for page_id, (host, layout, n) in enumerate(page_specs)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, SCHEMA), cohort_pages=20
    )
    expected = [page(layout, n)[1] for _, layout, n in page_specs]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_rotating_ads_are_counted_across_entire_host(spark):
    sizes = [(48, 16), (49, 16), (500, 30)]
    hosts = [
        [page("split by adverts", n, n_ads) for n in range(size)]
        for size, n_ads in sizes
    ]
    texts = extract_texts_by_host(spark, [[html for html, _ in host] for host in hosts])
    assert texts == [article for host in hosts for _, article in host]


def test_duplicate_pages_do_not_prevent_template_detection(spark):
    pages = [page("meaningless classes", n) for n in [*[1] * 300, 2]]
    assert extract_texts_by_host(spark, [[html for html, _ in pages]]) == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["sent", "shuffled"]
)
def test_pages_with_different_layouts_share_one_template(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    pages, articles = [], []
    for n in range(12):
        parts = [prose((n, part), 25) for part in range(2 * n + 2)]
        body = "".join(
            f"<p>{a}</p><ul><li>{b}</ul>" for a, b in zip(parts[::2], parts[1::2])
        )
        pages.append(
            f"<div class=d><h1>Title {n}</h1>{body}<div class=i>Offer {n % 4}</div></div>"
        )
        articles.append(" ".join([f"Title {n}", *parts]))
    assert extract_texts_by_host(spark, [pages], cohort_pages=4) == articles


def test_cohort_size_does_not_affect_output_for_irregular_host(spark):
    rng = random.Random(1)
    tokens = [*HTML_FRAGMENTS, "<div class=a>", "<div class=b>", "<ul>", "y", "z"]
    pages = ["".join(rng.choices(tokens, k=20)) for _ in range(200)]
    assert extract_texts_by_host(spark, [pages], cohort_pages=3) == extract_texts(
        *pages
    )


def test_removing_inline_boilerplate_requires_page_alignment():
    (html_a, article), (html_b, _) = page("meaningless classes", 1), page(
        "meaningless classes", 2
    )
    assert extract_texts(html_a, html_b)[0] == article
    assert "Print this page" in extract_texts(html_a)[0]


def test_long_article_does_not_prevent_template_detection_on_short_pages():
    parts = [prose(("long", n), 25) for n in range(100)]
    body = "".join(
        f"<p>{a}</p><ul><li>{b}</ul>" for a, b in zip(parts[::2], parts[1::2])
    )
    layout = "<div class=d><h1>{}</h1><div class=e>Print this page</div>{}</div>"
    pages = [layout.format("Long", body)]
    pages += [layout.format(f"Short {n}", f"<p>{prose(n, 25)}</p>") for n in range(6)]
    expected = [
        " ".join(["Long", *parts]),
        *(f"Short {n} {prose(n, 25)}" for n in range(6)),
    ]
    assert extract_texts(*pages) == expected


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    html, article = page("semantic", 3)
    assert extract_texts(html, html, html) == [article] * 3
    last_word = article.split()[-1]
    variants = [html.replace(last_word, f"edit{n}") for n in range(6)]
    assert extract_texts(*variants) == [
        article.replace(last_word, f"edit{n}") for n in range(6)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>A &amp;amp; <b>B</b>old\n\t&#x1F600;<br>x<p>un<i>shut",
            "A &amp; Bold 😀 x unshut",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<nav>only a menu</nav><!-- <p>note</p> --><p hidden>unseen", ""),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "plain", "no article", "code", "deep"],
)
def test_extracts_single_page(html, text):
    assert extract_texts(html) == [text]


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), max_size=4))
def test_handles_malformed_html(pages):
    assert len(extract_texts(*map("".join, pages), "")) == len(pages) + 1


def test_handles_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        *[(2, "http://a.example/", "<p>twice")] * 2,
        (3, "http://b.example/", "".join(f"<div>{line}</div>" for line in lines)),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    expected = [(None, "", 0), (1, "", 0), *[(2, "twice", 5)] * 2]
    expected.append((3, " ".join(lines), len(" ".join(lines))))
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
