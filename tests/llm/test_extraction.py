"""Tests for wrapper inference and main-text extraction. All pages and hosts are synthetic."""

import html
import re
from collections import Counter

import pytest

from tests.builders import read_rows
from tests.llm.corpus import generate_text, add_conflicting_columns
from tripstrata.llm import extraction, queries, wrappers
from tripstrata.sources.tables import create_metadata_df

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}"
    "</h1></header>{body}<div class='ad-slot'>{noise}</div><form><p>{noise}</form></article>"
    "<section id=comments><article><p>{noise} {noise}</p></article></section></main>"
    "<aside>{noise}</aside><footer>{noise}</footer>",
    "classes": "<div class='page has-sidebar'><div id='topMenu'>{menu}</div><div class='post-{n}'>"
    "<h1>{title}</h1><div class=body>{body}</div></div><div class='cookie-notice'>{noise}</div>"
    "<div class=sidebar><p>{noise}</p></div></div>",
    "nameless": "<div>{menu}</div><div>Welcome, dear reader, to the finest site of all</div>"
    "<div><h1>{title}</h1>{body}<div>Tell your friends about us</div></div><div>Page {n}</div>",
    "obscure": "<div class=qx>{menu}</div><div class=zr><h1>{title}</h1><div class=kp>{body}</div>"
    "<div class=wd>{remarks}</div></div><div class=vb><p>{noise} {noise}</p></div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>Imprint</table></form>",
}


def make_page(layout: str, n: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected main text."""
    blocks = [generate_text(100 * n + k, 25) for k in range(1 + n % 5)]
    tags = ["p", "p", "h2", "blockquote", "p"]
    links = "".join(
        f"<li><a href='/{k}'>{generate_text(k, 2)}</a>" for k in range(3 + n % 3)
    )
    page_html = LAYOUTS[layout].format(
        n=n,
        menu=f"<ul>{links}</ul>",
        remarks="".join(
            f"<div><b>reader{k}</b><p>{generate_text(k + n, 60)}</div>"
            for k in range(n % 4)
        ),
        title=generate_text(n, 4),
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        noise=generate_text(-n - 1, 30, "de"),
    )
    return page_html, " ".join([generate_text(n, 4), *blocks])


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string"
    return add_conflicting_columns(
        create_metadata_df(spark, rows, schema).repartition(3)
    )


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>B<dd>2<dt>C<dd>3<dt>D<dd>4</dl>",
    ]
    wrapper = wrappers.generalise(
        *[wrappers.parse_page(page_html)[0] for page_html in pages]
    )
    expected = "<h1>#constant</>(<p>#constant</>)?<dl>(<dt>#slot</><dd>#slot</>)+</>"
    assert wrappers.loads(wrappers.dumps(wrapper)).expression() == expected


def test_query_extracts_article_text(spark, typical_dir):
    expected = {}
    for row in read_rows(typical_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(
            " ".join(map(html.unescape, re.split("<[^>]*>", article))).split()
        )
        expected[row["page_id"]] = (row["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.main_texts(spark, typical_dir).collect()
    } == expected


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_hosts_with_different_and_mixed_layouts(
    spark, spread_out, monkeypatch, broadcast
):
    monkeypatch.setattr(extraction, "PAGES_PER_SLICE", 5)
    if not broadcast:
        monkeypatch.setattr(extraction, "broadcast_if_small", lambda df: df)
    cases = [(layout, layout, n) for layout in LAYOUTS for n in range(20)]
    cases += [
        ("mixed", layout, n) for n, layout in enumerate(["semantic", "classes"] * 6)
    ]
    cases += [
        ("lone-a", "semantic", 3),
        ("lone-b", "classes", 4),
        *[("copies", "classes", 2)] * 9,
    ]
    rows = [
        (k, f"https://{c[0]}.example/{k}", make_page(*c[1:])[0])
        for k, c in enumerate(cases)
    ]
    result = extraction.extract_main_text(make_pages_df(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {r.page_id: r.text for r in result} == {
        k: make_page(*c[1:])[1] for k, c in enumerate(cases)
    }


def test_handles_edge_case_pages(spark):
    tags = ["p", "h2", "pre"] * 2000
    elements = [
        f"<{tag} class=c{generate_text(n, 1)}>w{n}</{tag}>"
        for n, tag in enumerate(tags)
    ]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("1 < 2 &amp; 3 &lt;b&gt; &#x1F600;&nbsp;&eacute;", "1 < 2 & 3 <b> 😀 é"),
        ("<p>un<b>bro</b>ken<br>line\n\t two</div>", "unbroken line two"),
        ("<p title='a>b'>shown<!-- <p>not shown", "shown"),
        ("<pre>x <span class=comment># note</span></pre>", "x # note"),
        (
            "<p>text <span class=ad>buy</span> on</p><script>'</p>'</script><style>p{}",
            "text on",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off<a href='", "cut off"),
        ("<article>" + "".join(elements), " ".join(f"w{n}" for n in range(6000))),
    ]
    rows = [
        (n, f"http://h{n}.example/", page_html)
        for n, (page_html, _) in enumerate(cases)
    ]
    expected = [(n, url, text) for (n, url, _), (_, text) in zip(rows, cases)]
    rows += [(None, None, "<p>nameless</p>")] * 2 + [(50, "no url", "<p>other</p>")]
    expected += [(None, None, "nameless")] * 2 + [(50, "no url", "other")]
    result = extraction.extract_main_text(make_pages_df(spark, rows)).collect()
    assert Counter(map(tuple, result)) == Counter(expected)


def test_preserves_headline_shared_across_articles(spark):
    rows = [
        (n, "http://a.example/", f"<article><h1>News</h1><p>{generate_text(n, 9)}")
        for n in range(5)
    ]
    result = extraction.extract_main_text(make_pages_df(spark, rows)).collect()
    assert {r.page_id: r.text for r in result} == {
        n: f"News {generate_text(n, 9)}" for n in range(5)
    }


def test_precomputed_wrappers_handle_new_pages_and_unknown_hosts(spark):
    train_rows = [
        (n, "http://a.example/", make_page("nameless", n)[0]) for n in range(12)
    ]
    wrappers_df = extraction.infer_wrappers(make_pages_df(spark, train_rows))
    assert wrappers_df.select("host", "n_pages").collect() == [("a.example", 12)]
    new_pages = [
        ("HTTP://A.example:80/x", "nameless", 33),
        ("http://b.example/", "semantic", 34),
    ]
    rows = [(n, url, make_page(layout, n)[0]) for url, layout, n in new_pages]
    result = extraction.extract_main_text(
        make_pages_df(spark, rows), wrappers_df
    ).collect()
    assert {r.page_id: r.text for r in result} == {
        n: make_page(layout, n)[1] for _, layout, n in new_pages
    }


def test_empty_input_returns_empty_result(spark):
    assert extraction.extract_main_text(make_pages_df(spark, [])).isEmpty()
