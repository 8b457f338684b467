"""Tests for article extraction across page layouts. All pages are synthetic."""

import random
from functools import reduce

import pytest

from tests.llm.corpus import generate_text
from tripstrata.llm import wrappers
from tripstrata.llm.articles import WrappedPage

LAYOUTS = {
    "article in a form": "<form id=page><nav>{menu}</nav><article><h2>{title}</h2>{body}</article>"
    "<footer>{noise}</footer></form>",
    "page in a form": "<form><div>{menu}</div><div class=story><h2>{title}</h2>{body}</div>"
    "<div class=footer>{noise}</div></form>",
    "frame named after its sidebar": "<div class='layout sidebar-left'><div class=sidebar><p>"
    "{noise} {noise} {noise} {noise} {noise}</p></div><article><h1>{title}</h1>{body}</article>"
    "</div>",
    "state class": "<nav>{menu}</nav><article class='post comments-open'><h2>{title}</h2>{body}"
    "</article><footer>{noise}</footer>",
    "teasers as articles": "<div class=a><h1>{title}</h1>{body}</div><div class=b>{teasers}</div>",
    "comments as articles": "<div class=a><h1>{title}</h1>{body}</div><div class=b>{articles}"
    "</div>",
    "comment articles inside": "<article><h1>{title}</h1>{body}<section>{articles}</section>"
    "</article>",
    "comment articles beside": "<main><article><h1>{title}</h1>{body}</article><section><h3>"
    "Responses</h3>{articles}</section></main>",
    "comments inside": "<article><h1>{title}</h1>{body}<div class=zz>{remarks}</div></article>",
    "comments under a heading": "<div class=a><h1>{title}</h1>{body}<div class=b><h3>{n} responses"
    "</h3>{remarks}</div></div>",
    "comments without authors": "<div class=a><h1>{title}</h1>{body}</div><div class=b><h3>"
    "Comments</h3>{bare}</div>",
    "line breaks only": "<div>{menu}</div><div class=c><h1>{title}</h1>{br}</div><div class=d>"
    "{noise}</div>",
    "divisions as paragraphs": "<div>{menu}</div><div class=c><h1>{title}</h1>{divs}</div>"
    "<div class=e>{remarks}</div><div class=d>{noise}</div>",
    "split by an advert": "<div>{menu}</div><div class=w><div class=part><h1>{title}</h1>{first}"
    "</div><div class=ad>{noise}</div><div class=part>{rest}</div></div>",
    "split, without a title": "<div class=w><div class=part><p>{title}</p>{first}</div>"
    "<div class=ad>{noise}</div><div class=part>{rest}</div></div>",
    "split into articles": "<nav>{menu}</nav><article><h1>{title}</h1>{first}</article>"
    "<div class=ad>{noise}</div><article>{rest}</article>",
    "sections": "<nav>{menu}</nav><main><section><h1>{title}</h1>{first}</section><section>{rest}"
    "</section></main>",
    "lead and named body": "<div>{menu}</div><div class=post><div class=intro><h1>{title}</h1>"
    "{first}</div><div class=text>{rest}</div></div>",
    "lead and nameless body": "<div class=a><div class=b><h1>{title}</h1>{first}</div>"
    "<div class=c>{rest}</div></div><div class=d><p>{short}</p></div>",
    "lead and loose paragraphs": "<div>{menu}</div><div class=a><div class=b><h1>{title}</h1>"
    "{first}</div>{rest}</div><div class=c>{short}</div>",
    "title in a named header": "<div>{menu}</div><div class=post><div class=entry-header><h1>"
    "{title}</h1></div><div class=entry-content>{body}</div></div>",
    "two headers": "<header><h1>Site</h1></header><div class=post><header><h1>{title}</h1>"
    "</header>{body}</div>",
    "title called a header": "<div>{menu}</div><div class=post><h1 class=page-header>{title}</h1>"
    "{body}</div>",
    "site name as h1": "<div><h1>Site</h1></div><div class=a><h2>{title}</h2>{body}</div>"
    "<div class=b><p>{noise} {noise}</p></div>",
    "h2 beside the body": "<div>{menu}</div><div class=post><div class=t><h2>{title}</h2></div>"
    "<div class=text>{body}</div></div>",
    "compound names": "<div id=mainmenu>{short}</div><div class=post><h1>{title}</h1>{body}"
    "<div class=adsbygoogle>{noise}</div><div class=commentlist><p>{noise}</p></div>"
    "<div id=cookiebar>{short}</div></div>",
    "roles and services": "<div class=post><h1>{title}</h1>{body}<div id=disqus_thread><p>{noise}"
    "</p></div><div role=dialog>{noise}</div><div role=alert>{short}</div><div class=gdpr>{short}"
    "</div><div class=signup>{short}</div></div>",
    "generated names": "<div class=x1f>{menu}</div><div class=k2c><h1>{title}</h1>"
    "<div class=css-3ad9f>{body}</div></div><div class=z9q><p>{noise}</p></div>",
    "grid columns": "<div class=row><div class=col-md-8><h1>{title}</h1>{body}</div>"
    "<div class=col-md-4><p>{noise}</p></div></div>",
    "numbered classes": "<div class=c0>{menu}</div><div class=c1><h1>{title}</h1>{body}</div>"
    "<div class=c2><p>{noise}</p></div><div class=c3>{bare}</div>",
    "records led by a button": "<div class=a><h1>{title}</h1>{body}</div><div class=b><div><div>"
    "<button>x</button></div><p>{short}</div><div><div><button>x</button></div><p>{short}</div>"
    "{bare}</div>",
    "list": "<div>{menu}</div><div class=a><h1>{title}</h1>{first}<ul>{items}</ul></div>"
    "<div class=b>{short}</div>",
    "table": "<div>{menu}</div><div class=a><h1>{title}</h1>{first}<table>{rows}</table></div>"
    "<div class=b>{short}</div>",
    "table head": "<article><h1>{title}</h1><table><tr class=header><th>{first}</th></tr>{rows}"
    "</table></article>",
    "video fallback": "<article><h1>{title}</h1>{body}<video src=x><p>Your browser cannot play {n}"
    "</p></video></article>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a generated page's HTML and its expected main text."""
    rng = random.Random(seed)
    paragraphs = [
        generate_text(100 * seed + k, rng.randint(15, 50)) for k in range(2 + seed % 5)
    ]
    comments = [
        f"<b>reader{k}</b><p>{generate_text(k, 60, 'fr')}"
        for k in range(seed, seed + seed % 4)
    ]
    teasers = [
        f"<h3><a href=/t>{generate_text(k, 4)}</a></h3><p>{generate_text(k, 15)}"
        for k in range(seed, seed + 3)
    ]

    def wrap_each(tag: str, texts: list[str]) -> str:
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    links = wrap_each(
        "li", [f"<a href='/{k}'>{generate_text(k, 2)}</a>" for k in range(3 + seed % 3)]
    )
    html = LAYOUTS[layout].format(
        n=seed,
        menu=f"<ul>{links}</ul>",
        title=generate_text(seed, 4),
        body=wrap_each("p", paragraphs),
        first=wrap_each("p", paragraphs[:1]),
        rest=wrap_each("p", paragraphs[1:]),
        br="<br><br>".join(paragraphs),
        divs=wrap_each("div", paragraphs),
        items=wrap_each("li", paragraphs[1:]),
        rows=wrap_each("tr", [f"<td>{paragraph}" for paragraph in paragraphs[1:]]),
        noise=generate_text(-seed - 1, 30, "de"),
        short=generate_text(-seed - 1, 6, "de"),
        remarks=wrap_each("div", comments),
        bare=wrap_each("div", [comment.partition("</b>")[2] for comment in comments]),
        articles=wrap_each("article", comments),
        teasers=wrap_each("article", teasers),
    )
    return html, " ".join([generate_text(seed, 4), *paragraphs])


def extract_texts(pages: list[str]) -> list[str]:
    """Infer a wrapper from pages of the same host and extract each page's main text."""
    parsed_pages = (wrappers.parse_page(html, numbered=False)[0] for html in pages)
    wrapper = wrappers.loads(wrappers.dumps(reduce(wrappers.generalise, parsed_pages)))
    return [WrappedPage(html, wrapper).main_text() for html in pages]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    pages, expected = zip(*[make_page(layout, seed) for seed in range(20)])
    assert extract_texts(pages) == list(expected)


@pytest.mark.parametrize(
    "part",
    [
        "<ul><li><b>a</b><p>b</p><li><b>c</b><p>d</p></ul>",
        "<section><div><h4>a</h4><p>b</p></div><div><h4>c</h4><p>d</p></div></section>",
        "<div><b>a</b><p>b</p></div><div><b>c</b><p>d</p></div>",
    ],
)
def test_labelled_article_sections_are_not_classified_as_comments(part):
    assert extract_texts([f"<article><p>start</p>{part}</article>"]) == [
        "start a b c d"
    ]


def test_malformed_html_yields_ordered_subset_of_input_words():
    tags = "article main section div p h1 h2 h4 ul li form header button table td b".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        "<div class=post>",
        "<div class=ad>",
        "<div class=text>",
        "<a href=/>",
        "</a>",
    ]
    rng = random.Random(3)

    def make_malformed_html() -> str:
        return "".join(
            rng.choice(fragments) + rng.choice(["", f" {n} "]) for n in range(60)
        )

    for _ in range(300):
        for text in extract_texts(
            [make_malformed_html() for _ in range(rng.randint(1, 4))]
        ):
            positions = list(map(int, text.split()))
            assert positions == sorted(set(positions))
