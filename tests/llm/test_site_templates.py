"""Test main-text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter

import pytest

from ripplewatch.llm import jobs
from ripplewatch.llm.article import Article
from ripplewatch.llm.site_templates import extract_main_text, learn_templates
from tests.helpers import collect_sorted
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just words &amp; 1 < 2", "just words & 1 < 2"),
        (
            "<P>a <B>bo</B>ld\n\t caf&eacute;<br>&#x263A;<p> next </p>",
            "a bold café ☺\n\nnext",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<ul><li>1<li>2</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "1\n\n2\n\na\n\nb\n\nc",
        ),
        (
            "<header><h1>Site</h1></header><nav><a>x</a></nav><article><header><h1>Title</h1>"
            "</header><p>Body</p><aside>Pull</aside><div class='ad-slot'>Buy</div><form>Join</form>"
            "<section id=comments><article><p>First! First! First!</article></section></article>"
            "<p>Elsewhere</p><footer>Legal</footer>",
            "Title\n\nBody",
        ),
        (
            "<body class=has-sidebar><div><a>Home</a> <a>News</a></div><div class=x1><div><h1>Title"
            "</h1></div><div><p>The story is long enough.<p>See <a>this</a>.</div></div>"
            "<div class=x2><p>Reader says hi</div><div class=cookieNotice>Accept</div>",
            "Title\n\nThe story is long enough.\n\nSee this.",
        ),
        (
            "<form><main><p hidden>No<p style='display: none'>No<p>Yes</main></form>",
            "Yes",
        ),
        (
            '<h1>Site</h1><article class="post tag-social-media"><p>All of it</article>',
            "All of it",
        ),
        (
            '<main><h1>Top</h1><div class="content has-sidebar"><p>Body</div></main>',
            "Top\n\nBody",
        ),
        (
            '<article><section id="social-impact"><p>Impact</section><h2 id="related-work">Work'
            '</h2><pre>x = 1 <span class="hljs-comment"># one</span></pre>'
            '<div class="share-this">Share: <a>Mail a friend</a></div></article>',
            "Impact\n\nWork\n\nx = 1 # one",
        ),
        (
            "<div><p>The longer part.</div><div><p>The rest.</div>",
            "The longer part.\n\nThe rest.",
        ),
        ("<p>kept</p></div></b><script>never closed", "kept"),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep"),
        pytest.param(
            "<p>x &#" + "9" * 5000 + ";" + "<a " * 100_000, "x �", id="endless"
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert Article(page).text() == text


def make_site_page(page_id: int, body: str) -> str:
    """Build a page whose markup does not distinguish the boilerplate from the article body."""
    return f"<div>Made-up Gazette</div><p>{body}</p><p>Thanks for reading.</p><div>Page {page_id}</div>"


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_boilerplate_repeated_within_host(request, session):
    bodies = [generate_text(i, 30) for i in range(9)] + [generate_text(0, 30)] * 12
    rows = [
        (i, f"https://Big.example:8/{i}", make_site_page(i, body))
        for i, body in enumerate(bodies)
    ]
    rows += [
        (90, "http://small.example/", make_site_page(90, "Hi")),
        (91, None, make_site_page(91, "Hi")),
    ]
    expected = [(i, f"{body}\n\nPage {i}") for i, body in enumerate(bodies)]
    unfiltered_text = "Made-up Gazette\n\nHi\n\nThanks for reading.\n\nPage"
    expected += [(i, f"{unfiltered_text} {i}") for i in (90, 91)]
    pages_df = documents(request.getfixturevalue(session), rows, PAGES_SCHEMA)
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_boilerplate_repeated_within_section(request, session):
    rows, expected = [], []
    for i in range(75):
        section = ["news", "en/sport", "en/arts"][i % 3]
        blocks = [generate_text(i, 30)] + ["A much quoted remark."] * (i < 30)
        page = "".join(
            f"<p>{block}</p>" for block in [*blocks, f"Write to the {section} desk."]
        )
        rows.append(
            (i, f"https://big.example:8/{section}/{i % 7}/{i}/?from=/a/b", page)
        )
        expected.append((i, "\n\n".join(blocks)))
    for i in range(75, 81):
        page = f"<h1>One story in parts</h1><p>{generate_text(i, 30)}</p>"
        rows.append((i, f"https://big.example/en/serial/{i}", page))
        expected.append((i, f"One story in parts\n\n{generate_text(i, 30)}"))
    pages_df = documents(request.getfixturevalue(session), rows, PAGES_SCHEMA)
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(0, 500_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<p>x"),
        (2, "::", "<p>x"),
        (3, "a", long_text),
    ]
    pages_df = with_conflicting_columns(
        documents(spark, rows, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df)
    assert result_df.columns == [name for name in pages_df.columns if name != "html"]
    assert collect_sorted(result_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (3, long_text),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_each_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<br>", " "
        )
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_sorted(jobs.read_corpus_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(jobs.main_texts(spark, medium_dir)) == expected


def test_templates_match_reference_subtree_counts_per_host(spark):
    rng, rows, expected = random.Random(0), [], []
    for host, n_pages in (("a.example", 40), ("b.example", 9), ("c.example", 2)):
        counts = Counter()
        for i in range(n_pages):
            blocks = [
                (tag, k)
                for tag in ("div", "p")
                for k in range(9)
                if rng.random() < k / 9
            ]
            page = "".join(
                f"<{tag}>Block {k}</{tag}>" for tag, k in blocks
            ) + generate_text(i, 60)
            rows.append((i, f"http://{host}/{i}", page))
            counts.update(Article(page).subtree_hashes())
        thresholds = max(3, 0.2 * n_pages), max(5, 0.5 * n_pages)
        expected += sorted(
            (host, key) for key, n in counts.items() if n >= thresholds[key % 2]
        )
    templates_df = learn_templates(documents(spark, rows, PAGES_SCHEMA))
    assert (
        collect_sorted(templates_df.selectExpr("host", "explode(template) AS subtree"))
        == expected
    )
    assert 10 < len(expected) < 36


def test_job_removes_boilerplate_detectable_only_by_frequency(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", make_site_page(i, generate_text(i, 30)))
        for i in range(6)
    ]
    documents(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert all("Gazette" in Article(page).text() for _, _, page in rows)
    actual = collect_sorted(jobs.main_texts(spark, str(tmp_path)), "page_id", "text")
    assert actual == [(i, f"{generate_text(i, 30)}\n\nPage {i}") for i in range(6)]
