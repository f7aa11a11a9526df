from __future__ import annotations

import re
from html import unescape

import pytest

from cohortspark.llm import pages, queries

from .conftest import DATA_DIR, ODD_TEXTS, counted


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>One<br>two</p><p>three", "One two\n\nthree"),
        ("<article><header><h1>Title</h1></header><p>A &amp; B&nbsp;&copy &lt;b&gt;</article><footer>foot</footer>", "Title\n\nA & B © <b>"),
        ("<body><header>Site</header><nav><ul><li>Menu</ul></nav><div><p>Text <b>bold</b>ly.<div>More</div></p>end</div>", "Text boldly.\n\nMore\n\nend"),
        ("<main><h1>T</h1><div class='cookie-banner'>Accept</div><article>Body</article><section id=comments><article>Nice!</article></section></main>", "T\n\nBody"),
        ("<p>a<script>var t='</p><p>no';</script>b<style>p{}</style></p><!-- <p>no</p> -->", "ab"),
        ("<article><p>a < b and 3<4 > 2</p><form><p>Mail?</p></form><SCRIPT>x", "a < b and 3<4 > 2"),
        ("<div class=adventure><p>Kept</p></div><div class='top ad'>Buy</div></section></b><table><tr><td>1<td>2</table>", "Kept\n\n1\n\n2"),
        ("<article>Cut off <a href='x", "Cut off"),
        ("plain\n\n text", "plain text"),
        ("", ""),
    ],
)
def test_blocks_of_a_page(html, text):
    assert pages.main_text(html, set()) == text


def test_templates_are_removed_and_articles_stay(spark):
    # Made-up pages of one site: no element or class name tells the template from the text.
    page = lambda title, body: f"<html><div><span>Our site</span><p>Read us daily</p></div><h2>{title}</h2><div><p>{body}</p></div><div>All rights reserved</div>"
    long = lambda k: f"This is the story number {k}, which is longer than all of the template. " * 3
    rows = [(k, f"https://Site.example/{k}?x=1", page(f"Story {k}", long(k))) for k in range(8)]
    rows += [(100 + k, f"https://copies.example/{k}", page("The same", long(0))) for k in range(8)]  # one page, stored often
    rows += [(200, "https://small.example/", page("Alone", long(1))), (201, None, page("No host", long(2))), (None, "https://site.example/", page("No key", long(3)))]
    rows += [(300, "https://site.example/null", None), (301, "https://site.example/empty", ""), rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as key", "3 as template").repartition(4)
    got = {(r["page_id"], r["url"]): r["text"] for r in pages.extract_main_text(df).collect()}
    whole = lambda title, body: "\n\n".join(["Our site", "Read us daily", title, body.strip(), "All rights reserved"])
    for k in range(8):
        assert got[k, f"https://Site.example/{k}?x=1"] == f"Story {k}\n\n{long(k).strip()}"
        assert got[100 + k, f"https://copies.example/{k}"] == whole("The same", long(0))
    assert got[200, "https://small.example/"] == whole("Alone", long(1)) and got[201, None] == whole("No host", long(2))
    assert got[None, "https://site.example/"] == whole("No key", long(3)) and got[300, "https://site.example/null"] == got[301, "https://site.example/empty"] == ""
    assert pages.extract_main_text(df).count() == len(rows)
    assert pages.extract_main_text(df.where("false")).collect() == []


def test_odd_texts_are_pages():
    for text in ODD_TEXTS:
        assert "<" in (text or "") or pages.main_text(text or "", set()) == " ".join((text or "").split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_equal_the_text_of_their_articles(spark, folder):
    want = []
    for r in spark.read.parquet(f"{DATA_DIR}/{folder}/pages.parquet").collect():
        article = re.search("<article>(.*?)(</article>|$)", r["html"] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub("</?b>", "", b).replace("<br>", " ")).split()) for b in blocks]
        text = "\n\n".join(b for b in blocks if b)
        want.append((r["page_id"], r["url"], text, len(text)))
    assert counted(queries.page_main_texts(spark, f"{DATA_DIR}/{folder}").collect()) == counted(want)
