"""Reading of awkward pages, and template deduction against a direct computation.

All pages are made up for these tests.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from shopmart.llm import html_text

STORY = "<h1>Rivers</h1><p>They run to the sea."


def _texts(spark, pages):
    rows = [(k, url, page) for k, (url, page) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_text.main_text(table).collect()}


@pytest.mark.parametrize(
    "page,expected",
    [
        (f'<body class="page has-sidebar"><article>{STORY}</article>', None),
        (f'<body id="comments"><article class="post comments-open">{STORY}</article>', None),
        (f'<div class="sidebar"><article>{STORY}</article></div>', None),
        (f'<article>{STORY}<section class="related-work"><p>Lakes.</section>', ["Lakes."]),
        (f'<article>{STORY}<ul><li class="share">Send it<li>One<li>Two</ul>', ["One", "Two"]),
        (f'<article>{STORY}<table><tr><td class="ad">Buy!<td>5<tr><td>6</table>', ["5", "6"]),
        (f'<article>{STORY}<ul><li>A<ul><li class="ad">B<li>C</ul>D</ul>', ["A", "C", "D"]),
        (f'<article>{STORY}</article><div class="comments"><article class="comment">Nice!'
         "</article><article>So nice! So very, very nice! Nicer than that!</article></div>", None),
        (f'<article>{STORY} It is <span class="ad">BUY</span> far.</article>', "far"),
    ],
)
def test_names_and_open_items_lose_nothing_of_an_article(page, expected):
    story = ["Rivers", "They run to the sea."]
    if expected == "far":
        story, expected = ["Rivers", "They run to the sea. It is far."], None
    found = html_text._article(html_text.read_page(page), set(), [], "")
    assert [b.text for b in found] == story + (expected or [])


def test_an_article_spread_over_boxes_comes_out_whole(spark):
    def page(k):
        return (
            f"<body><div class=top>Welcome to the river site</div><div class=content>"
            f"<div class=lead>Lead {k}</div><div class=rest><p>Body {k} {'flows ' * 9}<ul><li>Item {k}</ul>"
            f"<blockquote>Quote {k}</blockquote></div></div><div class=end>All rights kept</div>"
        )

    texts = _texts(spark, [(f"http://a.example/{k}", page(k)) for k in range(1, 7)])
    for k, text in enumerate(texts[i] for i in range(6)):
        n = k + 1
        assert text == f"Lead {n}\n\nBody {n} {'flows ' * 8}flows\n\nItem {n}\n\nQuote {n}"


def test_the_template_tells_the_article_from_a_list_of_others(spark):
    def page(k):
        others = "".join(f"<article class=card>Story {k + j}</article>" for j in range(2, 2 + k % 3 + 1))
        return f"<article class=story>Story {k}. {'It goes on. ' * 9}</article><section>{others}</section>"

    texts = _texts(spark, [(f"http://b.example/{k}", page(k)) for k in range(8)])
    alone = _texts(spark, [("http://c.example/1", page(1))])
    for k, text in texts.items():
        assert text == f"Story {k}. {'It goes on. ' * 9}".strip()
    assert alone[0].endswith("Story 3\n\nStory 4")  # one page shows no template


def test_templates_equal_a_direct_deduction(spark):
    def page(k):
        swapped = ("<p>Left</p><p>Right</p>", "<p>Right</p><p>Left</p>")[k % 2]
        twice = "<p>Twice</p>" * (1 + k % 2)
        return f"<div class=a><p>Top</p>{swapped}<div class=b>Text {k} {'flows ' * 9}</div>{twice}<p>End</p></div>"

    pages = [page(k) for k in range(10)]
    rows = [(k, f"http://d.example/{k}", "d.example", p) for k, p in enumerate(pages + pages[:3])]
    table = spark.createDataFrame(rows, "page_id long, url string, host string, html string")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = html_text.templates(html_text.page_tokens(table), 0.5, 4).first()

    # directly: tokens with equal counts on every page, in one order on nearly all of them
    counts, orders = defaultdict(lambda: [0] * 10), []
    for k, text in enumerate(pages):
        order = []
        for block in html_text.read_page(text).blocks:
            counts[block.text][k] += 1
            order.append(block.text)
        orders.append(order)
    classes = defaultdict(list)
    for text, vector in counts.items():
        if sum(v > 0 for v in vector) >= 5:
            classes[tuple(vector)].append(text)
    expected = set()
    for members in classes.values():
        seen = [tuple(dict.fromkeys(t for t in order if t in members)) for order in orders]
        if max(map(seen.count, seen)) >= 9:
            expected |= set(members)
    assert expected == {"Twice"}  # Left and Right change places, which spoils their class
    assert set(got.texts) == {html_text._number(t) for t in expected}


def test_very_long_and_hostile_pages(spark):
    deep = "<div>" * 3000 + "core" + "</div>" * 3000
    long = "<article>" + "<p>word " * 60_000 + "</article>"
    texts = _texts(spark, [("u", deep), ("u", long), ("u", "<" * 5000), (None, None)])
    assert texts[0] == "core" and texts[1].count("word") == 60_000 and texts[3] == ""
