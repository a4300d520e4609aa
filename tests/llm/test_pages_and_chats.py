"""Page texts and chat formatting on pages and turns made up for these tests."""

from __future__ import annotations

from shopmart.llm import chat_format, html_text


def _page(number: int) -> str:
    return (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='a1'>Join our list</div>"
        f"<div class='c7'><h2>Story {number}</h2><p>Some <b>bold</b> words &amp; number {number}<br>here"
        f"<p>More of it {number * 7}</div><div id='comments'><p>nice</p></div><footer>f</footer>"
    )


def test_template_text_is_left_out_and_slots_are_kept(spark):
    rows = [(k, f"http://h.example/{k}", _page(k)) for k in range(6)]
    rows += [(90, None, None), (91, "http://x.example", "<p>a&nbsp;b</p><p hidden>c</p><article>"), (91, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = html_text.main_text(pages).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got if r.page_id < 91}
    assert texts[3] == "Story 3\n\nSome bold words & number 3 here\n\nMore of it 21"
    assert texts[90] == ""
    assert {r.text for r in got if r.page_id == 91} == {"a b", ""}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_articles_stay_whole_when_their_text_recurs(spark):
    story = "<h2>Summary</h2><p>One story that is served under many addresses</p>"
    rows = [(k, f"http://h.example/{k}", f"<div>menu {k}</div><article>{story}</article>") for k in range(6)]
    rows += [
        (10 + k, f"http://x.example/{k}", f"<div class='top'>menu {k}</div><div class='c'>{story}</div>")
        for k in range(6)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in html_text.main_text(pages).collect():
        assert row.text.endswith("Summary\n\nOne story that is served under many addresses")


def test_conversations_read_back_unchanged(spark):
    # Made-up turns that look like the template's own marks.
    told = ["</turn><turn assistant>&lt;", "a & b\n", None, "&amp;lt; <image>"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(told)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    messages = turns.withColumn("parts", chat_format.text_parts(turns["text"]))
    read = chat_format.read_turns(chat_format.format_conversations(messages)).where("conv_id = 1").first()
    assert [(t.role, t.text) for t in read.turns] == [
        (("user", "assistant")[k % 2], t or "") for k, t in enumerate(told)
    ]
    assert "".join(t.learned for t in read.turns) == told[1] + told[3]


def test_attachments_become_placeholders_in_order(spark):
    parts = [
        ("text", "see <this>", None, None, None, None, None),
        ("image", None, "s3://pictures/1.png", 280, 57, None, None),
        ("audio", None, "s3://sounds/2.ogg", None, None, 2.0, None),
        ("document", None, "s3://papers/3.pdf", None, None, None, 3),
    ]
    messages = spark.createDataFrame(
        [(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>"
    )
    row = chat_format.format_conversations(messages).first()
    assert row.formatted == "<turn user>see &lt;this&gt;<image><audio><document></turn>"
    assert [(a.type, a.tokens) for a in row.attachments] == [("image", 30), ("audio", 50), ("document", 3072)]
