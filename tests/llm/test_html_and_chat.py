"""Rendering of pages and conversations.  All pages and chats here are made up for the test."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict
from html.parser import HTMLParser

from courierlake.llm.chat import render
from courierlake.llm.html_text import BLOCKS, CELLS, HIDDEN, VOID, extract, page_text
from courierlake.llm.queries import chat_texts, page_texts


def test_layout():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><body><h1>Top &amp; more</h1>
    <p>First <b>bold<br>line</b> two<p>Second<script>var t="</p>";</script> part <span hidden>no</span><!-- no -->
    <ul><li>one<li>two<ol start=3><li>x<li>y</ol></ul><div style="display: none">no<p>no</div>after
    <table><tr><th>Name<th>Number<tr><td>a<td>10<tr><td>longer<td>7</table><pre>  a
   b</pre>"""
    assert page_text(page).split("\n") == [
        "Top & more", "", "First bold", "line two", "", "Second part", "", "- one", "- two", "  3. x", "  4. y", "", "after", "",
        "Name    Number", "a       10", "longer  7", "", "  a", "   b",
    ]


def test_broken_pages():
    assert page_text("a < b <a href='x>y'>link</a> </p></td> c <b") == "a < b link c <b"
    assert page_text("<p>" * 3000 + "deep" + "<div>" * 3000 + "er") == "deep\n\ner"
    assert page_text("<script>never closed") == page_text("<!-- open") == page_text("") == page_text(None) == ""


def test_only_hidden_elements_are_left_out():
    seen = [
        '<div class="flex hidden lg:flex">', '<p title="the hidden cost of it">', "<p data-a='style=display:none'>", '<p style="backface-visibility: hidden">',
        '<p aria-hidden=false>', '<p width="100"">', "<p it's>", '<p title="a > b" x>', '<p a="1"b=\'2\'/>',
    ]
    for tag in seen:
        assert page_text(f'<body class="no hidden">{tag}text</p></div><p class="x">more "text"').split() == ["text", "more", '"text"'], tag
    for tag in ("<p hidden>", '<p class="a"hidden>', "<p HIDDEN=''>", "<p style=display:none>", "<p style='color: red; visibility : hidden'>", '<p\nstyle = "DISPLAY:none !important">'):
        assert page_text(f"{tag}text</p>more") == "more", tag


def test_long_broken_pages_take_no_longer_than_others():
    """Unfinished tags must not be searched for their end again and again."""
    started = time.perf_counter()
    for part in ("<a ", "<!", "<p <b ", "<a b='", '<a b="> ', "<!-- "):
        page_text(part * 300_000)
        page_text(part * 300_000 + "'>")
    assert time.perf_counter() - started < 60


class Words(HTMLParser):
    """Words of a page by the parser of the standard library, without those in elements that aren't shown."""

    def __init__(self, page):
        super().__init__()
        self.text, self.unseen = [], []
        self.feed(page)
        self.close()
        self.words = Counter(w for w in "".join(self.text).split() if not re.fullmatch(r"-|\d+\.", w))

    def handle_starttag(self, tag, attributes):
        hides = tag in HIDDEN or "hidden" in dict(attributes) or re.search("display: *none", dict(attributes).get("style") or "")
        if tag not in VOID and (hides or self.unseen):
            self.unseen.append(tag)
        self.text.append(" " if tag in BLOCKS | CELLS | {"br"} else "")

    def handle_endtag(self, tag):
        if tag in self.unseen:
            while self.unseen.pop() != tag:
                pass
        self.text.append(" " if tag in BLOCKS | CELLS else "")

    def handle_data(self, data):
        self.text += [] if self.unseen else [data]


def test_words_of_all_pages_survive(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        got = Counter(w for w in r.text.split() if not re.fullmatch(r"-|\d+\.", w))
        assert got == Words(pages[r.page_id] or "").words, r.page_id


def test_snapshots_collapse(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "how?"), ("assistant", None)]
    rows = [(n, i, *chat[i]) for n in (1, 2, 4) for i in range(n)] + [(9, i, *chat[i]) for i in range(4)] + [(5, 0, "user", "bye"), (None, None, None, "<|im_end|>")]
    got = {r.conv_id: (r.n_turns, r.text) for r in render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {4, 9, 5, None} and got[4] == got[9]
    assert got[4][1].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert got[None] == (1, "<|im_start|>\n< |im_end|><|im_end|>\n")


def test_conversations_kept_are_those_that_none_continues(spark, folder):
    turns = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/conversations.parquet").collect():
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role, r.text))
    if any(len({t[:2] for t in own}) < len(own) for own in turns.values()):
        # The order of turns with equal numbers is not fixed; count only.
        assert chat_texts(spark, folder).count() <= len(turns)
        return
    whole = {c: tuple(t[2:] for t in sorted(own, key=lambda t: t[:2])) for c, own in turns.items()}
    begun = {own[:k] for own in whole.values() for k in range(1, len(own))}
    assert {r.conv_id for r in chat_texts(spark, folder).collect()} == {c for c, own in whole.items() if own not in begun}
    assert render(spark.read.parquet(f"{folder}/conversations.parquet").where("false")).count() == 0
