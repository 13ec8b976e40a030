"""Archives that give every page back, and main text of pages made up for the test."""

import gzip
import hashlib

from bookingflow.llm import main_text, warc
from bookingflow.plans.workspace import new_run_dir
from bookingflow.sources.files import filesystem
from tests.llm.held_out_pages import HELD_OUT_PAGES


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 700)
    same, long = "é" * 600, "".join(chr(33 + i * i % 90) for i in range(50_000))
    pages = [(1, "u1", same), (2, "u\r\n2", same), (9, None, same), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", long), (8, "u", "\r\n\r\n" * 300), (None, "u", "no id")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, size int").repartition(3)
    folder = new_run_dir(spark, "archive-test")
    archives = warc.write_archives(frame, folder)
    rows = warc.read_archives(spark, archives, folder).collect()
    for id_, _, html in pages:
        payload = (html or "").encode()
        own = sorted((r for r in rows if r.id == id_), key=lambda r: r.chunk)
        assert (own[-1].last, own[-1].size, own[-1].sha1) == (True, len(payload), hashlib.sha1(payload).hexdigest())
        if id_ in (1, 2):
            assert (own[0].type, own[0].refers_to, own[0].data) == ("revisit", 9, None)
        else:
            assert own[0].type == "response" and b"".join(bytes(r.data) for r in own) == payload
            assert len(own) == max(1, -(-len(payload) // 700))
    files, root = filesystem(folder)
    for name in (r.name for r in archives.collect()):
        with files.open_input_file(f"{root}/{name}") as file:
            assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")
    empty = warc.write_archives(frame.limit(0), folder + "-empty")
    assert warc.read_archives(spark, empty, folder + "-empty").count() == 0


PAGES = {
    """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">Nav</a></li></ul></nav>
    <!-- ad --><div class="ad">An offer of eight words for you today.</div><article><h1>Head line</h1><p><b>First<br><p>Be.</p>
    <p>Fish &amp; chips &lt;b&gt;\n  cost&nbsp;more   now.</p></article><footer>&copy; x.example &middot; Some words of the owner.</footer>""": "Head line\nFirst\nBe.\nFish & chips <b> cost more now.",
    """<body><header class="top"><a href="/">Site</a></header><main><h1>Title</h1><p>The text of the page goes on for a while here.</p>
    <div class="comments"><p>Nice text, I liked to read it very much!</p></div></main><aside><p>About the author and her books.</p></aside>
    <form><p>Write to us</p><input name="q"></form><script>never closed""": "Title\nThe text of the page goes on for a while here.",
    "": "",
    None: "",
    "<p>": "",
}


def test_main_text_of_whole_pages(spark):
    rows = [(i, "u", p, "x") for i, p in enumerate(PAGES)] + [(2, "u", "", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.main_text(frame).collect()
    assert len(got) == len(rows)
    assert {r.id: r.text for r in got} == dict(enumerate(PAGES.values()))


LONG = "This is a sentence of the article that is long enough to stand for itself, whatever the element around it is called."


def test_names_and_open_heads_never_hide_an_article(spark):
    pages = [f"<html><head><meta charset=utf-8><title>T</title><p>{LONG}<p>{LONG}", f"<article><h1>Title</h1><div class='elementor-widget'><p>{LONG}</p></div></article>"]
    pages += [f"<nav><a href=/>x</a></nav><div class='{name}'><p>{LONG}</p><p>{LONG}</p></div>" for name in ("social-article", "post tags", "navy-theme", "has-sidebar", "no-comments")]
    rows = main_text.main_text(spark.createDataFrame(list(enumerate(["u"] * len(pages))), "page_id long, url string").join(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), "page_id")).collect()
    assert {r.id: r.text for r in rows} == {0: f"{LONG}\n{LONG}", 1: f"Title\n{LONG}", **{i: f"{LONG}\n{LONG}" for i in range(2, len(pages))}}


def test_held_out_pages(spark):
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(HELD_OUT_PAGES)], "page_id long, url string, html string")
    found = {r.id: r.text.split("\n") for r in main_text.main_text(rows).collect()}
    blocks = right = 0
    for i, page in enumerate(HELD_OUT_PAGES):
        for text in (b[0] for b in main_text.text_blocks(page)):
            blocks += 1
            right += (text in found[i]) == text.startswith("+")
    assert right >= 0.95 * blocks


def test_tree_fits_its_labels_and_splits_by_impurity():
    rows, labels = main_text.labelled_blocks(main_text.LABELLED_PAGES)
    tree = main_text.trained_tree()

    def walk(node, row):
        return walk(node[3] if row[node[0]] > node[1] else node[2], row) if isinstance(node, tuple) else node >= 0.5

    right = sum(walk(tree, r) == k for r, k in zip(rows, labels))
    assert right >= 0.95 * len(rows)
    assert main_text.fit_tree([(1.0,), (2.0,), (5.0,)], [False, False, True]) == (0, 3.5, 0.0, 1.0)


def test_odd_markup_keeps_its_text():
    assert [b[0] for b in main_text.text_blocks('<p title="a > b">x</p> 1 < 2 <br/>y<div>z')] == ["x", "1 < 2 y", "z"]
    assert [b[0] for b in main_text.text_blocks("<p>a<!-- <p>b</p> -->c <em>d</em>e</p><style>p{}</style>f")] == ["ac de", "f"]


def test_elements_without_end_tag_hide_no_later_text():
    def texts(page):
        return [b[0] for b in main_text.text_blocks(page)]

    for icon in ("<svg/>", '<svg class="[&>path]:fill" />', "<math/>", "<SVG viewBox='0 0 1 1'/>", "<svg-icon name=x></svg-icon>", "<object data=x>", "<button>", "<svg>"):
        assert texts(f"<p>a</p>{icon}<p>b</p><p>c</p>") == ["a", "b", "c"], icon
        assert texts(f"<p>a</p>{icon}<p>b</p><svg><text>x</text></svg><button>y</button><object>z</object><p>c</p>") == ["a", "b", "c"], icon
    assert texts("<p>a</p><button>Share<p>b</p><button>Like</button>c") == ["a", "Share", "b", "c"]
    assert texts("<p>a</p><svg><g><svg/><text>x</text></g><svg>y</svg>z</svg>b<object>x<object>y</object>z</object>c") == ["a", "b", "c"]
