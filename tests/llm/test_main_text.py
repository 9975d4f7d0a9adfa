"""Main text of pages with known articles.  All pages are made up."""

import json
import random

from ledgerloom.llm.main_text import Wrapper, blocks_of, extract_main_text, infer_wrappers


def made_page(rng, article, root="article"):
    word = lambda: rng.choice(["sea", "wind", "boat", "rain"]) + str(rng.randrange(99))
    items = "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(rng.randrange(1, 6)))
    extra = "".join(x for x in (
        f'<div class="notice">{word()}</div>', f"<aside><p>{word()}</p></aside>", f'<form action="x"><label>{word()}<input></label></form>',
        f'<section id="comments"><p>{word()} said</p></section>', "<!-- <p>no</p> -->", '<script>var a = "</p><p>no";</script>') if rng.random() < 0.5)
    return (f"<!DOCTYPE html><html><head><title>{word()}</title><style>p{{}}</style></head><body class='no-sidebar'><header><h2>{word()}</h2></header>"
            f"<nav><ul>{items}</ul></nav>{extra}<{root}>{article}</{root}><div class='side-bar ad'>{word()}</div><footer>&copy; {word()}</footer>")


def test_articles_come_back_whole(spark):
    rng = random.Random(6)
    body = '<h1>T &amp;amp; <i>x</i>y</h1><p>one\n two<br>three&nbsp;&lt;b&gt;<p>four <a href="#">five</a></p><ul><li>a<li>b</ul><div class=share>no</div><table><tr><td>c<td>d</table>tail'
    text = "T &amp; xy\none two three <b>\nfour five\na\nb\nc\nd\ntail"
    pages = [(i, f"http://{'main' if i % 2 else 'www'}.example.org:80/{i}", made_page(rng, body, "main" if i % 2 else "article")) for i in range(40)]
    pages += [(100, None, None), (101, "no url", ""), (None, "http://www.example.org/", made_page(rng, "<p>é</p>")), (103, "http://x/", "a < b &amp; c")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.url, r.text) for r in extract_main_text(df).collect()}
    assert got == {i: (u, text) for i, u, _ in pages[:40]} | {100: (None, ""), 101: ("no url", ""), None: (pages[42][1], "é"), 103: ("http://x/", "a < b & c")}
    assert extract_main_text(df.limit(0)).count() == 0


def test_pages_without_article_element(spark):
    page = lambda i: f"<body><div class=menu>m{i}</div><div><p>Text {i}</p><p>All pages say this</p></div><div><a href=x>link {i}</a></div></body>"
    df = spark.createDataFrame([(i, "http://h/", page(i)) for i in range(5)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {i: f"Text {i}\nAll pages say this" for i in range(5)}


def test_wrapper_resolves_mismatches():
    wrapper = Wrapper()
    for page in ("<div><h1>a</h1><p>b</p></div>", "<div><h1>c</h1><p>d</p><p>e</p></div>", "<div><h1>c</h1><h2>x</h2><p>d</p></div>"):
        wrapper.add_page(blocks_of(page))
    assert wrapper.expression() == "div(h1(#) h2(#)? [p(#)]+)"


def test_partial_wrappers_agree_with_one(spark):
    rng = random.Random(8)
    pages = [made_page(rng, "<p>x</p>" * rng.randrange(1, 4)) for _ in range(30)]
    df = spark.createDataFrame([("http://h/", p) for p in pages], "url string, html string")
    one, many = (infer_wrappers(df.repartition(n)).first() for n in (1, 7))
    assert one.pages == many.pages == 30 and json.loads(one.slots) == json.loads(many.slots)


def test_deep_nesting_stays_small():
    page = "<div><section>" * 3000 + "deep" + "</section></div>" * 10 + "<p>up</p>"
    assert [(p, t) for p, t, _ in blocks_of(page)] == [(("div", "section"), "deep"), (("div", "section", "p"), "up")]
    Wrapper().add_page(blocks_of(page))


def texts_of(spark, pages):
    df = spark.createDataFrame([(i, "http://h/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(df).orderBy("page_id").collect()]


def test_elements_around_the_main_content_are_no_sidebars(spark):
    side = "<div class=sidebar>side</div>"
    for page in (f'<div class="content-sidebar-wrap"><main><p>The long main text</p></main>{side}</div>',
                 f"<form><div><p>The long main text</p></div>{side}</form>", f"<form><article><p>The long main text</p></article>{side}</form>",
                 f'<div class="comments-open"><article><p>The long main text</p><div class=share>no</div></article></div>{side}',
                 "<aside><article>side</article></aside><main><p>The long main text</p></main>"):
        assert texts_of(spark, [f"<body>{page}</body>"]) == ["The long main text"]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><h1>Heading</h1><div><p>Only text</p></div></body>"
    for n in (1, 2, 3, 5):
        assert texts_of(spark, [page] * n) == ["Heading\nOnly text"] * n
    different = [f"<body><h1>Site</h1><div><p>Text {i}</p></div></body>" for i in range(3)]
    assert texts_of(spark, different) == [f"Text {i}" for i in range(3)]


def test_template_text_inside_articles_goes(spark):
    page = lambda i: (f"<body><article><h1>Title {i}</h1><section><p>Text {i}</p></section>" + "<section><h3>Read on paper</h3></section>" * (i % 4 > 0)
                      + "<div>Written by our staff</div></article></body>")
    assert texts_of(spark, [page(i) for i in range(8)]) == [f"Title {i}\nText {i}" for i in range(8)]


def recipe(i, note=""):
    steps = "".join(f"<p>Step {j} of recipe {i} takes some time</p>" for j in range(i % 5 + 2))
    return (f"<body><article><h1>Recipe {i}</h1><section><h2>Ingredients</h2><ul><li>Salt<li>Thing {i}</ul></section>"
            f"<div><h2>Method</h2></div><section>{steps}{note}</section></article></body>")


def test_headings_that_introduce_text_stay_however_many_pages_there_are(spark):
    for n in (1, 4, 12):
        for i, text in enumerate(texts_of(spark, [recipe(i) for i in range(n)])):
            steps = [f"Step {j} of recipe {i} takes some time" for j in range(i % 5 + 2)]
            assert text.split("\n") == [f"Recipe {i}", "Ingredients", "Salt", f"Thing {i}", "Method", *steps]


def test_template_sentence_among_paragraphs_goes(spark):
    note = "Read our letter every week"
    pages = [recipe(i, f"<p>{note}</p>") for i in range(12)]
    assert texts_of(spark, pages) == texts_of(spark, [recipe(i) for i in range(12)])
    # A few pages do not tell; nor do versions of one article, which share most of their text.
    assert all(note in text for text in texts_of(spark, pages[:4]))
    story = "".join(f"<p>Paragraph {j} is the same in all versions</p>" for j in range(9))
    versions = [f"<body><article>{story}<p>Version {i}</p></article></body>" for i in range(12)]
    assert all(text.count("\n") == 9 for text in texts_of(spark, versions))
