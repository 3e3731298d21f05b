"""Encoding against the tokenizers library, and article extraction on made-up pages."""

import os
from array import array

from tokenizers import Tokenizer

from welldex.llm.bpe import encode_texts
from welldex.llm.pages import extract_articles


def test_encoding_equals_the_library(spark, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [t for _, t, *_ in rows] + ["Anananan rrrrrr hehehehe! it's <|endoftext|>x 12345 ΣΑΣ ｆｕｌｌ 日本語́ 🎉🎉", "ÀÉ ñ don'T"]
    out = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path).orderBy("doc_id").collect()
    for row, text in zip(out, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(array("I", bytes(row.token_ids))) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(no_docs, path).count() == 0


def test_articles_are_extracted(spark):
    page = """<html class="has-nav"><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
    <header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    {}<aside>More</aside><footer>&copy; 2020</footer></body></html>"""
    marked = page.format("<article><h1>A &amp; B</h1><p>One\n  two<br>three <b>bo</b>ld<p>Last"
                         "<div class='comments'><p>Nice!</p></div></article>")
    plain = [page.format(f"<div id='c{n}'><p>Text number {n}</p></div><div class='box'>Same on all pages</div>") for n in range(4)]
    rows = [(0, "http://a.example/1", marked), (1, None, None), (2, "no url", "")]
    rows += [(10 + n, f"http://b.example/{n}", p) for n, p in enumerate(plain)]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "A & B\n\nOne two three bold\n\nLast", 1: "", 2: "", **{10 + n: f"Text number {n}" for n in range(4)}}
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts_of(spark, pages):
    rows = [(n, f"http://c.example/{n}", f"<html><body>{page}</body></html>") for n, page in enumerate(pages)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    return [r.text for r in found.collect()]


def test_the_template_decides_on_every_page(spark):
    names = ["red", "green", "blue", "white"]
    story = "<div class='story'><p>A long text about the colour {0} and all that it means</p></div><article><a href='/x'>Next: {0}</a></article>"
    assert texts_of(spark, [story.format(n) for n in names]) == [f"A long text about the colour {n} and all that it means" for n in names]
    noted = "<main><p>Read our rules first</p><p>Text on {0}</p><div class='end'>Thanks for reading</div></main>"
    assert texts_of(spark, [noted.format(n) for n in names]) == [f"Text on {n}" for n in names]


def test_copies_of_a_page_are_no_template(spark):
    assert texts_of(spark, ["<div class='story'><p>One text</p></div>"] * 4) == ["One text"] * 4


def test_layouts_whose_names_mislead_keep_their_text(spark):
    # Invented layouts: each wraps or names the article like a part that is usually left out.
    story = "<h1>Title {0}</h1><p>Text {0}</p>"
    comments = "<div id='comments'><article class='comment-body'><p>Nice {0}!</p></article></div>"
    layouts = ["<div class='right-sidebar'><nav><a href='/'>Home</a></nav><article>{}</article>{}<aside><article>Other {{0}}</article></aside></div>",
               "<form action='/search'><div>{}</div>{}<footer>Imprint</footer></form>",
               "<article class='comment-open'>{}</article>{}", "<div class='right-sidebar'><p>Title {{0}}</p><p>Text {{0}}</p></div><!--{}{}-->"]
    for layout in layouts:
        page = layout.format(story, comments)
        assert texts_of(spark, [page.format(n) for n in range(4)]) == [f"Title {n}\n\nText {n}" for n in range(4)]
    table = "<article><p>Levels {0}</p><table class='alert-levels'><tr><td>High {0}</td></tr></table><div class='share-bar'>Tweet</div></article>"
    assert texts_of(spark, [table.format(n) for n in range(3)]) == [f"Levels {n}\n\nHigh {n}" for n in range(3)]


def test_a_page_may_be_as_deep_as_it_is_long(spark):
    assert texts_of(spark, ["<div class='a'>" * 50_000 + "<p>Deep</p>" + "</div>" * 50_000]) == ["Deep"]
