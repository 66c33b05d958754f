"""Encoding, shards, license notices, page texts and toxicity on small made-up rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import toxicity
from shoptrail.llm.bpe import decode, encode
from shoptrail.llm.licenses import NOTICES, find_licenses
from shoptrail.llm.pages import extract_text, main_text
from shoptrail.llm.shards import permuted, training_order

ODD = [None, "", " \n", "Hello, World's 123 çá İ ΑΣ x\x1cy", "a<|endoftext|>B <|startoftext|>", "x" * 5000, "é" * 700 + " ok", "I'll we've 'S", "word " * 4000, "tie", "tie"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, token_ids string")


def test_ids_and_texts_equal_the_tokenizers_library(spark, docs, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    for r in decode(encode(docs, vocabulary), vocabulary).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)


def test_short_ids_take_two_bytes_each(docs, vocabulary):
    whole, short = ({r.doc_id: np.frombuffer(r.token_ids, kind).tolist() for r in encode(docs, vocabulary, short=s).collect()} for s, kind in ((False, "<u4"), (True, "<u2")))
    assert short == whole


def test_shards_hold_every_sequence_once(docs, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    want = []
    for i, t in enumerate(ODD):
        ids = known.encode(t or "", add_special_tokens=False).ids + [9]
        ids += [9] * (-len(ids) % 32)
        want += [(i, tuple(ids[a:a + 32])) for a in range(0, len(ids), 32)]
    run = lambda df: {r.first_slot: (r.sequences, bytes(r.tokens), bytes(r.doc_ids)) for r in training_order(df, vocabulary, end=9, length=32, block=16).collect()}
    got = run(docs)
    assert sorted(got) == list(range(0, len(want), 16))
    rows = [(int(d), tuple(s)) for _, (n, tokens, ids) in sorted(got.items()) for d, s in zip(np.frombuffer(ids, "<i8"), np.frombuffer(tokens, "<u2").reshape(n, 32).tolist())]
    assert sorted(rows) == sorted(want) and rows != want
    assert run(docs.repartition(3)) == got


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation(size):
    assert sorted(permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_license_notices(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["the", "of", "software", "blue", "é", "under"]) for _ in range(n))
    near = NOTICES["MIT-text"].replace("free of charge, ", "").replace("without restriction", "with no restriction")
    texts = [None, "", filler(300), f"{filler(50)} {NOTICES['MIT']}", f"é {NOTICES['GPL-3.0'].upper()} {filler(9)} {NOTICES['CC-BY-NC-4.0']}", f"{filler(20)}\n{near}\n{filler(20)}", NOTICES["Apache-2.0-notice"]]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(3, "MIT"), (4, "CC-BY-NC-4.0"), (4, "GPL-3.0"), (5, "MIT-text"), (6, "Apache-2.0-notice")]
    for r in rows:
        span = texts[r.doc_id].encode()[r.span_start:r.span_end].decode()
        assert (r.coverage == 1) == (r.doc_id != 5) and span.split()[0].lower() == NOTICES[r.license].split()[0].lower()


def test_notices_and_texts_of_common_licenses(spark):
    whole = [k for k in NOTICES if k.endswith("-text") or k.endswith("notice")]
    assert {"GPL-2.0-text", "LGPL-2.1-full-notice", "AGPL-3.0-notice", "MPL-2.0-notice", "ISC-text", "EPL-2.0-notice", "Unlicense-text", "BSD-3-Clause-text"} <= set(whole)
    texts = [f"Some code.\n{t}\nMore code." for t in NOTICES.values()]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in rows) == [(i, k, 1.0) for i, k in enumerate(NOTICES)]


def test_short_license_notices_with_changed_words(spark):
    texts = ["Released under an MIT License", "It is licensed under the MIT License.", "Released under our own MIT style License", "Released under the Foo License", "Released, under the new MIT License"]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.matched_words) for r in rows) == [(0, "MIT", 4), (1, "MIT", 4), (2, "MIT", 4), (4, "MIT", 5)]
    rows = find_licenses(spark.createDataFrame([(1, "x one b c d y e z")], "doc_id long, text string"), {"own": "a b c d e"}).collect()
    assert [(r.license, r.coverage, r.span_start, r.span_end) for r in rows] == [("own", 0.8, 6, 15)]


def test_long_license_texts_with_words_added_missing_and_changed(spark):
    """Changes may add up along a text, and copies in a row are told apart."""
    rng = random.Random(2)

    def changed(words, one_in):
        out = []
        for w in words:
            how = rng.randrange(3 * one_in)
            out += {0: [], 1: [w, "blue"], 2: ["green"]}.get(how, [w])
        return out

    names = ["GPL-2.0-text", "MPL-2.0-text", "Apache-2.0-text", "GPL-3.0-text", "MIT-full-text"]
    added = [" ".join(w + " blue" * (i % 100 == 50) for i, w in enumerate(NOTICES[k].split())) for k in names]
    mixed = [" ".join(changed(NOTICES[k].split(), 12)) for k in names]
    fifth = [" ".join("x" if i % 6 == 3 else w for i, w in enumerate(NOTICES[k].split())) for k in names]
    half = [" ".join(NOTICES[k].split()[:len(NOTICES[k].split()) // 2]) for k in names]
    texts = [f"Some code {t} more code" for t in added + mixed + fifth + half] + [" and ".join(mixed)]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    long = {(r.doc_id, r.license): r for r in rows if r.license in names}
    assert sorted(long) == sorted([(i, names[i % 5]) for i in range(15)] + [(20, k) for k in names])
    for (i, name), r in long.items():
        assert r.coverage == 1 if i < 5 else 0.8 <= r.coverage < 1
        if i < 5:
            assert texts[i].encode()[r.span_start:r.span_end].decode().split()[:2] == NOTICES[name].split()[:2]


def test_page_texts(spark):
    page = lambda i: f"""<html><head><title>T{i}</title><style>p{{}}</style></head><body><div class="x1">Our shop &amp; more</div><nav><a href="/{i}">Menu {i}</a></nav>
        <div id="c7"><h1>Head {i}</h1><p>One&nbsp;<b>t</b>wo {i}<p>Three {i}<br>four<script>var a = "</p>";</script></div><div class="comments">I agree {i}</div><footer>End {i}</footer></body></html>"""
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(9)]
    rows += [(20, None, None), (21, "http://b.example", ""), (22, "x", "plain &lt;text&gt;  here"), (23, "http://b.example/1", "<article><header>Title</header>Body<form>no</form></article><aside>no</aside>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} One two {i} Three {i} four" for i in range(9)} | {20: "", 21: "", 22: "plain <text> here", 23: "Title Body"}


def test_template_decides_inside_marked_parts(spark):
    page = lambda i: f"""<body><div>Welcome</div><article><p>Part one of {i}</p><div class="x1">Read it in our shop</div></article><div class="x2">Call us</div>
        <article><p>The longer part two of {i}</p></article><p>Postscript {i}</p></body>"""
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(9)] + [(9, "http://b.example/", page(9))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Part one of {i} The longer part two of {i} Postscript {i}" for i in range(9)} | {9: "Part one of 9 Read it in our shop The longer part two of 9"}


def test_templates_of_two_pages_and_of_several_layouts(spark):
    menu = "<div>Home Shop</div>"
    post = lambda i: f"<body>{menu}<div><p>Post {i}</p></div><div>Call us</div></body>"
    item = lambda i: f"<body><section>Basket</section><table><tr><td>Item {i}</td></tr></table><section>Terms</section></body>"
    rows = [(0, "http://a.example/", ""), (1, "http://a.example/1", "<body><h1>Moved</h1></body>")]
    rows += [(i, f"http://a.example/{i}", (post if i % 2 else item)(i)) for i in range(2, 12)]
    rows += [(i, f"http://b.example/{i}", post(i)) for i in (20, 21)]
    rows += [(i, f"http://c.example/{i}", f"<body>{menu}<article><p>Text {i}</p><p>A quotation</p></article></body>") for i in (30, 31)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {0: "", 1: "Moved"} | {i: f"{'Post' if i % 2 else 'Item'} {i}" for i in range(2, 12)}
    assert got == want | {20: "Post 20", 21: "Post 21", 30: "Text 30 A quotation", 31: "Text 31 A quotation"}


def test_toxicity_on_held_out_texts(spark):
    """Invented insults among invented words; half of the texts have no label."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rng.randint(5, 80))]
        if toxic := i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Grumpf", "blarghead", "zwockel"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(got) == 1202 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.3) == bool(y) for i, _, y in rows[600:]) >= 580
    assert {r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_labels_without_a_text_take_no_part_in_the_fit(spark):
    """Invented texts; more than a million labels belong to none of them."""
    docs = spark.createDataFrame([(i, f"{'blarghead' if i % 3 == 0 else 'friend'} number {i}") for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic")
    more = labels.union(spark.range(1000, 1_101_000).selectExpr("id", "cast(id % 2 as int)"))
    want, got = (toxicity.fit(docs, x, max_fit_rows=40) for x in (labels, more))
    assert np.isfinite(got.weights).all() and np.allclose(got.weights, want.weights, atol=0.01)


def test_deep_and_unfinished_pages():
    """Pages nested 100,000 deep, or with a megabyte of tags that never end, keep their text in order."""
    deep = "<article>" + "<div><b>" * 50_000 + "one <i>two</i> three" + "</b></div>" * 50_000 + "<p>four</p></article><nav>menu</nav>"
    assert main_text(deep) == "one two three four"
    aside = "<article>first" + "<div>" * 300 + "<nav><p>menu</p></nav>last" + "</div>" * 300 + "</article>"
    assert main_text(aside) == "first last"
    assert main_text("<p>text</p>" + "<a " * 350_000).startswith("text <a <a")
    assert main_text("<p>text</p><script>var x = '<p>'; y") == "text"
    assert main_text("<p>text</p> more <!-- hidden") == "text more"


def test_a_deeply_nested_page_has_a_template_too(spark):
    page = lambda i: "<div>" * 2000 + f"Welcome<p>Story {i}</p>" + "</div>" * 2000
    rows = [(i, f"http://deep.example/{i}", page(i)) for i in range(6)]
    got = {r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 6 and all("Story" in t for t in got)
