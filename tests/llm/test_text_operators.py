"""Text operators on small tables made up for these tests, against brute force or a round trip."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import (byte_bpe, fingerprints, languages, mixing, near_copies, page_text, passages,
                        quality, token_files, vector_copies)

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 7)))
         for _ in range(400)]


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


LONG = prose(3000, 1)
TEXTS = [None, "", "one", "two words", prose(80, 2), prose(80, 2), prose(80, 2) + " end", LONG,
         prose(30, 3) + LONG[5000:9000] + prose(30, 4), " \n ", "ab " * 300, "漢字 é́ \x00 'll", "İ, x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", None if i % 4 else "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, source string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints_follow_edits(docs, spark):
    found = by_id(fingerprints.fingerprint_edits(docs, 4))
    assert len(found) == len(TEXTS)
    assert found[12]["fingerprint"] == found[15]["fingerprint"] != found[21]["fingerprint"]
    assert found[12]["near_next"] == 1.0 and 0.4 < found[21]["near_edited"] < 0.8
    assert found[3]["fingerprint"] == "" and found[0]["near_next"] == 1.0
    assert fingerprints.fingerprint_edits(docs.limit(0), 4).count() == 0
    pair = spark.createDataFrame([(LONG[:4000], LONG)], "a string, b string")
    pair = fingerprints.add_fingerprint(fingerprints.add_fingerprint(pair, "a", "fa"), "b", "fb")
    assert pair.select(fingerprints.containment(F.col("fa"), F.col("fb"))).first()[0] > 0.9


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs):
    found = by_id(near_copies.near_copies(docs))
    sets = {i * 3: shingles(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def roots(sets, percent):
    """Brute force: the least id of each component of sets that are alike enough."""
    hold, root = {}, {i: i for i in sets}
    for i, found in sets.items():
        for shingle in found:
            hold.setdefault(shingle, []).append(i)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, found in sets.items():
        both = Counter(j for shingle in found for j in hold[shingle] if j < i)
        for j, n in both.items():
            if 100 * n >= percent * (len(found) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in sets}


def test_a_crowd_of_near_copies_around_the_limit(spark, monkeypatch):
    """Thousands of edits of one text, most of them too far from it but near to each other."""
    monkeypatch.setattr(near_copies, "BLOCK", 500)
    pick, base = random.Random(11), prose(90, 70).split()
    texts = []
    for _ in range(2500):
        words = list(base)
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(90) // 3 * 3] = pick.choice("xyz")
        texts.append(" ".join(words))
    crowd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(crowd).collect()}
    assert found == roots({i: shingles(t) for i, t in enumerate(texts)}, 85)
    assert 20 < len(set(found.values())) < 2500


def test_blocks_return_one_link_for_each_two_components(spark):
    sets = [np.arange(i % 3, 100, dtype=np.uint64) for i in range(30)] + [np.arange(500, 600, dtype=np.uint64)]
    ids, low = np.arange(31) + 7, np.arange(31) % 2 == 0
    whole = np.ones(31, bool)
    assert len(near_copies.joining_links(ids, ids, sets, whole, whole, 85)) == 29
    links = near_copies.joining_links(ids, np.r_[np.zeros(29, int), 1, 2], sets, low, ~low, 85)
    assert len(links) == 1 and 36 in links[0]


def check_repeats(found, texts):
    """Compare the removal with a plain walk through all texts in the order of their ids."""
    seen = set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        row = found[i]
        assert row["kept"] == bytes(b for b, g in zip(data, gone) if not g)
        assert sum(s["end"] - s["start"] for s in row["removed"]) == gone.sum()


def test_repeated_passages_equal_brute_force(docs):
    texts = {i * 3: t for i, t in enumerate(TEXTS)}
    check_repeats(by_id(passages.remove_repeats(docs)), texts)
    check_repeats(by_id(passages.remove_repeats(docs, few=1, crowd=1)), texts)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_passage_of_most_documents_in_ever_new_surroundings(spark):
    shared, rare = prose(30, 8), prose(25, 9)
    texts = {i: f"{prose(8, i % 6000)} {shared if i % 3 else rare[i % 40:]} {prose(6, i % 700)}"
             for i in range(9000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check_repeats(by_id(passages.remove_repeats(docs, few=4, crowd=500)), texts)


def test_cut_characters_go_and_replacement_characters_stay(spark):
    whole = "a\ufffdb \ufdd0b\ufdd0a é漢😀 \ufffd"
    cuts = ["漢".encode()[1:] + whole.encode(), whole.encode() + "😀".encode()[:3],
            b"\xc3" + whole.encode() + b"\xe6\xbc", whole.encode()]
    table = spark.createDataFrame([(bytearray(c),) for c in cuts], "kept binary")
    assert {r[0] for r in table.select(passages.as_text("kept")).collect()} == {whole}


def test_byte_bpe_equals_the_library(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    for i, text in enumerate(TEXTS):
        assert list(found[i * 3]["ids"]) == coder.encode_ordinary(text or "")
        assert found[i * 3]["decoded"] == (text or "").encode()


def test_token_files_read_back(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder, start = Tokenizer.from_file(path), 0
    found = by_id(token_files.store_and_check(docs, path, 3))
    for i, text in enumerate(TEXTS):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i * 3].asDict() == {
            "doc_id": i * 3, "start": start, "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)
    assert token_files.store_and_check(docs.limit(0), path, 3).count() == 0


def test_vector_copies_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = base[:20] + 0.05 * rng.normal(size=(20, 16))
    rows = [(i, v.astype("f4").tolist(), i % 2) for i, v in enumerate([*base, *near, *base[:5]])]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0], 1),
           (904, rows[0][1], None), (905, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = by_id(vector_copies.vector_copies(table), "vec_id")
    unit = vector_copies.unit(np.array([r[1] for r in rows], float))
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, len(rows)).min(axis=1))
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(rows))] == list(
        zip(linked.sum(axis=1).tolist(), root.tolist()))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)
    assert vector_copies.vector_copies(table.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "defgh ", "cc": "ijkab "}
    pick = random.Random(8)
    rows = [(i, "".join(pick.choice(alphabets[lang]) for _ in range(200)), lang)
            for i, lang in enumerate(list(alphabets) * 60)] + [(900, None, "aa"), (901, "12 !", None)]
    found = by_id(languages.identify_held_out(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    right = [found[i]["lang_pred"] == lang for i, _, lang in rows[:180] if found[i]["held_out"]]
    assert np.mean(right) > 0.95
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"


def test_many_languages_and_one_without_usable_texts(spark):
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 70 * 6)]
    rows = [(i, "".join(random.Random(i).choice(letters[6 * (i % 70):][:6]) for _ in range(80)),
             f"l{i % 70:02}") for i in range(700)] + [(900 + i, f"{i}", "digits") for i in range(99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(languages.identify(docs, languages.learn(docs)))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:700])
    assert all(found[i]["lang_pred"] == "und" for i, *_ in rows[700:])


def test_quality_on_held_out_labels(spark):
    rows = [(i, prose(60, i) if i % 3 else prose(60, i).upper().replace(" ", "!! ")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)],
                                   "doc_id long, quality int")
    found = by_id(quality.score_held_out(docs, labels))
    assert np.mean([found[i]["predicted"] == int(i % 3 > 0) for i in range(300)
                    if found[i]["held_out"]]) > 0.9
    assert 0 <= found[900]["score"] <= 1
    assert quality.score_held_out(docs, labels.limit(0)).count() == 301


def test_mixing_meets_its_targets(spark):
    bad = lambda i: " ".join(f"zz{w}" for w in prose(50, i).split())
    docs = spark.createDataFrame([(i, bad(i) if i % 2 else prose(50, i)) for i in range(400)]
                                 + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)],
                                   "doc_id long, quality int, toxic int")
    rows = mixing.mix(docs, labels, {"good": 0.8, "poor": 0.2}).collect()
    tokens = sum(r["rate"] * r["n_words"] * np.array(r["domains"]) for r in rows)
    assert len(rows) == 401 and abs(tokens[0] / tokens.sum() - 0.8) < 0.01
    assert {r["rate"] for r in mixing.mix(docs, labels.limit(0)).collect()} == {1.0}


PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<nav><a href="/">Menu</a></nav><div class="cookie-notice">Accept</div>{}
<section id="comments"><p>A reader</p></section><footer>End</footer></body></html>"""


def test_page_text_keeps_the_article(spark):
    pages = [(1, "http://a.example/1", PAGE.format(
        "<article><h1>Fish &amp; chips</h1><p>First <b>bold\n text.<br>Next<p>Last</article>")),
        (2, None, None), (3, "not an address", "plain &lt; text")]
    # One site whose pages have no article: its slogan stays the same, its texts don't.
    pages += [(i, f"http://b.example/{i}", PAGE.format(
        f"<div class='q1'>Our slogan</div><div class='q2'><p>{prose(9, i)}</p></div>"))
        for i in range(10, 30)]
    found = by_id(page_text.extract(spark.createDataFrame(
        pages, "page_id long, url string, html string")), "page_id")
    assert found[1]["text"] == "Fish & chips\n\nFirst bold text. Next\n\nLast"
    assert (found[2]["text"], found[3]["text"]) == ("", "plain < text")
    assert all(found[i]["text"] == prose(9, i) for i in range(10, 30))


def test_page_text_weighs_the_texts_of_articles(spark):
    """Made-up pages: a slogan and a sign-up line in each article, or the story beside a teaser."""
    story = [prose(30, i) for i in range(40)]
    pages = [(i, f"http://c.example/{i}", PAGE.format(
        f"<article id='post-{i}'><h1>{story[i][:20]}</h1><p>We write daily</p><h2>Summary</h2>"
        f"<p>{story[i]}</p><p>Get our letter</p></article>")) for i in range(20)]
    pages += [(i, f"http://d.example/{i}", PAGE.format(
        f"<article><p>Read on, {i}</p></article><div>{story[i]}</div>")) for i in range(20, 40)]
    # The same story under many addresses is no part of the layout.
    pages += [(i, f"http://c.example/{i}", pages[0][2]) for i in range(40, 90)]
    found = by_id(page_text.extract(spark.createDataFrame(
        pages, "page_id long, url string, html string")), "page_id")
    assert [found[i]["text"] for i in range(20)] == [
        f"{s[:20].strip()}\n\nSummary\n\n{s}" for s in story[:20]]
    assert all(found[i]["text"] == found[0]["text"] for i in range(40, 90))
    assert [found[i]["text"] for i in range(20, 40)] == [
        f"Read on, {i}\n\n{story[i]}" for i in range(20, 40)]


def test_page_text_survives_telling_names():
    """Made-up pages whose class names hold words that also name menus and adverts."""
    story, text = prose(30, 1), lambda page: page_text.main_text(page, frozenset())
    assert text(f"<html class='no-cookie'><body class='has-sidebar'><p>{story}") == story
    assert text(f"<form id='form1'><p>{story}</p></form>") == story
    article = (f"<article class='no-comments'><div class='article-header'><h1>Title</h1></div>"
               f"<section id='discussion'>{story}</section></article>")
    for page in (article, f"<div class='with-sidebar'>{article}<div class='ad'>Buy</div></div>"):
        assert text(page) == f"Title\n\n{story}"
    assert text(f"<p>{story}</p><div id='comments'><article>A reader</article></div>") == story


def test_page_text_keeps_what_articles_repeat(spark):
    """Made-up recipes that share ingredients, cells and steps, with a sign-up form in each."""
    pick, wanted, pages = random.Random(6), {}, []
    for i in range(60):
        goods = pick.sample(["Salt", "Flour", "Sugar", "Butter", "Milk", "Eggs"], pick.randint(3, 6))
        lines = [f"Recipe {i}", *goods, "10 min", "Mix well", prose(12, i), "Serve"][:-1 - i % 2]
        listed = "".join(f"<li>{g}</li>" for g in lines[1:-2])
        pages.append((i, f"http://r.example/{i}", "<title>No</title>" + PAGE.format(
            f"<article><h1>{lines[0]}</h1><ul>{listed}</ul><table><tr><td>{lines[-2]}</td></tr></table>"
            f"<form><label>Your address</label><p>Get the letter</p></form><p>{lines[-1]}</p></article>"
        ).split("</head>")[1]))
        wanted[i] = "\n\n".join(lines)
    found = by_id(page_text.extract(spark.createDataFrame(
        pages, "page_id long, url string, html string")), "page_id")
    assert {i: r["text"] for i, r in found.items()} == wanted
