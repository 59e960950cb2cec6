"""Decontamination, packing, language, page text, chat and quality.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel.llm import chat, containment, language, main_text, packing, quality
from adfunnel.sources.tables import load

TEXTS = [None, "", " \n", "A", "plain words here", "Ünïcode spaces and 's <|endoftext|> marks", "a b c d e f g h " * 30,
         "line\nline\n\nline two\n \nline", "# | code $ & <b> " * 12, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 5, "z") for i, t in enumerate(TEXTS)] + [(None, "no id", 5, "z"), (4, "plain words here", 5, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, n_words string")


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = packing.pack_power_of_two(docs, path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.token_ids) and r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.token_ids))
        found[r.doc_id] += r.token_ids
    for doc_id, text in enumerate(TEXTS):
        own = encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(found[doc_id]) == sorted(own * 2) if doc_id == 4 else found[doc_id] == own


def test_items_are_found_by_containment(spark):
    item = " ".join(f"q{i}" for i in range(30))
    long = " ".join(f"x{i}" for i in range(5000))
    one_changed, half = item.replace("q29", "other"), " ".join(item.split()[:15])
    docs = spark.createDataFrame([(1, long + " " + item.upper() + "!\n" + long), (2, long + one_changed), (3, half), (4, None),
                                  (5, "so it is: yes, sir"), (6, long), (6, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Yes sir"), (9, None), (10, "..."), (7, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in containment.find_items(docs, items).collect()}
    assert set(got) == {(1, 7), (2, 7), (5, 8), (6, 7)} and got[1, 7] == 1 and 0.8 <= got[2, 7] < 1
    # An item of two words is reported, but is no reason to drop a document.
    assert [r.doc_id for r in containment.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert containment.find_items(docs, items.where("false")).count() == 0


def test_typographic_marks_part_words_like_plain_ones(spark):
    item = "one two three four five six seven eight nine it's ten eleven twelve - thirteen \"fourteen\" fifteen sixteen é1 ende"
    copy = item.replace("'", "\u2019").replace(" - ", "\u2014").replace('"fourteen"', "\u201cfourteen\u201d")
    docs = spark.createDataFrame([(1, "before\u2026" + copy + "\u00bb after")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in containment.find_items(docs, items).collect()] == [(1, 7, 1.0)]


def test_language_of_held_out_documents(spark, sf001):
    docs = load(spark, sf001, "documents")
    model = language.train(docs.where(~language.in_fold(F.col("doc_id"))))
    found = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language.in_fold(F.col("doc_id")))
    right, n = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (None, "the")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect() if r.doc_id} == {1: "und", 2: "und", 3: "und"}
    assert language.keep_identified(odd, language.train(docs.where("false"))).count() == 0


def test_copies_fill_no_language_sample(spark):
    texts = ["first text", "second words", "third line", "fourth phrase", "fifth saying"]
    rows = spark.createDataFrame([("en", t) for t in texts * 4] + [("fr", "un texte")] * 30, "lang string, text string")
    samples = language.train(rows, sample_rows=5).samples
    assert list(samples) == ["fr", "en"] and samples["fr"] == b"un texte"
    assert samples["en"] == " ".join(sorted(texts)).encode()


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href='/'>Home page</a></nav>"
            "<div class='ad'>Buy now</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>\n  text<p>Second&nbsp;one"
            "<aside>See also</aside><div id=comments><p>Nice!</p></div></article><footer>&copy; us</footer>")
    weights = main_text.tag_weights([page])
    assert main_text.main_text(page, weights) == "Head & line\nFirst bold text\nSecond one"
    assert [main_text.main_text(x, weights) for x in (None, "", "<", "<p", "<!-- x", "<p>a < b</p>")] == ["", "", "<", "", "", "a < b"]
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.n_chars) for r in main_text.extract_main_text(rows, weights).orderBy("page_id").collect()] == [(1, 38), (2, 0)]


STORY = "".join(f"<p>{'plain words of a story ' * 12}{i}.</p>" for i in range(6))
PAGES = {
    "a menu entry called like an element": f"<nav><a>home</a><a>main</a><a>about</a></nav><article>{STORY}</article>",
    "a wrapper that mentions a sidebar": f"<body><div class='content has-sidebar'>{STORY}</div><div class=sidebar>ten links</div>",
    "a heading with a telling id": f"<article>{STORY[:600]}<h2 id='related-work'>Earlier studies</h2>{STORY[600:]}</article>",
    "comments as articles": f"<main><article>{STORY}</article><article class='comment'><p>first! nice</p></article></main>",
    "long comments": f"<article>{STORY}</article><section class=comments><article><p>{'I agree ' * 900}</p></article></section>",
    "an unclosed menu": f"<nav><a>home</a><article>{STORY}</article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_that_mislead(name):
    weights = {tag: -1.0 for tag in ("p", "h2", "a", "div", "nav", "article", "body", "section", "main")}
    lines = main_text.main_text(PAGES[name], weights).split("\n")
    assert [x for x in lines if x != "Earlier studies"][0].startswith("plain words") and lines[-1].endswith("5.")
    assert len(lines) == 6 + (name == "a heading with a telling id") * 2 and not {"home", "about", "ten links"} & set(lines)


def test_the_region_has_the_highest_score():
    rng = random.Random(2)
    for _ in range(200):
        parts = [rng.choice(["<p>", "</p>", "<li>", "w " * rng.randint(1, 4)]) for _ in range(rng.randint(1, 14))]
        weights = {"p": -rng.random() * 4, "li": -rng.random() * 6}
        found = [(kind, name) for kind, name, _ in main_text.tokens("".join(parts))]
        scores = [len(name.split()) if kind == "text" else weights[name] for kind, name in found]
        best = max((sum(scores[a:b]), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
        words = main_text.main_text("".join(parts), weights).split()
        own = sum(len(name.split()) for kind, name in found[-best[1]:best[2]] if kind == "text") if best[0] > 0 else 0
        assert len(words) == own


def test_chat_is_read_back_exactly(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "<|end|>\\<|\\|"), (1, 2, "user", "\\\\<\\|x<|next|>\n"), (1, 3, "assistant", ""),
             (1, 4, "assistant", "<|turn|>assistant<|text|>ok"), (2, None, None, None), (2, 1, "as<|text|>", "a"), (3, 1, "user", "b"),
             (3, 1, "user", "b"), (None, 0, "assistant", "c")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digest(chat.format_conversations(table)).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        learned = "".join(x for r, x in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv][1:5] == (len(own), digest("".join(f"{r}\n{x}\n" for r, x in own)), len(learned), digest(learned))
    merged = chat.format_conversations(table.where("conv_id = 1")).first().formatted
    assert merged.count("<|turn|>") == 3


def test_quality_measures(docs):
    for r in quality.quality_rules(docs).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert quality.quality_rules(none).count() == 0
    assert packing.pack_power_of_two(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
