"""Packing, subword pieces, preference examples, search, language, toxicity and web pages.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineforge.llm import vector_search
from lineforge.llm.language import identify_language
from lineforge.llm.packing import pack_documents, place
from lineforge.llm.page_samples import labelled_pages
from lineforge.llm.page_text import blocks_of, default_model, extract_pages
from lineforge.llm.pieces import PieceCodec, encode_documents
from lineforge.llm.preference import preference_examples
from lineforge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lineforge.llm.vector_search import top_matches

TEXTS = [
    None, "", " ", "a  b", "  x \n\n y ", "I'll don't", "é漢🙂 \x00\t.", "x" * 5000, "<s> ▁▁ a", "<|endoftext|> b",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def documents(spark):
    pick = random.Random(1)
    letters = "  \n\tab.,1é漢'"
    texts = TEXTS + ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(200)]
    return texts, spark.createDataFrame(
        [(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids int, start string"
    )


def test_packing_keeps_every_token_once(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts, table = documents
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(table, path, window=64).collect():
        pieces[r.doc_id].append((r.start, array("I", r.ids).tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        joined = [x for _, ids, _ in sorted(pieces[i]) for x in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {n for _, _, n in pieces[i]} == {len(joined)}
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_takes_the_tightest_window():
    pick = random.Random(2)
    lengths = [pick.randint(1, 32) for _ in range(500)]
    room: list[int] = []
    expected = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        before = min(fits) if fits else 32
        if fits:
            room.remove(before)
        room.append(before - lengths[i])
        expected[i] = 32 - before
    assert [offset for _, offset in place(lengths, 32)] == expected


def test_pieces_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts, table = documents
    for r in encode_documents(table, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert array("I", r.ids).tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids)


def test_wrong_pieces_are_an_error():
    codec = PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec.ranks.clear()  # nothing is merged any more
    with pytest.raises(ValueError, match="▁house"):
        codec.encode(["house"])


def test_preference_examples_share_the_longest_prefix(spark):
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Good"), (1, "chosen", 2, "user", "Thanks"),
        (1, "rejected", 0, "user", "Hi"), (1, "rejected", 1, "assistant", "Bad"), (1, "rejected", 1, "assistant", "Bad"),
        (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", ""), (3, "chosen", 0, None, "x"),
        (None, "chosen", 0, "user", "x"), (4, "other", 0, "user", "x"),
    ]
    table = spark.createDataFrame(turns, "pair_id bigint, side string, turn int, role string, text string")
    found = {r.pair_id: r for r in preference_examples(table).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1].prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert [tuple(s) for s in found[1].rejected] == [
        ("<|im_start|>assistant\n", False), ("Bad<|im_end|>", True), ("\n", False)
    ]
    assert [s.trained for s in found[1].chosen] == [False, True, False, False, False, False]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert found[3].prompt == "" and len(found[3].chosen) == 3 and found[3].rejected == []


@pytest.mark.parametrize("per_block", [(256, 4096), (2, 16)])
def test_search_matches_brute_force_with_ties(spark, monkeypatch, per_block):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", per_block[0])
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", per_block[1])
    pick = np.random.default_rng(3)
    data = pick.integers(-2, 3, (120, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(500, None), (550, [9, None]), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, weights array<bigint>")
    found = top_matches(table.where("vec_id % 50 = 0"), table, k=5).collect()
    expected = []
    for q in (0, 50, 100):
        scores = data @ data[q]
        order = [i for i in np.lexsort((range(120), -scores)) if i != q][:5]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected


def test_search_is_exact_for_long_integers_and_takes_empty_vectors_and_tables(spark):
    table = spark.createDataFrame(
        [(0, [1, 0]), (1, [2**53 + 1]), (2, [2**53]), (3, [])], "vec_id bigint, weights array<bigint>"
    )
    found = top_matches(table.where("vec_id = 0"), table, k=5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2**53 + 1), (0, 2, 2, 2**53), (0, 3, 3, 0)]
    assert top_matches(table, table.where("false")).collect() == []
    assert top_matches(table.where("false"), table).collect() == []
    alone = table.where("vec_id = 3")
    assert top_matches(alone, alone).collect() == []


def test_language_weighs_text_and_origin(spark):
    words = {"en": "the river and this house with that", "de": "der fluss und dieses haus mit jenem"}
    pick = random.Random(4)
    rows = []
    for i in range(200):
        language = ("en", "de")[i % 2]
        text = " ".join(pick.choices(words[language].split(), k=12))
        declared = language if i % 10 else ("de", "en")[i % 2]  # every tenth declaration is wrong
        rows.append((i, text, declared, f"www.{language}.example.org", "org"))
    rows += [(900, "", None, "www.de.example.org", "org"), (901, None, None, None, None), (None, "the river", "en-GB", None, None)]
    table = spark.createDataFrame(rows, "key int, text string, declared string, host string, suffix string")
    found = identify_language(table, "key", *(F.col(c) for c in ("text", "declared", "host", "suffix"))).collect()
    languages = {r["key"]: r["language"] for r in found}
    assert len(found) == len(rows)
    assert all(languages[i] == ("en", "de")[i % 2] for i in range(200))
    assert languages[900] == "de" and languages[901] is None and languages[None] == "en"
    empty = identify_language(table.where("false"), "key", *(F.col(c) for c in ("text", "declared", "host", "suffix")))
    assert empty.count() == 0


@pytest.mark.parametrize("every", [1100, 24_200])
def test_a_rare_language_is_known_in_a_large_table(spark, every):
    rare = F.col("id") % every == 7
    table = spark.range(121_000).select(
        F.col("id").alias("key"),
        F.when(rare, "mto huu na nyumba hii pamoja na watu").otherwise("the river and this house").alias("text"),
        F.when(rare, "sw").otherwise("en").alias("declared"),
        F.concat(F.lit("www.h"), F.col("id") % 50, F.lit(".org")).alias("host"),
        F.lit("org").alias("suffix"),
    )
    found = identify_language(table, "key", *(F.col(c) for c in ("text", "declared", "host", "suffix")))
    assert {r["language"]: r["count"] for r in found.groupBy("language").count().collect()} == {
        "sw": 121_000 // every, "en": 121_000 - 121_000 // every
    }


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(5)
    words = [f"{a}{b}{c}o" for a in "bdfgklm" for b in "aeiu" for c in "nrst"]
    rude = ["zurkle", "vexnit", "quorgash"]  # invented insults
    rows = []
    for i in range(600):
        text = pick.choices(words, k=pick.randint(3, 60))
        if toxic := i % 6 == 0:
            text[pick.randrange(len(text))] = pick.choice(rude).upper() + "!"
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id bigint, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    held = [i for i in range(600) if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.7) == (i % 6 == 0) for i in range(600)]) > 0.97
    assert all(scores[i] < 0.7 for i in held) and scores[900] == scores[901] < 0.7
    assert drop_toxic(table, model).columns == table.columns
    assert drop_toxic(table.where("doc_id >= 900"), model).count() == 2
    blank = fit_toxicity(table, table.where("false").select("doc_id", "toxic"))
    assert {r.score for r in score_toxicity(table, blank).collect()} == {0.5}


def test_pages_give_the_article_only(spark):
    model = default_model()
    wrong = total = 0
    for html, labels in labelled_pages(150, seed=77):  # other pages than those it is fitted on
        wrong += sum(a != b for a, b in zip(model.decode(blocks_of(html)), labels, strict=True))
        total += len(labels)
    assert wrong < 0.01 * total
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>Fish &amp; chips</h1><p>First\n  line&nbsp;of the <b>text</b>.<p>Second one, cut off &am"
    )
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "v", "", 0)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(table).collect()}
    text = "Fish & chips\n\nFirst line of the text.\n\nSecond one, cut off &am"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_icons_do_not_swallow_the_page():
    icons = ["<svg-icon></svg-icon>", "<svg/>", '<svg class="a>b" />', "<svg><title>x</title></svg>", "<title-bar></title-bar>"]
    for icon in icons:
        page = f"<article><p>Before it.</p>{icon}<p>After it.</p></article><svg><text>no</text></svg><p>End."
        assert [b.text for b in blocks_of(page)] == ["Before it.", "After it.", "End."]
