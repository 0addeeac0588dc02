"""Fill-in-the-middle examples, byte-level tokens and loops of words (all texts made up)."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import sys

import numpy as np
import pytest

from lineforge.llm import jobs
from lineforge.llm.byte_bpe import WORD_PATTERN, ByteCodec, encode_bytes, merge
from lineforge.llm.fill_middle import fill_in_middle
from lineforge.llm.periodic_runs import collapse_loops, find_loops

TEXTS = [
    None, "", " ", "\n", "a  b", "  x \n\n y ", "I'll don't", "é漢🙂 \x00\t.", "x" * 5000, "<P> taken", "a<M>",
    "<S", "word " * 3000, "　  \x1c\x85", "<|endoftext|>", "1234567 ½ ²³", "$1 \\1 <P",
]


def _sha(value: bytes | str) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose documents table holds the texts above, random ones and clashing columns."""
    pick = random.Random(1)
    letters = "  \n\tab.,1é漢'<PSM>"
    texts = TEXTS + ["".join(pick.choices(letters, k=pick.randint(0, 90))) for _ in range(300)]
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(
        [(i, t, 7, "x", 1) for i, t in enumerate(texts)],
        "doc_id bigint, text string, n int, form string, ids int",
    )
    table.write.parquet(f"{path}/documents.parquet")
    return path, [t or "" for t in texts]


def test_middles_are_moved_and_restored(spark, folder):
    path, texts = folder
    forms = set()
    for r in jobs.middle_filled_documents(spark, path).collect():
        text = texts[r.doc_id]
        drawn = _sha(f"1:{r.doc_id}")
        one, two, three, four = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        start, middle, end = text[:a], text[a:b], text[b:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
            expected = ("plain", None, None, _sha(text))
        elif four % 100 < 20:
            expected = ("spm", a, b - a, _sha(f"<S>{end}<P>{start}<M>{middle}"))
        else:
            expected = ("psm", a, b - a, _sha(f"<P>{start}<S>{end}<M>{middle}"))
        assert (r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == expected
        assert (r.n, r.restored_sha256) == (len(text), _sha(text))
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_middles_of_odd_rows(spark):
    rows = [(None, "some text"), (3, "twice"), (3, "twice")]
    table = spark.createDataFrame(rows, "doc_id string, text string")
    found = fill_in_middle(table, plain_percent=0).collect()
    assert len(found) == 3 and len({r.output for r in found if r.doc_id == "3"}) == 1
    assert fill_in_middle(table.where("false")).count() == 0


@pytest.fixture(scope="module")
def library():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library(spark, folder, library):
    path, texts = folder
    for r in jobs.document_byte_tokens(spark, path).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), _sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == _sha(texts[r.doc_id])


def test_every_character_is_split_like_the_library_does(library):
    codec = ByteCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for start in range(0, sys.maxunicode + 1, 4096):
        known = (chr(c) for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
        text = "".join(f"a{c}a1{c}1.{c}. {c}  {c}" for c in known)
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode_ordinary(text)


def test_merging_long_words_takes_the_leftmost_lowest_pair():
    pick = random.Random(2)
    ranks = {bytes([c]): c for c in b"abc"}
    while len(ranks) < 60:
        ranks.setdefault(pick.choice(list(ranks)) + pick.choice(list(ranks)), 200 + len(ranks))
    for _ in range(300):
        word = bytes(pick.choices(b"abc", k=pick.randint(2, 60)))
        parts = [word[i : i + 1] for i in range(len(word))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert merge(word, ranks) == [ranks[p] for p in parts]


def test_byte_tokens_of_no_rows(spark, library):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert encode_bytes(table, path).count() == 0


def _loops(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All loops by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            part = words[start : end + period]
            if len(part) < max(6, 4 * period):
                continue
            if not any((part[e:] == part[:-e]).all() for e in range(1, period)):
                found.append((start, len(part), period))
    return sorted(found, key=lambda loop: (loop[0], loop[2]))


@pytest.mark.parametrize("longest", [150, 1500])
def test_loops_match_brute_force(longest):
    pick = random.Random(longest)
    found = 0
    for _ in range(60_000 // longest):
        n = pick.randint(0, longest)
        words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(n)]
        for _ in range(pick.randint(0, 4) if n > 8 else 0):
            start, period = pick.randrange(n - 4), pick.randint(1, n // 4)
            for i in range(start + period, min(n, start + pick.randint(4, n))):
                words[i] = words[i - period]
        words = np.array(words, np.int64)
        expected = _loops(words)
        assert [tuple(row) for row in find_loops(words).tolist()] == expected
        found += len(expected)
    assert found > 20


def test_loops_collapse_to_one_period(spark):
    texts = [
        "so on and on and on and on and on it goes", "no no no no no no", "no no no no no", "a\tb\n c", None, "",
        "x y " * 40 + "end", "end end end", "end end end",  # no loop over the end of a text
    ]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, loops int")
    rows = sorted(collapse_loops(table).collect())
    assert [r.collapsed for r in rows] == [
        "so on and it goes", "no", "no no no no no", "a b c", "", "", "x y end", "end end end", "end end end",
    ]
    assert [[tuple(x) for x in r.loops] for r in rows[:2]] == [[(1, 9, 2)], [(0, 6, 1)]]
    report = sorted(jobs.loop_report(table).collect())
    assert tuple(report[0])[1:6] == (1, 1, 9, 2, 4500) and report[0].runs_sha256 == _sha("1,9,2\n")
    assert tuple(report[4])[1:6] == (0, None, None, None, None) and report[4].runs_sha256 == _sha("")
    assert report[6].collapsed_sha256 == _sha("x y end")
    assert collapse_loops(table.where("false")).count() == 0
