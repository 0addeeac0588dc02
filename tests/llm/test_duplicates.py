"""Near-duplicate documents, lines and vectors against brute force (all texts made up)."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lineforge.llm import bucket_links, line_dedup, vector_links
from lineforge.llm.components import connected_components
from lineforge.llm.line_dedup import (
    drop_repeated_lines,
    edit_distance_within,
    part_signatures,
    repeated_lines,
)
from lineforge.llm.minhash import drop_near_duplicates, near_duplicates
from lineforge.llm.vector_links import bounded_links, exact_links, near_vectors, quantise

DOCS = "doc_id bigint, text string, node string, component string, item int"


def _groups(ids, linked):
    """The smallest id reachable from each id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def _shingles(text, words=2):
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(words)), strict=False))


def _near_copies():
    pick = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(pick.choices(words, k=60))) for i in range(40)]
    base = pick.choices(words, k=80)
    for i in range(40, 130):  # edited so much that about half of the pairs are links
        copy = list(base)
        for _ in range(pick.randint(0, 9)):
            copy[pick.randrange(80)] = pick.choice(words)
        docs.append((i, " ".join(copy)))
    return docs + [(200, None), (201, ""), (202, " \t\n"), (203, "One"), (204, "one"), (205, docs[3][1])]


@pytest.mark.parametrize("pairs_per_item", [4, 0])
def test_documents_match_brute_force(spark, monkeypatch, pairs_per_item):
    monkeypatch.setattr(bucket_links, "PAIRS_PER_ITEM", pairs_per_item)
    docs = _near_copies()
    sets = {i: _shingles(t) for i, t in docs}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = _groups(sets, links)
    table = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in [*docs, (None, "lost")]], DOCS)
    found = near_duplicates(table, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = "a long enough text of more than five words"
    rows = [(5, text, "n", "c", 1), (3, text.upper(), "n", "c", 2), (None, text, "n", "c", 3), (9, None, "n", "c", 4)]
    left = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "node", "component", "item"]
    assert sorted(r.item for r in left.collect()) == [2, 3, 4]
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    table = spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_lines_keep_their_first_occurrence(spark):
    pick = random.Random(2)
    long = [f"word{i}" for i in pick.sample(range(900), 120)]
    edited = list(long)
    edited[50] = "other"
    rows = [
        (1, "Once is enough\n" + " ".join(long) + "\n\nSome line that is on its own here", "a", "b", 1),
        (2, "Once is enough\n" + " ".join(edited).upper() + "!\nA second line that only this one has", "a", "b", 2),
        (3, " ".join(long), "a", "b", 3),
        (4, None, "a", "b", 4),
        (None, " ".join(long), "a", "b", 5),
    ]
    table = drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    left = {r.item: r.text for r in table.collect()}
    assert table.columns == ["doc_id", "text", "node", "component", "item"]
    assert left[1] == rows[0][1] and left[3] == "" and left[4] is None and left[5] == rows[4][1]
    assert left[2] == "A second line that only this one has"
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_short_lines_and_scripts_without_spaces(spark):
    chinese = "今天天气很好,我们一起去公园散步。"
    rows = [
        (1, f"Yes\n---\n\na += b\n{chinese}", "a", "b", 1),
        (2, f" Yes \n---\n\na -= b\nyes\n{chinese.replace(',', ' ')}", "a", "b", 2),
    ]
    left = {r.item: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert left == {1: rows[0][1], 2: "\na -= b\nyes"}


def _edited(pick, line, edits):
    """The line after replacing, removing or inserting so many words."""
    line = list(line)
    for _ in range(edits):
        at = pick.randrange(len(line))
        line[at : at + pick.choice([0, 1, 1])] = ["new"] * pick.choice([0, 1, 1])
    return line


def test_similar_lines_of_all_lengths_share_a_part():
    pick = random.Random(6)
    words = [f"w{i}".encode() for i in range(3000)]
    for low, high in [(10, 19), (20, 29), (30, 49), (50, 99), (100, 300)]:
        lines = [pick.choices(words, k=pick.randint(low, high)) for _ in range(500)]
        edited = [[w if isinstance(w, bytes) else w.encode() for w in _edited(pick, x, len(x) // 10)] for x in lines]
        parts = zip(part_signatures(lines, 0.9), part_signatures(edited, 0.9), strict=True)
        found = sum(bool(set(a) & set(b)) for a, b in parts)
        assert found == 500 if high < 20 else found >= 475


@pytest.mark.parametrize("pairs_per_item", [4, 0])
def test_lines_match_brute_force(spark, monkeypatch, pairs_per_item):
    monkeypatch.setattr(bucket_links, "PAIRS_PER_ITEM", pairs_per_item)
    pick = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    lines = [pick.choices(words, k=pick.randint(5, 19)) for _ in range(60)]
    lines += [_edited(pick, pick.choice(lines), pick.randint(0, 2)) for _ in range(140)]
    lines += [lines[0][:5] + pick.choices(words, k=10) for _ in range(40)]  # begin alike
    pick.shuffle(lines)
    linked = [
        (i, j)
        for i in range(len(lines))
        for j in range(i)
        if edit_distance_within(lines[i], lines[j], max(len(lines[i]), len(lines[j])) // 10)
    ]
    group = _groups(range(len(lines)), linked)
    rows = [(i // 20, "\n".join(" ".join(x) for x in lines[i : i + 20]), "", "", i) for i in range(0, len(lines), 20)]
    found = {(r.doc_id, r.line_no) for r in repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {divmod(i, 20) for i in range(len(lines)) if group[i] != i}


def test_lines_of_large_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 16)
    test_lines_match_brute_force(spark, monkeypatch, 4)


def test_a_task_signs_repeated_lines_once():
    text = "one line of some ten words that stands here three times\n" * 3
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text]})
    lines = pa.Table.from_batches(line_dedup._signed_lines(5, 0.9)(iter([rows]))).to_pydict()
    assert len(set(lines["line"])) == 1 and len(lines["line"]) == 6
    assert [bool(p) for p in lines["parts"]] == [w is not None for w in lines["words"]] == [True] + [False] * 5


def test_clashing_column_names_stay(spark):
    line = "this made up line stands in both of the documents here"
    names = ["doc_id", "text", "line_of", "lines_gone", "Lines_of_text"]
    rows = [(1, line, 1, 2, "x"), (2, f"{line}\nend", 3, 4, "y")]
    table = drop_repeated_lines(spark.createDataFrame(rows, names))
    assert table.columns == names
    assert sorted(map(tuple, table.collect())) == [rows[0], (2, "end", 3, 4, "y")]


def test_edit_distance_matches_the_plain_recurrence():
    pick = random.Random(3)
    for _ in range(400):
        a, b = (pick.choices("abc", k=pick.randint(0, 7)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        for limit in range(8):
            assert edit_distance_within(a, b, limit) == (row[-1] <= limit)


def test_tile_products_equal_exact_cosines_near_the_threshold():
    random_numbers = np.random.default_rng(4)
    x = random_numbers.normal(size=(60, 16))
    y = x + random_numbers.normal(size=x.shape) * random_numbers.uniform(0.2, 0.5, (60, 1))
    x, y = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
    sure, unsure = bounded_links(quantise(x), quantise(y), 0.95)
    assert sure.any() and unsure.any() and not (sure & unsure).any()
    assert ((sure | exact_links(x, y, unsure, 0.95)) == (x @ y.T >= 0.95)).all()


@pytest.mark.parametrize("tile", [2048, 16])
def test_vectors_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(6, 8))
    data = [(i, (centres[i % 6] + random_numbers.normal(size=8) * 0.15).tolist()) for i in range(90)]
    data += [(100 + i, data[0][1]) for i in range(3)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None, 1.0]), (204, []), (205, [float("inf")])]
    x = np.array([v for _, v in data])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in data]
    expected = _groups(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    counts = dict(zip(ids, linked.sum(axis=1).tolist(), strict=True)) | {i: 0 for i, _ in odd}
    table = spark.createDataFrame([*data, *odd, (None, data[0][1])], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {i: (counts[i], expected.get(i, i)) for i in counts}
    assert near_vectors(table.where("false")).count() == 0
