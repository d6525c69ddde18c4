"""Near copies of texts and vectors against brute force."""

import random
import re
from collections import Counter

import numpy as np

from revisit.llm.embeddings import Index, linked_vectors, nearest_cells
from revisit.llm.graph import components
from revisit.llm.neardup import near_duplicates


def smallest_reachable(ids, linked):
    """Each id's smallest reachable id, by repeated search."""
    out = {}
    for start in sorted(ids):
        todo = [] if start in out else [start]
        while todo:
            at = todo.pop()
            out[at] = start
            todo += [x for x in ids if x not in out and linked(at, x)]
    return out


def shingle_overlap(a, b):
    def bag(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (60, 55), (60, 55)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {55: 55, 60: 55}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = {}
    for group in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 150))]
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"w{rng.randint(0, 400)}"
            texts[len(texts)] = " ".join(words)
    want = smallest_reachable(list(texts), lambda a, b: shingle_overlap(texts[a], texts[b]) >= 0.8)
    got = {r.doc_id: r.group_id for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    missed = [i for i in texts if got[i] != want[i]]
    # A pair at exactly the threshold shares a band with a chance of over 0.999.
    assert not missed, [(i, got[i], want[i]) for i in missed]


def test_near_duplicates_of_odd_rows(spark):
    long = "many words in one very long text " * 20_000
    rows = [(1, "a b"), (2, "A, b!"), (3, None), (4, ""), (5, "..."), (6, long), (7, long + "end"), (None, "a b"), (2, "A, b!")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, items string, band int")
    got = [(r.doc_id, r.group_id, r.kept) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 6, False), (None, 1, True)], key=str
    )
    assert near_duplicates(docs.where("false")).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    x = centres[rng.integers(0, 60, 600)] + rng.normal(scale=0.18, size=(600, 16))
    x[100:160] = x[100]
    labels = [None if i % 97 == 0 else int(i % 2) for i in range(600)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [None] * 16, 0), (603, [float("nan")] * 16, 0), (604, [1.0] * 3, 0), (605, [1.0] * 3, 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    linked &= np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    out = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(out) == len(rows)
    found = sum(out[i].n_links for i in range(600))
    assert all(out[i].n_links <= linked[i].sum() for i in range(600)) and found >= 0.97 * linked.sum()
    want = smallest_reachable(list(range(600)), lambda a, b: linked[a, b])
    assert np.mean([out[i].component_id == want[i] for i in range(600)]) > 0.97
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i in range(600, 604))


def test_nearest_cells_match_the_whole_grid():
    rng = np.random.default_rng(3)
    x, books = rng.normal(size=(50, 8)), (rng.normal(size=(20, 4)), rng.normal(size=(15, 4)))
    grid = (((x[:, None, :4] - books[0]) ** 2).sum(2)[:, :, None] + ((x[:, None, 4:] - books[1]) ** 2).sum(2)[:, None]).reshape(50, -1)
    for visits in (1, 7, 60, 300, 1000):
        cells, _ = nearest_cells(x, Index(books, visits))
        assert all(set(found) == set(np.argsort(row)[:visits]) for found, row in zip(cells, grid))


def test_vectors_of_two_lengths_link_among_their_own(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=1 + i % 3 * 7) * 0.01 + 1).tolist(), 0) for i in range(90)] + [(3, [1.0] * 8, 0), (95, [], 0)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, copies int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(docs).collect()}
    assert got == {i: (29, i % 3) for i in range(90)} | {95: (0, 95)}


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
