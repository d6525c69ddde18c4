"""Runs of words against brute force."""

import hashlib
import random

from revisit.llm.runs import find_runs, run_digests, runs_of


def brute_runs(words, min_length=12):
    """Every maximal run by trying all periods, the smallest period of each stretch only."""
    out = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i >= period:
                out.setdefault((i, end + period - i), period)
            i = end + 1
    return [(s, n, p) for (s, n), p in sorted(out.items(), key=lambda x: (x[0][0], x[1])) if n >= max(min_length, 2 * p)]


def texts(n=400):
    rng = random.Random(6)
    out = []
    for _ in range(n):
        words, letters = [], rng.choice(["ab", "abc", "abcdefgh", [f"w{i}" for i in range(60)]])
        while len(words) < rng.randint(1, 120):
            part = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
            words += part * rng.choice([1, 1, 2, 3, 5]) + part[: rng.randint(0, len(part))]
        out.append(words)
    return out


def test_runs_match_brute_force():
    for words in texts():
        for least in (1, 5, 12):
            assert runs_of(words, least) == brute_runs(words, least), words


def test_runs_of_whole_texts(spark):
    rng, made = random.Random(3), texts(200)
    rows = [(i, "".join(w + rng.choice([" ", "\t", "\n ", "\r\x0b\x0c"]) for w in words), "x", [1]) for i, words in enumerate(made)]
    # White space of other alphabets and capitals are parts of words.
    rows += [(900, None, "x", [1]), (901, "  ", "x", [1]), (902, "a\xa0a " * 20, "x", [1]), (903, "A a " * 12, "x", [1]), (None, "b " * 12, "x", [1]), (0, "c " * 11, "x", [1])]
    rows += [(904, "so it goes on " * 30_000, "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, run_start array<int>")
    got = find_runs(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    table = {(r.doc_id, len(r.run_start), r.collapsed) for r in got}
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 120_000, 4)] if i == 904 else brute_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert (i, len(runs), " ".join(w for k, w in enumerate(words) if k not in gone)) in table


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x y " * 7 + "z " * 14), (2, "no loop here"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 0, 14, 2, 7000, sha("0,14,2\n14,14,1\n"), sha("x y z")),
        2: (0, None, None, None, None, sha(""), sha("no loop here")),
        3: (0, None, None, None, None, sha(""), sha("")),
    }
    assert run_digests(docs.where("false")).count() == 0
