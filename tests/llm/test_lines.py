"""Common lines against a plain count in Python."""

import hashlib
import random
from collections import defaultdict

from revisit.llm.lines import document_lines, drop_common_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, documents, min_chars=1):
    """``(text, n_lines, n_dropped)`` of each ``(id, text)``."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for _, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < documents]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up(seed=5, n=300):
    rng = random.Random(seed)
    parts = ["All rights reserved.", " all RIGHTS reserved.\t", "ÉCOLE", "école", "", "  ", "\x0b", "x\r", "X", "one ", "one", "日本", "menu"]
    rows = [(i, "\n".join(rng.choice([*parts, f"own line {i} {j}", f"shared by some {rng.randint(0, 40)}"]) for j in range(rng.randint(1, 12)))) for i in range(n)]
    return rows + [(1000, None), (1001, ""), (1002, "\n"), (1003, "menu\n" * 30_000 + "last"), (None, "menu"), (None, "menu\nalone"), (5, rows[5][1]), (5, "menu\nother text")]


def test_common_lines_match_a_plain_count(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "a", n, 1) for n, (i, t) in enumerate(rows)], "doc_id long, text string, places string, row int, n_lines int").repartition(7)
    for documents, min_chars in ((10, 1), (3, 5), (1, 1)):
        got = {r.row: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs, documents, min_chars).collect()}
        assert [got[n] for n in range(len(rows))] == expected(rows, documents, min_chars)


def test_repeats_in_one_document_count_once(spark):
    rows = [(i, "twice\n" * 5 + str(i)) for i in range(9)] + [(3, "twice")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_dropped for r in drop_common_lines(docs).collect()} == {0}
    assert drop_common_lines(docs.where("false")).count() == 0


def test_documents_as_digests(spark, workdir):
    rows = [r for r in made_up(8) if r[0] is not None][:304]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in document_lines(spark, workdir).collect()}
    want = {i: (hashlib.sha256(t.encode()).hexdigest(), n, d) for (i, _), (t, n, d) in zip(rows, expected(rows, 10))}
    assert got == want
