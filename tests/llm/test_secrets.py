"""Secret spans against Python's regular expressions.  All credentials here are made up for the test."""

import hashlib
import random
import re

from revisit.llm.secrets import document_secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PARTS = [
    "password=hunter2hunter2", 'api_key: "Zz9+/_.=-"', "TOKEN = short", "Secret:'abcdefgh'", "AKIA" + "Q7" * 8, "AKIAB", "AKIA" + "X" * 12,
    "0123456789abcdef" * 2, "deadbeef", "token=" + "ab12" * 10, "é ünï 中文 😀", "password", "passwd=token=abcdefgh1", "line\nbreak", "xAKIA" + "0" * 20,
]


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [x[2] for x in sorted(found)]


def found_in(spark, folder, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, row int").write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id: r for r in document_secrets(spark, folder).collect()}


def test_base_spans_match_regular_expressions(spark, workdir):
    rng = random.Random(9)
    texts = [None, "", "plain " * 50_000 + PARTS[0]]
    texts += ["".join(rng.choice(PARTS) + rng.choice([" ", "", "\n", ", "]) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    got = found_in(spark, workdir, texts)
    for i, text in enumerate(texts):
        want = base_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))
        assert set(want) <= set(got[i].spans.split(",")) | {""}


def test_weak_parts_count_only_together(spark, workdir):
    value = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ"
    texts = [f"user=alice\nkey {value}", "user=alice and nothing else", f"only {value}", f"user=alice {'gap ' * 100} {value}"]
    got = found_in(spark, workdir, texts)
    assert {s.split(":")[0] for s in got[0].spans.split(",")} == {"identifier", "random"}
    assert [got[i].spans for i in (1, 2, 3)] == ["", "", ""]


def test_tokens_with_prefixes_and_url_safe_characters(spark, workdir):
    value = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7c"
    tokens = ["ghp_" + value, "sk_live_" + value, "aB3dE6gH9j-K2mN5pQ8sT_1vW4yZ7c-Q", "-aB3dE6gH9jK2mN5pQ8sT_1v", value * 20_000]
    key = "AKIA" + "Q7" * 8
    got = found_in(spark, workdir, [f"user=alice {t}" for t in tokens] + [f"{key}-{value}", f"{value}-{key}", f"{value}_{'0a' * 16}_{value} user=bob"])
    for i, token in enumerate(tokens):
        assert got[i].spans == f"identifier:0:10,random:11:{11 + len(token)}"
    assert got[5].spans == "access:0:20,random:21:49" and got[6].spans == "random:0:28,access:29:49"
    assert got[7].spans == "random:0:28,hex:29:61,random:62:90,identifier:91:99"


def test_addresses_link_with_random_secrets(spark, workdir):
    key, value, address = "AKIA" + "Q7" * 8, "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7cF0hJ3kL6nP9r", "https://db.example.com/login"
    links = "https://example.com/2024/How-To-Build-A-House and https://example.com/2025/How-To-Sell-A-House"
    got = found_in(spark, workdir, [f"{key}\n{value}\n{address}", f"{address} {value}", f"{address} {'gap ' * 100} {value}", links, f"{links} {value}"])
    kinds = [[s.split(":")[0] for s in got[i].spans.split(",")] for i in range(5)]
    assert kinds == [["access", "random", "endpoint"], ["endpoint", "random"], [""], [""], ["endpoint", "endpoint", "random"]]
