"""Each query with a reference SQL file beside it returns the same rows as DuckDB running that SQL."""

import math
from pathlib import Path

import duckdb
import pytest

import revisit.plans
from revisit.plans import standard

SQL_DIR = Path(revisit.plans.__file__).parent
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ["clients_daily", "clients_daily_typed", "model_params", "pattern_counts", "events", "orders", "customer", "nation"]


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, round(v, 4) if math.isfinite(v) else str(v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return a == pytest.approx(b, rel=1e-7, abs=1e-7)
    return a == b


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, duck, tables_dir, name):
    want = sorted((tuple(r) for r in duck.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()), key=_sort_key)
    df = getattr(standard, name)(spark, tables_dir)
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
