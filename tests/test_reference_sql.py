"""Each job with a ``.sql`` statement beside it must return what DuckDB computes from that SQL."""

import datetime as dt
import math

import duckdb
import pytest

from bazaar.plans import archive, reference_sql, snapshots

TABLES = ["event_lines", "event_archive", "snapshot_edges", "snapshot_nodes", "snapshot_versions"]
JOBS = {
    name: getattr(module, name)
    for module in (archive, snapshots)
    for name in reference_sql()
    if hasattr(module, name)
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    cols, want = _duck(tables, reference_sql()[name])
    df = JOBS[name](spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
