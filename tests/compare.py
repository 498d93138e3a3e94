"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["event_log", "feed_messages", "notification_files", "consumer_offsets", "intensity_pairs", "pages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[:1] == ("f",) and b[:1] == ("f",):
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, tuple) and a[:1] == ("f",) and isinstance(b, int):
        return math.isclose(a[1], b, rel_tol=rel, abs_tol=abs_)
    if isinstance(b, tuple) and b[:1] == ("f",) and isinstance(a, int):
        return math.isclose(a, b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-9):
    """The Spark frame and the statement give the same multiset of rows (floats within ``rel``)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v) for v in r) for r in drows]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def assert_same_rows_large(spark_df, sql: str, base_dir: str, scratch: str, float_cols=(), rel: float = 1e-9):
    """Like ``assert_same_rows`` for outputs too large to collect: both sides meet inside DuckDB."""
    spark_df.write.mode("overwrite").parquet(scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    cols = spark_df.columns
    keys = [c for c in cols if c not in float_cols]
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, (n_got, n_want)
    key_list = ", ".join(f'"{c}"' for c in keys)
    missing = con.execute(f"SELECT count(*) FROM (SELECT {key_list} FROM want EXCEPT ALL SELECT {key_list} FROM got)").fetchone()[0]
    assert missing == 0, f"{missing} rows differ"
    if float_cols:
        on = " AND ".join(f'g."{c}" IS NOT DISTINCT FROM w."{c}"' for c in keys)
        cond = " OR ".join(f'abs(g."{c}" - w."{c}") > {rel} * greatest(1, abs(w."{c}"))' for c in float_cols)
        bad = con.execute(f"SELECT count(*) FROM got g JOIN want w ON {on} WHERE {cond}").fetchone()[0]
        assert bad == 0, f"{bad} rows with different values"
