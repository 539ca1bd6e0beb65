"""Helpers shared by the tests: sessions, DuckDB views and result comparison."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "flower_samples",
    "species_info",
    "housing_tracts",
    "passengers",
    "students",
    "employees",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; set by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_spark(tmp_root: str) -> SparkSession:
    return (
        SparkSession.builder.master("local[8]")
        .appName("verdant-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(tmp_root, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(tmp_root, "checkpoints"))
        .config("spark.eventLog.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same multiset of rows, doubles compared to about 8 significant digits.

    Rows are matched by rounded values. What is left over, because a value lies
    where rounding turns, is compared pair by pair.
    """
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(con, sql))
    missing = sorted((want - got).elements(), key=repr)
    extra = sorted((got - want).elements(), key=repr)
    assert len(missing) == len(extra) and all(map(_close, missing, extra)), (
        f"rows differ: {len(missing)} missing, {len(extra)} extra; "
        f"e.g. missing {missing[:3]} extra {extra[:3]}"
    )


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def assert_same_names(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
