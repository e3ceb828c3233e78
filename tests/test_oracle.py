"""Jobs compared with their DuckDB statements on the smallest data folder."""
import math
import os
from decimal import Decimal

import duckdb
import pytest

from twinbook.plans import jobs
from twinbook.plans.oracle import ORACLE_SQL

TABLES = ("roster_replies", "settlement_daily", "order_report_daily", "traffic_daily",
          "listing_records", "run_history", "ad_report_daily")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    got_df = getattr(jobs, name)(spark, base)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = _rows([tuple(r) for r in got_df.collect()])
    assert got == want
