"""The core jobs return the same rows as plain SQL over the same tables (DuckDB)."""

import math
import os

import duckdb
import pytest

from waypoint import jobs
from waypoint.plans.reference_sql import REFERENCE_SQL

TABLES = ("web_events", "web_events_intraday", "lead_contacts", "crm_accounts")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = _rows(getattr(jobs, name)(spark, root).collect())
    want = _rows(_duck(root).execute(REFERENCE_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
