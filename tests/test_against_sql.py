"""Every job that has a SQL statement of its result, compared with DuckDB on the given tables."""

import collections
import datetime as dt
import decimal
import inspect
import os

import duckdb
import pytest

from touchline.plans import leads_sql, table_jobs

TABLES = ["traffic_rows", "campaign_id_pages", "crm_opportunities", "placeholder_campaigns", "customer_types",
          "package_bookings", "stored_leads", "stored_enriched_leads", "hit_events",
          "published_batches"]
STATEMENTS = sorted(n for n in dir(leads_sql) if n.endswith("_SQL"))


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("statement", STATEMENTS)
def test_job_matches_sql(spark, folder, duck, statement, scratch):
    job = getattr(table_jobs, statement[:-4].lower())
    params = len(inspect.signature(job).parameters)
    frame = job(spark, folder) if params == 2 else job(spark, folder, scratch)
    result = duck.execute(getattr(leads_sql, statement))
    assert [c.lower() for c in frame.columns] == [d[0].lower() for d in result.description]
    assert _bag(frame.collect()) == _bag(result.fetchall())
