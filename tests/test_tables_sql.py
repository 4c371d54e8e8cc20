"""Queries on the test tables against the same results stated in SQL.

Each SQL constant beside a query is run by DuckDB over the same Parquet
files; the two results must agree row for row. The ``odd`` folder adds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from moodlens.plans import labelled_posts as LP
from moodlens.plans import post_scoring as PS
from moodlens.plans import post_trends as PT

CASES = [
    (LP.carrier_sentiment_distribution, LP.LABEL_MIX_PER_CARRIER_SQL),
    (LP.negative_reason_by_carrier, LP.NEGATIVE_REASON_MIX_PER_CARRIER_SQL),
    (LP.index_labels, LP.LABEL_INDEX_SQL),
    (LP.filter_not_null, LP.ROWS_WITH_TEXT_SQL),
    (PS.posts_deduplicate, PS.EARLIEST_DELIVERY_PER_POST_SQL),
    (PT.delivery_lag_profile, PT.DAILY_DELIVERY_LAG_SQL),
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("posts", "airline_posts", "sentiment_messages", "lexicon", "track_terms", "rated_sentences"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns) -> list[tuple]:
    import datetime as dt
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(round(v, 9) if isinstance(v, float) else
                               (tuple(v) if isinstance(v, list) else v)) for v in r))
    fixed = []
    for r in out:
        fixed.append(tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime)
                           else dt.datetime(x.year, x.month, x.day) if isinstance(x, dt.date) else x
                           for x in r))
    return sorted(fixed, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    got = query(spark, folder)
    expected = duckdb_result(folder, sql)
    assert rows_of(expected, got.columns) == spark_rows(got, got.columns)
