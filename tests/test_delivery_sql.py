"""Delivery reports against their reference SQL run in DuckDB."""

import duckdb
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.test_site_sql import _norm, _rows
from trendweave.plans import post_queries as PQ

CASES = {
    "late_arrivals": PQ.LATE_ARRIVALS_SQL,
    "latest_post_deliveries": PQ.LATEST_POST_DELIVERIES_SQL,
    "post_karma_growth": PQ.POST_KARMA_GROWTH_SQL,
    "quarantine_invalid_messages": PQ.QUARANTINE_INVALID_MESSAGES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    base = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW post_messages AS SELECT * FROM "
                f"read_parquet('{base}/post_messages.parquet')")
    expected = con.execute(CASES[name]).df()
    got_df = getattr(PQ, name)(spark, base)
    got = pd.DataFrame([[_norm(v) for v in r] for r in got_df.collect()], columns=got_df.columns)
    assert list(expected.columns) == got_df.columns
    assert _rows(got) == _rows(expected)
