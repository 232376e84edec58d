"""Site-poll queries against their reference SQL run in DuckDB."""

import duckdb
import pandas as pd
import pytest

from tests.conftest import data_dir
from trendweave.plans import site_queries as SQ

CASES = {
    "shape_submissions": SQ.SHAPE_SUBMISSIONS_SQL,
    "latest_submission_polls": SQ.LATEST_SUBMISSION_POLLS_SQL,
    "comment_thread_summary": SQ.COMMENT_THREAD_SUMMARY_SQL,
    "nest_top_comments": SQ.NEST_TOP_COMMENTS_SQL,
    "comment_reply_depth": SQ.COMMENT_REPLY_DEPTH_SQL,
}


def _norm(value):
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and pd.isna(value):
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    return value


def _rows(pdf):
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)),
                  key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    base = data_dir(scale)
    con = duckdb.connect()
    for table in ["submissions", "site_comments"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(CASES[name]).df()
    got_df = getattr(SQ, name)(spark, base)
    got = pd.DataFrame([[_norm(v) for v in r] for r in got_df.collect()], columns=got_df.columns)
    assert list(expected.columns) == got_df.columns
    assert _rows(got) == _rows(expected)
