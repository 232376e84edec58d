"""Published tables: snapshot versions and the refresh job."""

from tests.conftest import data_dir
from trendweave.plans import graph_queries as GQ
from trendweave.sources.messages import parse_messages
from trendweave.sources.tables import current_version, read_snapshot, write_snapshot


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_snapshot_versions(spark, scratch):
    root = f"{scratch}/t"
    assert current_version(spark, root) is None
    v1 = write_snapshot(spark.range(3), root)
    v2 = write_snapshot(spark.range(5), root)
    assert v2 > v1 and current_version(spark, root) == v2
    assert read_snapshot(spark, root).count() == 5
    assert read_snapshot(spark, root, v1).count() == 3


def test_refresh_job_reads_published_tables(spark, scratch):
    base = data_dir("sf0.001")
    tables, snap = f"{scratch}/graph", f"{scratch}/top"
    GQ.publish_graph_tables(spark, base, tables)
    GQ.refresh_top_graph_job(spark, tables, snap)
    cols = ["keyword_x", "keyword_y", "count", "count_x", "count_y"]
    assert _rows(read_snapshot(spark, snap), cols) == _rows(GQ.refresh_top_graph(spark, base), cols)


def test_only_single_json_objects_are_posts(spark):
    post = '{"timestamp": 5, "title": "t"%s}'
    values = {post % "": None, post % ', "karma": "12"': None, post % ', "comments": "x"': None, " " + post % "" + "\n": None,
              "{'timestamp': 5}": "malformed", post % "" + " junk": "malformed", post % "" + "}": "malformed", post % "" + "]": "malformed",
              post % "" + "," + post % "": "malformed", "[1]": "malformed", "5": "malformed", "": "malformed", '{"title": "t"}': "missing_timestamp"}
    rows = [(i, 0, None, v) for i, v in enumerate(values)]
    parsed = parse_messages(spark.createDataFrame(rows, "message_id long, batch_id long, arrived_at timestamp, value string")).collect()
    assert {r.value: r.reason for r in parsed} == values
    assert all(r.title == "t" for r in parsed if r.reason is None) and all(r.title is None for r in parsed if r.reason == "malformed")
