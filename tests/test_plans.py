"""Plan checks: readers stay in the JVM and scans read only what they need."""

import pytest

from landfall.plans import bookmarks, osm_reports, scans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [scans.geojson_features, scans.gpx_track_segments, scans.osm_way_lines, scans.geopackage_features, scans.shapefile_features],
)
def test_readers_have_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(osm_reports.osm_id_collisions(spark, sf0001))
    # Only the id columns of the element tables are read.
    assert "ReadSchema: struct<node_id:bigint>" in plan or "struct<node_id:bigint" in plan
    assert "nd_refs" not in plan and "members" not in plan
    listing = _plan(bookmarks.duplicate_listings(spark, sf0001))
    assert "struct<path:string,length:bigint,modified_at:timestamp>" in listing
