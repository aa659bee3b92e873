"""Physical plan checks: pushed filters, pruned columns, broadcast dimensions, no Python rows."""

from __future__ import annotations

from strewn.operators import classes, counts, geo, records
from strewn.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = _plan(counts.counts_by_year(tables.landings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,1700), LessThanOrEqual(year,2050)]" in plan
    assert "ReadSchema: struct<year:int>" in plan
    assert "partial_count" in plan


def test_box_and_distance_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    lnd = tables.landings(spark, sf001)
    plan = _plan(geo.landings_in_box(lnd, geo.SAVED_WRAPPING_BOX))
    assert "GreaterThanOrEqual(lat,35.0)" in plan and "LessThanOrEqual(lat,40.7)" in plan
    plan = _plan(geo.landings_within_distance(lnd))
    assert "GreaterThanOrEqual(lat,81.0" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_dictionary_join_is_broadcast(spark, sf001):
    df = classes.with_class_id(tables.landings(spark, sf001), tables.class_types(spark, sf001))
    assert "BroadcastHashJoin" in _plan(df)


def test_counts_have_no_python_or_nested_loops(spark, sf001):
    lnd = tables.landings(spark, sf001)
    for df in (
        counts.yearly_report(lnd),
        counts.point_frequencies(lnd),
        geo.counts_by_region(lnd),
        geo.region_year_counts(lnd),
        records.latest_by_id(lnd),
        records.duplicate_records_report(lnd),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_current_row_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(records.latest_by_id(tables.landings(spark, sf001)))
    assert "partial_max" in plan
