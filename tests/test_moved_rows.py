"""Jobs neither repeat work for every value nor do work that nobody asked for.

The small tables built here are made up for the tests.
"""

from pyspark.sql import functions as F

from canopy.plans import areas, history, profiles
from canopy.plans.facts import LOSS_KEY, UNIT, Panel, WideRows
from canopy.sources.sheets import REVISIONS_SCHEMA
from canopy.sources.tables import joins_where_units_lie
from canopy.streaming.revisions import revision_stream
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _function_bodies(plan):
    for start in plan.split("lambdafunction(")[1:]:
        depth, end = 1, 0
        while depth and end < len(start):
            depth += {"(": 1, ")": -1}.get(start[end], 0)
            end += 1
        yield start[:end]


def test_median_is_found_once_for_a_history(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    lf = spark.createDataFrame([("A", "u", "u", 30, 2001, 1.0)], "country string, subnational1 "
                               "string, subnational2 string, threshold int, year int, "
                               "tree_cover_loss_ha double")
    assert not [b for b in _function_bodies(_plan(history.loss_outliers(lf))) if "sort" in b]


def test_panel_takes_further_aggregates_in_one_pass(spark):
    lf = Panel(spark, data_dir("sf0.001")).lf
    panel = profiles.country_panel(lf, cells=F.count("tree_cover_loss_ha"))
    assert panel.agg(F.sum("cells")).first()[0] == lf.where("tree_cover_loss_ha is not null").count()


def test_part_files_of_a_delivery_are_one_batch(spark, tmp_path):
    folder, batches = str(tmp_path / "revisions"), []
    spark.read.schema(REVISIONS_SCHEMA).parquet(
        f"{data_dir('sf0.001')}/loss_revisions.parquet").repartition(3).write.parquet(folder)
    (revision_stream(spark, folder, files_per_batch=None).writeStream
     .foreachBatch(lambda rows, number: batches.append(rows.count()))
     .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
     .start().awaitTermination())
    assert len([n for n in batches if n]) == 1


def _dealt(df):
    """The keys by which the plan deals rows to tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines()
            if "Exchange hashpartitioning(" in line]


def test_only_repeated_keys_are_compared_for_a_written_fact(spark):
    # unit 7 comes twice alike, unit 8 with two values for 2002, one row has no names at all
    rows = [(f"u{i}", 1.0, float(i), None) for i in range(2000)] + [
        ("u7", 1.0, 7.0, None), ("u8", 1.0, 8.0, 5.0), (None, 1.0, 3.0, None)]
    sheet = spark.createDataFrame(rows, "subnational2 string, area_ha double, a double, b double")
    wide = WideRows(sheet.selectExpr("'A' country", "'p' subnational1", "*"), UNIT, ["area_ha"],
                    {2001: "a", 2002: "b"}, "loss")
    written, compared = wide.resolved(for_writing=True), wide.resolved()
    assert written.count() == 2 * 2001 - 1
    assert written.exceptAll(compared).count() == compared.exceptAll(written).count() == 0
    assert [r.loss for r in wide.conflicting(for_writing=True).orderBy("loss").collect()] == [None, 5.0]
    assert 4 <= wide._repeated().rows.count() < 200


def test_views_join_facts_where_their_units_lie(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_unit = spark.range(9).selectExpr("id unit").groupBy("unit").count().selectExpr(
            "unit", "explode(array(2001, 2002)) year")
        other = spark.range(9).selectExpr("id unit", "2001 year")
        with joins_where_units_lie(spark):
            assert not [keys for keys in _dealt(by_unit.join(other, ["unit", "year"])) if "year" in keys]
        assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tasks_of_the_unit_panel_stay_small(spark):
    p = Panel(spark, data_dir("sf0.001"))
    parts = 40
    panel = areas.unit_panel(p.lf, p.pf, p.cf, p.members, units=parts * areas.UNITS_PER_TASK)
    assert [keys for keys in _dealt(panel) if f", {parts + 1})" in keys]
    plain = areas.unit_panel(p.lf, p.pf, p.cf, p.members)
    assert panel.exceptAll(plain).count() == plain.exceptAll(panel).count() == 0
