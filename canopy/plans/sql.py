"""SQL over the panel: the facts and dimensions as temporary views, queried with
bound named parameters (values are never pasted into the SQL text)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from canopy import config
from canopy.plans import facts as facts_mod
from canopy.plans.facts import Panel, with_facts


def register_views(panel: Panel) -> None:
    """Register the three facts and two dimensions under their table names."""
    views = {config.FACT_LOSS: panel.lf, config.FACT_PRIMARY: panel.pf,
             config.FACT_CARBON: panel.cf,
             config.DIM_LOCATION: facts_mod.build_dim_location(panel.lf, panel.pf),
             config.DIM_TIME: facts_mod.build_dim_time(panel.lf, panel.pf, panel.cf)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def panel_sql(panel: Panel, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``text`` against the panel views with named parameters (``:name``)."""
    register_views(panel)
    return panel.spark.sql(text, args=dict(args or {}))


# Country loss over a year range at one threshold, as a parameterised statement.
LOSS_BY_COUNTRY_STATEMENT = """
SELECT country, sum(tree_cover_loss_ha) AS total_loss, count(*) AS rows
FROM fact_tree_cover_loss
WHERE threshold = :threshold AND year BETWEEN :start_year AND :end_year
GROUP BY country
"""
LOSS_BY_COUNTRY_ARGS = {"threshold": 30, "start_year": 2010, "end_year": 2020}

PARAM_SQL_SQL = with_facts("""
SELECT country, sum(tree_cover_loss_ha) AS total_loss, count(*) AS rows
FROM lf WHERE threshold = 30 AND year BETWEEN 2010 AND 2020
GROUP BY country
""")
