"""Reference SQL (DuckDB dialect) of the tool questions, with the example
parameters of ``canopy.plans.examples``; the tests compare each tool with it."""

from canopy.plans.examples import COUNTRIES, COUNTRY, SHARE_LIMIT, sql_list, sql_text
from canopy.plans.facts import with_facts
from canopy.plans.views import VIEW_TREND_BODY

C = sql_text(COUNTRY)
CS = sql_list(COUNTRIES)
LATEST = "(SELECT latest_year FROM latest)"

LOOKUP_POINT_SQL = with_facts(f"""
SELECT country, year, threshold, sum(tree_cover_loss_ha) AS tree_cover_loss_ha,
       sum(extent_2000_ha) AS extent_2000_ha,
       CASE WHEN sum(extent_2000_ha) > 0
            THEN sum(tree_cover_loss_ha) * 100.0 / sum(extent_2000_ha) END AS loss_rate_pct,
       count(*) AS units
FROM lf WHERE country = {C} AND threshold = 30 AND year = {LATEST}
GROUP BY country, year, threshold
""")

LOOKUP_SUB_SQL = with_facts(f"""
WITH base AS (SELECT {C} AS country, CAST({LATEST} AS INTEGER) AS year),
agg AS (SELECT country, year, sum(primary_forest_loss_ha) AS v, count(*) AS n
        FROM pf WHERE country = {C} AND year = {LATEST} GROUP BY country, year)
SELECT b.country, b.year, CAST(30 AS INTEGER) AS threshold, a.v AS primary_forest_loss_ha,
       b.country IN (SELECT country FROM member_list) AS is_tropical,
       CASE WHEN a.n IS NOT NULL THEN
         CASE WHEN a.v IS NULL THEN 'NO_DATA' WHEN a.v = 0 THEN 'NO_LOSS' ELSE 'LOSS_RECORDED' END
       END AS loss_status,
       CASE WHEN a.n IS NOT NULL THEN NULL
            WHEN b.country NOT IN (SELECT country FROM member_list) THEN 'not_member'
            ELSE 'no_data_for_year' END AS reason
FROM base b LEFT JOIN agg a ON a.country = b.country AND a.year = b.year
""")

LOOKUP_FLOW_SQL = with_facts(f"""
SELECT country, year, threshold, sum(carbon_emissions_mg_co2e) AS carbon_emissions_mg_co2e,
       sum(carbon_emissions_annual_avg) AS carbon_emissions_annual_avg,
       sum(carbon_removals_annual_avg) AS carbon_removals_annual_avg,
       sum(carbon_net_flux_annual_avg) AS carbon_net_flux_annual_avg,
       CASE WHEN sum(carbon_net_flux_annual_avg) < 0 THEN 'SINK'
            WHEN sum(carbon_net_flux_annual_avg) > 0 THEN 'SOURCE' ELSE 'NEUTRAL' END
         AS carbon_flux_status,
       count(*) AS units
FROM cf WHERE country = {C} AND threshold = 30 AND year = {LATEST}
GROUP BY country, year, threshold
""")

TREND_VALUE_BODY = f"""
trend_value AS (
  SELECT 'loss' AS metric, year, sum(tree_cover_loss_ha) AS value FROM lf
  WHERE threshold = 30 AND year BETWEEN 2001 AND {LATEST} GROUP BY year
  UNION ALL
  SELECT 'primary', year, sum(primary_forest_loss_ha) FROM pf
  WHERE year BETWEEN 2001 AND {LATEST} GROUP BY year
  UNION ALL
  SELECT 'carbon_emissions', year, sum(carbon_emissions_mg_co2e) FROM cf
  WHERE threshold = 30 AND year BETWEEN 2001 AND {LATEST} GROUP BY year
  UNION ALL
  SELECT 'carbon_removals', year, sum(carbon_removals_annual_avg) FROM cf
  WHERE threshold = 30 AND year BETWEEN 2001 AND {LATEST} GROUP BY year)
"""
TREND_VALUE_SQL = with_facts("WITH " + TREND_VALUE_BODY + "SELECT * FROM trend_value")

TREND_CHANGE_SQL = with_facts("WITH " + TREND_VALUE_BODY + """,
b AS (SELECT metric, min(year) AS first_year, max(year) AS last_year FROM trend_value
      GROUP BY metric)
SELECT b.metric, b.first_year, b.last_year, f.value AS first_value, l.value AS last_value,
       l.value - f.value AS change,
       CASE WHEN l.value - f.value IS NULL THEN NULL
            WHEN f.value > 0 THEN (l.value - f.value) * 100.0 / f.value ELSE 0.0 END
         AS change_percent
FROM b JOIN trend_value f ON f.metric = b.metric AND f.year = b.first_year
       JOIN trend_value l ON l.metric = b.metric AND l.year = b.last_year
""")

TREND_YOY_SQL = with_facts("WITH " + TREND_VALUE_BODY + """,
t AS (SELECT metric, year, value,
             lag(value, 1) OVER (PARTITION BY metric ORDER BY year) AS prev_value
      FROM trend_value)
SELECT metric, year, value, prev_value, value - prev_value AS change,
       CASE WHEN prev_value > 0 THEN (value - prev_value) * 100.0 / prev_value END
         AS change_percent
FROM t
""")

TREND_MOVING_AVG_SQL = with_facts("""
WITH a AS (SELECT country, year, sum(tree_cover_loss_ha) AS annual_loss FROM lf
           WHERE threshold = 30 GROUP BY country, year)
SELECT country, year, annual_loss,
       avg(annual_loss) OVER (PARTITION BY country ORDER BY year
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg,
       CAST(count(*) OVER (PARTITION BY country ORDER BY year
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) AS window_rows
FROM a
""")

_COMPARE_VALUES = f"""
v AS (SELECT country, sum(tree_cover_loss_ha) AS value FROM lf
      WHERE country IN {CS} AND threshold = 30 AND year = {LATEST} GROUP BY country)
"""

COMPARE_ENTITIES_SQL = with_facts("WITH " + _COMPARE_VALUES + """
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, country) AS INTEGER) AS position,
       country, value
FROM v
""")

COMPARE_RATIO_SQL = with_facts("WITH " + _COMPARE_VALUES + """,
nn AS (SELECT * FROM v WHERE value IS NOT NULL),
h AS (SELECT country, value FROM nn ORDER BY value DESC, country LIMIT 1),
l AS (SELECT country, value FROM nn ORDER BY value, country LIMIT 1)
SELECT h.country AS highest_country, h.value AS highest_value, l.country AS lowest_country,
       l.value AS lowest_value, CASE WHEN l.value > 0 THEN h.value / l.value ELSE 0.0 END AS ratio
FROM h, l
""")

COMPARE_ALL_SQL = with_facts(f"""
WITH found AS (SELECT country FROM lf WHERE country IN {CS}
               UNION SELECT country FROM pf WHERE country IN {CS}
               UNION SELECT country FROM cf WHERE country IN {CS}),
metrics AS (SELECT unnest(['loss', 'primary', 'carbon']) AS metric),
vals AS (
  SELECT country, 'loss' AS metric, sum(tree_cover_loss_ha) AS value FROM lf
  WHERE country IN {CS} AND threshold = 30 AND year = {LATEST} GROUP BY country
  UNION ALL
  SELECT country, 'primary', sum(primary_forest_loss_ha) FROM pf
  WHERE country IN {CS} AND year = {LATEST} GROUP BY country
  UNION ALL
  SELECT country, 'carbon', sum(carbon_emissions_mg_co2e) FROM cf
  WHERE country IN {CS} AND threshold = 30 AND year = {LATEST} GROUP BY country)
SELECT f.country, m.metric, v.value
FROM found f CROSS JOIN metrics m LEFT JOIN vals v ON v.country = f.country AND v.metric = m.metric
""")

COMPARE_RANGE_SQL = with_facts(f"""
WITH a AS (SELECT country, sum(tree_cover_loss_ha) AS total,
                  count(DISTINCT CASE WHEN tree_cover_loss_ha IS NOT NULL THEN year END) AS years
           FROM lf WHERE country IN {CS} AND threshold = 30 AND year BETWEEN 2001 AND {LATEST}
           GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, country) AS INTEGER) AS position,
       country, total, years
FROM a
""")

COMPARE_TIERS_SQL = with_facts(f"""
WITH s AS (SELECT threshold, sum(tree_cover_loss_ha) AS tree_cover_loss_ha FROM lf
           WHERE country = {C} AND year = {LATEST} AND threshold IN (0, 30, 50, 75)
           GROUP BY threshold),
m AS (SELECT max(tree_cover_loss_ha) AS hi, min(tree_cover_loss_ha) AS lo FROM s)
SELECT threshold, tree_cover_loss_ha, hi - lo AS spread,
       CASE WHEN hi > 0 THEN (hi - lo) * 100.0 / hi END AS spread_percent
FROM s, m
""")

TIER_SPREAD_ALL_SQL = with_facts("""
WITH s AS (SELECT country, year, threshold, sum(tree_cover_loss_ha) AS s FROM lf
           WHERE threshold IN (0, 30, 50, 75) GROUP BY country, year, threshold),
a AS (SELECT country, year, max(s) AS max_loss, min(s) AS min_loss,
             CAST(count(*) AS INTEGER) AS tiers
      FROM s WHERE s IS NOT NULL GROUP BY country, year)
SELECT country, year, max_loss, min_loss, max_loss - min_loss AS spread,
       CASE WHEN max_loss > 0 THEN (max_loss - min_loss) * 100.0 / max_loss END AS spread_percent,
       tiers
FROM a
""")


def _rank_sql(values: str, n: int = 10, ascending: bool = False, prefix: str = "") -> str:
    order = "value ASC NULLS FIRST, country" if ascending else "value DESC NULLS LAST, country"
    return with_facts(f"""WITH {prefix}v AS ({values})
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, country, value
FROM v ORDER BY {order} LIMIT {n}""")


_LOSS_AT_LATEST = (f"SELECT country, sum(tree_cover_loss_ha) AS value FROM lf "
                   f"WHERE threshold = 30 AND year = {LATEST} GROUP BY country")
RANK_VALUE_SQL = _rank_sql(_LOSS_AT_LATEST)
RANK_VALUE_BOTTOM_SQL = _rank_sql(_LOSS_AT_LATEST, ascending=True)
RANK_VALUE_MEMBERS_SQL = _rank_sql(
    f"SELECT country, sum(tree_cover_loss_ha) AS value FROM lf WHERE threshold = 30 "
    f"AND year = {LATEST} AND country IN (SELECT country FROM pf WHERE is_tropical) "
    f"GROUP BY country")
RANK_SUB_SQL = _rank_sql(
    f"SELECT country, sum(primary_forest_loss_ha) AS value FROM pf WHERE year = {LATEST} "
    f"GROUP BY country")
RANK_FLOW_SQL = _rank_sql(
    f"SELECT country, sum(carbon_emissions_mg_co2e) AS value FROM cf WHERE threshold = 30 "
    f"AND year = {LATEST} GROUP BY country")
RANK_INTENSITY_SQL = _rank_sql(
    f"SELECT c.country, CASE WHEN sum(l.tree_cover_loss_ha) <> 0 THEN "
    f"sum(c.carbon_emissions_mg_co2e) / sum(l.tree_cover_loss_ha) END AS value "
    f"FROM cf c JOIN lf l USING (country, subnational1, subnational2, year, threshold) "
    f"WHERE c.threshold = 30 AND c.year = {LATEST} GROUP BY c.country")
RANK_SHARE_SQL = _rank_sql(
    f"SELECT l.country, round(CASE WHEN sum(l.tree_cover_loss_ha) <> 0 THEN "
    f"sum(p.primary_forest_loss_ha) * 100.0 / sum(l.tree_cover_loss_ha) END, 2) AS value "
    f"FROM lf l JOIN pf p USING (country, subnational1, subnational2, year) "
    f"WHERE l.threshold = 30 AND l.year = {LATEST} GROUP BY l.country")
RANK_CUMULATIVE_SQL = _rank_sql(
    f"SELECT country, sum(tree_cover_loss_ha) AS value FROM lf WHERE threshold = 30 "
    f"AND year BETWEEN 2001 AND {LATEST} GROUP BY country")
RANK_YOY_SQL = _rank_sql(
    f"SELECT country, yoy_change_percent AS value FROM view_trend WHERE year = {LATEST} "
    f"AND yoy_change_percent IS NOT NULL", prefix=VIEW_TREND_BODY + ",\n")

RANK_UNITS_WITHIN_COUNTRY_SQL = with_facts("""
WITH u AS (SELECT country, subnational1, subnational2, sum(tree_cover_loss_ha) AS unit_total
           FROM lf WHERE threshold = 30 GROUP BY country, subnational1, subnational2),
t AS (SELECT country, sum(unit_total) AS country_total FROM u GROUP BY country),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY unit_total DESC NULLS LAST,
                                   subnational1, subnational2) AS unit_rank FROM u)
SELECT r.country, CAST(r.unit_rank AS INTEGER) AS unit_rank, r.subnational1, r.subnational2,
       r.unit_total,
       CASE WHEN t.country_total > 0 THEN r.unit_total * 100.0 / t.country_total END
         AS share_percent
FROM r JOIN t USING (country) WHERE r.unit_rank <= 5
""")

SHARE_PAIRS_BODY = """
share_pairs AS (
  SELECT l.country, l.year, sum(p.primary_forest_loss_ha) AS "primary",
         sum(l.tree_cover_loss_ha) AS loss,
         round(CASE WHEN sum(l.tree_cover_loss_ha) <> 0
                    THEN sum(p.primary_forest_loss_ha) * 100.0 / sum(l.tree_cover_loss_ha) END, 2)
           AS share_pct
  FROM lf l JOIN pf p USING (country, subnational1, subnational2, year)
  WHERE l.threshold = 30 GROUP BY l.country, l.year)
"""


def _share_sql(body: str) -> str:
    return with_facts("WITH " + SHARE_PAIRS_BODY + body)


SHARE_POINT_SQL = _share_sql(
    f"SELECT * FROM share_pairs WHERE country = {C} AND year = {LATEST}")
SHARE_TOP20_SQL = _share_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY share_pct DESC NULLS LAST, country) AS INTEGER)
         AS position, country, year, "primary", loss, share_pct
FROM share_pairs WHERE year = {LATEST}
ORDER BY share_pct DESC NULLS LAST, country LIMIT 20""")
SHARE_TREND_SQL = _share_sql(
    f"SELECT * FROM share_pairs WHERE country = {C} AND year BETWEEN 2002 AND {LATEST}")
SHARE_TREND_ALL_SQL = _share_sql(
    f"SELECT * FROM share_pairs WHERE year BETWEEN 2002 AND {LATEST}")
SHARE_ABOVE_SQL = _share_sql(
    f"SELECT * FROM share_pairs WHERE year = {LATEST} AND share_pct > {SHARE_LIMIT}")

INTENSITY_PAIRS_BODY = """
intensity_pairs AS (
  SELECT c.country, c.year, c.threshold, sum(c.carbon_emissions_mg_co2e) AS emissions,
         sum(l.tree_cover_loss_ha) AS loss,
         round(CASE WHEN sum(l.tree_cover_loss_ha) <> 0
                    THEN sum(c.carbon_emissions_mg_co2e) / sum(l.tree_cover_loss_ha) END, 2)
           AS co2e_per_ha
  FROM cf c JOIN lf l USING (country, subnational1, subnational2, year, threshold)
  GROUP BY c.country, c.year, c.threshold)
"""


def _intensity_sql(body: str) -> str:
    return with_facts("WITH " + INTENSITY_PAIRS_BODY + body)


INTENSITY_POINT_SQL = _intensity_sql(
    f"SELECT * FROM intensity_pairs WHERE country = {C} AND year = {LATEST} AND threshold = 30")
INTENSITY_TOP20_SQL = _intensity_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY co2e_per_ha DESC NULLS LAST, country) AS INTEGER)
         AS position, country, year, threshold, emissions, loss, co2e_per_ha
FROM intensity_pairs WHERE year = {LATEST} AND threshold = 30
ORDER BY co2e_per_ha DESC NULLS LAST, country LIMIT 20""")
INTENSITY_TREND_ALL_SQL = _intensity_sql(
    f"SELECT * FROM intensity_pairs WHERE threshold = 30 AND year BETWEEN 2001 AND {LATEST}")
HIGH_VALUE_LOW_FLOW_SQL = _intensity_sql(f""",
p AS (SELECT * FROM intensity_pairs WHERE threshold = 30 AND year = {LATEST}
      AND loss IS NOT NULL AND emissions IS NOT NULL),
c AS (SELECT quantile_cont(loss, 0.75) AS loss_cut, quantile_cont(emissions, 0.25) AS emissions_cut
      FROM p)
SELECT country, loss, emissions, loss_cut, emissions_cut FROM p, c
WHERE loss >= loss_cut AND emissions <= emissions_cut""")

FLOW_NON_MEMBERS_SQL = with_facts("""
SELECT country, count(*) AS rows, sum(carbon_emissions_mg_co2e) AS total_emissions
FROM cf WHERE carbon_emissions_mg_co2e IS NOT NULL
  AND country NOT IN (SELECT country FROM member_list)
GROUP BY country
""")

MEMBERS_WITHOUT_SUB_SQL = with_facts("""
SELECT country, sum(tree_cover_loss_ha) AS total_loss FROM lf
WHERE threshold = 30 AND country IN (SELECT country FROM member_list)
  AND country NOT IN (SELECT country FROM pf WHERE primary_forest_loss_ha IS NOT NULL)
GROUP BY country HAVING sum(tree_cover_loss_ha) > 0
""")

LIST_MEMBERS_SQL = with_facts("""
SELECT m.country, coalesce(bool_or(p.is_tropical), false) AS has_data,
       CAST(count(p.country) AS BIGINT) AS rows
FROM member_list m LEFT JOIN pf p ON p.country = m.country
GROUP BY m.country
""")

AGGREGATE_GLOBAL_SQL = with_facts(f"""
WITH lv AS (SELECT country, sum(tree_cover_loss_ha) AS value FROM lf
            WHERE threshold = 30 AND year = {LATEST} GROUP BY country),
pv AS (SELECT country, sum(primary_forest_loss_ha) AS value FROM pf WHERE year = {LATEST}
       GROUP BY country),
cv AS (SELECT country, sum(carbon_emissions_mg_co2e) AS value FROM cf
       WHERE threshold = 30 AND year = {LATEST} GROUP BY country),
st AS (SELECT 'loss' AS metric, sum(value) AS s, avg(value) AS a, min(value) AS mi,
              max(value) AS ma, count(*) AS n FROM lv
       UNION ALL SELECT 'primary', sum(value), avg(value), min(value), max(value), count(*) FROM pv
       UNION ALL SELECT 'carbon_emissions', sum(value), avg(value), min(value), max(value),
                        count(*) FROM cv)
SELECT metric, 'sum' AS fn, s AS value, n AS countries FROM st
UNION ALL SELECT metric, 'avg', a, n FROM st
UNION ALL SELECT metric, 'min', mi, n FROM st
UNION ALL SELECT metric, 'max', ma, n FROM st
UNION ALL SELECT 'extent_2000', 'sum', sum(extent_2000_ha), count(DISTINCT country) FROM lf
          WHERE threshold = 30 AND year = {LATEST}
UNION ALL SELECT 'extent_2010', 'sum', sum(extent_2010_ha), count(DISTINCT country) FROM lf
          WHERE threshold = 30 AND year = {LATEST}
""")

_YEAR_VALUES = """
cv AS (SELECT year, country, sum(tree_cover_loss_ha) AS value FROM lf WHERE threshold = 30
       GROUP BY year, country)
"""

GLOBAL_TOP_PERIODS_SQL = with_facts("WITH " + _YEAR_VALUES + """,
y AS (SELECT year, sum(value) AS value, count(*) AS countries FROM cv GROUP BY year)
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, year) AS INTEGER) AS position,
       year, value, countries
FROM y ORDER BY value DESC NULLS LAST, year LIMIT 10
""")

GLOBAL_AVG_PER_PERIOD_SQL = with_facts("WITH " + _YEAR_VALUES + """
SELECT year, avg(value) AS avg_country_loss, sum(value) AS total_loss, count(value) AS countries
FROM cv GROUP BY year
""")

GLOBAL_EXTREMES_SQL = with_facts("""
WITH t AS (SELECT year, sum(tree_cover_loss_ha) AS total FROM lf WHERE threshold = 30
           GROUP BY year HAVING sum(tree_cover_loss_ha) IS NOT NULL),
p AS (SELECT year, total FROM t ORDER BY total DESC, year LIMIT 1),
l AS (SELECT year, total FROM t ORDER BY total, year LIMIT 1)
SELECT p.year AS peak_year, p.total AS peak_total, l.year AS low_year, l.total AS low_total
FROM p, l
""")

FORMAT_VALUES_SQL = with_facts("""
WITH v AS (SELECT country, sum(tree_cover_loss_ha) AS value FROM lf
           WHERE threshold = 30 AND year = 2024 GROUP BY country)
SELECT country, value, coalesce(format('{:,.0f}', value), 'N/A') AS formatted,
       'Tree Cover Loss Ha' AS metric_title
FROM v
""")
