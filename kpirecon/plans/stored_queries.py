"""KPI queries kept as SQL text, run with their period and scope bound as
named parameters. Table references are ``{name}`` placeholders filled with
DataFrames, so no view names leak into the caller's session."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.functions.months import period_start
from kpirecon.sources.external import period_query

# Severe incidents in scope: month days 1-2 and year to date, as the
# scorecard's safety source computes them.
SAFETY_INCIDENTS_SQL = """
SELECT 'MTD' AS horizon, sum(incidents) AS value FROM {safety_facts}
 WHERE reporting_date BETWEEN :month_start AND :range_end
   AND site_id IN (SELECT site_id FROM {scope_sites})
   AND property_code IN (SELECT property_code FROM {scope_properties})
UNION ALL
SELECT 'YTD', sum(incidents_ytd) FROM {safety_facts}
 WHERE reporting_date BETWEEN :year_start AND :range_end
   AND site_id IN (SELECT site_id FROM {scope_sites})
   AND property_code IN (SELECT property_code FROM {scope_properties})
"""


def safety_incidents_bound(spark: SparkSession, safety_facts: DataFrame, period: str,
                           scope_sites: DataFrame, scope_properties: DataFrame) -> DataFrame:
    """Run the stored incident query for one period and the sites
    (``site_id``) and properties (``property_code``) of one scope."""
    start = period_start(period)
    params = {
        "month_start": F.lit(start),
        "range_end": F.lit(start + _dt.timedelta(days=1)),
        "year_start": F.lit(start.replace(month=1)),
    }
    return period_query(spark, SAFETY_INCIDENTS_SQL, params, safety_facts=safety_facts,
                        scope_sites=scope_sites, scope_properties=scope_properties)
