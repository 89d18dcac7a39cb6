"""Ad-hoc SQL over a published mart.

``register_mart_views`` exposes the newest published run as temporary views:
``fact_journal``, the six dimensions, and ``pl``, the fact joined to every
dimension with the amount signed by the account.  Analysts then query with
``spark.sql``; Catalyst prunes the fact's year and month partitions from
their filters and broadcasts the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import dimensions as D
from ledgerspark.operators.mart import Dimensions, pl_view
from ledgerspark.plans import mart_store as S

# A typical analyst question over the whole mart: actual, budget and variance
# per year and P&L line.
ACTUAL_BUDGET_BY_LINE_SQL = """
SELECT year, pl_line,
       CAST(SUM(CASE WHEN scenario_id = 'Ist' THEN signed_amount END) AS DECIMAL(38,6)) AS actual,
       CAST(SUM(CASE WHEN scenario_id = 'Plan' THEN signed_amount END) AS DECIMAL(38,6)) AS budget,
       COUNT(*) AS fact_rows
FROM pl
GROUP BY year, pl_line
"""


def register_mart_views(spark: SparkSession, mart_root: str, run_id: str | None = None,
                        prefix: str = "") -> str:
    """Register the run's tables and the ``pl`` view; returns the run id used."""
    run_id = run_id or S.current_run(spark, mart_root)
    if run_id is None:
        raise RuntimeError("no published mart")
    tables = {name: S.read_dimension(spark, mart_root, name, run_id) for name in S.DIMENSION_TABLES}
    tables[S.FACT] = S.read_fact(spark, mart_root, run_id)
    scenarios = tables["dim_scenario"].select("scenario_key", "scenario_id")
    dims = Dimensions(tables["dim_account"], tables["dim_costcenter"], tables["dim_product"],
                      D.CALENDAR_START, D.CALENDAR_END)
    tables["pl"] = pl_view(tables[S.FACT].join(scenarios, "scenario_key"), dims)
    for name, table in tables.items():
        table.createOrReplaceTempView(prefix + name)
    return run_id


def query_mart(spark: SparkSession, mart_root: str, sql: str = ACTUAL_BUDGET_BY_LINE_SQL
               ) -> DataFrame:
    """Run an analyst's SQL against the newest published mart."""
    register_mart_views(spark, mart_root)
    return spark.sql(sql)
