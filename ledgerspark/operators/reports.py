"""Report tables behind the dashboard pages and the P&L summaries.

Each report is computed from the aggregated P&L cells with one aggregate per
grouping level; subtotals come from ``rollup`` with ``grouping_id``, and
ratios are always recomputed from summed parts, never averaged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, div, guard, rel, sub
from ledgerspark.operators import analytics as A
from ledgerspark.operators.cube import (IST, pred, act, bud, densify, monthly, py,
                                        with_ytd)
from ledgerspark.operators.mart import Dimensions


def _prev_year(c: str, keys: list[str]) -> Column:
    """Value of the same group one year earlier, null when that year has no row.

    A range frame on the year, so it needs no self-join (which would read the
    input twice) and skips missing years correctly.
    """
    w = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    return F.max(c).over(w)


def monthly_pl_summary(cells: DataFrame) -> DataFrame:
    """Revenue, gross profit and EBIT per month with postings, with YTD EBIT variance."""
    g = monthly(cells, [], ("rev", "gross", "all")).withColumnsRenamed(
        {"actual": "ebit", "budget": "ebit_bud"})
    w = (Window.partitionBy("year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    g = g.withColumns({"ebit_ytd": F.sum("ebit").over(w).cast(MONEY),
                       "ebit_bud_ytd": F.sum("ebit_bud").over(w).cast(MONEY)})
    var_ytd = sub("ebit_ytd", "ebit_bud_ytd").cast(MONEY)
    return g.select("year", "month", "rev", "rev_bud", "gross", "gross_bud", "ebit", "ebit_bud",
                    "ebit_ytd", "ebit_bud_ytd", var_ytd.alias("var_ytd"),
                    rel(var_ytd, "ebit_bud_ytd").alias("var_ytd_pct"),
                    div("ebit", "rev").alias("ebit_margin"))


def period_pl_summary(cells: DataFrame, dims: Dimensions, grain: str = "quarter") -> DataFrame:
    """P&L at quarter or year grain: flows summed, YTD at the period's last month."""
    if grain not in ("quarter", "year"):
        raise ValueError("grain must be 'quarter' or 'year'")
    g = densify(monthly(cells, [], ("rev", "gross", "opex", "all")), [], dims.start, dims.end)
    g = with_ytd(g, [], ["actual", "budget"])
    quarter = (F.floor((F.col("month") - 1) / 3) + 1).cast("short")
    keys = ["year", "quarter"]
    g = g.withColumn("quarter", quarter if grain == "quarter" else F.lit(None).cast("short"))
    p = g.groupBy(*keys).agg(
        F.sum("rev").cast(MONEY).alias("rev"), F.sum("rev_bud").cast(MONEY).alias("rev_bud"),
        F.sum("gross").cast(MONEY).alias("gross"), F.sum("opex").cast(MONEY).alias("opex"),
        F.sum("actual").cast(MONEY).alias("ebit"), F.sum("budget").cast(MONEY).alias("ebit_bud"),
        F.max_by("actual_ytd", "month").cast(MONEY).alias("ebit_ytd"),
        F.max_by("budget_ytd", "month").cast(MONEY).alias("ebit_bud_ytd"))
    p = p.withColumn("actual_py", _prev_year("ebit", ["quarter"]))
    var_ytd = sub("ebit_ytd", "ebit_bud_ytd").cast(MONEY)
    return p.select(
        "year", "quarter", "rev", "rev_bud", "gross", "opex", "ebit", "ebit_bud", "ebit_ytd",
        "ebit_bud_ytd", var_ytd.alias("var_ytd"), rel(var_ytd, "ebit_bud_ytd").alias("var_ytd_pct"),
        rel("ebit", "rev").alias("ebit_margin"), F.col("actual_py").cast(MONEY).alias("actual_py"),
        rel(sub("ebit", "actual_py"), "actual_py").alias("ebit_growth"))


def overview(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Monthly management overview, every column from one aggregation of the cells."""
    g = A.company_grid(cells, dims)
    fy = Window.partitionBy("year")
    g = g.withColumns({
        "ebit": F.col("actual"), "ebit_bud": F.col("budget"),
        "var": guard("actual", sub("actual", "budget")).cast(MONEY),
        "var_ytd": sub("actual_ytd", "budget_ytd").cast(MONEY),
        "rev_var_ytd": sub("rev_ytd", "rev_bud_ytd").cast(MONEY),
        "actual_py": py("actual", []).cast(MONEY),
        "rev_fy": F.sum("rev").over(fy).cast(MONEY),
    })
    g = g.withColumns({
        "var_py": guard("ebit", sub("ebit", "actual_py")).cast(MONEY),
        "rev_fy_py": py("rev_fy", []).cast(MONEY),
    })
    rev_yoy = guard("rev_fy_py", sub("rev_fy", "rev_fy_py"))
    return g.select(
        "year", "month", "rev", "rev_bud", "gross", "ebit", "ebit_bud", "var",
        rel("var", "ebit_bud").alias("var_pct"), "var_ytd",
        rel("var_ytd", "budget_ytd").alias("var_ytd_pct"),
        rel("rev_var_ytd", "rev_bud_ytd").alias("rev_var_ytd_pct"),
        rel("ebit", "rev").alias("ebit_margin"),
        rel("actual_ytd", "rev_ytd").alias("ebit_margin_ytd"),
        rel("budget_ytd", "rev_bud_ytd").alias("ebit_margin_bud_ytd"),
        "actual_py", rel("var_py", "actual_py").alias("var_py_pct"),
        rel(rev_yoy, "rev_fy_py").alias("rev_yoy_pct"))


def pl_bridge(cells: DataFrame) -> DataFrame:
    """Waterfall per year from revenue through COGS and OpEx to EBIT."""
    ist = cells.where(F.col("scenario_id") == IST)
    lines = ist.groupBy("year", "pl_line", "pl_sort").agg(act().alias("value"))
    before = F.sum("value").over(Window.partitionBy("year").orderBy("pl_sort")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.select(
        "year", F.col("pl_line").alias("step"), F.col("pl_sort").cast("short").alias("step_order"),
        "value", F.coalesce(before, F.lit(0)).cast(MONEY).alias("step_start"))
    lines = lines.withColumns({"step_end": (F.col("step_start") + F.col("value")).cast(MONEY),
                               "is_total": F.lit(False)})
    total = ist.groupBy("year").agg(act().alias("value")).select(
        "year", F.lit("EBIT").alias("step"), F.lit(4).cast("short").alias("step_order"),
        "value", F.lit(0).cast(MONEY).alias("step_start"),
        F.col("value").alias("step_end"), F.lit(True).alias("is_total"))
    return lines.unionByName(total)


def _levels(df: DataFrame, keys: list[str], aggs: list[Column], names: list[str]) -> DataFrame:
    """Rollup over ``year`` + keys, keeping the levels named in ``names``.

    ``names[i]`` labels the level with the last ``i`` keys rolled up.
    """
    r = df.rollup("year", *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    level = None
    for i, name in enumerate(names):
        gid = (1 << i) - 1
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return r.withColumn("level", level).where(F.col("level").isNotNull()).drop("_gid")


def pl_statement(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Yearly statement per account with category and P&L-line subtotals."""
    keys = ["pl_line", "account_category", "account_name"]
    names = ["account", "category", "line"]
    st = _levels(cells, keys, [act().alias("actual"), bud().alias("budget")], names)
    st = st.withColumn("actual_py", _prev_year("actual", ["level"] + keys))
    sign = (dims.account.rollup(*keys).agg(F.max("sign").alias("max_sign"),
                                           F.grouping_id().alias("_gid"))
            .where(F.col("_gid").isin(0, 1, 3)).drop("_gid"))
    cond = reduce(lambda a, b: a & b,
                  [st[k].eqNullSafe(sign[k]) for k in keys])
    st = st.join(sign, cond, "left").select(st["*"], sign["max_sign"])
    cat_total = F.max(F.when(F.col("level") == "category", F.col("actual"))).over(
        Window.partitionBy("year", "pl_line", "account_category"))
    st = st.withColumns({
        "var": guard("actual", sub("actual", "budget")).cast(MONEY),
        "_cat_total": cat_total,
    })
    st = st.withColumn("var_pct", rel("var", "budget"))
    flip = F.col("max_sign") == -1
    return st.select(
        "year", "level", "pl_line", "account_category", "account_name", "actual", "budget",
        F.col("actual_py").cast(MONEY).alias("actual_py"), "var", "var_pct",
        F.when(flip, -F.col("var")).otherwise(F.col("var")).cast(MONEY).alias("var_nat"),
        F.when(flip, -F.col("var_pct")).otherwise(F.col("var_pct")).alias("var_pct_nat"),
        F.when(F.col("level") == "account", div(F.abs("actual"), F.abs("_cat_total")))
        .alias("category_share"))


def variance_bridge(cells: DataFrame) -> DataFrame:
    """Budget EBIT to actual EBIT through each P&L line's variance, per year.

    The lines of a year without a budget start from zero.
    """
    lines = cells.groupBy("year", "pl_line", "pl_sort").agg(
        sub(act(), bud()).cast(MONEY).alias("value"))
    totals = cells.groupBy("year").agg(bud().alias("bud_all"), act().alias("act_all"))
    running = F.sum(F.coalesce("value", F.lit(0))).over(
        Window.partitionBy("year").orderBy("pl_sort").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow))
    lines = lines.join(totals, "year").select(
        "year", F.col("pl_line").alias("step"), F.col("pl_sort").cast("short").alias("step_order"),
        "value", (F.coalesce("bud_all", F.lit(0)) + running).cast(MONEY).alias("step_end"))
    lines = lines.withColumn(
        "step_start", (F.col("step_end") - F.coalesce("value", F.lit(0))).cast(MONEY))
    first = totals.select("year", F.lit("Budget EBIT").alias("step"),
                          F.lit(0).cast("short").alias("step_order"),
                          F.col("bud_all").alias("value"), F.lit(0).cast(MONEY).alias("step_start"),
                          F.col("bud_all").alias("step_end"))
    last = totals.select("year", F.lit("Ist EBIT").alias("step"),
                         F.lit(9).cast("short").alias("step_order"),
                         F.col("act_all").alias("value"), F.lit(0).cast(MONEY).alias("step_start"),
                         F.col("act_all").alias("step_end"))
    cols = ["year", "step", "step_order", "value", "step_start", "step_end"]
    return first.select(cols).unionByName(lines.select(cols)).unionByName(last.select(cols))


def variance_heatmap(cells: DataFrame, year: int = 2024, relative: bool = False) -> DataFrame:
    """Account-by-month natural variance to budget for one year."""
    y = cells.where(F.col("year") == year)
    m = y.groupBy("account_id", "account_name", "sign", "month").agg(
        act().alias("actual"), bud().alias("budget"))
    var = guard("actual", sub("actual", "budget"))
    value = rel(var, "budget") if relative else var.cast("double")
    nat = F.when(F.col("sign") == -1, -value).otherwise(value)
    m = m.select("account_id", "account_name", "month", nat.alias("v"))
    months = list(range(1, 13))
    p = m.groupBy("account_id", "account_name").pivot("month", months).agg(F.first("v"))
    return p.select("account_id", "account_name",
                    *[F.col(str(i)).cast("double").alias(f"m{i:02d}") for i in months])


def cost_center_report(cells: DataFrame) -> DataFrame:
    """Yearly OpEx per area and cost centre with area and company subtotals."""
    opex = cells.where(pred("opex"))
    owner_lo, owner_hi = F.min("cost_owner_id"), F.max("cost_owner_id")
    r = _levels(opex, ["area", "costcenter_name"],
                [act().alias("opex"), bud().alias("opex_bud"),
                 act(pred("pers")).alias("pers"),
                 F.when(owner_lo == owner_hi, owner_lo).alias("cost_owner")],
                ["costcenter", "area", "total"])
    var = guard("opex", sub("opex", "opex_bud")).cast(MONEY)
    return r.select("year", "level", "area", "costcenter_name", "opex", "opex_bud",
                    var.alias("opex_var"), rel(var, "opex_bud").alias("opex_var_pct"),
                    rel(F.abs("pers"), "opex").alias("pers_mix"), "cost_owner")


def product_margin_report(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Yearly contribution, margin rates, shares and class leverage per product."""
    g = cells.groupBy("year", "product_id").agg(
        act(pred("rev")).alias("rev"), bud(pred("rev")).alias("rev_bud"),
        act(pred("cm")).alias("cm"), bud(pred("cm")).alias("cm_bud"))
    g = g.withColumns({"cm_rate": rel("cm", "rev"), "cm_rate_bud": rel("cm_bud", "rev_bud"),
                       "cm_share": div("cm", F.sum("cm").over(Window.partitionBy("year")))})
    g = g.withColumn("cm_rate_py", _prev_year("cm_rate", ["product_id"]))
    prod = dims.product.select("product_id", "product_name", "margin_class")
    lev = A.margin_class_leverage(cells).select("year", "margin_class", "leverage")
    g = g.join(prod, "product_id", "left").join(lev, ["year", "margin_class"], "left")
    return g.select("year", "product_id", "product_name", "margin_class", "rev", "cm", "cm_bud",
                    "cm_rate", "cm_rate_bud", "cm_rate_py", "cm_share", "leverage")


def cost_center_ytd(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Month-grain year-to-date OpEx per cost centre against budget, natural sign.

    One row per cost centre with OpEx postings and calendar month.  OpEx
    carries a negative sign, so the natural variance flips it: overspending
    is positive.  The personnel share is of the centre's YTD OpEx.
    """
    by = ["area", "costcenter_id", "costcenter_name", "cost_owner_id"]
    g = densify(monthly(cells.where(pred("opex")), by, ("opex", "pers")), by,
                dims.start, dims.end)
    g = with_ytd(g, by, ["opex", "opex_bud", "pers"])
    var = sub("opex_ytd", "opex_bud_ytd")
    return g.select(
        *by, "year", "month", "opex_ytd", "opex_bud_ytd",
        (-var).cast(MONEY).alias("var_ytd_nat"),
        (-rel(var, "opex_bud_ytd")).alias("var_ytd_pct_nat"),
        rel(F.abs("pers_ytd"), "opex_ytd").alias("pers_mix_ytd"))
