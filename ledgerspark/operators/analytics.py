"""P&L analytics over the aggregated P&L cells.

Every function takes the cells of ``ledgerspark.operators.mart.pl_cells`` (and
the dimensions where a measure reads master data) and returns one DataFrame.
Costs carry a negative sign, so subtotals are plain sums and a positive
variance is always favourable; relative figures divide by the magnitude of
their base, which is why rising costs show as negative cost growth.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import (MONEY, div, guard, month_name_de, rel, status,
                                               sub, arrow, pct1, pp2)
from ledgerspark.operators.cube import (IST, pred, act, bud, densify, monthly, py,
                                        with_ytd)
from ledgerspark.operators.mart import Dimensions

YTD_NAMES = ["actual", "budget", "rev", "rev_bud", "gross", "gross_bud", "opex", "opex_bud",
             "pers", "pers_bud", "other", "other_bud"]


def _m(c: str) -> F.Column:
    return F.col(c).cast(MONEY)


# ---------------------------------------------------------------- totals


def scenario_totals(cells: DataFrame) -> DataFrame:
    """Signed actual and budget per account and month."""
    return (cells.groupBy("year", "month", "account_id")
            .agg(act().alias("actual"), bud().alias("budget")))


def pl_cascade(cells: DataFrame) -> DataFrame:
    """Revenue, COGS, gross profit, OpEx and EBIT per month, actual and budget."""
    g = monthly(cells, [], ("rev", "cogs", "gross", "opex", "all"))
    return g.select(
        "year", "month", "rev", "rev_bud", "cogs", "cogs_bud", "gross", "gross_bud",
        "opex", "opex_bud", F.col("actual").alias("ebit"), F.col("budget").alias("ebit_bud"),
        F.abs("cogs").cast(MONEY).alias("cogs_abs"), F.abs("opex").cast(MONEY).alias("opex_abs"),
        F.abs("opex_bud").cast(MONEY).alias("opex_bud_abs"))


def plan_variance(cells: DataFrame) -> DataFrame:
    """Actual minus budget per account and month; blank where there are no actuals."""
    t = scenario_totals(cells)
    var = guard("actual", sub("actual", "budget")).cast(MONEY)
    return t.select("year", "month", "account_id", "actual", "budget", var.alias("var"),
                    rel(var, "budget").alias("var_pct"))


# ---------------------------------------------------------------- dense monthly grids


def dense_monthly(cells: DataFrame, dims: Dimensions, by: list[str],
                  groups=None) -> DataFrame:
    groups = groups or ("all", "rev", "cogs", "gross", "opex", "pers", "other")
    return densify(monthly(cells, by, groups), by, dims.start, dims.end)


def company_grid(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Company-wide monthly measures, YTD and prior-year values on the calendar."""
    g = dense_monthly(cells, dims, [])
    g = with_ytd(g, [], YTD_NAMES)
    return g


def year_to_date(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """YTD totals per area on the dense calendar, resetting each January."""
    g = with_ytd(dense_monthly(cells, dims, ["area"]), ["area"], YTD_NAMES)
    return g.select("area", "year", "month", *[f"{n}_ytd" for n in YTD_NAMES])


def plan_variance_ytd(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = company_grid(cells, dims)
    var_ytd = sub("actual_ytd", "budget_ytd").cast(MONEY)
    rev_var = sub("rev_ytd", "rev_bud_ytd").cast(MONEY)
    gross_var = guard("gross_ytd", sub("gross_ytd", "gross_bud_ytd")).cast(MONEY)
    opex_var = sub("opex_ytd", "opex_bud_ytd").cast(MONEY)
    return g.select(
        "year", "month",
        var_ytd.alias("var_ytd"), rel(var_ytd, "budget_ytd").alias("var_ytd_pct"),
        rev_var.alias("rev_var_ytd"), rel(rev_var, "rev_bud_ytd").alias("rev_var_ytd_pct"),
        gross_var.alias("gross_var_ytd"),
        rel(gross_var, "gross_bud_ytd").alias("gross_var_ytd_pct"),
        opex_var.alias("opex_var_ytd"), rel(opex_var, "opex_bud_ytd").alias("opex_var_ytd_pct"))


def natural_variance(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Variance to plan and prior year per P&L line; cost overspending is positive.

    The sign flips only where every account of the line in the account
    dimension has sign -1.
    """
    by = ["pl_line"]
    g = dense_monthly(cells, dims, by, ("all",))
    max_sign = dims.account.groupBy("pl_line").agg(F.max("sign").alias("max_sign"))
    g = g.join(max_sign, "pl_line", "left")
    var = guard("actual", sub("actual", "budget"))
    actual_py = py("actual", by)
    g = g.withColumns({"var": var.cast(MONEY), "actual_py": actual_py.cast(MONEY)})
    g = g.withColumns({"var_pct": rel("var", "budget"),
                       "var_py": guard("actual", sub("actual", "actual_py")).cast(MONEY)})
    flip = F.col("max_sign") == -1

    def nat(c):
        return F.when(flip, -F.col(c)).otherwise(F.col(c))

    g = g.withColumn("var_py_nat", nat("var_py").cast(MONEY))
    return g.select(
        "pl_line", "year", "month", "actual", "budget", "actual_py",
        nat("var").cast(MONEY).alias("var_nat"), nat("var_pct").alias("var_pct_nat"),
        "var_py_nat", rel("var_py_nat", "actual_py").alias("var_py_pct_nat"))


def prior_year_comparison(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = dense_monthly(cells, dims, [], ("all", "rev", "cogs", "gross", "opex"))
    g = g.withColumnRenamed("actual", "ebit")
    g = g.withColumns({f"{x}_py": py(x, []).cast(MONEY)
                       for x in ("ebit", "rev", "cogs", "gross", "opex")})
    var_py = guard("ebit", sub("ebit", "ebit_py")).cast(MONEY)

    def growth(x):
        return rel(sub(x, f"{x}_py"), f"{x}_py")

    return g.select(
        "year", "month", F.col("ebit_py").alias("actual_py"), var_py.alias("var_py"),
        rel(var_py, "ebit_py").alias("var_py_pct"), growth("ebit").alias("ebit_growth"),
        "rev_py", growth("rev").alias("rev_growth"), "cogs_py", growth("cogs").alias("cogs_growth"),
        "gross_py", growth("gross").alias("gross_growth"),
        "opex_py", growth("opex").alias("opex_growth"))


def prior_year_ytd(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = with_ytd(dense_monthly(cells, dims, [], ("all", "rev", "gross")), [],
                 ["actual", "rev", "gross"])
    g = g.withColumns({f"{x}_py_ytd": py(f"{x}_ytd", []).cast(MONEY)
                       for x in ("actual", "rev", "gross")})

    def growth(x):
        return rel(sub(f"{x}_ytd", f"{x}_py_ytd"), f"{x}_py_ytd")

    return g.select("year", "month", "rev_py_ytd", growth("rev").alias("rev_growth_ytd"),
                    "gross_py_ytd", growth("gross").alias("gross_growth_ytd"),
                    "actual_py_ytd", growth("actual").alias("ebit_growth_ytd"))


def annual_revenue_growth(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Full-year revenue growth, actual against planned, for each calendar year."""
    spark = cells.sparkSession
    years = spark.range(1).select(
        F.explode(F.sequence(F.lit(dims.start.year), F.lit(dims.end.year))).alias("y")
    ).select(F.col("y").cast("short").alias("year"))
    fy = cells.groupBy("year").agg(act(pred("rev")).alias("rev_fy"),
                                   bud(pred("rev")).alias("rev_bud_fy"))
    g = years.join(fy, "year", "left")
    w = Window.orderBy("year")
    g = g.withColumns({"rev_fy_py": F.lag("rev_fy", 1).over(w).cast(MONEY),
                       "rev_bud_fy_py": F.lag("rev_bud_fy", 1).over(w).cast(MONEY)})
    rev_yoy = guard("rev_fy_py", sub("rev_fy", "rev_fy_py")).cast(MONEY)
    bud_yoy = guard("rev_bud_fy_py", sub("rev_bud_fy", "rev_bud_fy_py")).cast(MONEY)
    g = g.withColumns({"rev_yoy": rev_yoy, "rev_bud_yoy": bud_yoy})
    gap = (F.col("rev_yoy") - F.col("rev_bud_yoy")).cast(MONEY)
    return g.select(
        "year", "rev_fy", "rev_fy_py", "rev_yoy", rel("rev_yoy", "rev_fy_py").alias("rev_yoy_pct"),
        "rev_bud_fy", "rev_bud_fy_py", "rev_bud_yoy",
        rel("rev_bud_yoy", "rev_bud_fy_py").alias("rev_bud_yoy_pct"),
        gap.alias("rev_yoy_gap"), rel(gap, "rev_bud_yoy").alias("rev_yoy_gap_pct"))


def full_year_budget(cells: DataFrame) -> DataFrame:
    m = cells.groupBy("area", "year", "month").agg(bud().alias("budget"))
    return m.withColumn("budget_fy",
                        F.sum("budget").over(Window.partitionBy("area", "year")).cast(MONEY))


def category_share(cells: DataFrame) -> DataFrame:
    """Each account's share of its category's actual per year, with subtotal rows."""
    ist = cells.where(F.col("scenario_id") == IST)
    r = (ist.rollup("year", "account_category", "account_name")
         .agg(F.sum("signed_amount").cast(MONEY).alias("actual"),
              F.grouping_id().alias("_gid")))
    r = r.where(F.col("_gid").isin(0, 1))
    is_sub = F.col("_gid") == 1
    total = F.max(F.when(is_sub, F.col("actual"))).over(
        Window.partitionBy("year", "account_category"))
    return r.select(
        "year", "account_category", F.when(~is_sub, F.col("account_name")).alias("account_name"),
        is_sub.alias("is_subtotal"), "actual",
        F.when(~is_sub, div(F.abs("actual"), F.abs(total))).alias("category_share"))


def margins(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = company_grid(cells, dims)
    g = g.withColumns({
        "ebit_margin_ytd": rel("actual_ytd", "rev_ytd"),
        "gross_margin_ytd": rel("gross_ytd", "rev_ytd"),
    })
    return g.select(
        "year", "month",
        rel("actual", "rev").alias("ebit_margin"),
        guard("actual", rel("budget", "rev_bud")).alias("ebit_margin_bud"),
        "ebit_margin_ytd",
        rel("budget_ytd", "rev_bud_ytd").alias("ebit_margin_bud_ytd"),
        py("ebit_margin_ytd", []).alias("ebit_margin_py_ytd"),
        "gross_margin_ytd",
        rel("gross_bud_ytd", "rev_bud_ytd").alias("gross_margin_bud_ytd"),
        py("gross_margin_ytd", []).alias("gross_margin_py_ytd"))


def cost_ratios(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = company_grid(cells, dims)
    g = g.withColumn("opex_ratio_ytd", rel(F.abs("opex_ytd"), "rev_ytd"))
    return g.select(
        "year", "month", "opex_ratio_ytd",
        rel(F.abs("opex_bud_ytd"), "rev_bud_ytd").alias("opex_ratio_bud_ytd"),
        py("opex_ratio_ytd", []).alias("opex_ratio_py_ytd"),
        rel(F.abs("pers_ytd"), "rev_ytd").alias("pers_ratio_ytd"),
        rel(F.abs("pers_bud_ytd"), "rev_bud_ytd").alias("pers_ratio_bud_ytd"),
        rel(F.abs("other_ytd"), "rev_ytd").alias("other_ratio_ytd"))


def _break_even_columns() -> dict[str, F.Column]:
    gm = rel("gross_ytd", "rev_ytd")
    gm_bud = rel("gross_bud_ytd", "rev_bud_ytd")
    be = div(F.abs("opex_ytd"), gm)
    be_bud = div(F.abs("opex_bud_ytd"), gm_bud)
    return {
        "break_even_ytd": be,
        "break_even_bud_ytd": be_bud,
        "safety_ytd": div(sub(F.col("rev_ytd").cast("double"), be), "rev_ytd"),
        "safety_bud_ytd": div(sub(F.col("rev_bud_ytd").cast("double"), be_bud), "rev_bud_ytd"),
    }


def break_even(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = company_grid(cells, dims)
    return g.select("year", "month", *[c.alias(n) for n, c in _break_even_columns().items()])


def revenue_use(cells: DataFrame) -> DataFrame:
    c = pl_cascade(cells)
    return c.select("year", "month", rel(F.abs("cogs"), "rev").alias("cogs_share"),
                    rel(F.abs("opex"), "rev").alias("opex_share"),
                    rel("ebit", "rev").alias("ebit_share"))


def cost_mix(cells: DataFrame, dims: Dimensions) -> DataFrame:
    by = ["area"]
    g = with_ytd(dense_monthly(cells, dims, by, ("opex", "pers", "other")), by,
                 ["opex", "pers", "other"])
    g = g.withColumns({"pers_mix_ytd": rel(F.abs("pers_ytd"), "opex_ytd"),
                       "other_mix_ytd": rel(F.abs("other_ytd"), "opex_ytd")})
    return g.select(
        "area", "year", "month",
        F.abs("pers_ytd").cast(MONEY).alias("pers_ytd_abs"),
        F.abs("other_ytd").cast(MONEY).alias("other_ytd_abs"),
        F.abs("opex_ytd").cast(MONEY).alias("opex_ytd_abs"),
        "pers_mix_ytd", "other_mix_ytd",
        py("pers_mix_ytd", by).alias("pers_mix_py_ytd"),
        py("other_mix_ytd", by).alias("other_mix_py_ytd"))


# ---------------------------------------------------------------- outliers


def beyond(variance: str, budget: str, tol: str) -> F.Column:
    """True if a variance is strictly more than the share ``tol`` of its budget, in exact decimals."""
    share = F.abs(F.col(budget).cast("decimal(28,6)")) * F.lit(Decimal(tol).quantize(Decimal("0.0001")))
    return (F.col(budget) != 0) & (F.abs(variance) > share)


def account_outliers(cells: DataFrame, dims: Dimensions, tol: str = "0.025") -> DataFrame:
    """Per month: account names whose YTD variance is strictly beyond ``tol``."""
    by = ["account_name"]
    g = with_ytd(dense_monthly(cells, dims, by, ("all",)), by, ["actual", "budget"])
    g = g.withColumn("var_ytd", sub("actual_ytd", "budget_ytd"))
    counts = g.groupBy("year", "month").agg(
        F.count_if(beyond("var_ytd", "budget_ytd", tol)).cast("long").alias("accounts_outside"))
    total = dims.account.agg(F.countDistinct("account_name").cast("long")).scalar()
    months = densify(counts, [], dims.start, dims.end)
    return months.select(
        "year", "month", F.coalesce("accounts_outside", F.lit(0)).cast("long")
        .alias("accounts_outside"), total.alias("accounts_total"))


def area_month_outliers(cells: DataFrame, tol: str = "0.05") -> DataFrame:
    """Per year: area-months whose OpEx variance is strictly beyond ``tol``."""
    is_opex = pred("opex")
    g = cells.groupBy("area", "year", "month").agg(act(is_opex).alias("opex"),
                                                   bud(is_opex).alias("opex_bud"))
    g = g.withColumn("var", guard("opex", sub("opex", "opex_bud")))
    return g.groupBy("year").agg(
        F.count_if(beyond("var", "opex_bud", tol)).cast("long").alias("area_months_outside"),
        F.count("opex").cast("long").alias("area_months_total"),
        F.countDistinct("area").cast("long").alias("n_areas"),
        F.countDistinct("month").cast("long").alias("n_months"))


# ---------------------------------------------------------------- products


def contribution_margin(cells: DataFrame, dims: Dimensions) -> DataFrame:
    by = ["product_id"]
    g = dense_monthly(cells, dims, by, ("cm", "rev"))
    g = g.withColumns({"cm_rate": rel("cm", "rev"), "cm_rate_bud": rel("cm_bud", "rev_bud")})
    g = g.withColumn("cm_rate_py", py("cm_rate", by))
    return g.select(
        "product_id", "year", "month", "cm", "cm_bud", "rev", "rev_bud", "cm_rate", "cm_rate_bud",
        (sub("cm_rate", "cm_rate_bud") * 100).alias("cm_rate_var_pp"), "cm_rate_py",
        (sub("cm_rate", "cm_rate_py") * 100).alias("cm_rate_var_py_pp"))


def margin_class_leverage(cells: DataFrame) -> DataFrame:
    """Per class and year: share of contribution over share of revenue, all products."""
    ist = cells.where(F.col("scenario_id") == IST)
    g = ist.groupBy("year", "margin_class").agg(
        act(pred("cm")).alias("class_cm"), act(pred("rev")).alias("class_rev"))
    w = Window.partitionBy("year")
    g = g.withColumns({
        "class_cm_share": div("class_cm", F.sum("class_cm").over(w)),
        "class_rev_share": div("class_rev", F.sum("class_rev").over(w)),
    })
    return g.withColumn("leverage", div("class_cm_share", "class_rev_share"))


def margin_spread(cells: DataFrame, overhead_name: str = "Gemeinkosten") -> DataFrame:
    ist = cells.where(F.col("scenario_id") == IST)
    per = (ist.where(F.col("product_name") != overhead_name)
           .groupBy("year", "product_name")
           .agg(rel(act(pred("cm")), act(pred("rev"))).alias("cm_rate")))
    spread = per.groupBy("year").agg(F.max("cm_rate").alias("cm_rate_max"),
                                     F.min("cm_rate").alias("cm_rate_min"))
    portfolio = ist.groupBy("year").agg(
        rel(act(pred("cm")), act(pred("rev"))).alias("portfolio_rate"))
    return spread.join(portfolio, "year", "left").select(
        "year", "cm_rate_max", "cm_rate_min",
        (sub("cm_rate_max", "cm_rate_min") * 100).alias("cm_spread_pp"), "portfolio_rate")


def product_share(cells: DataFrame, products: list[str] | None = None) -> DataFrame:
    ist = cells.where(F.col("scenario_id") == IST)
    if products is not None:
        ist = ist.where(F.col("product_id").isin(*products))
    g = ist.groupBy("year", "product_id").agg(act(pred("cm")).alias("cm"))
    return g.withColumn("cm_share", div("cm", F.sum("cm").over(Window.partitionBy("year"))))


# ---------------------------------------------------------------- freshness and KPIs


def data_freshness(cells: DataFrame) -> DataFrame:
    d = F.max(F.when(F.col("scenario_id") == IST, F.col("last_date"))).alias("as_of_date")
    out = cells.agg(d)
    label = F.concat(F.lit("Datenstand: "), F.date_format("as_of_date", "dd"), F.lit(". "),
                     month_name_de(F.month("as_of_date")), F.lit(" "),
                     F.date_format("as_of_date", "yyyy"))
    return out.select("as_of_date", F.when(F.col("as_of_date").isNotNull(), label)
                      .alias("as_of_label"))


def kpi_grid(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Company-wide monthly grid with every headline KPI input, from one aggregate."""
    g = company_grid(cells, dims)
    be = _break_even_columns()
    return g.withColumns({
        "var": guard("actual", sub("actual", "budget")).cast(MONEY),
        "var_ytd": sub("actual_ytd", "budget_ytd").cast(MONEY),
        "rev_var_ytd": sub("rev_ytd", "rev_bud_ytd").cast(MONEY),
        "gross_var_ytd": guard("gross_ytd", sub("gross_ytd", "gross_bud_ytd")).cast(MONEY),
        "opex_var_ytd": sub("opex_ytd", "opex_bud_ytd").cast(MONEY),
        "ebit_margin_ytd": rel("actual_ytd", "rev_ytd"),
        "ebit_margin_bud_ytd": rel("budget_ytd", "rev_bud_ytd"),
        "gross_margin_ytd": rel("gross_ytd", "rev_ytd"),
        "gross_margin_bud_ytd": rel("gross_bud_ytd", "rev_bud_ytd"),
        "opex_ratio_ytd": rel(F.abs("opex_ytd"), "rev_ytd"),
        "opex_ratio_bud_ytd": rel(F.abs("opex_bud_ytd"), "rev_bud_ytd"),
        **be,
    }).withColumns({
        "var_ytd_pct": rel("var_ytd", "budget_ytd"),
        "rev_var_ytd_pct": rel("rev_var_ytd", "rev_bud_ytd"),
        "gross_var_ytd_pct": rel("gross_var_ytd", "gross_bud_ytd"),
        "opex_var_ytd_pct": rel("opex_var_ytd", "opex_bud_ytd"),
        "d_ebit_margin": sub("ebit_margin_ytd", "ebit_margin_bud_ytd"),
        "d_gross_margin": sub("gross_margin_ytd", "gross_margin_bud_ytd"),
        "d_opex_ratio": sub("opex_ratio_ytd", "opex_ratio_bud_ytd"),
        "d_safety": sub("safety_ytd", "safety_bud_ytd"),
    })


def kpi_status(cells: DataFrame, dims: Dimensions) -> DataFrame:
    g = kpi_grid(cells, dims)
    return g.select(
        "year", "month",
        status("rev_var_ytd").alias("rev_status"),
        status("var_ytd").alias("ebit_status"),
        status("gross_var_ytd").alias("gross_status"),
        status("opex_var_ytd").alias("opex_status"),
        status("d_ebit_margin").alias("ebit_margin_status"),
        status("d_gross_margin").alias("gross_margin_status"),
        status(-F.col("d_opex_ratio")).alias("opex_ratio_status"),
        status("d_safety").alias("safety_status"),
        F.when(F.col("var").isNull() | (F.col("var") >= 0), F.lit("favourable"))
         .otherwise(F.lit("unfavourable")).alias("var_status"))


def kpi_labels(cells: DataFrame, dims: Dimensions, tol: float = 0.025) -> DataFrame:
    g = kpi_grid(cells, dims)
    outliers = account_outliers(cells, dims, tol)
    g = g.join(outliers, ["year", "month"], "left")
    opex_arrow = F.when(F.col("opex_var_ytd") > 0, F.lit("▼ ")).otherwise(F.lit("▲ "))
    return g.select(
        "year", "month",
        F.concat(arrow("rev_var_ytd"), pct1(F.abs("rev_var_ytd_pct"))).alias("rev_label"),
        F.concat(arrow("var_ytd"), pct1(F.abs("var_ytd_pct"))).alias("ebit_label"),
        F.concat(arrow("gross_var_ytd"), pct1(F.abs("gross_var_ytd_pct"))).alias("gross_label"),
        F.concat(opex_arrow, pct1(F.abs("opex_var_ytd_pct"))).alias("opex_label"),
        F.concat(arrow("d_ebit_margin"), pp2("d_ebit_margin")).alias("ebit_margin_label"),
        F.concat(arrow("d_gross_margin"), pp2("d_gross_margin")).alias("gross_margin_label"),
        F.concat(arrow("d_safety"), pp2("d_safety")).alias("safety_label"),
        F.concat(arrow("d_opex_ratio"), pp2("d_opex_ratio")).alias("opex_ratio_label"),
        F.concat(F.col("accounts_outside").cast("string"), F.lit(" von "),
                 F.col("accounts_total").cast("string")).alias("accounts_label"))
