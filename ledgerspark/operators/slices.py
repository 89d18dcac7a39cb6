"""Headline ratios for any slice of the P&L, and the caption texts of the yearly pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import (arrow, div, fixed, pct1, pp2, rel, status,
                                               sub)
from ledgerspark.operators import analytics as A
from ledgerspark.operators.cube import act, pred, py, with_ytd
from ledgerspark.operators.mart import Dimensions

SLICES = ("area", "costcenter_id", "product_id", "margin_class")
MARGIN_CLASSES = ("Hochmarge", "Standard", "Volumen")


def kpi_by_slice(cells: DataFrame, dims: Dimensions, by: tuple[str, ...] = SLICES) -> DataFrame:
    """Year-to-date results and ratios of every value of each column in ``by``, per calendar month.

    Ratios come from the slice's own sums.  A null value is a slice of its own.  The cells
    are repeated once for each column; their number depends on master data and months only.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"))
                               for c in by]))
    keys = ["dimension", "value"]
    sliced = cells.select("*", each.alias("_slice")).select("*", "_slice.*")
    g = with_ytd(A.dense_monthly(sliced, dims, keys, ("all", "rev", "gross", "opex")), keys,
                 ["actual", "rev", "gross", "opex"])
    g = g.withColumn("rev_py_ytd", py("rev_ytd", keys))
    break_even = div(F.abs("opex_ytd"), rel("gross_ytd", "rev_ytd"))
    return g.select(
        *keys, "year", "month", "rev_ytd", "gross_ytd", "opex_ytd",
        F.col("actual_ytd").alias("ebit_ytd"),
        rel("actual_ytd", "rev_ytd").alias("ebit_margin_ytd"),
        rel("gross_ytd", "rev_ytd").alias("gross_margin_ytd"),
        rel(F.abs("opex_ytd"), "rev_ytd").alias("opex_ratio_ytd"),
        break_even.alias("break_even_ytd"),
        div(sub(F.col("rev_ytd").cast("double"), break_even), "rev_ytd").alias("safety_ytd"),
        rel(sub("rev_ytd", "rev_py_ytd"), "rev_py_ytd").alias("rev_growth_ytd"))


def cost_mix_change(cells: DataFrame) -> DataFrame:
    """Per year: change of the personnel and other shares of OpEx against the year before."""
    shares = cells.groupBy("year").agg(
        *[rel(F.abs(act(pred(x))), act(pred("opex"))).alias(x) for x in ("pers", "other")])
    year_before = Window.orderBy("year").rangeBetween(-1, -1)
    return shares.select("year", *[sub(x, F.max(x).over(year_before)).alias(f"{x}_change")
                                   for x in ("pers", "other")])


def page_captions(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Caption texts of the growth, cost and product pages, a row for each year and caption.

    Captions of a margin class name it in ``margin_class``.  A null number gives no digits.
    """
    growth = A.annual_revenue_growth(cells, dims).select(
        "year", sub("rev_yoy_pct", "rev_bud_yoy_pct").alias("ahead"))
    years = (A.area_month_outliers(cells).join(growth, "year", "left")
             .join(cost_mix_change(cells), "year", "left")
             .join(A.margin_spread(cells), "year", "left"))

    def number(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def mix(c: str) -> Column:
        return F.concat(F.when(F.col(c) < 0, F.lit("▼ ")).otherwise(F.lit("▲ ")), pp2(c))

    company = texts({
        "rev_yoy_label": F.concat(arrow("ahead"), pp2("ahead")),
        "rev_yoy_status": status("ahead"),
        "area_months_label": F.concat(number("area_months_outside"), F.lit(" von "),
                                      number("area_months_total")),
        "area_months_base": F.concat(number("n_areas"), F.lit(" Bereiche × "),
                                     number("n_months"), F.lit(" Monate")),
        "pers_mix_label": mix("pers_change"),
        "other_mix_label": mix("other_change"),
        "spread_label": F.concat(fixed("cm_spread_pp", 1), F.lit(" pp")),
        "range_label": F.concat(F.lit("Max: "), pct1("cm_rate_max"), F.lit(" · Min: "),
                                pct1("cm_rate_min")),
        "portfolio_label": F.concat(F.lit("Portfolio-Marge · "), pct1("portfolio_rate")),
    })
    classes = (years.select("year", F.explode(F.array(*map(F.lit, MARGIN_CLASSES)))
                            .alias("margin_class"))
               .join(A.margin_class_leverage(cells), ["year", "margin_class"], "left"))
    # Rounding to ten thousands first keeps two exact decimals of a million.
    millions = F.round("class_cm", -4) / 1_000_000
    of_class = texts({
        "leverage_label": F.concat(fixed("leverage", 1), F.lit("×")),
        "share_label": F.concat(pct1("class_cm_share"), F.lit(" DB bei "),
                                pct1("class_rev_share"), F.lit(" Umsatz")),
        "class_cm_label": F.concat(fixed(millions, 2), F.lit(" Mio. € DB")),
    })
    columns = ("year", "caption", "margin_class", "text")
    return (years.select("year", F.lit(None).cast("string").alias("margin_class"), company)
            .select(*columns)
            .unionByName(classes.select("year", "margin_class", of_class).select(*columns)))


def texts(captions: dict[str, Column]) -> Column:
    """A row for each caption, as the columns ``caption`` and ``text``."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("caption"), text.alias("text"))
                              for name, text in captions.items()]))
