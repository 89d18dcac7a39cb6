"""Declared schemas of the ledger tables and the column rules of the raw extracts."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


JOURNAL = _struct(
    ("document_no", _S),
    ("posting_date", T.DateType()),
    ("account_id", _S),
    ("costcenter_id", _S),
    ("amount", T.DecimalType(18, 2)),
    ("debit_credit", _S),
    ("posting_text", _S),
    ("scenario_id", _S),
    ("fiscal_year", T.ShortType()),
    ("period", T.ShortType()),
    ("loaded_at", T.TimestampType()),
    ("source_file", _S),
)

ACCOUNTS = _struct(("account_id", _S), ("account_name", _S), ("account_kind", _S))

COST_CENTERS = _struct(
    ("costcenter_id", _S), ("costcenter_name", _S), ("area", _S), ("cost_owner_id", _S))

PRODUCTS = _struct(
    ("product_id", _S), ("product_name", _S), ("product_type", _S), ("margin_class", _S))

ALLOCATION_RULES = _struct(
    ("account_id", _S), ("product_id", _S), ("weight", T.DecimalType(5, 4)))

PLAN_DRIVERS = _struct(
    ("account_id", _S), ("area", _S), ("base_thousands", T.DecimalType(12, 2)), ("curve", _S))

AREA_WEIGHTS = _struct(("area", _S), ("costcenter_id", _S), ("weight", T.DecimalType(5, 4)))

SEASON_CURVES = _struct(("curve", _S), ("month", T.ShortType()), ("factor", T.DecimalType(5, 4)))

PLAN_GROWTH = _struct(("fiscal_year", T.ShortType()), ("growth", T.DecimalType(5, 4)))

SCENARIO_FACTORS = _struct(
    ("scenario_id", _S), ("fiscal_year", T.ShortType()), ("period", T.ShortType()),
    ("account_id", _S), ("factor", T.DecimalType(6, 4)))

MARGIN_TARGETS = _struct(
    ("fiscal_year", T.ShortType()), ("period", T.ShortType()),
    ("target_margin", T.DecimalType(6, 4)))

CONTROL_TOTALS = _struct(
    ("scenario_id", _S), ("fiscal_year", T.ShortType()), ("measure", _S),
    ("expected", T.DecimalType(18, 2)))

TABLES: dict[str, T.StructType] = {
    "journal": JOURNAL,
    "accounts": ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "products": PRODUCTS,
    "allocation_rules": ALLOCATION_RULES,
    "plan_drivers": PLAN_DRIVERS,
    "area_weights": AREA_WEIGHTS,
    "season_curves": SEASON_CURVES,
    "plan_growth": PLAN_GROWTH,
    "scenario_factors": SCENARIO_FACTORS,
    "margin_targets": MARGIN_TARGETS,
    "control_totals": CONTROL_TOTALS,
}

# Declared columns of the source extracts, in source order, with the maximum
# length in characters of string columns (None: not a string).  Every declared
# column is NOT NULL in the source system.
JOURNAL_RULES: list[tuple[str, int | None]] = [
    ("document_no", 20),
    ("posting_date", None),
    ("account_id", 4),
    ("costcenter_id", 10),
    ("amount", None),
    ("debit_credit", 1),
    ("posting_text", 200),
    ("scenario_id", 10),
    ("fiscal_year", None),
    ("period", None),
]

COLUMN_RULES: dict[str, list[tuple[str, int | None]]] = {
    "journal": JOURNAL_RULES,
    "accounts": [("account_id", 4), ("account_name", 100), ("account_kind", 20)],
    "cost_centers": [("costcenter_id", 10), ("costcenter_name", 100), ("area", 50),
                     ("cost_owner_id", 10)],
    "products": [("product_id", 10), ("product_name", 100), ("product_type", 20),
                 ("margin_class", 20)],
}

JOURNAL_COLUMNS = [f.name for f in JOURNAL.fields]
