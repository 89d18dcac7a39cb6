"""Small hand-made ledgers for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerspark.sources import schemas
from ledgerspark.sources.tables import Ledger

ACCOUNTS = [
    ("4000", "Erlöse Sensorik", "Ertrag"),
    ("4100", "Erlöse Antriebe", "Ertrag"),
    ("5000", "Materialaufwand", "Aufwand"),
    ("6000", "Löhne", "Aufwand"),
    ("6300", "Miete", "Aufwand"),
    ("7000", "Sonstiges", "Aufwand"),
]
COST_CENTERS = [
    ("KST-100", "Einkauf", "Einkauf", "CO-1"),
    ("KST-200", "Vertrieb Nord", "Vertrieb", "CO-2"),
    ("KST-210", "Vertrieb Süd", "Vertrieb", "CO-2"),
    ("KST-500", "Verwaltung", "Verwaltung", None),
]
PRODUCTS = [
    ("PRD-100", "Ventile", "Hardware", "Volumen"),
    ("PRD-200", "Pumpen", "Hardware", "Standard"),
    ("PRD-300", "Wartung", "Dienstleistung", "Hochmarge"),
    ("PRD-900", "Gemeinkosten", "Overhead", "n/a"),
]
RULES = [
    ("4000", "PRD-100", D("1.0000")),
    ("4100", "PRD-200", D("1.0000")),
    ("5000", "PRD-100", D("0.5000")),
    ("5000", "PRD-200", D("0.3000")),
    ("5000", "PRD-300", D("0.2000")),
]

LOADED = dt.datetime(2021, 1, 2, 2, 0)


def line(date, account, amount, scenario="Ist", cc=None, flag=None, doc="BLG-1",
         loaded=LOADED, text="Buchung", source="journal_20210102.csv"):
    """One journal row; the cost centre and flag default from the account."""
    if cc is None:
        cc = "KST-200" if account.startswith("4") else "KST-100"
    if flag is None:
        flag = "H" if account.startswith("4") else "S"
    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    amt = None if amount is None else D(str(amount)).quantize(D("0.01"))
    return (doc, d, account, cc, amt, flag, text, scenario,
            d.year if d else None, d.month if d else None, loaded, source)


def ledger(spark, lines, accounts=ACCOUNTS, cost_centers=COST_CENTERS, products=PRODUCTS,
           rules=RULES) -> Ledger:
    return Ledger(
        journal=spark.createDataFrame(lines, schemas.JOURNAL),
        accounts=spark.createDataFrame(accounts, schemas.ACCOUNTS),
        cost_centers=spark.createDataFrame(cost_centers, schemas.COST_CENTERS),
        products=spark.createDataFrame(products, schemas.PRODUCTS),
        allocation_rules=spark.createDataFrame(rules, schemas.ALLOCATION_RULES),
    )
