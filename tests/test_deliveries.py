"""Checks after each delivery, against all checks run over the deliveries up to it."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.operators import quality as Q
from ledgerspark.operators.deliveries import delivery_checks
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.plans.load import record_deliveries
from ledgerspark.sources import schemas
from tests.conftest import assert_same_rows
from tests.ledger_rows import ledger, line

FIGURES = {"rows": 8, "accounts": 4, "cost_centers": 2, "dates": 4}


def test_each_delivery_equals_all_checks_run_up_to_it(spark):
    def delivered(day, name, *args, **kwargs):
        return line(*args, **kwargs, loaded=dt.datetime(2022, 1, day), source=name)

    # Made-up deliveries: b and c arrive together, d has no clean line, e brings January below the floor.
    lines = [delivered(1, "z", "2022-01-10", "4000", 100), delivered(1, "z", "2022-01-10", "5000", 90),
             delivered(2, "c", "2022-02-10", "4000", 50), delivered(2, "c", "2022-02-10", "4000", 50), delivered(2, "b", "2022-01-31", "4100", 70, scenario="Plan"),
             delivered(3, "d", "2022-01-10", "4000", None), delivered(4, "e", "2022-01-11", "6300", 9.5), delivered(4, "e", "2022-01-11", "6300", -1),
             delivered(5, "a", "2022-01-10", "4000", 300)]
    journal = ledger(spark, lines).journal
    targets = spark.createDataFrame([(2022, 1, D("0.1"))] * 2 + [(2022, 2, D("0.5")), (2023, 1, D("0.1"))], schemas.MARGIN_TARGETS)
    control = spark.createDataFrame([("Ist", 2022, "revenue", D(200)), ("Ist", 2022, "ebit", D("101.5")), ("Plan", 2023, "ebit", D(0))], schemas.CONTROL_TOTALS)
    path, order = f"{tempfile.mkdtemp(prefix='ledger-test-')}/states", ["z", "b", "c", "d", "e", "a"]
    record_deliveries(spark, journal.where("source_file <> 'a'"), path)
    states = record_deliveries(spark, journal, path)
    report = delivery_checks(states, targets, control, FIGURES).collect()
    assert {(r.delivery_no, r.source_file) for r in report} == set(enumerate(order, 1))
    for n in (1, 3, 4, 5, 6):
        known = clean_lines(journal.where(F.col("source_file").isin(order[:n])))
        want = Q.run_checks(known, targets, control, FIGURES).collect()
        assert_same_rows([tuple(r)[2:] for r in report if r.delivery_no == n], [tuple(r) for r in want], label=str(n))
    assert {r.actual for r in report if r.check == "below_floor"} == {0, 1}
    assert delivery_checks(states.limit(0), targets, control, FIGURES).collect() == []
