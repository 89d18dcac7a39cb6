"""Single postings far outside what their account usually books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.cube import IST
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.operators.mart import assign_sequence
from ledgerspark.session import discard, stage, work_path

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def amount_quartiles(lines: DataFrame) -> DataFrame:
    """Exact quartiles of ``amount`` for each account, with linear interpolation.

    All amounts are numbered in the order of accounts and amounts by a distributed sort, so
    the amounts of one very common account don't meet in one task.  Quartiles are then looked
    up by number.
    """
    path = work_path(lines.sparkSession, "sorted-amounts")
    numbered = assign_sequence(lines.select("account_id", "amount"), ["account_id", "amount"], "place", path=path)
    spans = stage(numbered.groupBy("account_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "account-spans")
    wanted = spans.select("account_id", "first", F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), ((F.col("n") - 1) * p).alias("at")) for q, p in QUARTILES.items()])).alias("x"))
    sides = wanted.select("account_id", "x.q", F.explode(F.array(*[
        F.struct((F.col("first") + whole).alias("place"), share.alias("share")) for whole, share in (
            (F.floor("x.at"), 1 - (F.col("x.at") - F.floor("x.at"))), (F.ceil("x.at"), F.col("x.at") - F.floor("x.at")))])).alias("y"))
    found = numbered.select("place", "amount").join(sides.select("account_id", "q", "y.*"), "place")
    quartiles = stage(found.groupBy("account_id").agg(*[
        F.sum(F.when(F.col("q") == q, F.col("amount").cast("double") * F.col("share"))).alias(q) for q in QUARTILES]), "amount-quartiles")
    discard(lines.sparkSession, path)
    return quartiles


def unusual_postings(journal: DataFrame, width: float = 2) -> DataFrame:
    """Clean actual lines whose amount is far above or below their account's usual ones.

    With r the ratio of the upper to the lower quartile, to the power of ``width``: amounts
    over the upper quartile times r, or under the lower one divided by r.  So the limits follow
    how widely an account's amounts spread.  Adds ``usual``, the account's median amount, and
    ``times_usual``.  Amounts of zero and below are left out.
    """
    lines = clean_lines(journal).where((F.col("scenario_id") == IST) & (F.col("amount") > 0))
    ratio = F.pow(F.col("q3") / F.col("q1"), F.lit(float(width)))
    amount = F.col("amount").cast("double")
    unusual = (amount > F.col("q3") * ratio) | (amount < F.col("q1") / ratio)
    return lines.join(amount_quartiles(lines), "account_id").where(unusual).select(
        *journal.columns, F.col("median").alias("usual"), (amount / F.col("median")).alias("times_usual"))
