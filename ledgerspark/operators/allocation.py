"""Allocation of postings to product groups.

Each line of an account with rules is split into one row per rule with
``amount * weight``, exact to six decimals; a line without a rule goes whole to
the overhead product.  Weights are used as given, even when an account's
weights do not sum to one.

The rule table is master data (one row per account and product), so it joins
by broadcast; Spark's size check on the side decides, with a shuffled join
beyond its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OVERHEAD_PRODUCT = "PRD-900"
ALLOCATED_AMOUNT = "decimal(18,6)"


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Rules with delivered copies collapsed: a copied rule is still one rule."""
    return rules.select("account_id", "product_id", "weight").distinct()


def allocate(lines: DataFrame, rules: DataFrame, overhead: str = OVERHEAD_PRODUCT,
             amount_type: str = ALLOCATED_AMOUNT) -> DataFrame:
    """One row per line and matching rule; unmatched lines to the overhead product.

    Adds ``product_id`` and ``cost_type_id`` ('variabel' for rule rows, 'fix'
    for overhead rows) and replaces ``amount`` with the allocated amount.  One
    left join does both the rule rows and the no-rule rows, so the journal is
    scanned once.
    """
    r = distinct_rules(rules).select(
        F.col("account_id").alias("_rule_account"),
        F.col("product_id").alias("_rule_product"),
        F.col("weight").alias("_rule_weight"))
    joined = lines.join(r, lines["account_id"] == r["_rule_account"], "left")
    matched = F.col("_rule_account").isNotNull()
    out_cols = [c for c in lines.columns if c != "amount"]
    return joined.select(
        *out_cols,
        F.when(matched, F.col("amount") * F.col("_rule_weight"))
         .otherwise(F.col("amount")).cast(amount_type).alias("amount"),
        F.coalesce(F.col("_rule_product"), F.lit(overhead)).alias("product_id"),
        F.when(matched, F.lit("variabel")).otherwise(F.lit("fix")).alias("cost_type_id"),
    )
