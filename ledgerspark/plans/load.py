"""Loading the mart: full reload, late postings and changed master data.

``full_load`` rebuilds every dimension and the fact from the raw tables and
publishes them together; ``incremental_refresh`` rebuilds only the fact months
touched by journal lines loaded after a point in time; ``refresh_master_data``
brings changed master data into the mart and allocates only the lines anew that
a change affects; ``append_lines`` adds one batch of a stream.  All write a new run folder and publish it last (see
``mart_store``), so the previous mart stays readable whatever happens, and a
rerun on the same input gives the same tables.  If another load is published
meanwhile, they start again from that one, with the tables as they are then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import dimensions as D
from ledgerspark.operators.allocation import OVERHEAD_PRODUCT, distinct_rules
from ledgerspark.operators.deliveries import STATE_SCHEMA, delivery_states
from ledgerspark.operators.ingest import annotate, clean_lines, quarantined_lines
from ledgerspark.operators.mart import (FACT_COLUMNS, Dimensions, dimensions, fact_rows,
                                        fact_table, pl_cells)
from ledgerspark.operators.quality import ChecksFailed, uniqueness_check
from ledgerspark.plans import mart_store as S
from ledgerspark.session import discard, stage, work_path
from ledgerspark.sources.tables import Ledger, check_files


MASTER_KEYS = {"accounts": "account_id", "cost_centers": "costcenter_id",
               "products": "product_id", "allocation_rules": "account_id"}
QUARANTINE = "_quarantine"
CHANGES = "_changes"
MONTH_PARTS = 8
ATTEMPTS = 5


class MasterDataChanged(RuntimeError):
    """Master data differs from that of the published mart, whose surrogate keys hang on it."""


def _dimension_tables(spark: SparkSession, dims: Dimensions) -> dict[str, DataFrame]:
    return {
        "dim_date": D.dim_date(spark, dims.start, dims.end),
        "dim_account": dims.account,
        "dim_costcenter": dims.cost_center,
        "dim_product": dims.product,
        "dim_scenario": D.dim_scenario(spark),
        "dim_cost_type": D.dim_cost_type(spark),
    }


def _master_tables(ledger: Ledger) -> dict[str, DataFrame]:
    """The master tables as delivered, under the names they have in a run folder."""
    return {f"_{name}": getattr(ledger, name) for name in MASTER_KEYS}


def _write_dimensions(spark: SparkSession, ledger: Ledger, dims: Dimensions, run_dir: str) -> None:
    def write(table: tuple[str, DataFrame]) -> None:
        table[1].coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{table[0]}")

    # Small jobs, most of whose time is spent waiting.
    with ThreadPoolExecutor() as pool:
        list(pool.map(write, (_dimension_tables(spark, dims) | _master_tables(ledger)).items()))


def publish_load(spark: SparkSession, ledger: Ledger, mart_root: str, kind: str,
                 build: Callable[[Ledger, str | None, str], DataFrame | None],
                 batch: tuple[str, int] | None = None) -> DataFrame | None:
    """Let ``build`` write a run on top of the newest one, and publish it.

    ``build`` takes the ledger, the run to build on (None for the first) and the new run's id.
    It returns the load's report, or None if there is nothing to publish.  If another load is
    published meanwhile, the run is built again on that one, from tables read again, so
    neither load's data is lost.
    """
    for attempt in range(1, ATTEMPTS + 1):
        number, base = S.published(spark, mart_root)
        run_id = S.new_run_id()
        report = build(ledger, base, run_id)
        if report is None:
            return None
        try:
            S.publish(spark, mart_root, run_id, kind, after=number, batch=batch)
            return report
        except S.PublishedMeanwhile:
            if attempt == ATTEMPTS:
                raise
            ledger = ledger.read_again()


def check_same_masters(spark: SparkSession, ledger: Ledger, dims: Dimensions, run_dir: str) -> None:
    """Refuse to refresh a mart that was built from other master data or another calendar.

    Surrogate keys are ranks: one new account moves the keys of those behind it, so slices
    that are kept would point at the wrong accounts.
    """
    def differs(table: tuple[str, DataFrame]) -> bool:
        name, df = table
        stored = spark.read.parquet(f"{run_dir}/{name}").select(df.columns)
        return df.exceptAll(stored).union(stored.exceptAll(df)).limit(1).count() > 0

    tables = _dimension_tables(spark, dims) | _master_tables(ledger)
    with ThreadPoolExecutor() as pool:
        changed = [name for name, new in zip(tables, pool.map(differs, tables.items())) if new]
    if changed:
        raise MasterDataChanged(f"changed since the last load: {', '.join(changed)}; "
                                "refresh the master data first")


def _write_fact(fact: DataFrame, run_dir: str, run_id: str) -> DataFrame:
    """Write fact rows partitioned by year and month, with their totals; return the slice list.

    The rows arrive range-partitioned and sorted by posting date from the key
    assignment, so each task writes the few months of its own range and a
    large month is spread over many tasks rather than funnelled into one.
    """
    (fact.write.mode("errorifexists")
     .partitionBy("year", "month").parquet(f"{run_dir}/{S.FACT}", compression="zstd"))
    written = fact.sparkSession.read.schema(S.FACT_SCHEMA).parquet(f"{run_dir}/{S.FACT}")
    # Two sums of 31 bits each tell whether a cell has the same dates and amounts, in any order.
    digest = F.xxhash64("date_key", "amount")
    totals = written.groupBy(*S.TOTAL_KEYS).agg(
        F.sum(digest.bitwiseAND(0x7FFFFFFF)).alias("check_low"),
        F.sum(F.shiftrightunsigned(digest, 33)).alias("check_high"),
        F.sum("amount").cast("decimal(38,6)").alias("raw_amount"), F.count(F.lit(1)).alias("rows"),
        F.max("date_key").alias("last_key"), F.max("journal_key").alias("max_key"))
    totals.write.mode("errorifexists").parquet(f"{run_dir}/{S.TOTALS}")
    return (fact.sparkSession.read.schema(S.TOTALS_SCHEMA).parquet(f"{run_dir}/{S.TOTALS}")
            .groupBy("year", "month")
            .agg(F.sum("rows").alias("rows"), F.max("max_key").alias("max_key"))
            .withColumn("source_run", F.lit(run_id)))


def check_master_keys(spark: SparkSession, ledger: Ledger) -> None:
    """Refuse to load when a business id or an (account, product) rule repeats."""
    report = uniqueness_check(spark, {"accounts": ledger.accounts,
                                      "cost_centers": ledger.cost_centers,
                                      "products": ledger.products,
                                      "allocation_rules": ledger.allocation_rules})
    failed = [r["table_name"] for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise ChecksFailed([f"unique:{t}" for t in failed])


def full_load(spark: SparkSession, ledger: Ledger, mart_root: str,
              start: dt.date = D.CALENDAR_START, end: dt.date = D.CALENDAR_END,
              journal: DataFrame | None = None) -> DataFrame:
    """Rebuild and publish the whole mart; returns each table's row count.

    Steps: check master keys (nothing is written if they repeat); quarantine
    journal lines that break column rules, with their reasons; write six dimensions and the fact
    (partitioned by year and month) with its totals into a new run folder; record the fact's
    month slices; publish the run.
    """
    if journal is not None:
        ledger = replace(ledger, journal=journal, read=None)

    def build(ledger: Ledger, base: str | None, run_id: str) -> DataFrame:
        check_master_keys(spark, ledger)
        dims = dimensions(ledger, start, end)
        run_dir = S.run_path(mart_root, run_id)
        _write_dimensions(spark, ledger, dims, run_dir)
        counts = {"raw_journal": _write_quarantine(ledger.journal, run_dir)}
        numbered = work_path(spark, "sequence")
        rows = fact_table(fact_rows(ledger, dims, clean_lines(ledger.journal), path=numbered))
        slices = _write_fact(rows, run_dir, run_id)
        slices.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{S.SLICES}")
        discard(spark, numbered)
        for name in S.DIMENSION_TABLES:
            counts[name] = spark.read.parquet(f"{run_dir}/{name}").count()
        counts[S.FACT] = S.read_slices(spark, mart_root, run_id).agg(F.sum("rows")).first()[0] or 0
        return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")

    return publish_load(spark, ledger, mart_root, "full", build)


def _write_quarantine(journal: DataFrame, run_dir: str) -> int:
    """Write the quarantined lines with their reasons; returns the number of clean ones, counted in the same pass."""
    seen = Observation()
    clean = F.count_if(F.col("status") == "clean").alias("clean")
    lines = annotate(journal).observe(seen, clean, F.count(F.lit(1)).alias("lines"))
    (lines.where(F.col("status") == "quarantined")
     .write.mode("errorifexists").parquet(f"{run_dir}/{QUARANTINE}"))
    return seen.get["clean"]


def affected_months(ledger: Ledger, dims: Dimensions, since: dt.datetime) -> DataFrame:
    """(year, month) of clean lines loaded after ``since`` that enter the fact."""
    late = clean_lines(ledger.journal).where(F.col("loaded_at") > F.lit(since))
    return pl_cells(ledger, dims, late).select("year", "month").distinct()


def incremental_refresh(spark: SparkSession, ledger: Ledger, mart_root: str,
                        since: dt.datetime, start: dt.date = D.CALENDAR_START,
                        end: dt.date = D.CALENDAR_END) -> DataFrame:
    """Rebuild only the fact months touched by lines loaded after ``since``.

    Each affected month is rebuilt from the whole journal (its late lines
    included) into a new run folder; other months keep pointing at their
    existing slices.  New rows get keys above the current maximum, so keys
    stay unique.  Returns rows before and after per affected month.  If master
    data changed since the last load, it raises ``MasterDataChanged``.
    """
    def build(ledger: Ledger, base: str | None, run_id: str) -> DataFrame | None:
        if base is None:
            raise RuntimeError("no published mart to refresh")
        check_master_keys(spark, ledger)
        dims = dimensions(ledger, start, end)
        check_same_masters(spark, ledger, dims, S.run_path(mart_root, base))
        months = [(r["year"], r["month"]) for r in affected_months(ledger, dims, since).collect()]
        if not months:
            return None
        old = S.read_slices(spark, mart_root, base)
        max_key = old.agg(F.max("max_key")).first()[0] or 0
        run_dir = S.run_path(mart_root, run_id)
        d = F.col("posting_date")
        lo = min(dt.date(y, m, 1) for y, m in months)
        hi = max(dt.date(y, m, 1) for y, m in months)
        hi = (dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1) - dt.timedelta(days=1))
        month_keys = [y * 100 + m for y, m in months]
        lines = clean_lines(ledger.journal).where(
            d.between(F.lit(lo), F.lit(hi)) & (F.year(d) * 100 + F.month(d)).isin(*month_keys))
        _write_dimensions(spark, ledger, dims, run_dir)
        numbered = work_path(spark, "sequence")
        rows = fact_table(fact_rows(ledger, dims, lines, int(max_key), path=numbered))
        new_slices = _write_fact(rows, run_dir, run_id)
        discard(spark, numbered)
        affected = spark.createDataFrame(months, "year short, month short")
        kept = old.join(affected, ["year", "month"], "left_anti")
        manifest = kept.unionByName(new_slices)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{S.SLICES}")
        after = S.read_slices(spark, mart_root, run_id)
        counts = affected
        for slices, name in ((old, "before"), (after, "after")):
            rows = slices.groupBy("year", "month").agg(F.sum("rows").alias(name))
            counts = counts.join(rows, ["year", "month"], "left")
        return counts.select("year", "month",
                             F.coalesce("before", F.lit(0)).cast("long").alias("rows_before"),
                             F.coalesce("after", F.lit(0)).cast("long").alias("rows_after"))

    report = publish_load(spark, ledger, mart_root, "incremental", build)
    return report if report is not None else spark.createDataFrame(
        [], "year short, month short, rows_before long, rows_after long")


def append_lines(spark: SparkSession, ledger: Ledger, lines: DataFrame, mart_root: str,
                 batch: tuple[str, int], start: dt.date = D.CALENDAR_START,
                 end: dt.date = D.CALENDAR_END) -> DataFrame | None:
    """Add newly delivered journal lines to the published mart, or start one with them.

    ``batch`` is the name of a stream and the number of its batch.  The number is published in
    the same step as the lines, so a batch that comes again after a crash is in the mart once;
    then None is returned.  The work depends on the new lines, not on the mart: each month gets
    another slice, and only once a month has ``MONTH_PARTS`` of them are they written as one.

    The run also holds the batch's quarantined lines with their reasons, and its changes: fact
    rows, actual and budget of each delivered file, year and month, which are returned.
    """
    def build(ledger: Ledger, base: str | None, run_id: str) -> DataFrame | None:
        if base is not None:
            last = S.stream_entries(spark, mart_root, batch[0]).agg(F.max("batch")).first()[0]
            if last is not None and last >= batch[1]:
                return None
        check_master_keys(spark, ledger)
        dims = dimensions(ledger, start, end)
        if base is not None:
            check_same_masters(spark, ledger, dims, S.run_path(mart_root, base))
        run_dir = S.run_path(mart_root, run_id)
        _write_dimensions(spark, ledger, dims, run_dir)
        quarantined_lines(lines).write.mode("errorifexists").parquet(f"{run_dir}/{QUARANTINE}")
        clean = clean_lines(lines)
        cells = pl_cells(ledger, dims, clean, extra_keys=("source_file",))
        amount = {name: F.sum(F.when(F.col("scenario_id") == scenario, F.col("signed_amount")))
                  .cast("decimal(38,6)").alias(name)
                  for name, scenario in (("actual", "Ist"), ("budget", "Plan"))}
        (cells.groupBy("source_file", "year", "month")
         .agg(F.sum("rows").alias("fact_rows"), *amount.values())
         .write.mode("errorifexists").parquet(f"{run_dir}/{CHANGES}"))
        changes = spark.read.parquet(f"{run_dir}/{CHANGES}")

        slices = None if base is None else S.read_slices(spark, mart_root, base)
        max_key = 0 if slices is None else slices.agg(F.max("max_key")).first()[0] or 0
        numbered = work_path(spark, "sequence")
        fact = fact_table(fact_rows(ledger, dims, clean, int(max_key), path=numbered))
        if slices is not None:
            full = (slices.groupBy("year", "month").count().where(F.col("count") >= MONTH_PARTS)
                    .join(changes, ["year", "month"], "left_semi"))
            months = [r["year"] * 100 + r["month"] for r in full.collect()]
            in_full = (F.col("year").cast("int") * 100 + F.col("month")).isin(months)
            if months:
                fact = fact.unionByName(S.read_fact(spark, mart_root, base).where(in_full))
            slices = slices.where(~in_full)
        written = _write_fact(fact, run_dir, run_id)
        discard(spark, numbered)
        if slices is not None:
            written = slices.unionByName(written)
        written.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{S.SLICES}")
        return changes

    return publish_load(spark, ledger, mart_root, "stream", build, batch)


def master_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Ids of the master tables that were added, removed or changed (table_name, id, change).

    All rows of an id are compared as a set, with nulls equal, so the order of rows and
    repeated ones don't matter; an account's allocation rules are one id.
    """
    parts = []
    for name, key in MASTER_KEYS.items():
        sides = []
        for tables, side in ((old, "before"), (new, "now")):
            others = [c for c in tables[name].columns if c != key]
            sides.append(tables[name].groupBy(F.col(key).alias("id")).agg(
                F.sort_array(F.collect_set(F.struct(
                    F.lit(1).alias("one"), *others))).alias(side)))
        change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
                  .when(F.col("before") != F.col("now"), "changed"))
        parts.append(sides[0].join(sides[1], "id", "full").select(
            F.lit(name).alias("table_name"), "id", change.alias("change")))
    return S.union_all(parts).where(F.col("change").isNotNull())


def _reallocated(changes: DataFrame, ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """Accounts and cost centres whose journal lines a change allocates anew or lets into the fact."""
    def added(table: str, key: str) -> DataFrame:
        return changes.where((F.col("table_name") == table) & (F.col("change") == "added")).select(
            F.col("id").alias(key))

    rules = distinct_rules(ledger.allocation_rules)
    products = added("products", "product_id")
    accounts = added("accounts", "account_id").union(
        changes.where(F.col("table_name") == "allocation_rules").select("id")).union(
        rules.join(products, "product_id", "left_semi").select("account_id"))
    if products.where(F.col("product_id") == OVERHEAD_PRODUCT).count():
        without_rules = ledger.accounts.join(rules, "account_id", "left_anti")
        accounts = accounts.union(without_rules.select("account_id"))
    return accounts.distinct(), added("cost_centers", "costcenter_id").distinct()


def refresh_master_data(spark: SparkSession, ledger: Ledger, mart_root: str,
                        start: dt.date = D.CALENDAR_START,
                        end: dt.date = D.CALENDAR_END) -> DataFrame:
    """Bring changed master data into the published mart without loading the whole journal again.

    Surrogate keys are ranks, so one new account moves others.  A small map from old to new
    keys is applied to the fact rows that stay; rows of removed ids find no new key and go.
    Only lines of new accounts and cost centres, and of accounts whose allocation changed, are
    taken from the journal and allocated again.  If no key and no row changes, only the
    dimensions are written and the fact stays where it is.

    Returns one row for each id that was added, removed or changed, with the fact rows it had
    before and has after; no rows, and nothing published, if the master data are the same.
    """
    def build(ledger: Ledger, base: str | None, run_id: str) -> DataFrame | None:
        if base is None:
            raise RuntimeError("no published mart to refresh")
        check_master_keys(spark, ledger)
        base_dir, run_dir = S.run_path(mart_root, base), S.run_path(mart_root, run_id)
        old = {name: spark.read.parquet(f"{base_dir}/_{name}") for name in MASTER_KEYS}
        new = {name: getattr(ledger, name) for name in MASTER_KEYS}
        changes = stage(master_changes(old, new), "master-changes")
        if not changes.count():
            return None
        dims = dimensions(ledger, start, end)
        _write_dimensions(spark, ledger, dims, run_dir)
        accounts, centers = (stage(x, "reallocated") for x in _reallocated(changes, ledger))
        keys = {name: stage(_new_keys(spark, base_dir, run_dir, name), "key-map")
                for name in ("account", "costcenter", "product")}
        moved = any(k.where(~F.col("old_key").eqNullSafe(F.col("new_key"))).count()
                    for k in keys.values())
        slices = S.read_slices(spark, mart_root, base)
        if moved or accounts.count() or centers.count():
            stale = S.read_dimension(spark, mart_root, "dim_account", base).join(
                accounts, "account_id", "left_semi").select("account_key")
            fact = S.read_fact(spark, mart_root, base).join(stale, "account_key", "left_anti")
            for name, k in keys.items():
                key = f"{name}_key"
                k = k.where(F.col("new_key").isNotNull()).withColumnRenamed("old_key", key)
                fact = fact.join(k, key).drop(key).withColumnRenamed("new_key", key)
            lines = clean_lines(ledger.journal)
            lines = (lines.join(accounts.withColumn("_account", F.lit(True)), "account_id", "left")
                     .join(centers.withColumn("_center", F.lit(True)), "costcenter_id", "left")
                     .where(F.col("_account") | F.col("_center")).drop("_account", "_center"))
            max_key = slices.agg(F.max("max_key")).first()[0] or 0
            numbered = work_path(spark, "sequence")
            again = fact_table(fact_rows(ledger, dims, lines, int(max_key), path=numbered))
            slices = _write_fact(fact.select(FACT_COLUMNS).unionByName(again), run_dir, run_id)
            discard(spark, numbered)
        slices.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{S.SLICES}")
        before, after = (_rows_of_ids(spark, mart_root, run) for run in (base, run_id))
        counted = changes.join(before.withColumnRenamed("rows", "before"), ["table_name", "id"], "left")
        counted = counted.join(after.withColumnRenamed("rows", "after"), ["table_name", "id"], "left")
        return stage(counted.select(
            "table_name", "id", "change",
            F.coalesce("before", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("after", F.lit(0)).cast("long").alias("rows_after")), "changed-ids")

    report = publish_load(spark, ledger, mart_root, "master data", build)
    return report if report is not None else spark.createDataFrame(
        [], "table_name string, id string, change string, rows_before long, rows_after long")


def _new_keys(spark: SparkSession, base_dir: str, run_dir: str, name: str) -> DataFrame:
    """Each surrogate key of the old dimension with the new one of the same id, if that still exists."""
    ids = [spark.read.parquet(f"{folder}/dim_{name}").select(f"{name}_id", F.col(f"{name}_key").alias(key))
           for folder, key in ((base_dir, "old_key"), (run_dir, "new_key"))]
    return ids[0].join(ids[1], f"{name}_id", "left").select("old_key", "new_key")


def _rows_of_ids(spark: SparkSession, mart_root: str, run_id: str) -> DataFrame:
    """Fact rows of each master id in a run, from its totals."""
    totals = S.mart_cells(spark, mart_root, run_id)
    return S.union_all([totals.groupBy(F.lit(name).alias("table_name"), F.col(key).alias("id")).agg(
        F.sum("rows").alias("rows")) for name, key in MASTER_KEYS.items()])


def ingest(spark: SparkSession, journal: DataFrame, out_dir: str) -> DataFrame:
    """Split the journal into clean and quarantined tables.

    Both tables are written under ``out_dir`` as partitions ``status=clean``
    and ``status=quarantined``; the returned frame reads them back with the
    status and reason of every line.  A delivered file that lacks a declared
    column is an error, not a file of quarantined lines.

    Each table has its own pass over the journal, in which lines go straight to their file.
    One write for both would sort each task's lines by status first, all of them in memory.
    """
    check_files(journal, "journal")
    lines = annotate(journal)
    for status in ("quarantined", "clean"):
        (lines.where(F.col("status") == status).drop("status")
         .write.mode("errorifexists").parquet(f"{out_dir}/status={status}"))
    return spark.read.parquet(out_dir)


def record_deliveries(spark: SparkSession, journal: DataFrame, path: str) -> DataFrame:
    """Add the check states of new deliveries to the table at ``path``; returns all states.

    Give it the lines of the new files.  Deliveries that have a state already are left out, so
    a rerun adds nothing twice.  A file without a declared column is an error.
    """
    check_files(journal, "journal")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        known = spark.read.schema(STATE_SCHEMA).parquet(path).select("source_file").distinct()
        journal = journal.join(known, "source_file", "left_anti")
    delivery_states(journal).write.mode("append").parquet(path)
    return spark.read.schema(STATE_SCHEMA).parquet(path)
