"""Reference SQL (DuckDB dialect) stating what the ledger queries return.

Each constant is a complete SELECT over the raw tables registered as views
under their own names (journal, accounts, cost_centers, ...).  The tests run
them in DuckDB and compare with the Spark operators.  They are written for
clarity, row by row, without the aggregation-first shortcuts of the Spark
plans, so they check those shortcuts too.
"""

from __future__ import annotations


def _rel(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL "
            f"ELSE CAST(({a}) AS DOUBLE) / abs(CAST(({b}) AS DOUBLE)) END)")


def _div(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL "
            f"ELSE CAST(({a}) AS DOUBLE) / CAST(({b}) AS DOUBLE) END)")


def _sub(a: str, b: str) -> str:
    return (f"(CASE WHEN ({a}) IS NULL AND ({b}) IS NULL THEN NULL "
            f"ELSE coalesce(({a}), 0) - coalesce(({b}), 0) END)")


def _m(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,6))"


CLEAN_LINES = """
clean AS (
  SELECT * FROM journal
  WHERE document_no IS NOT NULL AND posting_date IS NOT NULL AND account_id IS NOT NULL
    AND costcenter_id IS NOT NULL AND amount IS NOT NULL AND debit_credit IS NOT NULL
    AND posting_text IS NOT NULL AND scenario_id IS NOT NULL AND fiscal_year IS NOT NULL
    AND period IS NOT NULL
    AND length(document_no) <= 20 AND length(account_id) <= 4 AND length(costcenter_id) <= 10
    AND length(debit_credit) <= 1 AND length(posting_text) <= 200 AND length(scenario_id) <= 10
)"""

DIM_ACCOUNT = """
dim_account AS (
  SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS account_key,
         account_id, account_name,
         CASE WHEN account_id LIKE '4%' THEN 'Erlöse' WHEN account_id LIKE '5%' THEN 'COGS'
              WHEN account_id IN ('6000','6010','6020','6030','6100','6200') THEN 'Personalkosten'
              ELSE 'Sachkosten' END AS account_category,
         CAST(CASE WHEN account_id LIKE '4%' THEN 1 WHEN account_id LIKE '5%' THEN 2
              WHEN account_id IN ('6000','6010','6020','6030','6100','6200') THEN 3
              ELSE 4 END AS SMALLINT) AS account_category_sort,
         CASE WHEN account_id LIKE '4%' THEN 'Umsatz' WHEN account_id LIKE '5%' THEN 'COGS'
              ELSE 'OpEx' END AS pl_line,
         CAST(CASE WHEN account_id LIKE '4%' THEN 1 WHEN account_id LIKE '5%' THEN 2
              ELSE 3 END AS SMALLINT) AS pl_sort,
         CAST(CASE WHEN account_id LIKE '4%' THEN 1 ELSE -1 END AS SMALLINT) AS sign
  FROM accounts
)"""

ALLOCATED = """
rules AS (SELECT DISTINCT account_id, product_id, weight FROM allocation_rules),
alloc AS (
  SELECT c.document_no, c.posting_date, c.account_id, c.costcenter_id, c.debit_credit,
         c.posting_text, c.scenario_id, c.fiscal_year, c.period, c.loaded_at, c.source_file,
         CAST(CASE WHEN r.account_id IS NOT NULL THEN c.amount * r.weight ELSE c.amount END
              AS DECIMAL(18,6)) AS amount,
         coalesce(r.product_id, 'PRD-900') AS product_id,
         CASE WHEN r.account_id IS NOT NULL THEN 'variabel' ELSE 'fix' END AS cost_type_id
  FROM clean c LEFT JOIN rules r ON c.account_id = r.account_id
)"""

PL_ROWS = """
pl AS (
  SELECT a.document_no, a.posting_date AS full_date,
         CAST(year(a.posting_date) AS SMALLINT) AS year,
         CAST(quarter(a.posting_date) AS SMALLINT) AS quarter,
         CAST(month(a.posting_date) AS SMALLINT) AS month,
         a.account_id, d.account_key, d.account_name, d.account_category, d.pl_line, d.pl_sort,
         d.sign, a.costcenter_id, cc.costcenter_key, cc.costcenter_name, cc.area,
         cc.cost_owner_id, a.product_id, p.product_key, p.product_name, p.margin_class,
         a.cost_type_id, a.scenario_id, a.loaded_at,
         a.amount AS raw_amount, CAST(a.amount * d.sign AS DECIMAL(18,6)) AS signed_amount
  FROM alloc a
  JOIN dim_account d ON a.account_id = d.account_id
  JOIN (SELECT CAST(row_number() OVER (ORDER BY costcenter_id) AS INTEGER) AS costcenter_key, *
        FROM cost_centers) cc ON a.costcenter_id = cc.costcenter_id
  JOIN (SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key, *
        FROM products) p ON a.product_id = p.product_id
  WHERE a.scenario_id IN ('Plan', 'Ist')
    AND a.posting_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
)"""

BASE = "WITH " + ",".join([CLEAN_LINES, DIM_ACCOUNT, ALLOCATED, PL_ROWS])

ACT = "sum(CASE WHEN scenario_id = 'Ist' {p} THEN signed_amount END)"
BUD = "sum(CASE WHEN scenario_id = 'Plan' {p} THEN signed_amount END)"


def _act(p: str = "") -> str:
    return _m(ACT.format(p=("AND " + p) if p else ""))


def _bud(p: str = "") -> str:
    return _m(BUD.format(p=("AND " + p) if p else ""))


REV, COGS, GROSS = "pl_line = 'Umsatz'", "pl_line = 'COGS'", "pl_line IN ('Umsatz','COGS')"
OPEX, PERS = "pl_line = 'OpEx'", "account_category = 'Personalkosten'"
OTHER, VAR = "account_category = 'Sachkosten'", "cost_type_id = 'variabel'"

MONTHS = """
months AS (
  SELECT CAST(i // 12 AS SMALLINT) AS year, CAST(i % 12 + 1 AS SMALLINT) AS month
  FROM range(2021 * 12, 2024 * 12 + 12) t(i)
)"""

SCENARIO_TOTALS_SQL = BASE + f"""
SELECT year, month, account_id, {_act()} AS actual, {_bud()} AS budget
FROM pl GROUP BY year, month, account_id"""

PL_CASCADE_SQL = BASE + f"""
SELECT year, month, {_act(REV)} AS rev, {_bud(REV)} AS rev_bud,
       {_act(COGS)} AS cogs, {_bud(COGS)} AS cogs_bud, {_act(GROSS)} AS gross,
       {_bud(GROSS)} AS gross_bud, {_act(OPEX)} AS opex, {_bud(OPEX)} AS opex_bud,
       {_act()} AS ebit, {_bud()} AS ebit_bud, abs({_act(COGS)}) AS cogs_abs,
       abs({_act(OPEX)}) AS opex_abs, abs({_bud(OPEX)}) AS opex_bud_abs
FROM pl GROUP BY year, month"""

PLAN_VARIANCE_SQL = BASE + f""",
t AS (SELECT year, month, account_id, {_act()} AS actual, {_bud()} AS budget
      FROM pl GROUP BY year, month, account_id),
v AS (SELECT *, CASE WHEN actual IS NULL THEN NULL ELSE actual - coalesce(budget, 0) END AS var
      FROM t)
SELECT year, month, account_id, actual, budget, {_m('var')} AS var,
       {_rel('var', 'budget')} AS var_pct FROM v"""

MONTHLY_PL_SUMMARY_SQL = BASE + f""",
m AS (SELECT year, month, {_act(REV)} AS rev, {_bud(REV)} AS rev_bud, {_act(GROSS)} AS gross,
             {_bud(GROSS)} AS gross_bud, {_act()} AS ebit, {_bud()} AS ebit_bud
      FROM pl GROUP BY year, month),
y AS (SELECT *, {_m('sum(ebit) OVER (PARTITION BY year ORDER BY month)')} AS ebit_ytd,
             {_m('sum(ebit_bud) OVER (PARTITION BY year ORDER BY month)')} AS ebit_bud_ytd
      FROM m)
SELECT year, month, rev, rev_bud, gross, gross_bud, ebit, ebit_bud, ebit_ytd, ebit_bud_ytd,
       {_m(_sub('ebit_ytd', 'ebit_bud_ytd'))} AS var_ytd,
       {_rel(_sub('ebit_ytd', 'ebit_bud_ytd'), 'ebit_bud_ytd')} AS var_ytd_pct,
       {_div('ebit', 'rev')} AS ebit_margin
FROM y"""

FULL_YEAR_BUDGET_SQL = BASE + f""",
m AS (SELECT area, year, month, {_bud()} AS budget FROM pl GROUP BY area, year, month)
SELECT area, year, month, budget,
       {_m('sum(budget) OVER (PARTITION BY area, year)')} AS budget_fy FROM m"""

CATEGORY_SHARE_SQL = BASE + f""",
a AS (SELECT year, account_category, account_name, {_act()} AS actual FROM pl
      WHERE scenario_id = 'Ist' GROUP BY year, account_category, account_name),
c AS (SELECT year, account_category, {_act()} AS total FROM pl
      WHERE scenario_id = 'Ist' GROUP BY year, account_category)
SELECT a.year, a.account_category, a.account_name, false AS is_subtotal, a.actual,
       {_div('abs(a.actual)', 'abs(c.total)')} AS category_share
FROM a JOIN c USING (year, account_category)
UNION ALL
SELECT year, account_category, NULL, true, total, NULL FROM c"""

MARGIN_CLASS_LEVERAGE_SQL = BASE + f""",
g AS (SELECT year, margin_class, {_act(VAR)} AS class_cm, {_act(REV)} AS class_rev
      FROM pl WHERE scenario_id = 'Ist' GROUP BY year, margin_class),
s AS (SELECT *, {_div('class_cm', 'sum(class_cm) OVER (PARTITION BY year)')} AS class_cm_share,
             {_div('class_rev', 'sum(class_rev) OVER (PARTITION BY year)')} AS class_rev_share
      FROM g)
SELECT year, margin_class, class_cm, class_rev, class_cm_share, class_rev_share,
       {_div('class_cm_share', 'class_rev_share')} AS leverage FROM s"""

PRODUCT_SHARE_SQL = BASE + f""",
g AS (SELECT year, product_id, {_act(VAR)} AS cm FROM pl WHERE scenario_id = 'Ist'
      GROUP BY year, product_id)
SELECT year, product_id, cm, {_div('cm', 'sum(cm) OVER (PARTITION BY year)')} AS cm_share
FROM g"""

MARGIN_SPREAD_SQL = BASE + f""",
per AS (SELECT year, product_name, {_rel(_act(VAR), _act(REV))} AS cm_rate
        FROM pl WHERE scenario_id = 'Ist' AND product_name <> 'Gemeinkosten'
        GROUP BY year, product_name),
s AS (SELECT year, max(cm_rate) AS cm_rate_max, min(cm_rate) AS cm_rate_min FROM per
      GROUP BY year),
p AS (SELECT year, {_rel(_act(VAR), _act(REV))} AS portfolio_rate FROM pl
      WHERE scenario_id = 'Ist' GROUP BY year)
SELECT s.year, cm_rate_max, cm_rate_min, {_sub('cm_rate_max', 'cm_rate_min')} * 100
       AS cm_spread_pp, portfolio_rate
FROM s LEFT JOIN p USING (year)"""

AREA_MONTH_OUTLIERS_SQL = BASE + f""",
g AS (SELECT area, year, month, {_act(OPEX)} AS opex, {_bud(OPEX)} AS opex_bud FROM pl
      GROUP BY area, year, month),
v AS (SELECT *, {_rel("CASE WHEN opex IS NULL THEN NULL ELSE " + _sub('opex', 'opex_bud') + " END",
                      'opex_bud')} AS pct FROM g)
SELECT year, CAST(count(*) FILTER (WHERE abs(pct) > 0.05) AS BIGINT) AS area_months_outside,
       CAST(count(opex) AS BIGINT) AS area_months_total,
       CAST(count(DISTINCT area) AS BIGINT) AS n_areas,
       CAST(count(DISTINCT month) AS BIGINT) AS n_months
FROM v GROUP BY year"""

SINGLE_COST_OWNER_SQL = """
SELECT area, CASE WHEN min(cost_owner_id) = max(cost_owner_id) THEN min(cost_owner_id) END
       AS cost_owner, CAST(count(*) AS BIGINT) AS cost_centers
FROM cost_centers GROUP BY area"""

DIM_ACCOUNT_SQL = "WITH " + DIM_ACCOUNT + " SELECT * FROM dim_account"

DIM_COST_CENTER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY costcenter_id) AS INTEGER) AS costcenter_key,
       costcenter_id, costcenter_name, area, cost_owner_id FROM cost_centers"""

DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key,
       product_id, product_name, product_type, margin_class FROM products"""

ALLOCATE_POSTINGS_SQL = "WITH " + ",".join([CLEAN_LINES, ALLOCATED]) + """
SELECT document_no, posting_date, account_id, costcenter_id, debit_credit, posting_text,
       scenario_id, fiscal_year, period, loaded_at, source_file, amount, product_id, cost_type_id
FROM alloc"""

PL_VIEW_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY full_date, account_id, costcenter_id, scenario_id,
            product_id, document_no, raw_amount) AS BIGINT) AS journal_key,
       full_date, year, quarter, month,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober',
        'November','Dezember'][month] AS month_name,
       account_id, account_name, account_category, pl_line, pl_sort, sign, costcenter_id,
       costcenter_name, area, cost_owner_id, product_id, product_name, margin_class,
       cost_type_id, scenario_id, raw_amount, signed_amount
FROM pl"""

FACT_JOURNAL_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY full_date, account_id, costcenter_id, scenario_id,
            product_id, document_no, raw_amount) AS BIGINT) AS journal_key,
       CAST(CAST(year AS INTEGER) * 10000 + month * 100 + day(full_date) AS INTEGER) AS date_key,
       account_key, costcenter_key, product_key,
       CAST(CASE WHEN cost_type_id = 'variabel' THEN 1 ELSE 2 END AS INTEGER) AS cost_type_key,
       CAST(CASE WHEN scenario_id = 'Plan' THEN 1 ELSE 2 END AS INTEGER) AS scenario_key,
       raw_amount AS amount, 'EUR' AS currency, year, month, strftime(full_date, '%Y-%m')
       AS year_month
FROM pl"""

COST_SIGNS = "WHEN debit_credit = 'H' THEN amount END"

MONTHLY_MARGINS_SQL = "WITH " + CLEAN_LINES + """,
m AS (SELECT fiscal_year, period,
             CAST(sum(CASE WHEN debit_credit = 'H' THEN amount END) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(CASE WHEN debit_credit = 'S' THEN amount END) AS DECIMAL(38,2)) AS cost
      FROM clean WHERE scenario_id = 'Ist' GROUP BY fiscal_year, period)
SELECT fiscal_year, period, revenue, cost,
       CASE WHEN cost IS NULL OR revenue IS NULL OR revenue = 0 THEN NULL
            ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM m"""

POSITIVE_AMOUNT_CHECK_SQL = "WITH " + CLEAN_LINES + """
SELECT 'positive_amounts' AS "check", CAST(count(*) FILTER (WHERE amount <= 0) AS DOUBLE)
       AS actual, 0.0 AS expected, 0.0 AS tolerance,
       count(*) FILTER (WHERE amount <= 0) = 0 AS passed
FROM clean"""

CONTROL_TOTAL_RECONCILIATION_SQL = "WITH " + CLEAN_LINES + """,
t AS (SELECT scenario_id, fiscal_year,
             sum(CASE WHEN debit_credit = 'H' THEN amount END) AS h,
             sum(CASE WHEN debit_credit = 'S' THEN amount END) AS s
      FROM clean GROUP BY scenario_id, fiscal_year),
c AS (SELECT DISTINCT scenario_id, fiscal_year, measure, expected FROM control_totals),
j AS (SELECT c.*, CASE WHEN measure = 'revenue' THEN coalesce(h, 0)
                       WHEN measure = 'ebit' THEN coalesce(h, 0) - coalesce(s, 0) END AS actual
      FROM c LEFT JOIN t USING (scenario_id, fiscal_year))
SELECT scenario_id || '-' || measure || '-' || CAST(fiscal_year AS VARCHAR) AS "check",
       CAST(actual AS DOUBLE) AS actual, CAST(expected AS DOUBLE) AS expected,
       0.005 AS tolerance, coalesce(abs(actual - expected) <= 0.005, false) AS passed
FROM j"""

UNIQUENESS_CHECK_SQL = """
SELECT 'accounts' AS table_name, 'account_id' AS key_columns,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT account_id, count(*) AS n FROM accounts GROUP BY account_id)
UNION ALL
SELECT 'cost_centers', 'costcenter_id', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
       count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT costcenter_id, count(*) AS n FROM cost_centers GROUP BY costcenter_id)
UNION ALL
SELECT 'products', 'product_id', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
       count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT product_id, count(*) AS n FROM products GROUP BY product_id)
UNION ALL
SELECT 'allocation_rules', 'account_id,product_id',
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT account_id, product_id, count(*) AS n FROM allocation_rules
      GROUP BY account_id, product_id)"""

_REASON = """concat_ws(',',
  CASE WHEN document_no IS NULL THEN 'document_no:null'
       WHEN length(document_no) > 20 THEN 'document_no:length' END,
  CASE WHEN posting_date IS NULL THEN 'posting_date:null' END,
  CASE WHEN account_id IS NULL THEN 'account_id:null'
       WHEN length(account_id) > 4 THEN 'account_id:length' END,
  CASE WHEN costcenter_id IS NULL THEN 'costcenter_id:null'
       WHEN length(costcenter_id) > 10 THEN 'costcenter_id:length' END,
  CASE WHEN amount IS NULL THEN 'amount:null' END,
  CASE WHEN debit_credit IS NULL THEN 'debit_credit:null'
       WHEN length(debit_credit) > 1 THEN 'debit_credit:length' END,
  CASE WHEN posting_text IS NULL THEN 'posting_text:null'
       WHEN length(posting_text) > 200 THEN 'posting_text:length' END,
  CASE WHEN scenario_id IS NULL THEN 'scenario_id:null'
       WHEN length(scenario_id) > 10 THEN 'scenario_id:length' END,
  CASE WHEN fiscal_year IS NULL THEN 'fiscal_year:null' END,
  CASE WHEN period IS NULL THEN 'period:null' END)"""

JOURNAL_INGEST_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, nullif({_REASON}, '') AS reason FROM journal)
SELECT document_no, posting_date, account_id, costcenter_id, amount, debit_credit, posting_text,
       scenario_id, fiscal_year, period, loaded_at, source_file,
       CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM r"""

QUARANTINE_SUMMARY_SQL = f"""
WITH r AS (SELECT *, nullif({_REASON}, '') AS reason FROM journal)
SELECT source_file, reason, CAST(count(*) AS BIGINT) AS lines, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM r WHERE reason IS NOT NULL GROUP BY source_file, reason"""

DUPLICATE_DELIVERIES_SQL = """
SELECT document_no, posting_date, account_id, costcenter_id, amount, debit_credit, posting_text,
       scenario_id, fiscal_year, period, loaded_at, source_file, CAST(count(*) AS BIGINT) AS copies
FROM journal
GROUP BY ALL HAVING count(*) >= 2"""

PHASE_BUDGET_SQL = """
SELECT d.account_id, d.area, g.fiscal_year, CAST(c.month AS SMALLINT) AS period,
       CAST(round_even(d.base_thousands * 1000 * g.growth * c.factor, 2) AS DECIMAL(18,2))
       AS amount
FROM plan_drivers d
JOIN (SELECT DISTINCT * FROM plan_growth) g ON true
JOIN (SELECT DISTINCT * FROM season_curves) c ON c.curve = d.curve"""

SPLIT_TO_COST_CENTERS_SQL = "WITH p AS (" + PHASE_BUDGET_SQL + """)
SELECT p.account_id, p.fiscal_year, p.period, w.costcenter_id,
       CAST(round_even(p.amount * w.weight, 2) AS DECIMAL(18,2)) AS amount
FROM p JOIN (SELECT DISTINCT * FROM area_weights) w ON w.area = p.area"""

DERIVE_SCENARIO_SQL = "WITH " + CLEAN_LINES + """,
mf AS (SELECT fiscal_year, period, max(factor) AS m FROM scenario_factors
       WHERE scenario_id = 'Forecast' AND account_id IS NULL GROUP BY ALL),
af AS (SELECT fiscal_year, period, account_id, max(factor) AS a FROM scenario_factors
       WHERE scenario_id = 'Forecast' AND account_id IS NOT NULL GROUP BY ALL)
SELECT c.document_no, c.posting_date, c.account_id, c.costcenter_id,
       CAST(round_even(c.amount * coalesce(af.a, 1) * coalesce(mf.m, 1), 2) AS DECIMAL(18,2))
       AS amount, c.debit_credit, c.posting_text, 'Forecast' AS scenario_id, c.fiscal_year,
       c.period, c.loaded_at, c.source_file
FROM clean c
LEFT JOIN mf ON c.fiscal_year = mf.fiscal_year AND c.period = mf.period
LEFT JOIN af ON c.fiscal_year = af.fiscal_year AND c.period = af.period
            AND c.account_id = af.account_id
WHERE c.scenario_id = 'Plan'"""

BUDGET_BUILD_SQL = """
WITH p AS (
  SELECT d.account_id, d.area, g.fiscal_year, c.month,
         round_even(d.base_thousands * 1000 * g.growth * c.factor, 2) AS month_amount
  FROM plan_drivers d
  JOIN (SELECT DISTINCT * FROM plan_growth) g ON g.fiscal_year BETWEEN 2021 AND 2024
  JOIN (SELECT DISTINCT * FROM season_curves) c ON c.curve = d.curve),
s AS (
  SELECT p.*, w.costcenter_id,
         CAST(round_even(p.month_amount * w.weight, 2) AS DECIMAL(18,2)) AS amount
  FROM p JOIN (SELECT DISTINCT * FROM area_weights) w ON w.area = p.area),
n AS (SELECT account_id, min(account_name) AS account_name FROM accounts GROUP BY account_id)
SELECT 'BLG-' || CAST(fiscal_year AS VARCHAR) || '-' ||
       lpad(CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY month, s.account_id,
            costcenter_id) AS VARCHAR), 5, '0') AS document_no,
       last_day(make_date(fiscal_year, month, 1)) AS posting_date, s.account_id, costcenter_id,
       amount, CASE WHEN s.account_id LIKE '4%' THEN 'H' ELSE 'S' END AS debit_credit,
       coalesce(n.account_name, s.account_id) || ' ' ||
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober',
        'November','Dezember'][month] || ' ' || CAST(fiscal_year AS VARCHAR) AS posting_text,
       'Plan' AS scenario_id, CAST(fiscal_year AS SMALLINT) AS fiscal_year,
       CAST(month AS SMALLINT) AS period
FROM s LEFT JOIN n ON s.account_id = n.account_id"""

DATA_FRESHNESS_SQL = BASE + """,
d AS (SELECT max(full_date) FILTER (WHERE scenario_id = 'Ist') AS as_of_date FROM pl)
SELECT as_of_date,
       CASE WHEN as_of_date IS NOT NULL THEN 'Datenstand: ' || strftime(as_of_date, '%d') || '. '
            || ['Januar','Februar','März','April','Mai','Juni','Juli','August','September',
                'Oktober','November','Dezember'][month(as_of_date)]
            || ' ' || strftime(as_of_date, '%Y') END AS as_of_label
FROM d"""

_YTD_COLS = [("actual", ""), ("budget", ""), ("rev", REV), ("rev_bud", REV), ("gross", GROSS),
             ("gross_bud", GROSS), ("opex", OPEX), ("opex_bud", OPEX), ("pers", PERS),
             ("pers_bud", PERS), ("other", OTHER), ("other_bud", OTHER)]


_GRID_COLS = _YTD_COLS + [("cogs", COGS), ("cogs_bud", COGS)]


def _measures() -> str:
    return ", ".join(
        f"{_bud(p) if name.endswith('bud') or name == 'budget' else _act(p)} AS {name}"
        for name, p in _GRID_COLS)


def _ytd(by: str) -> str:
    part = f"PARTITION BY {by + ', ' if by else ''}year ORDER BY month"
    return ", ".join(f"{_m(f'sum({n}) OVER ({part})')} AS {n}_ytd" for n, _ in _YTD_COLS)


COMPANY_GRID = BASE + "," + MONTHS + f""",
agg AS (SELECT year, month, {_measures()} FROM pl GROUP BY year, month),
grid AS (SELECT months.year, months.month, agg.* EXCLUDE (year, month)
         FROM months LEFT JOIN agg USING (year, month)),
y AS (SELECT *, {_ytd('')} FROM grid)"""

YEAR_TO_DATE_SQL = BASE + "," + MONTHS + f""",
agg AS (SELECT area, year, month, {_measures()} FROM pl GROUP BY area, year, month),
grid AS (SELECT a.area, months.year, months.month, agg.* EXCLUDE (area, year, month)
         FROM (SELECT DISTINCT area FROM pl) a CROSS JOIN months
         LEFT JOIN agg ON agg.area = a.area AND agg.year = months.year
                      AND agg.month = months.month),
y AS (SELECT *, {_ytd('area')} FROM grid)
SELECT area, year, month, {', '.join(n + '_ytd' for n, _ in _YTD_COLS)} FROM y"""

PLAN_VARIANCE_YTD_SQL = COMPANY_GRID + f"""
SELECT year, month,
  {_m(_sub('actual_ytd', 'budget_ytd'))} AS var_ytd,
  {_rel(_sub('actual_ytd', 'budget_ytd'), 'budget_ytd')} AS var_ytd_pct,
  {_m(_sub('rev_ytd', 'rev_bud_ytd'))} AS rev_var_ytd,
  {_rel(_sub('rev_ytd', 'rev_bud_ytd'), 'rev_bud_ytd')} AS rev_var_ytd_pct,
  {_m("CASE WHEN gross_ytd IS NULL THEN NULL ELSE " + _sub('gross_ytd', 'gross_bud_ytd') + " END")}
    AS gross_var_ytd,
  {_rel("CASE WHEN gross_ytd IS NULL THEN NULL ELSE " + _sub('gross_ytd', 'gross_bud_ytd') + " END",
        'gross_bud_ytd')} AS gross_var_ytd_pct,
  {_m(_sub('opex_ytd', 'opex_bud_ytd'))} AS opex_var_ytd,
  {_rel(_sub('opex_ytd', 'opex_bud_ytd'), 'opex_bud_ytd')} AS opex_var_ytd_pct
FROM y"""

PY = "lag({x}, 12) OVER (ORDER BY year, month)"

MARGINS_SQL = COMPANY_GRID + f""",
r AS (SELECT *, {_rel('actual_ytd', 'rev_ytd')} AS ebit_margin_ytd,
             {_rel('gross_ytd', 'rev_ytd')} AS gross_margin_ytd FROM y)
SELECT year, month, {_rel('actual', 'rev')} AS ebit_margin,
       CASE WHEN actual IS NULL THEN NULL ELSE {_rel('budget', 'rev_bud')} END AS ebit_margin_bud,
       ebit_margin_ytd, {_rel('budget_ytd', 'rev_bud_ytd')} AS ebit_margin_bud_ytd,
       {PY.format(x='ebit_margin_ytd')} AS ebit_margin_py_ytd, gross_margin_ytd,
       {_rel('gross_bud_ytd', 'rev_bud_ytd')} AS gross_margin_bud_ytd,
       {PY.format(x='gross_margin_ytd')} AS gross_margin_py_ytd
FROM r"""

COST_RATIOS_SQL = COMPANY_GRID + f""",
r AS (SELECT *, {_rel('abs(opex_ytd)', 'rev_ytd')} AS opex_ratio_ytd FROM y)
SELECT year, month, opex_ratio_ytd, {_rel('abs(opex_bud_ytd)', 'rev_bud_ytd')} AS opex_ratio_bud_ytd,
       {PY.format(x='opex_ratio_ytd')} AS opex_ratio_py_ytd,
       {_rel('abs(pers_ytd)', 'rev_ytd')} AS pers_ratio_ytd,
       {_rel('abs(pers_bud_ytd)', 'rev_bud_ytd')} AS pers_ratio_bud_ytd,
       {_rel('abs(other_ytd)', 'rev_ytd')} AS other_ratio_ytd
FROM r"""

BREAK_EVEN_SQL = COMPANY_GRID + f""",
b AS (SELECT *, {_div('abs(opex_ytd)', _rel('gross_ytd', 'rev_ytd'))} AS break_even_ytd,
             {_div('abs(opex_bud_ytd)', _rel('gross_bud_ytd', 'rev_bud_ytd'))} AS break_even_bud_ytd
      FROM y)
SELECT year, month, break_even_ytd, break_even_bud_ytd,
       {_div(_sub('CAST(rev_ytd AS DOUBLE)', 'break_even_ytd'), 'rev_ytd')} AS safety_ytd,
       {_div(_sub('CAST(rev_bud_ytd AS DOUBLE)', 'break_even_bud_ytd'), 'rev_bud_ytd')}
         AS safety_bud_ytd
FROM b"""

REVENUE_USE_SQL = "WITH c AS (" + PL_CASCADE_SQL + f""")
SELECT year, month, {_rel('abs(cogs)', 'rev')} AS cogs_share, {_rel('abs(opex)', 'rev')}
       AS opex_share, {_rel('ebit', 'rev')} AS ebit_share FROM c"""

PRIOR_YEAR_COMPARISON_SQL = COMPANY_GRID + f""",
p AS (SELECT *, {PY.format(x='actual')} AS ebit_py, {PY.format(x='rev')} AS rev_py,
             {PY.format(x='cogs')} AS cogs_py, {PY.format(x='gross')} AS gross_py,
             {PY.format(x='opex')} AS opex_py FROM y)
SELECT year, month, {_m('ebit_py')} AS actual_py,
       {_m("CASE WHEN actual IS NULL THEN NULL ELSE " + _sub('actual', 'ebit_py') + " END")} AS var_py,
       {_rel("CASE WHEN actual IS NULL THEN NULL ELSE " + _sub('actual', 'ebit_py') + " END",
             'ebit_py')} AS var_py_pct,
       {_rel(_sub('actual', 'ebit_py'), 'ebit_py')} AS ebit_growth,
       {_m('rev_py')} AS rev_py, {_rel(_sub('rev', 'rev_py'), 'rev_py')} AS rev_growth,
       {_m('cogs_py')} AS cogs_py, {_rel(_sub('cogs', 'cogs_py'), 'cogs_py')} AS cogs_growth,
       {_m('gross_py')} AS gross_py, {_rel(_sub('gross', 'gross_py'), 'gross_py')} AS gross_growth,
       {_m('opex_py')} AS opex_py, {_rel(_sub('opex', 'opex_py'), 'opex_py')} AS opex_growth
FROM p"""

PRIOR_YEAR_YTD_SQL = COMPANY_GRID + f""",
p AS (SELECT *, {PY.format(x='rev_ytd')} AS rev_py_ytd, {PY.format(x='gross_ytd')} AS gross_py_ytd,
             {PY.format(x='actual_ytd')} AS actual_py_ytd FROM y)
SELECT year, month, rev_py_ytd, {_rel(_sub('rev_ytd', 'rev_py_ytd'), 'rev_py_ytd')} AS rev_growth_ytd,
       gross_py_ytd, {_rel(_sub('gross_ytd', 'gross_py_ytd'), 'gross_py_ytd')} AS gross_growth_ytd,
       actual_py_ytd, {_rel(_sub('actual_ytd', 'actual_py_ytd'), 'actual_py_ytd')}
       AS ebit_growth_ytd
FROM p"""

ANNUAL_REVENUE_GROWTH_SQL = BASE + f""",
yrs AS (SELECT CAST(i AS SMALLINT) AS year FROM range(2021, 2025) t(i)),
fy AS (SELECT year, {_act(REV)} AS rev_fy, {_bud(REV)} AS rev_bud_fy FROM pl GROUP BY year),
g AS (SELECT yrs.year, rev_fy, rev_bud_fy,
             lag(rev_fy) OVER (ORDER BY yrs.year) AS rev_fy_py,
             lag(rev_bud_fy) OVER (ORDER BY yrs.year) AS rev_bud_fy_py
      FROM yrs LEFT JOIN fy USING (year)),
h AS (SELECT *, CASE WHEN rev_fy_py IS NULL THEN NULL ELSE {_sub('rev_fy', 'rev_fy_py')} END
               AS rev_yoy,
             CASE WHEN rev_bud_fy_py IS NULL THEN NULL ELSE {_sub('rev_bud_fy', 'rev_bud_fy_py')} END
               AS rev_bud_yoy FROM g)
SELECT year, rev_fy, {_m('rev_fy_py')} AS rev_fy_py, {_m('rev_yoy')} AS rev_yoy,
       {_rel('rev_yoy', 'rev_fy_py')} AS rev_yoy_pct, rev_bud_fy, {_m('rev_bud_fy_py')}
       AS rev_bud_fy_py, {_m('rev_bud_yoy')} AS rev_bud_yoy,
       {_rel('rev_bud_yoy', 'rev_bud_fy_py')} AS rev_bud_yoy_pct,
       {_m('rev_yoy - rev_bud_yoy')} AS rev_yoy_gap,
       {_rel('rev_yoy - rev_bud_yoy', 'rev_bud_yoy')} AS rev_yoy_gap_pct
FROM h"""

PL_BRIDGE_SQL = BASE + f""",
l AS (SELECT year, pl_line, pl_sort, {_act()} AS value FROM pl WHERE scenario_id = 'Ist'
      GROUP BY year, pl_line, pl_sort),
s AS (SELECT *, {_m('coalesce(sum(value) OVER (PARTITION BY year ORDER BY pl_sort '
                    'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)')} AS step_start
      FROM l)
SELECT year, pl_line AS step, CAST(pl_sort AS SMALLINT) AS step_order, value, step_start,
       {_m('step_start + value')} AS step_end, false AS is_total FROM s
UNION ALL
SELECT year, 'EBIT', CAST(4 AS SMALLINT), {_act()}, {_m('0')}, {_act()}, true
FROM pl WHERE scenario_id = 'Ist' GROUP BY year"""

ORACLES: dict[str, str] = {
    "scenario_totals": SCENARIO_TOTALS_SQL,
    "pl_cascade": PL_CASCADE_SQL,
    "plan_variance": PLAN_VARIANCE_SQL,
    "monthly_pl_summary": MONTHLY_PL_SUMMARY_SQL,
    "full_year_budget": FULL_YEAR_BUDGET_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "margin_class_leverage": MARGIN_CLASS_LEVERAGE_SQL,
    "product_share": PRODUCT_SHARE_SQL,
    "margin_spread": MARGIN_SPREAD_SQL,
    "area_month_outliers": AREA_MONTH_OUTLIERS_SQL,
    "single_cost_owner": SINGLE_COST_OWNER_SQL,
    "dim_account": DIM_ACCOUNT_SQL,
    "dim_cost_center": DIM_COST_CENTER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "allocate_postings": ALLOCATE_POSTINGS_SQL,
    "pl_view": PL_VIEW_SQL,
    "fact_journal": FACT_JOURNAL_SQL,
    "monthly_margins": MONTHLY_MARGINS_SQL,
    "positive_amount_check": POSITIVE_AMOUNT_CHECK_SQL,
    "control_total_reconciliation": CONTROL_TOTAL_RECONCILIATION_SQL,
    "uniqueness_check": UNIQUENESS_CHECK_SQL,
    "journal_ingest_quarantine": JOURNAL_INGEST_QUARANTINE_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "phase_budget": PHASE_BUDGET_SQL,
    "split_to_cost_centers": SPLIT_TO_COST_CENTERS_SQL,
    "derive_scenario": DERIVE_SCENARIO_SQL,
    "budget_build": BUDGET_BUILD_SQL,
    "data_freshness": DATA_FRESHNESS_SQL,
    "year_to_date": YEAR_TO_DATE_SQL,
    "plan_variance_ytd": PLAN_VARIANCE_YTD_SQL,
    "margins": MARGINS_SQL,
    "cost_ratios": COST_RATIOS_SQL,
    "break_even": BREAK_EVEN_SQL,
    "revenue_use": REVENUE_USE_SQL,
    "prior_year_comparison": PRIOR_YEAR_COMPARISON_SQL,
    "prior_year_ytd": PRIOR_YEAR_YTD_SQL,
    "annual_revenue_growth": ANNUAL_REVENUE_GROWTH_SQL,
    "pl_bridge": PL_BRIDGE_SQL,
}


def _dense(by: str, measures: str) -> str:
    """Grid of every slice present in pl times every calendar month, with measures."""
    return f"""
agg AS (SELECT {by}, year, month, {measures} FROM pl GROUP BY {by}, year, month),
grid AS (SELECT s.{by}, months.year, months.month, agg.* EXCLUDE ({by}, year, month)
         FROM (SELECT DISTINCT {by} FROM pl) s CROSS JOIN months
         LEFT JOIN agg ON agg.{by} = s.{by} AND agg.year = months.year
                      AND agg.month = months.month)"""


def _pyb(x: str, by: str) -> str:
    return f"lag({x}, 12) OVER (PARTITION BY {by} ORDER BY year, month)"


def _guard_sub(a: str, b: str) -> str:
    return f"(CASE WHEN ({a}) IS NULL THEN NULL ELSE {_sub(a, b)} END)"


NATURAL_VARIANCE_SQL = BASE + "," + MONTHS + "," + _dense(
    "pl_line", f"{_act()} AS actual, {_bud()} AS budget") + f""",
ms AS (SELECT pl_line, max(sign) AS max_sign FROM dim_account GROUP BY pl_line),
v AS (SELECT g.*, ms.max_sign, {_m(_pyb('actual', 'g.pl_line'))} AS actual_py FROM grid g
      LEFT JOIN ms ON ms.pl_line = g.pl_line),
w AS (SELECT *, {_guard_sub('actual', 'budget')} AS var,
             {_guard_sub('actual', 'actual_py')} AS var_py FROM v),
n AS (SELECT *, CASE WHEN max_sign = -1 THEN -1 ELSE 1 END AS f FROM w)
SELECT pl_line, year, month, actual, budget, actual_py, {_m('f * var')} AS var_nat,
       f * {_rel('var', 'budget')} AS var_pct_nat, {_m('f * var_py')} AS var_py_nat,
       {_rel('f * var_py', 'actual_py')} AS var_py_pct_nat
FROM n"""

CONTRIBUTION_MARGIN_SQL = BASE + "," + MONTHS + "," + _dense(
    "product_id", f"{_act(VAR)} AS cm, {_bud(VAR)} AS cm_bud, {_act(REV)} AS rev, "
                  f"{_bud(REV)} AS rev_bud") + f""",
r AS (SELECT *, {_rel('cm', 'rev')} AS cm_rate, {_rel('cm_bud', 'rev_bud')} AS cm_rate_bud
      FROM grid),
p AS (SELECT *, {_pyb('cm_rate', 'product_id')} AS cm_rate_py FROM r)
SELECT product_id, year, month, cm, cm_bud, rev, rev_bud, cm_rate, cm_rate_bud,
       {_sub('cm_rate', 'cm_rate_bud')} * 100 AS cm_rate_var_pp, cm_rate_py,
       {_sub('cm_rate', 'cm_rate_py')} * 100 AS cm_rate_var_py_pp
FROM p"""

COST_MIX_SQL = BASE + "," + MONTHS + "," + _dense(
    "area", f"{_act(OPEX)} AS opex, {_act(PERS)} AS pers, {_act(OTHER)} AS other") + f""",
y AS (SELECT *, sum(opex) OVER (PARTITION BY area, year ORDER BY month) AS opex_ytd,
             sum(pers) OVER (PARTITION BY area, year ORDER BY month) AS pers_ytd,
             sum(other) OVER (PARTITION BY area, year ORDER BY month) AS other_ytd FROM grid),
r AS (SELECT *, {_rel('abs(pers_ytd)', 'opex_ytd')} AS pers_mix_ytd,
             {_rel('abs(other_ytd)', 'opex_ytd')} AS other_mix_ytd FROM y)
SELECT area, year, month, {_m('abs(pers_ytd)')} AS pers_ytd_abs,
       {_m('abs(other_ytd)')} AS other_ytd_abs, {_m('abs(opex_ytd)')} AS opex_ytd_abs,
       pers_mix_ytd, other_mix_ytd, {_pyb('pers_mix_ytd', 'area')} AS pers_mix_py_ytd,
       {_pyb('other_mix_ytd', 'area')} AS other_mix_py_ytd
FROM r"""

ACCOUNT_OUTLIERS_SQL = BASE + "," + MONTHS + "," + _dense(
    "account_name", f"{_act()} AS actual, {_bud()} AS budget") + f""",
y AS (SELECT *, sum(actual) OVER (PARTITION BY account_name, year ORDER BY month) AS a_ytd,
             sum(budget) OVER (PARTITION BY account_name, year ORDER BY month) AS b_ytd FROM grid),
c AS (SELECT year, month,
             count(*) FILTER (WHERE abs({_rel(_sub('a_ytd', 'b_ytd'), 'b_ytd')}) > 0.025) AS n
      FROM y GROUP BY year, month)
SELECT months.year, months.month, CAST(coalesce(c.n, 0) AS BIGINT) AS accounts_outside,
       (SELECT CAST(count(DISTINCT account_name) AS BIGINT) FROM accounts) AS accounts_total
FROM months LEFT JOIN c USING (year, month)"""

KPI_GRID = COMPANY_GRID + f""",
k AS (SELECT *, {_guard_sub('actual', 'budget')} AS var,
             {_sub('actual_ytd', 'budget_ytd')} AS var_ytd,
             {_sub('rev_ytd', 'rev_bud_ytd')} AS rev_var_ytd,
             {_guard_sub('gross_ytd', 'gross_bud_ytd')} AS gross_var_ytd,
             {_sub('opex_ytd', 'opex_bud_ytd')} AS opex_var_ytd,
             {_sub(_rel('actual_ytd', 'rev_ytd'), _rel('budget_ytd', 'rev_bud_ytd'))} AS d_em,
             {_sub(_rel('gross_ytd', 'rev_ytd'), _rel('gross_bud_ytd', 'rev_bud_ytd'))} AS d_gm,
             {_sub(_rel('abs(opex_ytd)', 'rev_ytd'), _rel('abs(opex_bud_ytd)', 'rev_bud_ytd'))}
               AS d_or,
             {_div('abs(opex_ytd)', _rel('gross_ytd', 'rev_ytd'))} AS be,
             {_div('abs(opex_bud_ytd)', _rel('gross_bud_ytd', 'rev_bud_ytd'))} AS be_bud
      FROM y),
kk AS (SELECT *, {_sub(_div(_sub('CAST(rev_ytd AS DOUBLE)', 'be'), 'rev_ytd'),
                       _div(_sub('CAST(rev_bud_ytd AS DOUBLE)', 'be_bud'), 'rev_bud_ytd'))} AS d_sf
       FROM k)"""


def _status(d: str) -> str:
    return (f"(CASE WHEN ({d}) > 0 THEN 'favourable' WHEN ({d}) < 0 THEN 'unfavourable' "
            "ELSE 'neutral' END)")


KPI_STATUS_SQL = KPI_GRID + f"""
SELECT year, month, {_status('rev_var_ytd')} AS rev_status, {_status('var_ytd')} AS ebit_status,
       {_status('gross_var_ytd')} AS gross_status, {_status('opex_var_ytd')} AS opex_status,
       {_status('d_em')} AS ebit_margin_status, {_status('d_gm')} AS gross_margin_status,
       {_status('-d_or')} AS opex_ratio_status, {_status('d_sf')} AS safety_status,
       CASE WHEN var IS NULL OR var >= 0 THEN 'favourable' ELSE 'unfavourable' END AS var_status
FROM kk"""

OVERVIEW_REPORT_SQL = COMPANY_GRID + f""",
f AS (SELECT year, sum(rev) AS rev_fy FROM grid GROUP BY year),
o AS (SELECT y.*, {_pyb('actual', '1')} AS actual_py, f.rev_fy,
             lag(f.rev_fy, 12) OVER (ORDER BY y.year, y.month) AS rev_fy_py
      FROM y JOIN f USING (year))
SELECT year, month, rev, rev_bud, gross, actual AS ebit, budget AS ebit_bud,
       {_m(_guard_sub('actual', 'budget'))} AS var,
       {_rel(_guard_sub('actual', 'budget'), 'budget')} AS var_pct,
       {_m(_sub('actual_ytd', 'budget_ytd'))} AS var_ytd,
       {_rel(_sub('actual_ytd', 'budget_ytd'), 'budget_ytd')} AS var_ytd_pct,
       {_rel(_sub('rev_ytd', 'rev_bud_ytd'), 'rev_bud_ytd')} AS rev_var_ytd_pct,
       {_rel('actual', 'rev')} AS ebit_margin, {_rel('actual_ytd', 'rev_ytd')} AS ebit_margin_ytd,
       {_rel('budget_ytd', 'rev_bud_ytd')} AS ebit_margin_bud_ytd, {_m('actual_py')} AS actual_py,
       {_rel(_guard_sub('actual', 'actual_py'), 'actual_py')} AS var_py_pct,
       {_rel("CASE WHEN rev_fy_py IS NULL THEN NULL ELSE " + _sub('rev_fy', 'rev_fy_py') + " END",
             'rev_fy_py')} AS rev_yoy_pct
FROM o"""

PERIOD_PL_SUMMARY_SQL = COMPANY_GRID + f""",
q AS (SELECT year, CAST((month - 1) // 3 + 1 AS SMALLINT) AS quarter,
             {_m('sum(rev)')} AS rev, {_m('sum(rev_bud)')} AS rev_bud, {_m('sum(gross)')} AS gross,
             {_m('sum(opex)')} AS opex, {_m('sum(actual)')} AS ebit,
             {_m('sum(budget)')} AS ebit_bud, {_m('arg_max(actual_ytd, month)')} AS ebit_ytd,
             {_m('arg_max(budget_ytd, month)')} AS ebit_bud_ytd
      FROM y GROUP BY year, quarter),
p AS (SELECT q.*, prev.ebit AS actual_py FROM q LEFT JOIN q prev
      ON prev.year = q.year - 1 AND prev.quarter = q.quarter)
SELECT year, quarter, rev, rev_bud, gross, opex, ebit, ebit_bud, ebit_ytd, ebit_bud_ytd,
       {_m(_sub('ebit_ytd', 'ebit_bud_ytd'))} AS var_ytd,
       {_rel(_sub('ebit_ytd', 'ebit_bud_ytd'), 'ebit_bud_ytd')} AS var_ytd_pct,
       {_rel('ebit', 'rev')} AS ebit_margin, actual_py,
       {_rel(_sub('ebit', 'actual_py'), 'actual_py')} AS ebit_growth
FROM p"""

VARIANCE_BRIDGE_SQL = BASE + f""",
t AS (SELECT year, {_bud()} AS b, {_act()} AS a FROM pl GROUP BY year),
l AS (SELECT year, pl_line, pl_sort, {_m(_sub(_act(), _bud()))} AS value FROM pl
      GROUP BY year, pl_line, pl_sort),
r AS (SELECT l.*, coalesce(t.b, 0) + sum(coalesce(value, 0)) OVER (PARTITION BY l.year ORDER BY pl_sort)
             AS step_end FROM l JOIN t USING (year))
SELECT year, 'Budget EBIT' AS step, CAST(0 AS SMALLINT) AS step_order, b AS value,
       {_m('0')} AS step_start, b AS step_end FROM t
UNION ALL
SELECT year, pl_line, CAST(pl_sort AS SMALLINT), value,
       {_m('step_end - coalesce(value, 0)')}, {_m('step_end')} FROM r
UNION ALL
SELECT year, 'Ist EBIT', CAST(9 AS SMALLINT), a, {_m('0')}, a FROM t"""

COST_CENTER_REPORT_SQL = BASE + f""",
g AS (SELECT year, area, costcenter_name,
             CASE WHEN grouping(area, costcenter_name) = 0 THEN 'costcenter'
                  WHEN grouping(area, costcenter_name) = 1 THEN 'area' ELSE 'total' END AS level,
             {_act()} AS opex, {_bud()} AS opex_bud, {_act(PERS)} AS pers,
             CASE WHEN min(cost_owner_id) = max(cost_owner_id) THEN min(cost_owner_id) END
               AS cost_owner
      FROM pl WHERE {OPEX}
      GROUP BY GROUPING SETS ((year, area, costcenter_name), (year, area), (year)))
SELECT year, level, area, costcenter_name, opex, opex_bud,
       {_m(_guard_sub('opex', 'opex_bud'))} AS opex_var,
       {_rel(_guard_sub('opex', 'opex_bud'), 'opex_bud')} AS opex_var_pct,
       {_rel('abs(pers)', 'opex')} AS pers_mix, cost_owner
FROM g"""

PRODUCT_MARGIN_REPORT_SQL = BASE + f""",
g AS (SELECT year, product_id, {_act(REV)} AS rev, {_bud(REV)} AS rev_bud, {_act(VAR)} AS cm,
             {_bud(VAR)} AS cm_bud FROM pl GROUP BY year, product_id),
r AS (SELECT *, {_rel('cm', 'rev')} AS cm_rate, {_rel('cm_bud', 'rev_bud')} AS cm_rate_bud,
             {_div('cm', 'sum(cm) OVER (PARTITION BY year)')} AS cm_share FROM g),
lc AS (SELECT year, margin_class, {_act(VAR)} AS ccm, {_act(REV)} AS crev FROM pl
       WHERE scenario_id = 'Ist' GROUP BY year, margin_class),
lv AS (SELECT year, margin_class,
              {_div(_div('ccm', 'sum(ccm) OVER (PARTITION BY year)'),
                    _div('crev', 'sum(crev) OVER (PARTITION BY year)'))} AS leverage FROM lc),
p AS (SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS k, * FROM products)
SELECT r.year, r.product_id, p.product_name, p.margin_class, r.rev, r.cm, r.cm_bud, r.cm_rate,
       r.cm_rate_bud, prev.cm_rate AS cm_rate_py, r.cm_share, lv.leverage
FROM r LEFT JOIN r prev ON prev.year = r.year - 1 AND prev.product_id = r.product_id
LEFT JOIN p ON p.product_id = r.product_id
LEFT JOIN lv ON lv.year = r.year AND lv.margin_class = p.margin_class"""

VARIANCE_HEATMAP_SQL = BASE + f""",
m AS (SELECT account_id, account_name, sign, month, {_act()} AS actual, {_bud()} AS budget
      FROM pl WHERE year = 2024 GROUP BY account_id, account_name, sign, month),
v AS (SELECT *, CAST({_guard_sub('actual', 'budget')} AS DOUBLE)
             * CASE WHEN sign = -1 THEN -1 ELSE 1 END AS v FROM m)
SELECT account_id, account_name,
       {', '.join(f"max(v) FILTER (WHERE month = {i}) AS m{i:02d}" for i in range(1, 13))}
FROM v GROUP BY account_id, account_name"""

REFERENCE_CHECK_SQL = "WITH " + ",".join([CLEAN_LINES, ALLOCATED]) + """,
f AS (
  SELECT 'account' AS dimension, account_id AS value, amount FROM alloc
  WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL
  SELECT 'costcenter', costcenter_id, amount FROM alloc
  WHERE costcenter_id NOT IN (SELECT costcenter_id FROM cost_centers
                              WHERE costcenter_id IS NOT NULL)
  UNION ALL
  SELECT 'product', product_id, amount FROM alloc
  WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'scenario', scenario_id, amount FROM alloc WHERE scenario_id NOT IN ('Plan', 'Ist')
  UNION ALL
  SELECT 'date', strftime(posting_date, '%Y-%m-%d'), amount FROM alloc
  WHERE posting_date NOT BETWEEN DATE '2021-01-01' AND DATE '2024-12-31')
SELECT dimension, value, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(amount) AS DECIMAL(38,6)) AS amount
FROM f GROUP BY dimension, value"""

PL_AS_OF_LOAD_SQL = BASE + f""",
c AS (SELECT year, month,
             {_m("sum(CASE WHEN scenario_id = 'Ist' AND loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN signed_amount END)")} AS ebit_then,
             {_act()} AS ebit_now FROM pl GROUP BY year, month),
l AS (SELECT CAST(year(posting_date) AS SMALLINT) AS year,
             CAST(month(posting_date) AS SMALLINT) AS month, count(*) AS n
      FROM clean c
      WHERE loaded_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' AND scenario_id IN ('Plan', 'Ist')
        AND posting_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
        AND account_id IN (SELECT account_id FROM accounts)
        AND costcenter_id IN (SELECT costcenter_id FROM cost_centers)
        AND (EXISTS (SELECT 1 FROM rules r JOIN products p ON p.product_id = r.product_id
                     WHERE r.account_id = c.account_id)
             OR (NOT EXISTS (SELECT 1 FROM rules r WHERE r.account_id = c.account_id)
                 AND EXISTS (SELECT 1 FROM products WHERE product_id = 'PRD-900')))
      GROUP BY ALL)
SELECT c.year, c.month, ebit_then, ebit_now, {_m(_sub('ebit_now', 'ebit_then'))} AS change,
       CAST(coalesce(l.n, 0) AS BIGINT) AS late_lines
FROM c LEFT JOIN l USING (year, month)
WHERE (ebit_then IS NOT NULL OR ebit_now IS NOT NULL) AND {_sub('ebit_now', 'ebit_then')} <> 0"""

JOURNAL_STREAM_LEDGER_SQL = BASE + """
SELECT scenario_id, year, month, account_id, costcenter_id,
       CAST(sum(signed_amount) AS DECIMAL(38,6)) AS total, CAST(count(*) AS BIGINT) AS fact_rows
FROM pl GROUP BY scenario_id, year, month, account_id, costcenter_id"""

_COLUMN_RULES = {
    "journal": [("document_no", 20), ("posting_date", None), ("account_id", 4),
                ("costcenter_id", 10), ("amount", None), ("debit_credit", 1),
                ("posting_text", 200), ("scenario_id", 10), ("fiscal_year", None),
                ("period", None)],
    "accounts": [("account_id", 4), ("account_name", 100), ("account_kind", 20)],
    "cost_centers": [("costcenter_id", 10), ("costcenter_name", 100), ("area", 50),
                     ("cost_owner_id", 10)],
    "products": [("product_id", 10), ("product_name", 100), ("product_type", 20),
                 ("margin_class", 20)],
}

COLUMN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST({f'count(*) FILTER (WHERE length({c}) > {n})' if n else '0'} AS BIGINT) AS too_long, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AND "
    f"{f'count(*) FILTER (WHERE length({c}) > {n})' if n else '0'} = 0 AS passed FROM {t}"
    for t, cols in _COLUMN_RULES.items() for c, n in cols)

STRUCTURE_CHECK_SQL = "WITH " + CLEAN_LINES + """,
c AS (SELECT count(*) AS r, count(DISTINCT account_id) AS a, count(DISTINCT costcenter_id) AS k,
             count(DISTINCT posting_date) AS d FROM clean)
SELECT 'rows' AS "check", CAST(r AS DOUBLE) AS actual, 4824.0 AS expected, 0.0 AS tolerance,
       r = 4824 AS passed FROM c
UNION ALL SELECT 'accounts', a, 21.0, 0.0, a = 21 FROM c
UNION ALL SELECT 'cost_centers', k, 14.0, 0.0, k = 14 FROM c
UNION ALL SELECT 'dates', d, 36.0, 0.0, d = 36 FROM c"""

MARGIN_CHECK_SQL = "WITH mm AS (" + MONTHLY_MARGINS_SQL + """)
SELECT 'below_floor' AS "check",
       CAST(count(*) FILTER (WHERE margin < 0.02 - 0.00001) AS DOUBLE) AS actual, 0.0 AS expected,
       0.0 AS tolerance, count(*) FILTER (WHERE margin < 0.02 - 0.00001) = 0 AS passed FROM mm
UNION ALL
SELECT 'margin_' || CAST(t.fiscal_year AS VARCHAR) || '-' || lpad(CAST(t.period AS VARCHAR), 2, '0'),
       mm.margin, CAST(t.target_margin AS DOUBLE), 0.00001,
       coalesce(abs(mm.margin - CAST(t.target_margin AS DOUBLE)) <= 0.00001, false)
FROM (SELECT DISTINCT * FROM margin_targets) t
LEFT JOIN mm ON mm.fiscal_year = t.fiscal_year AND mm.period = t.period"""

FULL_LOAD_SQL = BASE + """
SELECT 'raw_journal' AS table_name, CAST((SELECT count(*) FROM clean) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_date', CAST(DATE '2024-12-31' - DATE '2021-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_account', (SELECT count(*) FROM accounts)
UNION ALL SELECT 'dim_costcenter', (SELECT count(*) FROM cost_centers)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
UNION ALL SELECT 'dim_scenario', 2
UNION ALL SELECT 'dim_cost_type', 2
UNION ALL SELECT 'fact_journal', (SELECT count(*) FROM pl)"""

ORACLES.update({
    "natural_variance": NATURAL_VARIANCE_SQL,
    "contribution_margin": CONTRIBUTION_MARGIN_SQL,
    "cost_mix": COST_MIX_SQL,
    "account_outliers": ACCOUNT_OUTLIERS_SQL,
    "kpi_status": KPI_STATUS_SQL,
    "overview_report": OVERVIEW_REPORT_SQL,
    "period_pl_summary": PERIOD_PL_SUMMARY_SQL,
    "variance_bridge": VARIANCE_BRIDGE_SQL,
    "cost_center_report": COST_CENTER_REPORT_SQL,
    "product_margin_report": PRODUCT_MARGIN_REPORT_SQL,
    "variance_heatmap": VARIANCE_HEATMAP_SQL,
    "reference_check": REFERENCE_CHECK_SQL,
    "pl_as_of_load": PL_AS_OF_LOAD_SQL,
    "journal_stream_ledger": JOURNAL_STREAM_LEDGER_SQL,
    "column_check": COLUMN_CHECK_SQL,
    "structure_check": STRUCTURE_CHECK_SQL,
    "margin_check": MARGIN_CHECK_SQL,
    "full_load": FULL_LOAD_SQL,
})

_JOURNAL_OUT = ("document_no, posting_date, account_id, costcenter_id, {amount} AS amount, "
                "debit_credit, posting_text, scenario_id, fiscal_year, period, loaded_at, "
                "source_file")


def _rescaled(months: str, one_minus_int: str, scale: int) -> str:
    """Journal with actual credit lines of ``months`` scaled by cost / (one_minus x rev).

    The new amount is the exact quotient in cents, rounded half to even with
    integer arithmetic.
    """
    new = """CAST((CASE WHEN 2 * rm > dd OR (2 * rm = dd AND q % 2 = 1) THEN q + 1 ELSE q END)
                 * sg AS DECIMAL(38,0)) / 100"""
    return "WITH " + CLEAN_LINES + f""",
flags AS (SELECT fiscal_year, period,
                 sum(CASE WHEN debit_credit = 'H' THEN amount END) AS rev,
                 sum(CASE WHEN debit_credit = 'S' THEN amount END) AS cost
          FROM clean WHERE scenario_id = 'Ist' GROUP BY fiscal_year, period),
hit AS ({months}),
j AS (SELECT c.*, hit.rev, hit.cost, hit.om,
             abs(CAST(c.amount * 100 AS HUGEINT) * CAST(hit.cost * 100 AS HUGEINT)
                 * CAST({10 ** scale} AS HUGEINT)) AS nn,
             abs(CAST(hit.om AS HUGEINT) * CAST(hit.rev * 100 AS HUGEINT)) AS dd,
             CASE WHEN (c.amount * hit.cost < 0) <> (hit.rev < 0) THEN -1 ELSE 1 END AS sg
      FROM clean c LEFT JOIN hit ON c.fiscal_year = hit.fiscal_year AND c.period = hit.period),
k AS (SELECT *, nn // dd AS q, nn - (nn // dd) * dd AS rm FROM j)
SELECT {_JOURNAL_OUT.format(amount=f'''CAST(CASE WHEN om IS NOT NULL AND scenario_id = 'Ist'
         AND debit_credit = 'H' THEN {new} ELSE amount END AS DECIMAL(18,2))''')}
FROM k"""


APPLY_MARGIN_FLOOR_SQL = _rescaled(
    "SELECT fiscal_year, period, rev, cost, 98 AS om FROM flags "
    "WHERE rev - cost < rev * 0.02 AND rev <> 0", "98", 2)

APPLY_TARGET_MARGINS_SQL = _rescaled(
    "SELECT f.fiscal_year, f.period, rev, cost, "
    "CAST((1 - t.target_margin) * 10000 AS INTEGER) AS om FROM flags f "
    "JOIN (SELECT DISTINCT * FROM margin_targets) t "
    "ON f.fiscal_year = t.fiscal_year AND f.period = t.period WHERE rev <> 0", "om", 4)

RUN_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (STRUCTURE_CHECK_SQL, POSITIVE_AMOUNT_CHECK_SQL,
                                      MARGIN_CHECK_SQL, CONTROL_TOTAL_RECONCILIATION_SQL))

ORACLES.update({
    "apply_margin_floor": APPLY_MARGIN_FLOOR_SQL,
    "apply_target_margins": APPLY_TARGET_MARGINS_SQL,
    "run_checks": RUN_CHECKS_SQL,
})


def _pct1(x: str) -> str:
    return (f"(CASE WHEN ({x}) IS NULL THEN '' ELSE CAST(CAST(round(CAST(({x}) * 100 AS "
            f"DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END)")


def _pp2(d: str) -> str:
    return (f"(CASE WHEN ({d}) IS NULL THEN '' ELSE CAST(CAST(round(CAST(abs({d}) * 100 AS "
            f"DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) || ' pp' END)")


def _arrow(d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN '▲ ' ELSE '▼ ' END)"


KPI_LABELS_SQL = KPI_GRID + f"""
SELECT kk.year, kk.month,
       {_arrow('rev_var_ytd')} || {_pct1('abs(' + _rel('rev_var_ytd', 'rev_bud_ytd') + ')')}
         AS rev_label,
       {_arrow('var_ytd')} || {_pct1('abs(' + _rel('var_ytd', 'budget_ytd') + ')')} AS ebit_label,
       {_arrow('gross_var_ytd')} || {_pct1('abs(' + _rel('gross_var_ytd', 'gross_bud_ytd') + ')')}
         AS gross_label,
       (CASE WHEN opex_var_ytd > 0 THEN '▼ ' ELSE '▲ ' END)
         || {_pct1('abs(' + _rel('opex_var_ytd', 'opex_bud_ytd') + ')')} AS opex_label,
       {_arrow('d_em')} || {_pp2('d_em')} AS ebit_margin_label,
       {_arrow('d_gm')} || {_pp2('d_gm')} AS gross_margin_label,
       {_arrow('d_sf')} || {_pp2('d_sf')} AS safety_label,
       {_arrow('d_or')} || {_pp2('d_or')} AS opex_ratio_label,
       CAST(ao.accounts_outside AS VARCHAR) || ' von ' || CAST(ao.accounts_total AS VARCHAR)
         AS accounts_label
FROM kk LEFT JOIN ({ACCOUNT_OUTLIERS_SQL}) ao ON ao.year = kk.year AND ao.month = kk.month"""

ORACLES["kpi_labels"] = KPI_LABELS_SQL


COST_CENTER_YTD_SQL = BASE + "," + MONTHS + f""",
cc AS (SELECT DISTINCT area, costcenter_id, costcenter_name, cost_owner_id FROM pl WHERE {OPEX}),
agg AS (SELECT costcenter_id, year, month, {_act(OPEX)} AS opex, {_bud(OPEX)} AS opex_bud,
               {_act(OPEX + ' AND ' + PERS)} AS pers
        FROM pl WHERE {OPEX} GROUP BY costcenter_id, year, month),
grid AS (SELECT cc.*, months.year, months.month, agg.opex, agg.opex_bud, agg.pers
         FROM cc CROSS JOIN months
         LEFT JOIN agg ON agg.costcenter_id = cc.costcenter_id AND agg.year = months.year
                      AND agg.month = months.month),
y AS (SELECT *, {_m('sum(opex) OVER (PARTITION BY costcenter_id, year ORDER BY month)')} AS opex_ytd,
             {_m('sum(opex_bud) OVER (PARTITION BY costcenter_id, year ORDER BY month)')}
               AS opex_bud_ytd,
             sum(pers) OVER (PARTITION BY costcenter_id, year ORDER BY month) AS pers_ytd
      FROM grid)
SELECT area, costcenter_id, costcenter_name, cost_owner_id, year, month, opex_ytd, opex_bud_ytd,
       {_m('-' + _sub('opex_ytd', 'opex_bud_ytd'))} AS var_ytd_nat,
       -{_rel(_sub('opex_ytd', 'opex_bud_ytd'), 'opex_bud_ytd')} AS var_ytd_pct_nat,
       {_rel('abs(pers_ytd)', 'opex_ytd')} AS pers_mix_ytd
FROM y"""

ORACLES["cost_center_ytd"] = COST_CENTER_YTD_SQL

_LEVEL = ("CASE grouping(pl_line, account_category, account_name) WHEN 0 THEN 'account' "
          "WHEN 1 THEN 'category' WHEN 3 THEN 'line' END")
_SETS = ("GROUPING SETS ((pl_line, account_category, account_name), (pl_line, account_category), "
         "(pl_line))")

PL_STATEMENT_SQL = BASE + f""",
g AS (SELECT year, pl_line, account_category, account_name, {_LEVEL} AS level,
             {_act()} AS actual, {_bud()} AS budget
      FROM pl GROUP BY year, {_SETS}),
s AS (SELECT pl_line, account_category, account_name, {_LEVEL} AS level, max(sign) AS max_sign
      FROM dim_account GROUP BY {_SETS}),
j AS (SELECT g.*, s.max_sign, prev.actual AS actual_py, cat.actual AS cat_actual
      FROM g
      LEFT JOIN s ON s.level = g.level AND s.pl_line = g.pl_line
           AND s.account_category IS NOT DISTINCT FROM g.account_category
           AND s.account_name IS NOT DISTINCT FROM g.account_name
      LEFT JOIN g prev ON prev.year = g.year - 1 AND prev.level = g.level
           AND prev.pl_line = g.pl_line
           AND prev.account_category IS NOT DISTINCT FROM g.account_category
           AND prev.account_name IS NOT DISTINCT FROM g.account_name
      LEFT JOIN g cat ON cat.level = 'category' AND cat.year = g.year
           AND cat.pl_line = g.pl_line AND cat.account_category = g.account_category),
v AS (SELECT *, {_guard_sub('actual', 'budget')} AS var,
             CASE WHEN max_sign = -1 THEN -1 ELSE 1 END AS f FROM j)
SELECT year, level, pl_line, account_category, account_name, actual, budget,
       {_m('actual_py')} AS actual_py, {_m('var')} AS var, {_rel('var', 'budget')} AS var_pct,
       {_m('f * var')} AS var_nat, f * {_rel('var', 'budget')} AS var_pct_nat,
       CASE WHEN level = 'account' THEN {_div('abs(actual)', 'abs(cat_actual)')} END
         AS category_share
FROM v"""

MART_INCREMENTAL_REFRESH_SQL = BASE + """,
late AS (SELECT DISTINCT year, month FROM pl
         WHERE loaded_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'),
counts AS (SELECT year, month,
                  count(*) FILTER (WHERE loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
                    AS rows_before,
                  count(*) AS rows_after
           FROM pl GROUP BY year, month)
SELECT late.year, late.month, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_after AS BIGINT) AS rows_after
FROM late JOIN counts USING (year, month)"""

ORACLES["pl_statement"] = PL_STATEMENT_SQL
ORACLES["mart_incremental_refresh"] = MART_INCREMENTAL_REFRESH_SQL


def _over(sql: str, lines_sql: str) -> str:
    """``sql`` with its clean journal lines replaced by the rows of ``lines_sql``."""
    assert CLEAN_LINES in sql
    return sql.replace(CLEAN_LINES, f"\nclean AS ({lines_sql})")


# The journal after the margin floor, then after the target margins.
ADJUSTED_JOURNAL_SQL = _over(APPLY_TARGET_MARGINS_SQL, APPLY_MARGIN_FLOOR_SQL)

LEDGER_ADJUST_AND_VERIFY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_over(q, ADJUSTED_JOURNAL_SQL)})"
    for q in (STRUCTURE_CHECK_SQL, POSITIVE_AMOUNT_CHECK_SQL, MARGIN_CHECK_SQL,
              CONTROL_TOTAL_RECONCILIATION_SQL))

ORACLES["ledger_adjust_and_verify"] = LEDGER_ADJUST_AND_VERIFY_SQL

_FORECAST_LINES = f"SELECT * REPLACE ('Plan' AS scenario_id) FROM ({DERIVE_SCENARIO_SQL})"

YEAR_END_FORECAST_SQL = BASE + f""",
fc AS ({_over(BASE, _FORECAST_LINES)} SELECT * FROM pl),
m AS (SELECT year, month, unnest([pl_line, 'EBIT']) AS line, scenario_id, signed_amount FROM pl
      UNION ALL
      SELECT year, month, unnest([pl_line, 'EBIT']), 'Forecast', signed_amount FROM fc),
g AS (SELECT y.year, c.closed_month, l.line
      FROM range(2021, 2025) y(year), range(1, 13) c(closed_month),
           (VALUES ('Umsatz'), ('COGS'), ('OpEx'), ('EBIT')) l(line)),
s AS (SELECT g.year, closed_month, g.line,
             sum(signed_amount) FILTER (scenario_id = 'Ist' AND month <= closed_month) AS a,
             sum(signed_amount) FILTER (scenario_id = 'Forecast' AND month > closed_month) AS f,
             sum(signed_amount) FILTER (scenario_id = 'Plan') AS b,
             sum(signed_amount) FILTER (scenario_id = 'Ist') AS t
      FROM g LEFT JOIN m ON g.year = m.year AND g.line = m.line GROUP BY ALL),
p AS (SELECT *, {_sub("a", "-f")} AS p FROM s)
SELECT CAST(year AS SMALLINT) AS year, CAST(closed_month AS SMALLINT) AS closed_month, line,
       {_m("a")} AS actual_ytd, {_m("f")} AS forecast_rest, {_m("p")} AS projection,
       {_m("b")} AS budget_fy, {_m(_sub("p", "b"))} AS var_fy, {_m("t")} AS actual_fy,
       {_m(_sub("p", "t"))} AS error, {_rel(_sub("p", "t"), "t")} AS error_pct
FROM p"""

# The clean journal with the plan of 2025 in place of any that was delivered.
_PLANNED_LINES = f"""WITH {CLEAN_LINES}
SELECT * FROM clean WHERE NOT (scenario_id = 'Plan' AND year(posting_date) = 2025)
UNION ALL BY NAME
SELECT * FROM ({BUDGET_BUILD_SQL.replace("BETWEEN 2021 AND 2024", "= 2025")})"""

PLANNING_ROUND_SQL = _over(BASE, _PLANNED_LINES).replace("2024-12-31", "2025-12-31") + f""",
a AS (SELECT account_id, account_name, pl_line,
             sum(signed_amount) FILTER (year = 2025) AS plan,
             sum(signed_amount) FILTER (year = 2024 AND scenario_id = 'Plan') AS b,
             sum(signed_amount) FILTER (year = 2024 AND scenario_id = 'Ist') AS t
      FROM pl WHERE year = 2024 OR (year = 2025 AND scenario_id = 'Plan') GROUP BY ALL)
SELECT account_id, account_name, pl_line, {_m("plan")} AS plan, {_m("b")} AS budget_before,
       {_m("t")} AS actual_before, {_rel(_sub("plan", "b"), "b")} AS growth_on_budget,
       {_rel(_sub("plan", "t"), "t")} AS growth_on_actual
FROM a"""

ORACLES["year_end_forecast"] = YEAR_END_FORECAST_SQL
ORACLES["planning_round"] = PLANNING_ROUND_SQL

STORED_PL_TOTALS_SQL = BASE + """
SELECT year, month, scenario_id, account_id, costcenter_id, product_id, pl_line, account_category, area,
       margin_class, cost_type_id, CAST(sum(signed_amount) AS DECIMAL(38,6)) AS total, count(*) AS fact_rows
FROM pl GROUP BY ALL"""

UNUSUAL_POSTINGS_SQL = "WITH " + CLEAN_LINES + """,
lines AS (SELECT * FROM clean WHERE scenario_id = 'Ist' AND amount > 0),
quartiles AS (
  SELECT account_id, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(amount AS DOUBLE), 0.5) AS usual, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
  FROM lines GROUP BY account_id)
SELECT lines.*, usual, amount / usual AS times_usual
FROM lines JOIN quartiles USING (account_id)
WHERE amount > q3 * (q3 / q1) ** 2 OR amount < q1 / (q3 / q1) ** 2"""

LATE_POSTING_ESTIMATE_SQL = BASE + """,
lines AS (
  SELECT pl_line, year, month, signed_amount, loaded_at < TIMESTAMP '2024-07-01' AS known,
         (2024 - year) * 12 + 6 - month AS age,
         greatest((year(loaded_at) - year) * 12 + month(loaded_at) - month, 0) AS delay
  FROM pl WHERE scenario_id = 'Ist'),
ages AS (SELECT d FROM range(0, 41) t(d)),
growth AS (
  SELECT pl_line, d,
         coalesce(CAST(sum(signed_amount) FILTER (delay <= d + 1) AS DOUBLE)
                  / nullif(CAST(sum(signed_amount) FILTER (delay <= d) AS DOUBLE), 0), 1) AS growth
  FROM lines JOIN ages ON age > d WHERE known GROUP BY pl_line, d),
months AS (
  SELECT year, month, pl_line, age, CAST(sum(signed_amount) FILTER (known) AS DECIMAL(38,6)) AS booked,
         CAST(sum(signed_amount) AS DECIMAL(38,6)) AS actual
  FROM lines WHERE age >= 1 GROUP BY ALL HAVING bool_or(known)),
raised AS (
  SELECT m.*, booked * coalesce((SELECT product(growth) FROM growth g WHERE g.pl_line = m.pl_line AND g.d >= m.age), 1) AS expected
  FROM months m)
SELECT year, month, pl_line, booked, expected, CAST(booked AS DOUBLE) / nullif(expected, 0) AS completeness, actual
FROM raised"""

ORACLES |= {
    "stored_pl_totals": STORED_PL_TOTALS_SQL,
    "unusual_postings": UNUSUAL_POSTINGS_SQL,
    "late_posting_estimate": LATE_POSTING_ESTIMATE_SQL,
}
