"""Reference SQL of the reports, for checking them with an independent engine.

Each constant is one DuckDB query over the input tables registered as views under their own
names (``plan_forecast``, ``product_catalog`` and so on), and states what the report of the
same name in ``demandscore.reports`` returns.  The shared pieces are written once as common
table expressions and combined per report.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _norm(x: str) -> str:
    return f"upper({_trim(x)})"


def _alias(x: str) -> str:
    return f"CASE WHEN {_norm(x)} = 'DIVISION' THEN 'D200' ELSE {_norm(x)} END"


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) + 0.0 END"


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


PLAN = f"""
plan AS (
  SELECT bu, location, geography, product, month,
         {_nan('forecast_dollars')} AS forecast_dollars, {_nan('forecast_quantity')} AS forecast_quantity,
         {_nan('budget_dollars')} AS budget_dollars, {_nan('budget_quantity')} AS budget_quantity
  FROM plan_forecast)"""

BRIDGE = f"""
cat AS (
  SELECT group_key,
         CASE WHEN bu_code = 'Division' THEN 'D200' ELSE bu_code END AS bu_code,
         CASE WHEN bu_code = 'Division' THEN 'D200' ELSE bu_name END AS bu_name,
         sku_list, prod_fam, manager, lower({_trim('units')}) AS units
  FROM product_catalog),
pieces AS (
  SELECT *, unnest(CASE WHEN sku_list IS NULL THEN [NULL::VARCHAR] ELSE string_split(sku_list, '|') END) AS piece
  FROM cat),
bridge0 AS (
  SELECT group_key, bu_code, bu_name, prod_fam, manager, units, {_trim('piece')} AS sku,
         {_norm('bu_code')} AS bu_key, {_norm('group_key')} AS group_norm
  FROM pieces),
bridge AS (
  SELECT group_key, bu_code, bu_name, prod_fam, manager, units, sku, upper(sku) AS sku_key, bu_key, group_norm
  FROM bridge0
  UNION ALL
  SELECT group_key, bu_code, bu_name, prod_fam, manager, units, sku, 'TOTAL CASEWORK', bu_key, group_norm
  FROM bridge0 WHERE bu_key = 'D200' AND group_norm IN ('ARTISAN CASEWORK', 'SYNTHESIS CASEWORK'))"""


def _plan_keyed(alias_plan_bu: bool = False) -> str:
    bu_key = _alias("bu") if alias_plan_bu else _norm("bu")
    return f"""
plan_keyed AS (
  SELECT *, CASE WHEN bu_key = 'D200' AND sku_key = 'TOTAL CASEWORK' THEN
              CASE {_norm('location')} WHEN 'LOC1020' THEN 'ARTISAN CASEWORK'
                                       WHEN 'LOC1080' THEN 'SYNTHESIS CASEWORK' END END AS route
  FROM (SELECT *, {_norm('product')} AS sku_key, {bu_key} AS bu_key FROM plan
        WHERE month IS NOT NULL AND upper(geography) = 'AMERICAS') p)"""


DETAIL = """
detail AS (
  SELECT p.bu, p.product, p.month, b.group_key, b.bu_code, b.bu_name, b.prod_fam, b.manager, b.units,
         CASE WHEN b.units = 'quantity' THEN coalesce(p.forecast_quantity, 0.0)
              ELSE coalesce(p.forecast_dollars, 0.0) END AS marketing_fcast
  FROM plan_keyed p JOIN bridge b ON p.sku_key = b.sku_key AND p.bu_key = b.bu_key
  WHERE p.route IS NULL OR p.route = b.group_norm)"""

ROLLUP = """
rollup AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, group_key, bu_code, bu_name, prod_fam, manager, units,
         sum(marketing_fcast) AS marketing_fcast
  FROM detail GROUP BY ALL)"""

CURRENT = """
cur AS (
  SELECT product, bu, month, actuals, bookings, source_file, load_batch_id, load_dtm FROM (
    SELECT *, row_number() OVER (PARTITION BY product, bu, month ORDER BY load_dtm DESC, load_batch_id DESC,
           actuals DESC NULLS LAST, bookings DESC NULLS LAST, source_file DESC) AS rn
    FROM actuals_load WHERE product IS NOT NULL AND bu IS NOT NULL AND month IS NOT NULL) q
  WHERE rn = 1)"""

ACT = f"""
act AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, {_norm('product')} AS product_key,
         {_alias('bu')} AS bu_key, coalesce(sum(actuals), 0.0) AS actuals
  FROM cur GROUP BY ALL)"""

MODEL = f"""
mk AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, {_norm('product')} AS product_key,
         {_alias('bu')} AS bu_key, {_norm('model_type')} AS model_type,
         coalesce({_nan('forecast_value')}, 0.0) AS value, coalesce(recommended_model, false) AS rec, run_id
  FROM model_forecast WHERE month IS NOT NULL AND product IS NOT NULL AND bu IS NOT NULL),
pref AS (
  SELECT month, product_key, bu_key,
         CASE WHEN count(*) FILTER (WHERE model_type = 'BLEND') > 0 THEN sum(value) FILTER (WHERE model_type = 'BLEND')
              ELSE sum(value) FILTER (WHERE rec) END AS stats_fcast,
         CASE WHEN count(*) FILTER (WHERE model_type = 'BLEND') > 0 THEN 'blend' ELSE 'recommended' END AS source
  FROM mk GROUP BY month, product_key, bu_key
  HAVING count(*) FILTER (WHERE model_type = 'BLEND') > 0 OR count(*) FILTER (WHERE rec) > 0)"""

FACT_BODY = f"""
fact AS (
  SELECT r.month, r.group_key AS product, r.bu_code, r.bu_name, r.prod_fam, r.manager, r.units,
         coalesce(a.actuals, 0.0) AS actuals, coalesce(s.stats_fcast, 0.0) AS stats_fcast,
         coalesce(r.marketing_fcast, 0.0) AS marketing_fcast,
         abs(coalesce(a.actuals, 0.0) - coalesce(s.stats_fcast, 0.0)) AS stats_abs_error,
         abs(coalesce(a.actuals, 0.0) - coalesce(r.marketing_fcast, 0.0)) AS marketing_abs_error
  FROM rollup r
  LEFT JOIN act a ON a.month = r.month AND a.product_key = {_norm('r.group_key')} AND a.bu_key = {_norm('r.bu_code')}
  LEFT JOIN pref s ON s.month = r.month AND s.product_key = {_norm('r.group_key')} AND s.bu_key = {_norm('r.bu_code')}),
rep AS (SELECT * FROM fact WHERE units IN ('quantity', 'dollars'))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


FACT_CTES = _with(PLAN, BRIDGE, _plan_keyed(), DETAIL, ROLLUP, CURRENT, ACT, MODEL, FACT_BODY)
SUMS = ("sum(actuals) AS A, sum(stats_fcast) AS S, sum(marketing_fcast) AS M, "
        "sum(stats_abs_error) AS ES, sum(marketing_abs_error) AS EM")

SKU_BRIDGE = _with(BRIDGE) + """
SELECT group_key, bu_code, bu_name, prod_fam, manager, units, sku, sku_key, bu_key FROM bridge"""

CURRENT_ACTUALS = _with(CURRENT) + "\nSELECT * FROM cur"

ACTUALS_ROLLUP = _with(CURRENT, ACT) + "\nSELECT * FROM act WHERE product_key IS NOT NULL AND bu_key IS NOT NULL"

MODEL_PREFERENCE = _with(MODEL) + "\nSELECT * FROM pref"

MAPPED_PLAN_DETAIL = _with(PLAN, BRIDGE, _plan_keyed(), DETAIL) + "\nSELECT * FROM detail"

SKIPPED_PLAN_ROWS = _with(PLAN, BRIDGE, _plan_keyed()) + """
SELECT bu, product, month, 'Not in product catalog master' AS reason FROM plan_keyed p
WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.sku_key = p.sku_key AND b.bu_key = p.bu_key)"""

PLAN_ROLLUP = _with(PLAN, BRIDGE, _plan_keyed(), DETAIL, ROLLUP) + "\nSELECT * FROM rollup"

ACCURACY_FACT = FACT_CTES + "\nSELECT * FROM fact"

ACCURACY_FACT_PLAN_ALIAS = _with(PLAN, BRIDGE, _plan_keyed(True), DETAIL, ROLLUP, CURRENT, ACT, MODEL,
                                 FACT_BODY) + "\nSELECT * FROM fact"

CATALOG_WITH_BU_NAMES = """
SELECT p.product_code AS group_key, p.bu_code, coalesce(b.bu_name, p.bu_code) AS bu_name,
       p.sku_list, p.prod_fam, p.manager, p.units
FROM dim_product p LEFT JOIN dim_bu b ON b.bu_code = p.bu_code"""

TOTALS_DASHBOARD = FACT_CTES + f""",
g AS (SELECT month, units, 'BU' AS scope, bu_code, bu_name, {SUMS} FROM rep GROUP BY month, units, bu_code, bu_name
      UNION ALL
      SELECT month, units, 'Total', 'ALL', 'Total', {SUMS} FROM rep GROUP BY month, units)
SELECT month, units, scope, bu_code, bu_name, 'accuracy_ratio' AS metric,
       {_ratio('A', 'S')} AS stats_model, {_ratio('A', 'M')} AS marketing FROM g
UNION ALL
SELECT month, units, scope, bu_code, bu_name, 'wape', {_ratio('ES', 'A')}, {_ratio('EM', 'A')} FROM g"""

FAMILY_ACCURACY_DASHBOARD = FACT_CTES + f"""
SELECT month, units, bu_code, bu_name, prod_fam, {_ratio('sum(actuals)', 'sum(stats_fcast)')} AS stats_model,
       {_ratio('sum(actuals)', 'sum(marketing_fcast)')} AS marketing
FROM rep GROUP BY month, units, bu_code, bu_name, prod_fam"""

FAMILY_WAPE_DASHBOARD = FACT_CTES + f"""
SELECT month, units, bu_code, bu_name, prod_fam, {_ratio('sum(stats_abs_error)', 'sum(actuals)')} AS stats_model,
       {_ratio('sum(marketing_abs_error)', 'sum(actuals)')} AS marketing
FROM rep GROUP BY month, units, bu_code, bu_name, prod_fam"""

MANAGER_DASHBOARD = FACT_CTES + f""",
g AS (SELECT month, units, bu_code, bu_name, manager, {SUMS} FROM rep GROUP BY month, units, bu_code, bu_name, manager)
SELECT month, units, bu_code, bu_name, manager, 'accuracy_ratio' AS metric,
       {_ratio('A', 'S')} AS stats_model, {_ratio('A', 'M')} AS marketing FROM g
UNION ALL
SELECT month, units, bu_code, bu_name, manager, 'wape', {_ratio('ES', 'A')}, {_ratio('EM', 'A')} FROM g"""

PRODUCT_DASHBOARD = FACT_CTES + f"""
SELECT month, units, bu_code, bu_name, product, manager,
       {_ratio('sum(actuals)', 'sum(stats_fcast)')} AS stats_model,
       {_ratio('sum(actuals)', 'sum(marketing_fcast)')} AS marketing
FROM rep GROUP BY month, units, bu_code, bu_name, product, manager"""


def _winner(s: str, m: str, closest: bool) -> str:
    ds, dm = (f"abs({s} - 1)", f"abs({m} - 1)") if closest else (s, m)
    return (f"CASE WHEN {s} IS NULL OR {m} IS NULL THEN NULL WHEN {ds} = {dm} THEN 'Tie' "
            f"WHEN {ds} < {dm} THEN 'Stats Model' ELSE 'Marketing' END")


def _rank(w: str) -> str:
    return f"CAST(CASE {w} WHEN 'Stats Model' THEN 0 WHEN 'Marketing' THEN 1 ELSE 2 END AS INTEGER)"


TOTALS_RANKED = f"""
WITH t AS ({TOTALS_DASHBOARD}),
l AS (SELECT *, CASE WHEN metric = 'accuracy_ratio' THEN {_winner('stats_model', 'marketing', True)}
                     ELSE {_winner('stats_model', 'marketing', False)} END AS winner,
             CAST(CASE WHEN scope = 'Total' THEN 0 WHEN bu_code = 'D100' THEN 1 WHEN bu_code = 'D200' THEN 2
                       WHEN bu_code = 'D300' THEN 3 ELSE 99 END AS INTEGER) AS section FROM t)
SELECT month, units, scope, bu_code, bu_name, metric, stats_model, marketing, winner, {_rank('winner')} AS winner_rank,
       section,
       CAST(row_number() OVER (PARTITION BY month ORDER BY section, bu_code NULLS LAST,
            CASE WHEN units = 'quantity' THEN 0 ELSE 1 END, CASE WHEN metric = 'accuracy_ratio' THEN 0 ELSE 1 END,
            bu_name NULLS LAST) AS INTEGER) AS position,
       metric = 'wape' AS hidden
FROM l"""


def _ranked(base: str, label: str, closest: bool, order: str, where: str) -> str:
    return f"""
WITH d AS ({base}),
l AS (SELECT *, {_winner('stats_model', 'marketing', closest)} AS winner FROM d WHERE {where})
SELECT month, units, bu_code, bu_name, {label}, stats_model, marketing, winner, {_rank('winner')} AS winner_rank,
       CAST(row_number() OVER (PARTITION BY month, bu_code, bu_name, units
            ORDER BY {_rank('winner')}, {order}) AS INTEGER) AS position
FROM l"""


FAMILY_RANKED = _ranked(FAMILY_ACCURACY_DASHBOARD, "prod_fam", True, f"lower({_trim('prod_fam')}), prod_fam",
                        "prod_fam IS NOT NULL")
FAMILY_WAPE_RANKED = _ranked(FAMILY_WAPE_DASHBOARD, "prod_fam", False, "prod_fam", "prod_fam IS NOT NULL")
MANAGER_RANKED = _ranked(MANAGER_DASHBOARD, "manager", True, "manager",
                         "metric = 'accuracy_ratio' AND manager IS NOT NULL")


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {_trim(c)} = '')"


PRODUCT_RANKED = f"""
WITH d AS ({PRODUCT_DASHBOARD}),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, units, bu_code, bu_name, product
                                                  ORDER BY manager NULLS LAST) AS k
                       FROM d WHERE product IS NOT NULL) q WHERE k = 1),
l AS (SELECT *, {_winner('stats_model', 'marketing', True)} AS winner FROM one)
SELECT month, units, bu_code, bu_name, product, manager, stats_model, marketing, winner,
       {_rank('winner')} AS winner_rank,
       ({_blank('product')} OR {_blank('manager')} OR stats_model IS NULL OR marketing IS NULL
        OR (stats_model = 0 AND marketing = 0)) AS hidden,
       CAST(row_number() OVER (PARTITION BY month, bu_code, bu_name, units ORDER BY {_rank('winner')},
            CASE WHEN {_blank('manager')} THEN 'ZZZZZZ' ELSE {_trim('manager')} END,
            CASE WHEN {_blank('product')} THEN 'ZZZZZZ' ELSE {_trim('product')} END, product) AS INTEGER) AS position
FROM l"""

# Window: from the first to the last plan month, anchored at the last.
WINDOW = """
bounds AS (SELECT CAST(date_trunc('month', min(month)) AS DATE) AS first_m,
                  CAST(date_trunc('month', max(month)) AS DATE) AS last_m FROM plan_forecast),
win AS (SELECT CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds)"""

COUNTS = """
pc AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, count(*) AS n FROM plan_forecast
       WHERE month IS NOT NULL GROUP BY 1),
mc AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, count(*) AS n FROM model_forecast
       WHERE month IS NOT NULL GROUP BY 1),
ac AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, count(*) AS n FROM cur GROUP BY 1),
counts AS (
  SELECT w.month, CAST(coalesce(pc.n, 0) AS BIGINT) AS marketing_rows, CAST(coalesce(mc.n, 0) AS BIGINT) AS stats_rows,
         CAST(coalesce(ac.n, 0) AS BIGINT) AS actuals_rows,
         coalesce(pc.n, 0) > 0 AND coalesce(mc.n, 0) > 0 AND coalesce(ac.n, 0) > 0 AS complete
  FROM win w LEFT JOIN pc ON pc.month = w.month LEFT JOIN mc ON mc.month = w.month LEFT JOIN ac ON ac.month = w.month)"""

SOURCE_COUNTS = _with(CURRENT, WINDOW, COUNTS) + "\nSELECT * FROM counts"
COMPLETE_MONTHS = _with(CURRENT, WINDOW, COUNTS) + "\nSELECT month FROM counts WHERE complete"

TREND = f"""
tf AS (SELECT * FROM rep WHERE month IN (SELECT month FROM counts WHERE complete)),
lv AS (
  SELECT month, units, 'total' AS view_level, 'ALL' AS bu_code, 'Total' AS bu_name, '' AS prod_fam, '' AS product,
         '' AS manager, {SUMS} FROM tf GROUP BY month, units
  UNION ALL
  SELECT month, units, 'bu', bu_code, bu_name, '', '', '', {SUMS} FROM tf GROUP BY month, units, bu_code, bu_name
  UNION ALL
  SELECT month, units, 'prod_fam', bu_code, bu_name, prod_fam, '', '', {SUMS} FROM tf
  GROUP BY month, units, bu_code, bu_name, prod_fam
  UNION ALL
  SELECT month, units, 'product', bu_code, bu_name, min(prod_fam), product, manager, {SUMS} FROM tf
  GROUP BY month, units, bu_code, bu_name, product, manager),
tl AS (
  SELECT month, units, view_level, bu_code, bu_name, prod_fam, product, manager, 'stats_model' AS model_side,
         'accuracy_ratio' AS metric_name, {_ratio('A', 'S')} AS metric_value, A AS actuals_sum, S AS forecast_sum,
         ES AS abs_error_sum FROM lv
  UNION ALL
  SELECT month, units, view_level, bu_code, bu_name, prod_fam, product, manager, 'marketing', 'accuracy_ratio',
         {_ratio('A', 'M')}, A, M, EM FROM lv)"""

TREND_CTES = FACT_CTES + "," + WINDOW + "," + COUNTS + "," + TREND
TREND_LONG = TREND_CTES + "\nSELECT * FROM tl"


def _view(level: str, keys: str) -> str:
    return TREND_CTES + f""",
v AS (SELECT {keys}, max(metric_value) FILTER (WHERE model_side = 'stats_model') AS stats_model_acc,
             max(metric_value) FILTER (WHERE model_side = 'marketing') AS marketing_acc
      FROM tl WHERE view_level = '{level}' GROUP BY {keys})
SELECT {keys}, stats_model_acc, marketing_acc, stats_model_acc - marketing_acc AS delta_stats_minus_marketing
FROM v WHERE stats_model_acc IS NOT NULL OR marketing_acc IS NOT NULL"""


TREND_TOTALS_VIEW = _view("total", "month, units")
TREND_BU_VIEW = _view("bu", "month, units, bu_code, bu_name")
TREND_FAMILY_VIEW = _view("prod_fam", "month, units, bu_code, bu_name, prod_fam")

TREND_TOP_PRODUCTS = TREND_CTES + """,
tri AS (SELECT DISTINCT units, product, actuals_sum FROM tl
        WHERE view_level = 'product' AND month = (SELECT last_m FROM bounds)),
chosen AS (SELECT DISTINCT units, product FROM (
             SELECT *, row_number() OVER (PARTITION BY units ORDER BY actuals_sum DESC, product NULLS LAST) AS rk
             FROM tri) q WHERE rk <= 10),
hist AS (SELECT t.* FROM tl t WHERE t.view_level = 'product'
         AND EXISTS (SELECT 1 FROM chosen c WHERE c.units = t.units AND c.product IS NOT DISTINCT FROM t.product)),
v AS (SELECT month, units, bu_code, bu_name, prod_fam, product, manager, actuals_sum,
             max(metric_value) FILTER (WHERE model_side = 'stats_model') AS stats_model_acc,
             max(metric_value) FILTER (WHERE model_side = 'marketing') AS marketing_acc
      FROM hist GROUP BY month, units, bu_code, bu_name, prod_fam, product, manager, actuals_sum)
SELECT *, stats_model_acc - marketing_acc AS delta_stats_minus_marketing FROM v
WHERE stats_model_acc IS NOT NULL OR marketing_acc IS NOT NULL"""

ACCURACY_HISTORY = FACT_CTES + f""",
g AS (
  SELECT month, units, 'total' AS level, 'ALL' AS bu_code, 'Total' AS bu_name, NULL AS label, false AS is_null_label,
         {SUMS} FROM rep GROUP BY month, units
  UNION ALL
  SELECT month, units, 'bu', bu_code, bu_name, NULL, false, {SUMS} FROM rep GROUP BY month, units, bu_code, bu_name
  UNION ALL
  SELECT month, units, 'prod_fam', bu_code, bu_name, prod_fam, prod_fam IS NULL, {SUMS} FROM rep
  GROUP BY month, units, bu_code, bu_name, prod_fam
  UNION ALL
  SELECT month, units, 'manager', bu_code, bu_name, manager, manager IS NULL, {SUMS} FROM rep
  GROUP BY month, units, bu_code, bu_name, manager)
SELECT month, units, level, bu_code, bu_name, label, is_null_label, A AS actuals_sum,
       {_ratio('A', 'S')} AS stats_ratio, {_ratio('A', 'M')} AS marketing_ratio,
       {_ratio('ES', 'A')} AS stats_wape, {_ratio('EM', 'A')} AS marketing_wape
FROM g"""

TRAILING_12M_ACCURACY = FACT_CTES + f""",
mo AS (SELECT month, units, bu_code, bu_name, {SUMS} FROM rep GROUP BY month, units, bu_code, bu_name
       UNION ALL SELECT month, units, 'ALL', 'Total', {SUMS} FROM rep GROUP BY month, units),
ends AS (SELECT DISTINCT month AS end_month FROM rep),
w AS (SELECT e.end_month, m.* FROM ends e JOIN mo m
      ON m.month BETWEEN CAST(e.end_month - INTERVAL 11 MONTH AS DATE) AND e.end_month)
SELECT end_month, units, bu_code, bu_name, CAST(count(DISTINCT month) AS INTEGER) AS months_present,
       {_ratio('sum(A)', 'sum(S)')} AS stats_ratio, {_ratio('sum(A)', 'sum(M)')} AS marketing_ratio,
       {_ratio('sum(ES)', 'sum(A)')} AS stats_wape, {_ratio('sum(EM)', 'sum(A)')} AS marketing_wape
FROM w GROUP BY end_month, units, bu_code, bu_name"""

NEGATIVE_FORECASTS = FACT_CTES + """
SELECT month, product, bu_code, bu_name, prod_fam, manager, units, actuals, stats_fcast, marketing_fcast,
       list_filter([CASE WHEN stats_fcast < 0 OR (stats_fcast = 0 AND actuals <> 0) THEN 'stats' END,
                    CASE WHEN marketing_fcast < 0 OR (marketing_fcast = 0 AND actuals <> 0) THEN 'marketing' END],
                   lambda x: x IS NOT NULL) AS side_flags
FROM fact
WHERE stats_fcast < 0 OR marketing_fcast < 0 OR ((stats_fcast = 0 OR marketing_fcast = 0) AND actuals <> 0)"""

UNSCORED_ACTUALS = FACT_CTES + f"""
SELECT a.month, a.product_key, a.bu_key, a.actuals,
       EXISTS (SELECT 1 FROM bridge b WHERE b.group_norm = a.product_key AND b.bu_key = a.bu_key) AS in_catalog
FROM act a
WHERE a.actuals <> 0 AND a.product_key IS NOT NULL AND a.bu_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.month = a.month AND {_norm('f.product')} = a.product_key
                  AND {_norm('f.bu_code')} = a.bu_key)"""

MODEL_TYPE_LEADERBOARD = FACT_CTES + f""",
pt AS (SELECT month, product_key, bu_key, model_type, sum(value) AS F FROM mk GROUP BY ALL),
j AS (SELECT r.month, r.units, r.bu_code, r.bu_name, r.actuals, p.model_type, p.F FROM rep r
      JOIN pt p ON p.month = r.month AND p.product_key = {_norm('r.product')} AND p.bu_key = {_norm('r.bu_code')})
SELECT month, units, bu_code, bu_name, model_type, count(*) AS fact_rows, sum(actuals) AS actuals_sum,
       sum(F) AS forecast_sum, {_ratio('sum(actuals)', 'sum(F)')} AS ratio,
       {_ratio('sum(abs(actuals - F))', 'sum(actuals)')} AS wape
FROM j GROUP BY month, units, bu_code, bu_name, model_type"""

STATS_RUN_CONFLICTS = _with(MODEL) + """,
g AS (SELECT month, product_key, bu_key,
             count(*) FILTER (WHERE model_type = 'BLEND') AS n_pref,
             count(DISTINCT run_id) FILTER (WHERE model_type = 'BLEND') AS pref_runs,
             sum(value) FILTER (WHERE model_type = 'BLEND') AS pref_sum,
             count(*) FILTER (WHERE rec) AS n_rec,
             count(DISTINCT run_id) FILTER (WHERE rec) AS rec_runs,
             sum(value) FILTER (WHERE rec) AS rec_sum
      FROM mk GROUP BY month, product_key, bu_key),
o AS (SELECT month, product_key, bu_key,
             CASE WHEN n_pref > 0 THEN 'blend' ELSE 'recommended' END AS source,
             CAST(CASE WHEN n_pref > 0 THEN pref_runs ELSE rec_runs END AS INTEGER) AS runs,
             CAST(CASE WHEN n_pref > 0 THEN n_pref ELSE n_rec END AS BIGINT) AS counted_rows,
             CASE WHEN n_pref > 0 THEN pref_sum ELSE rec_sum END AS stats_fcast
      FROM g WHERE n_pref > 0 OR n_rec > 0)
SELECT * FROM o WHERE runs > 1 OR (source = 'recommended' AND counted_rows > 1)"""

CATALOG_FANOUT = _with(BRIDGE) + """
SELECT sku_key, bu_key, count(*) AS bridge_rows, list_sort(list_distinct(list(group_key))) AS groups
FROM bridge WHERE sku_key IS NOT NULL AND bu_key IS NOT NULL GROUP BY sku_key, bu_key HAVING count(*) > 1"""

GEOGRAPHY_OUTLIERS = _with(PLAN) + f"""
SELECT month, geography, coalesce(upper({_trim('geography')}) = 'AMERICAS', false) AS padded_only,
       count(*) AS rows, sum(forecast_dollars) AS forecast_dollars
FROM plan WHERE NOT coalesce(upper(geography) = 'AMERICAS', false)
GROUP BY month, geography, padded_only"""

APPROX_DISTINCT_SKUS = f"""
SELECT month, {_norm('bu')} AS bu, count(DISTINCT {_norm('product')}) AS distinct_skus
FROM plan_forecast WHERE product IS NOT NULL AND bu IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2"""


def _dup(name: str, table: str, key: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '<null>')" for k in key)
    cols = ", ".join(key)
    return f"""
SELECT '{name}' AS input_name, {text} AS key_text, month, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) w
GROUP BY {cols}, month HAVING sum(n) > 1"""


DUPLICATE_KEY_REPORT = _with(PLAN) + _dup("plan_forecast", "plan", ["bu", "location", "geography", "product"]) + \
    "\nUNION ALL" + _dup("actuals_load", "actuals_load", ["product", "bu"]) + \
    "\nUNION ALL" + _dup("model_forecast", f"(SELECT product, bu, month, model_type, {_nan('forecast_value')} AS fv, "
                         "recommended_model, run_id FROM model_forecast)", ["product", "bu", "model_type", "run_id"])

MULTI_BU_PRODUCTS = """
SELECT group_key AS product_code, CAST(count(DISTINCT bu_code) AS INTEGER) AS bu_count
FROM product_catalog WHERE group_key IS NOT NULL GROUP BY group_key HAVING count(DISTINCT bu_code) > 1"""

DIM_MISSING_KEYS = """
SELECT DISTINCT c.group_key AS product_code, c.bu_code, c.bu_name, c.sku_list, c.prod_fam AS prod_fam_catalog,
       c.manager AS manager_catalog, c.units AS units_catalog
FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_code = c.group_key AND d.bu_code = c.bu_code)"""

ATTRIBUTE_MISMATCHES = """
SELECT c.group_key AS product_code, c.bu_code, c.sku_list, c.prod_fam AS prod_fam_catalog, d.prod_fam AS prod_fam_dim,
       c.manager AS manager_catalog, d.manager AS manager_dim, c.units AS units_catalog, d.units AS units_dim
FROM (SELECT DISTINCT * FROM product_catalog) c
JOIN dim_product d ON d.product_code = c.group_key AND d.bu_code = c.bu_code
WHERE c.prod_fam IS DISTINCT FROM d.prod_fam OR c.manager IS DISTINCT FROM d.manager
   OR c.units IS DISTINCT FROM d.units"""

TRIAGE = """
nbu AS (SELECT group_key, count(DISTINCT bu_code) AS n_bu FROM product_catalog WHERE group_key IS NOT NULL
        GROUP BY group_key),
triage AS (
  SELECT c.group_key AS product_code, c.bu_code AS bu_code_catalog, d.bu_code AS bu_code_dim,
         c.sku_list AS sku_list_catalog, c.prod_fam AS prod_fam_catalog, c.manager AS manager_catalog,
         c.units AS units_catalog,
         CASE WHEN d.product_code IS NULL THEN 'safe_add'
              WHEN c.bu_code IS NOT DISTINCT FROM d.bu_code AND (c.prod_fam IS DISTINCT FROM d.prod_fam
                   OR c.manager IS DISTINCT FROM d.manager OR c.units IS DISTINCT FROM d.units) THEN 'review'
              WHEN coalesce(n.n_bu, 0) = 1 AND c.bu_code IS DISTINCT FROM d.bu_code THEN 'review'
              WHEN c.bu_code IS DISTINCT FROM d.bu_code AND coalesce(n.n_bu, 0) > 1 THEN 'missing_bu'
              ELSE 'in_sync' END AS action,
         coalesce(n.n_bu, 0) > 1 AS multi_bu
  FROM (SELECT DISTINCT * FROM product_catalog WHERE group_key IS NOT NULL) c
  LEFT JOIN dim_product d ON d.product_code = c.group_key
  LEFT JOIN nbu n ON n.group_key = c.group_key),
approval AS (
  SELECT product_code, CASE WHEN action = 'review' THEN 'update' ELSE 'bu_addition' END AS kind,
         bu_code_catalog AS bu_code, sku_list_catalog AS sku_list, prod_fam_catalog AS prod_fam,
         manager_catalog AS manager, units_catalog AS units
  FROM triage t WHERE action IN ('review', 'missing_bu')
    AND NOT EXISTS (SELECT 1 FROM sync_exclusion e WHERE e.product_code = t.product_code))"""

SYNC_TRIAGE = _with(TRIAGE) + "\nSELECT * FROM triage"
SYNC_APPROVAL = _with(TRIAGE) + "\nSELECT * FROM approval"

SYNC_SUMMARY = _with(TRIAGE) + """
SELECT (SELECT count(*) FROM product_catalog) AS catalog_rows,
       (SELECT count(DISTINCT group_key) FROM product_catalog) AS catalog_codes,
       (SELECT count(*) FROM dim_product) AS dim_rows,
       (SELECT count(DISTINCT product_code) FROM dim_product) AS dim_codes,
       (SELECT count(*) FILTER (WHERE action = 'safe_add') FROM triage) AS safe_add_rows,
       (SELECT count(*) FILTER (WHERE action = 'review') FROM triage) AS review_rows,
       (SELECT count(*) FILTER (WHERE action = 'missing_bu') FROM triage) AS missing_bu_rows,
       (SELECT count(*) FROM nbu WHERE n_bu > 1) AS multi_bu_codes,
       (SELECT count(*) FILTER (WHERE kind = 'update') FROM approval) AS approved_updates,
       (SELECT count(*) FILTER (WHERE kind = 'bu_addition') FROM approval) AS approved_bu_additions,
       (SELECT count(DISTINCT t.product_code) FROM triage t WHERE t.action IN ('review', 'missing_bu')
          AND t.product_code IN (SELECT product_code FROM sync_exclusion)) AS excluded_codes"""

SYNC_APPLY = _with(TRIAGE) + """,
sets AS (SELECT product_code, count(DISTINCT (bu_code, prod_fam, manager, units, sku_list)) AS n_sets,
                min((bu_code, prod_fam, manager, units, sku_list)) AS new
         FROM approval WHERE kind = 'update' GROUP BY product_code)
SELECT d.product_code,
       CASE WHEN s.n_sets = 1 THEN s.new[1] ELSE d.bu_code END AS bu_code,
       CASE WHEN s.n_sets = 1 THEN s.new[2] ELSE d.prod_fam END AS prod_fam,
       CASE WHEN s.n_sets = 1 THEN s.new[3] ELSE d.manager END AS manager,
       CASE WHEN s.n_sets = 1 THEN s.new[4] ELSE d.units END AS units,
       CASE WHEN s.n_sets = 1 THEN s.new[5] ELSE d.sku_list END AS sku_list,
       CASE WHEN s.n_sets = 1 THEN TIMESTAMP '2027-01-01 00:00:00' ELSE d.updated_at END AS updated_at
FROM dim_product d LEFT JOIN sets s ON s.product_code = d.product_code"""

GRID = f"""
gf AS (SELECT source_file, row_num, line, string_split(line, ',') AS f FROM plan_grid),
gfx AS (
  SELECT source_file, row_num, len(f) AS nf,
         nullif({_trim('f[1]')}, '') AS f1, nullif({_trim('f[2]')}, '') AS f2, nullif({_trim('f[3]')}, '') AS f3,
         nullif({_trim('f[4]')}, '') AS f4, nullif({_trim('f[5]')}, '') AS f5, nullif({_trim('f[6]')}, '') AS f6,
         nullif({_trim('f[7]')}, '') AS f7, nullif({_trim('f[8]')}, '') AS f8, nullif({_trim('f[10]')}, '') AS f10,
         nullif({_trim('f[11]')}, '') AS f11
  FROM gf),
gm AS (SELECT *, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                               upper(f6)) AS m FROM gfx),
contract AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE row_num >= 6) AS data_lines,
         CAST(max(nf) FILTER (WHERE row_num >= 6) AS INTEGER) AS max_fields,
         count(*) FILTER (WHERE row_num >= 6 AND m IS NOT NULL) AS month_rows,
         CAST(count(DISTINCT m) FILTER (WHERE row_num >= 6) AS INTEGER) AS month_numbers
  FROM gm GROUP BY source_file),
file_check AS (
  SELECT *, CASE WHEN data_lines = 0 THEN 'too few rows' WHEN coalesce(max_fields, 0) < 11 THEN 'too few columns'
                 WHEN month_rows = 0 THEN 'no month rows' WHEN month_numbers <> 12 THEN 'incomplete months' END AS reason
  FROM contract),
parsed AS (
  SELECT g.source_file, g.row_num, f2 AS bu, f3 AS location, f4 AS geography, f5 AS product,
         make_date(CASE WHEN regexp_extract(upper(f1), 'FY(\\d{{2}})', 1) <> ''
                        THEN CAST(regexp_extract(upper(f1), 'FY(\\d{{2}})', 1) AS INTEGER) + 2000 ELSE 2026 END,
                   m, 1) AS month,
         CASE WHEN regexp_matches(f7, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(f7 AS DOUBLE) END
           AS budget_dollars,
         CASE WHEN regexp_matches(f8, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(f8 AS DOUBLE) END
           AS forecast_dollars,
         CASE WHEN regexp_matches(f10, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(f10 AS DOUBLE) END
           AS budget_quantity,
         CASE WHEN regexp_matches(f11, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(f11 AS DOUBLE) END
           AS forecast_quantity
  FROM gm g JOIN file_check v ON v.source_file = g.source_file AND v.reason IS NULL
  WHERE g.row_num >= 6 AND g.m IS NOT NULL)"""

GRID_CONTRACT = _with(GRID) + """
SELECT source_file, lines, data_lines, max_fields, month_rows, month_numbers, reason IS NULL AS valid, reason
FROM file_check"""

GRID_INGEST = _with(GRID) + "\nSELECT * FROM parsed"

GRID_MONTH_COMPLETENESS = _with(GRID) + """
SELECT bu, location, geography, product, CAST(count(DISTINCT month(month)) AS INTEGER) AS month_count
FROM parsed GROUP BY bu, location, geography, product HAVING count(DISTINCT month(month)) <> 12"""

GRID_PROFILE = _with(GRID) + """
SELECT source_file, count(*) AS rows, list_sort(list_distinct(list(strftime(month, '%Y-%m-%d')))) AS months,
       list_sort(list_distinct(list(bu))) AS bus, list_sort(list_distinct(list(location))) AS locations
FROM parsed GROUP BY source_file"""

PLAN_VS_BUDGET = _with(GRID) + f"""
SELECT month, {_norm('bu')} AS bu, {_norm('product')} AS product, sum(forecast_dollars) AS forecast_dollars,
       sum(budget_dollars) AS budget_dollars, sum(forecast_quantity) AS forecast_quantity,
       sum(budget_quantity) AS budget_quantity, sum(forecast_dollars) - sum(budget_dollars) AS dollar_gap
FROM parsed WHERE upper(geography) = 'AMERICAS' GROUP BY 1, 2, 3"""

LATEST = "(SELECT CAST(date_trunc('month', max(month)) AS DATE) FROM plan_forecast)"

MONTHLY_ACCURACY_REPORT = FACT_CTES + f"\nSELECT * FROM fact WHERE month = {LATEST}"

CATALOG_LOAD = """
SELECT * FROM product_catalog WHERE group_key IS NOT NULL AND bu_code IS NOT NULL AND sku_list IS NOT NULL"""

MODEL_OUTPUT_LOAD = f"""
SELECT product, bu, month, model_type, {_nan('forecast_value')} AS forecast_value, recommended_model, run_id
FROM model_forecast WHERE month IS NOT NULL"""

PLAN_SNAPSHOT_LOAD = _with(GRID) + f"""
SELECT {LATEST} AS snapshot_month, bu, location, geography, product, month, forecast_dollars, forecast_quantity,
       budget_dollars, budget_quantity
FROM parsed"""

STREAM_SOURCE_QUALITY = f"""
WITH k AS (
  SELECT bu, location, geography, product, month, count(*) AS n,
         count(*) FILTER (WHERE upper({_trim('geography')}) IS DISTINCT FROM 'AMERICAS') AS na,
         count(*) FILTER (WHERE forecast_dollars IS NULL OR isnan(forecast_dollars)) AS nn
  FROM plan_forecast GROUP BY ALL)
SELECT month, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE bu IS NULL OR location IS NULL OR product IS NULL OR month IS NULL), 0)
            AS BIGINT) AS key_null_rows,
       CAST(sum(n - 1) AS BIGINT) AS duplicate_rows, CAST(sum(na) AS BIGINT) AS non_americas_rows,
       CAST(sum(nn) AS BIGINT) AS nan_or_null_dollars
FROM k GROUP BY month"""

STREAM_SKIPPED_PLAN_ROWS = _with(PLAN, BRIDGE) + f"""
SELECT bu, product, month, 'Not in product catalog master' AS reason FROM plan p
WHERE upper(geography) = 'AMERICAS'
  AND NOT EXISTS (SELECT 1 FROM bridge b WHERE b.sku_key = {_norm('p.product')} AND b.bu_key = {_norm('p.bu')})"""

FAMILY_WINNER_COUNTS = f"""
WITH r AS (SELECT month, units, bu_code, bu_name, 'accuracy_ratio' AS metric, winner FROM ({FAMILY_RANKED}) a
           UNION ALL
           SELECT month, units, bu_code, bu_name, 'wape', winner FROM ({FAMILY_WAPE_RANKED}) b)
SELECT month, units, bu_code, bu_name, metric,
       CAST(count(*) FILTER (WHERE winner = 'Stats Model') AS INTEGER) AS stats_wins,
       CAST(count(*) FILTER (WHERE winner = 'Marketing') AS INTEGER) AS marketing_wins,
       CAST(count(*) FILTER (WHERE winner = 'Tie') AS INTEGER) AS ties,
       CAST(count(*) FILTER (WHERE winner IS NULL) AS INTEGER) AS undecided
FROM r GROUP BY month, units, bu_code, bu_name, metric"""

WINNER_HISTORY = f"""
WITH v AS (SELECT month, units, 'ALL' AS bu_code, 'Total' AS bu_name, stats_model_acc, marketing_acc
           FROM ({TREND_TOTALS_VIEW}) t
           UNION ALL
           SELECT month, units, bu_code, bu_name, stats_model_acc, marketing_acc FROM ({TREND_BU_VIEW}) b),
w AS (SELECT *, {_winner('stats_model_acc', 'marketing_acc', True)} AS winner FROM v)
SELECT units, bu_code, bu_name,
       CAST(count(*) FILTER (WHERE winner = 'Stats Model') AS INTEGER) AS stats_wins,
       CAST(count(*) FILTER (WHERE winner = 'Marketing') AS INTEGER) AS marketing_wins,
       CAST(count(*) FILTER (WHERE winner = 'Tie') AS INTEGER) AS ties,
       CAST(count(*) FILTER (WHERE winner IS NULL) AS INTEGER) AS undecided,
       CAST(count(*) AS INTEGER) AS months
FROM w GROUP BY units, bu_code, bu_name"""



def _input_checks_sql(source: str, label: str, present: str, null_key: list[str], dup_key: list[str] | None,
                      geography: bool = False) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in null_key)
    dup = f"count(*) - count(DISTINCT ({', '.join(dup_key)}))" if dup_key else "0"
    geo = (f"count(*) FILTER (WHERE upper({_trim('geography')}) IS DISTINCT FROM 'AMERICAS')"
           if geography else "0")

    def check(name, severity, bad, gated=True):
        where = " WHERE n > 0" if gated else ""
        return (f"SELECT '{name}' AS name, '{severity}' AS severity, ({bad}) = 0 AS passed, "
                f"CAST({bad} AS BIGINT) AS bad_rows, "
                f"CAST(json_object('bad_rows', CAST({bad} AS BIGINT), 'rows_checked', n) AS VARCHAR) AS details "
                f"FROM c_{label}{where}")

    parts = [check(present, "critical", "CASE WHEN n > 0 THEN 0 ELSE 1 END", gated=False),
             check(f"{label}_key_nulls", "critical", "nulls")]
    if dup_key:
        parts.append(check(f"{label}_duplicate_keys", "warning", "dups"))
    if geography:
        parts.append(check("marketing_geography_filter_behavior", "warning", "geo"))
    head = (f"c_{label} AS (SELECT CAST(count(*) AS BIGINT) AS n, count(*) FILTER (WHERE {nulls}) AS nulls, "
            f"{dup} AS dups, {geo} AS geo FROM {source})")
    return head, "\nUNION ALL\n".join(parts)


_MONTH_RANGE = (f"month >= {LATEST} AND month < CAST({LATEST} + INTERVAL 1 MONTH AS DATE)")
_DQ_PARTS = [
    _input_checks_sql(f"(SELECT * FROM plan_forecast WHERE {_MONTH_RANGE})", "marketing", "marketing_rows_present",
                      ["bu", "location", "product", "month"], ["bu", "location", "geography", "product", "month"],
                      geography=True),
    _input_checks_sql("product_catalog", "catalog", "catalog_rows_present", ["group_key", "bu_code", "sku_list"],
                      None),
    _input_checks_sql(f"(SELECT * FROM model_forecast WHERE {_MONTH_RANGE})", "stats", "stats_rows_present_for_month",
                      ["product", "bu", "month", "model_type"], ["product", "bu", "month", "model_type", "run_id"]),
    _input_checks_sql(f"(SELECT * FROM cur WHERE {_MONTH_RANGE})", "actuals", "actuals_rows_present_for_month",
                      ["product", "bu", "month"], ["product", "bu", "month"]),
]
DQ_CTES = _with(CURRENT, *[head for head, _ in _DQ_PARTS]) + ",\nchecks AS (" + "\nUNION ALL\n".join(
    body for _, body in _DQ_PARTS) + ")"
DQ_MONTHLY = DQ_CTES + "\nSELECT * FROM checks"
DQ_SUMMARY = DQ_CTES + f"""
SELECT 'monthly' AS run, {LATEST} AS report_month, CAST(count(*) AS INTEGER) AS checks_total,
       CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS checks_failed,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'critical') AS INTEGER) AS critical_failed,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'warning') AS INTEGER) AS warning_failed
FROM checks"""
DQ_GATE = f"""
SELECT 'warn' AS mode, critical_failed, warning_failed, true AS proceed FROM ({DQ_SUMMARY}) s"""

# Report name -> reference SQL.
ERROR_CONTRIBUTORS = f"""
WITH fact AS ({ACCURACY_FACT}),
sides AS (
  SELECT month, units, bu_code, bu_name, 'stats_model' AS model_side, product, stats_abs_error AS e, stats_fcast - actuals AS b
  FROM fact WHERE units IN ('quantity', 'dollars')
  UNION ALL
  SELECT month, units, bu_code, bu_name, 'marketing', product, marketing_abs_error, marketing_fcast - actuals
  FROM fact WHERE units IN ('quantity', 'dollars')),
sums AS (SELECT month, units, bu_code, bu_name, model_side, product, sum(e) AS e, sum(b) AS b FROM sides GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (g ORDER BY round(e, 6) DESC, product ASC NULLS LAST) AS n, sum(e) OVER g AS total
  FROM sums WINDOW g AS (PARTITION BY month, units, bu_code, bu_name, model_side))
SELECT month, units, bu_code, bu_name, model_side, product, n::INT AS error_rank, e AS abs_error,
  CASE WHEN abs(b) < 0.000001 THEN 0 ELSE b END AS bias, CASE WHEN total <> 0 THEN e / total END AS share,
  CASE WHEN total <> 0 THEN sum(e) OVER (PARTITION BY month, units, bu_code, bu_name, model_side ORDER BY n) / total END AS cumulative_share
FROM ranked
"""

PLAN_REVISION_DRIFT = f"""
WITH loads AS (
  SELECT snapshot_month AS s, lag(snapshot_month) OVER (ORDER BY snapshot_month) AS p
  FROM (SELECT DISTINCT snapshot_month FROM plan_snapshot)),
sums AS (
  SELECT snapshot_month AS s, month AS m, {_norm("bu")} AS b, {_norm("product")} AS k,
    sum({_nan("forecast_quantity")}) AS q, sum({_nan("forecast_dollars")}) AS d
  FROM plan_snapshot WHERE upper(geography) = 'AMERICAS' GROUP BY ALL),
now AS (SELECT sums.*, p FROM sums JOIN loads USING (s)),
old AS (SELECT loads.s, loads.p, m, b, k, q, d FROM sums JOIN loads ON sums.s = loads.p),
pairs AS (
  SELECT coalesce(now.s, old.s) AS s, coalesce(now.p, old.p) AS p, coalesce(now.m, old.m) AS m, coalesce(now.b, old.b) AS b,
    coalesce(now.k, old.k) AS k, now.s IS NOT NULL AS here, old.s IS NOT NULL AS before, now.q AS q, old.q AS pq, now.d AS d, old.d AS pd
  FROM now FULL JOIN old ON now.s = old.s AND now.m IS NOT DISTINCT FROM old.m AND now.b IS NOT DISTINCT FROM old.b
    AND now.k IS NOT DISTINCT FROM old.k),
moved AS (SELECT *, coalesce(q, 0) - coalesce(pq, 0) AS cq, coalesce(d, 0) - coalesce(pd, 0) AS cd FROM pairs)
SELECT s AS snapshot_month, p AS previous_snapshot, m AS month, b AS bu, k AS product,
  datediff('month', s, m)::INT AS lead_months,
  CASE WHEN p IS NULL THEN 'first' WHEN NOT before THEN 'added' WHEN NOT here THEN 'removed' ELSE 'kept' END AS status,
  q AS forecast_quantity, pq AS previous_quantity,
  CASE WHEN p IS NOT NULL THEN CASE WHEN abs(cq) < 0.000001 THEN 0 ELSE cq END END AS quantity_change,
  d AS forecast_dollars, pd AS previous_dollars,
  CASE WHEN p IS NOT NULL THEN CASE WHEN abs(cd) < 0.000001 THEN 0 ELSE cd END END AS dollar_change
FROM moved
"""

# The plan from the planning-grid exports, for the latest month in them.
GRID_ACCURACY_REPORT = _with(GRID, "plan AS (SELECT * FROM parsed)", BRIDGE, _plan_keyed(), DETAIL, ROLLUP, CURRENT, ACT, MODEL,
                             FACT_BODY) + "\nSELECT * FROM fact WHERE month = (SELECT max(month) FROM parsed)"

FIRST_ACTUALS = f"""
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product, bu, month ORDER BY load_dtm, load_batch_id DESC,
           actuals DESC NULLS LAST, bookings DESC NULLS LAST, source_file DESC) AS rn
    FROM actuals_load WHERE product IS NOT NULL AND bu IS NOT NULL AND month IS NOT NULL) q
  WHERE rn = 1),
act_first AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, {_norm('product')} AS product_key,
         {_alias('bu')} AS bu_key, coalesce(sum(actuals), 0.0) AS actuals
  FROM first GROUP BY ALL)"""

ACCURACY_RESTATEMENT = FACT_CTES + "," + FIRST_ACTUALS + f""",
paired AS (
  SELECT rep.*, coalesce(f.actuals, 0.0) AS af FROM rep
  LEFT JOIN act_first f ON f.month = rep.month AND f.product_key = {_norm('rep.product')} AND f.bu_key = {_norm('rep.bu_code')}),
lines AS (
  SELECT month, units, bu_code, bu_name, actuals, af, stats_fcast, marketing_fcast FROM paired
  UNION ALL SELECT month, units, 'ALL', 'Total', actuals, af, stats_fcast, marketing_fcast FROM paired),
g AS (
  SELECT month, units, bu_code, bu_name, sum(af) AS a1, sum(actuals) AS a2, sum(stats_fcast) AS s, sum(marketing_fcast) AS m,
         sum(abs(af - stats_fcast)) AS es1, sum(abs(actuals - stats_fcast)) AS es2,
         sum(abs(af - marketing_fcast)) AS em1, sum(abs(actuals - marketing_fcast)) AS em2
  FROM lines GROUP BY month, units, bu_code, bu_name),
r AS (
  SELECT month, units, bu_code, bu_name, a1 AS actuals_first, a2 AS actuals_now,
         {_ratio('a1', 's')} AS stats_ratio_first, {_ratio('a2', 's')} AS stats_ratio_now,
         {_ratio('a1', 'm')} AS marketing_ratio_first, {_ratio('a2', 'm')} AS marketing_ratio_now,
         {_ratio('es1', 'a1')} AS stats_wape_first, {_ratio('es2', 'a2')} AS stats_wape_now,
         {_ratio('em1', 'a1')} AS marketing_wape_first, {_ratio('em2', 'a2')} AS marketing_wape_now
  FROM g),
w AS (SELECT *, {_winner('stats_ratio_first', 'marketing_ratio_first', True)} AS winner_first,
             {_winner('stats_ratio_now', 'marketing_ratio_now', True)} AS winner_now FROM r)
SELECT *, winner_first IS DISTINCT FROM winner_now AS winner_changed FROM w"""

PLAN_LEAD_TIME_ACCURACY = _with(
    f"""
plan AS (
  SELECT snapshot_month, bu, location, geography, product, month,
         {_nan('forecast_dollars')} AS forecast_dollars, {_nan('forecast_quantity')} AS forecast_quantity
  FROM plan_snapshot)""", BRIDGE, _plan_keyed(), CURRENT, ACT) + f""",
rollup AS (
  SELECT snapshot_month, CAST(date_trunc('month', month) AS DATE) AS month, group_key, bu_code, bu_name, prod_fam, manager, units,
         sum(CASE WHEN units = 'quantity' THEN coalesce(forecast_quantity, 0.0) ELSE coalesce(forecast_dollars, 0.0) END) AS fcast
  FROM plan_keyed p JOIN bridge b ON p.sku_key = b.sku_key AND p.bu_key = b.bu_key
  WHERE (p.route IS NULL OR p.route = b.group_norm) AND units IN ('quantity', 'dollars') GROUP BY ALL),
f AS (
  SELECT r.*, coalesce(a.actuals, 0.0) AS a FROM rollup r
  LEFT JOIN act a ON a.month = r.month AND a.product_key = {_norm('r.group_key')} AND a.bu_key = {_norm('r.bu_code')}
  WHERE r.month IN (SELECT month FROM act WHERE product_key IS NOT NULL AND bu_key IS NOT NULL)),
lines AS (
  SELECT month, snapshot_month, units, bu_code, bu_name, a, fcast FROM f
  UNION ALL SELECT month, snapshot_month, units, 'ALL', 'Total', a, fcast FROM f),
g AS (
  SELECT month, snapshot_month, units, bu_code, bu_name, sum(a) AS actuals_sum, sum(fcast) AS forecast_sum, sum(abs(a - fcast)) AS abs_error_sum
  FROM lines GROUP BY ALL)
SELECT month, snapshot_month, CAST(datediff('month', snapshot_month, month) AS INTEGER) AS lead_months, units, bu_code, bu_name,
       actuals_sum, forecast_sum, abs_error_sum, {_ratio('actuals_sum', 'forecast_sum')} AS accuracy_ratio,
       {_ratio('abs_error_sum', 'actuals_sum')} AS wape
FROM g"""

MODEL_CHAMPION_SELECTION = _with(CURRENT, ACT, MODEL) + """,
f AS (SELECT month, product_key, bu_key, model_type, sum(value) AS fcast FROM mk WHERE model_type IS NOT NULL GROUP BY ALL),
e AS (SELECT f.*, a.actuals, abs(a.actuals - f.fcast) AS err FROM f LEFT JOIN act a USING (month, product_key, bu_key)),
s AS (
  SELECT now.month, now.product_key, now.bu_key, now.model_type, now.fcast, now.actuals,
         count(past.err) AS scored, avg(past.err) AS error
  FROM e now JOIN e past ON past.product_key = now.product_key AND past.bu_key = now.bu_key AND past.model_type = now.model_type
       AND past.month < now.month AND past.month >= now.month - INTERVAL 12 MONTH
  GROUP BY ALL HAVING count(past.err) > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY month, product_key, bu_key ORDER BY round(error, 6), scored DESC, model_type) AS place FROM s)
SELECT b.month, b.product_key, b.bu_key, b.model_type, CAST(b.scored AS INTEGER) AS scored_months, b.error AS mean_abs_error,
       b.fcast AS champion_fcast, p.stats_fcast AS library_fcast, b.actuals
FROM b LEFT JOIN pref p USING (month, product_key, bu_key) WHERE b.place = 1"""


def _fact_with_catalog(catalog: str, plan: str = PLAN) -> str:
    """The fact's common table expressions, with the catalog given as a query."""
    return _with(plan, f"made_catalog AS ({catalog})", BRIDGE.replace("FROM product_catalog", "FROM made_catalog"), _plan_keyed(), DETAIL, ROLLUP,
                 CURRENT, ACT, MODEL, FACT_BODY)


WAREHOUSE_ACCURACY_REPORT = _fact_with_catalog(CATALOG_WITH_BU_NAMES, PLAN.replace(
    "FROM plan_forecast", "FROM plan_snapshot WHERE snapshot_month = (SELECT max(snapshot_month) FROM plan_snapshot)")) + """
SELECT * FROM fact WHERE month = (SELECT date_trunc('month', max(month)) FROM plan)"""

PERSISTENT_BIAS = FACT_CTES + """,
s AS (
  SELECT month, units, bu_code, bu_name, product, sum(actuals) AS a, sum(stats_fcast) AS s, sum(marketing_fcast) AS m
  FROM rep WHERE month IN (SELECT month FROM act WHERE product_key IS NOT NULL AND bu_key IS NOT NULL) GROUP BY ALL),
e AS (
  SELECT * EXCLUDE (s, m), 'stats_model' AS model_side, s AS f FROM s UNION ALL SELECT * EXCLUDE (s, m), 'marketing', m FROM s),
d AS (SELECT *, CASE WHEN abs(f - a) < 0.000001 THEN 0 ELSE sign(f - a) END AS way FROM e),
-- A run starts where the month before is missing or went another way.
n AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH AND lag(way) OVER w = way THEN 0 ELSE 1 END AS new FROM d
  WINDOW w AS (PARTITION BY units, bu_code, bu_name, product, model_side ORDER BY month)),
r AS (SELECT *, sum(new) OVER (PARTITION BY units, bu_code, bu_name, product, model_side ORDER BY month) AS run FROM n)
SELECT units, bu_code, bu_name, product, model_side, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CASE WHEN way > 0 THEN 'over' ELSE 'under' END AS direction, sum(f - a) AS error_sum, sum(f) AS forecast_sum, sum(a) AS actuals_sum,
       max(month) = (SELECT max(month) FROM s) AS ongoing
FROM r WHERE way <> 0 GROUP BY units, bu_code, bu_name, product, model_side, way, run HAVING count(*) >= 6"""

COMBINED_FORECAST = FACT_CTES + f""",
k AS (SELECT DISTINCT month, units, bu_code, bu_name, prod_fam FROM rep),
w AS (
  SELECT k.*, count(r.month) AS training_rows,
         CASE WHEN coalesce(max(abs(r.stats_fcast - r.marketing_fcast)), 0) < 0.000001 THEN 0.5
              ELSE greatest(0, least(1, sum((r.actuals - r.marketing_fcast) * (r.stats_fcast - r.marketing_fcast))
                                        / sum((r.stats_fcast - r.marketing_fcast) ** 2))) END AS stats_weight
  FROM k LEFT JOIN (SELECT * FROM rep WHERE month IN (SELECT month FROM act WHERE product_key IS NOT NULL AND bu_key IS NOT NULL)) r
    ON r.units = k.units AND r.bu_code IS NOT DISTINCT FROM k.bu_code AND r.bu_name IS NOT DISTINCT FROM k.bu_name
    AND r.prod_fam IS NOT DISTINCT FROM k.prod_fam AND r.month < k.month AND r.month >= k.month - INTERVAL 12 MONTH
  GROUP BY ALL),
c AS (
  SELECT rep.*, training_rows, stats_weight, stats_weight * stats_fcast + (1 - stats_weight) * marketing_fcast AS mixed
  FROM rep JOIN w ON rep.month = w.month AND rep.units = w.units AND rep.bu_code IS NOT DISTINCT FROM w.bu_code
    AND rep.bu_name IS NOT DISTINCT FROM w.bu_name AND rep.prod_fam IS NOT DISTINCT FROM w.prod_fam)
SELECT month, units, bu_code, bu_name, prod_fam, training_rows, stats_weight, sum(mixed) AS combined_fcast,
       {_ratio('sum(stats_abs_error)', 'sum(actuals)')} AS stats_wape, {_ratio('sum(marketing_abs_error)', 'sum(actuals)')} AS marketing_wape,
       {_ratio('sum(abs(actuals - mixed))', 'sum(actuals)')} AS combined_wape
FROM c GROUP BY month, units, bu_code, bu_name, prod_fam, training_rows, stats_weight"""

YEAR_END_OUTLOOK = _with(PLAN.replace("SELECT bu,", "SELECT snapshot_month, bu,").replace("FROM plan_forecast", "FROM plan_snapshot"),
                         BRIDGE, _plan_keyed(), CURRENT, ACT) + f""",
known AS (SELECT DISTINCT month FROM act WHERE product_key IS NOT NULL AND bu_key IS NOT NULL),
rollup AS (
  SELECT snapshot_month, CAST(date_trunc('month', month) AS DATE) AS month, group_key, bu_code, bu_name, prod_fam, manager, units,
         sum(coalesce(CASE WHEN units = 'quantity' THEN forecast_quantity ELSE forecast_dollars END, 0.0)) AS fcast,
         sum(coalesce(CASE WHEN units = 'quantity' THEN budget_quantity ELSE budget_dollars END, 0.0)) AS budget
  FROM plan_keyed p JOIN bridge b ON p.sku_key = b.sku_key AND p.bu_key = b.bu_key
  WHERE (p.route IS NULL OR p.route = b.group_norm) AND units IN ('quantity', 'dollars') GROUP BY ALL),
f AS (
  SELECT r.*, coalesce(a.actuals, 0.0) AS a, r.month < snapshot_month AND r.month IN (SELECT month FROM known) AS closed FROM rollup r
  LEFT JOIN act a ON a.month = r.month AND a.product_key = {_norm('r.group_key')} AND a.bu_key = {_norm('r.bu_code')}),
g AS (
  SELECT snapshot_month, CAST(year(month) AS INTEGER) AS year, units, bu_code, bu_name, sum(CASE WHEN closed THEN a ELSE 0 END) AS done,
         sum(CASE WHEN closed THEN 0 ELSE fcast END) AS open, sum(budget) AS budget
  FROM (SELECT * FROM f UNION ALL SELECT * REPLACE ('ALL' AS bu_code, 'Total' AS bu_name) FROM f) GROUP BY ALL)
SELECT g.snapshot_month, g.year, g.units, g.bu_code, g.bu_name, g.done AS actuals_to_date, g.open AS forecast_to_go, g.done + g.open AS outlook,
       g.budget, CASE WHEN abs(g.done + g.open - g.budget) < 0.000001 THEN 0 ELSE g.done + g.open - g.budget END AS budget_gap,
       p.done + p.open AS previous_outlook
FROM g LEFT JOIN g p ON p.year = g.year AND p.units = g.units AND p.bu_code IS NOT DISTINCT FROM g.bu_code AND p.bu_name IS NOT DISTINCT FROM g.bu_name
  AND p.snapshot_month = (SELECT max(snapshot_month) FROM plan_snapshot s WHERE s.snapshot_month < g.snapshot_month)"""


def _families(catalog: str) -> str:
    return _fact_with_catalog(catalog) + f"""
SELECT month, units, bu_code, bu_name, prod_fam, count(DISTINCT product) AS products, sum(actuals) AS actuals,
       {_ratio('sum(actuals)', 'sum(stats_fcast)')} AS stats, {_ratio('sum(actuals)', 'sum(marketing_fcast)')} AS marketing
FROM rep GROUP BY month, units, bu_code, bu_name, prod_fam"""


SYNC_IMPACT_REPORT = f"""
WITH b AS ({_families(CATALOG_WITH_BU_NAMES)}),
a AS ({_families(CATALOG_WITH_BU_NAMES.replace("FROM dim_product p", f"FROM ({SYNC_APPLY}) p"))}),
j AS (
  SELECT coalesce(b.month, a.month) AS month, coalesce(b.units, a.units) AS units, coalesce(b.bu_code, a.bu_code) AS bu_code,
         coalesce(b.bu_name, a.bu_name) AS bu_name, coalesce(b.prod_fam, a.prod_fam) AS prod_fam,
         CASE WHEN a.month IS NULL THEN 'before_only' WHEN b.month IS NULL THEN 'after_only' ELSE 'both' END AS presence,
         b.products AS products_before, a.products AS products_after, b.actuals AS actuals_before, a.actuals AS actuals_after,
         b.stats AS stats_ratio_before, a.stats AS stats_ratio_after, b.marketing AS marketing_ratio_before, a.marketing AS marketing_ratio_after
  FROM b FULL JOIN a ON b.month = a.month AND b.units = a.units AND b.bu_code IS NOT DISTINCT FROM a.bu_code
    AND b.bu_name IS NOT DISTINCT FROM a.bu_name AND b.prod_fam IS NOT DISTINCT FROM a.prod_fam)
SELECT *, NOT (presence = 'both' AND products_before = products_after AND {' AND '.join(
    f"coalesce(abs({c}_before - {c}_after) <= 1e-9 * greatest(abs({c}_before), abs({c}_after)), {c}_before IS NOT DISTINCT FROM {c}_after)"
    for c in ('actuals', 'stats_ratio', 'marketing_ratio'))}) AS changed
FROM j"""


REFERENCE_SQL: dict[str, str] = {
    "sku_bridge": SKU_BRIDGE,
    "current_actuals": CURRENT_ACTUALS,
    "actuals_rollup": ACTUALS_ROLLUP,
    "model_preference": MODEL_PREFERENCE,
    "mapped_plan_detail": MAPPED_PLAN_DETAIL,
    "skipped_plan_rows": SKIPPED_PLAN_ROWS,
    "plan_rollup": PLAN_ROLLUP,
    "accuracy_fact": ACCURACY_FACT,
    "accuracy_fact_plan_alias": ACCURACY_FACT_PLAN_ALIAS,
    "catalog_with_bu_names": CATALOG_WITH_BU_NAMES,
    "totals_dashboard": TOTALS_DASHBOARD,
    "family_accuracy_dashboard": FAMILY_ACCURACY_DASHBOARD,
    "family_wape_dashboard": FAMILY_WAPE_DASHBOARD,
    "manager_dashboard": MANAGER_DASHBOARD,
    "product_dashboard": PRODUCT_DASHBOARD,
    "totals_ranked": TOTALS_RANKED,
    "family_ranked": FAMILY_RANKED,
    "family_wape_ranked": FAMILY_WAPE_RANKED,
    "manager_ranked": MANAGER_RANKED,
    "product_ranked": PRODUCT_RANKED,
    "source_counts": SOURCE_COUNTS,
    "complete_months": COMPLETE_MONTHS,
    "trend_long": TREND_LONG,
    "trend_totals_view": TREND_TOTALS_VIEW,
    "trend_bu_view": TREND_BU_VIEW,
    "trend_family_view": TREND_FAMILY_VIEW,
    "trend_top_products": TREND_TOP_PRODUCTS,
    "accuracy_history": ACCURACY_HISTORY,
    "trailing_12m_accuracy": TRAILING_12M_ACCURACY,
    "negative_forecasts": NEGATIVE_FORECASTS,
    "unscored_actuals": UNSCORED_ACTUALS,
    "model_type_leaderboard": MODEL_TYPE_LEADERBOARD,
    "stats_run_conflicts": STATS_RUN_CONFLICTS,
    "catalog_fanout": CATALOG_FANOUT,
    "geography_outliers": GEOGRAPHY_OUTLIERS,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "multi_bu_products": MULTI_BU_PRODUCTS,
    "dim_missing_keys": DIM_MISSING_KEYS,
    "attribute_mismatches": ATTRIBUTE_MISMATCHES,
    "sync_triage": SYNC_TRIAGE,
    "sync_approval": SYNC_APPROVAL,
    "sync_summary": SYNC_SUMMARY,
    "sync_apply": SYNC_APPLY,
    "grid_contract": GRID_CONTRACT,
    "grid_ingest": GRID_INGEST,
    "grid_month_completeness": GRID_MONTH_COMPLETENESS,
    "grid_profile": GRID_PROFILE,
    "plan_vs_budget": PLAN_VS_BUDGET,
    "monthly_accuracy_report": MONTHLY_ACCURACY_REPORT,
    "rolling_trend_report": TREND_LONG,
    "fact_backfill": ACCURACY_FACT,
    "actuals_stream_fact": ACCURACY_FACT,
    "actuals_upsert": CURRENT_ACTUALS,
    "dim_product_sync": SYNC_APPLY,
    "catalog_load": CATALOG_LOAD,
    "model_output_load": MODEL_OUTPUT_LOAD,
    "plan_snapshot_load": PLAN_SNAPSHOT_LOAD,
    "stream_source_quality": STREAM_SOURCE_QUALITY,
    "stream_skipped_plan_rows": STREAM_SKIPPED_PLAN_ROWS,
    "family_winner_counts": FAMILY_WINNER_COUNTS,
    "winner_history": WINNER_HISTORY,
    "dq_monthly": DQ_MONTHLY,
    "dq_summary": DQ_SUMMARY,
    "dq_gate": DQ_GATE,
    "error_contributors": ERROR_CONTRIBUTORS,
    "plan_revision_drift": PLAN_REVISION_DRIFT,
    "grid_accuracy_report": GRID_ACCURACY_REPORT,
    "accuracy_restatement": ACCURACY_RESTATEMENT,
    "plan_lead_time_accuracy": PLAN_LEAD_TIME_ACCURACY,
    "model_champion_selection": MODEL_CHAMPION_SELECTION,
    "warehouse_accuracy_report": WAREHOUSE_ACCURACY_REPORT,
    "persistent_bias": PERSISTENT_BIAS,
    "combined_forecast": COMBINED_FORECAST,
    "year_end_outlook": YEAR_END_OUTLOOK,
    "sync_impact_report": SYNC_IMPACT_REPORT,
}
