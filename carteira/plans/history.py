"""Jobs over the raw store's chosen snapshots and the refined history.

Each job has its result stated again in SQL (DuckDB dialect, tables as
views under their own names) stated differently where possible: windows
become self-joins, aggregates over chosen files become joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import membership as M
from carteira.operators import metrics as X
from carteira.operators import refine as R
from carteira.operators import snapshots as S
from carteira.plans import common as C

# --- the same results in SQL (DuckDB), for cross-checks --------------------

# Chosen snapshot rows: newest file per (index, day), identical rows once.
SNAPSHOT_CTE = """
files AS (
  SELECT index_code, anomesdia, source_file, max(file_modified_at) AS ts, count(*) AS n_rows
  FROM constituent_rows GROUP BY index_code, anomesdia, source_file),
newest AS (
  SELECT f.* FROM files f
  WHERE NOT EXISTS (SELECT 1 FROM files g WHERE g.index_code = f.index_code
        AND g.anomesdia = f.anomesdia
        AND (g.ts > f.ts OR (g.ts = f.ts AND g.source_file < f.source_file)))),
snap AS (
  SELECT DISTINCT r.* FROM constituent_rows r JOIN newest n ON r.source_file = n.source_file)
"""

TIER_SQL = """CASE WHEN {p} <= 0.1 THEN 'pequena' WHEN {p} <= 1 THEN 'media'
  WHEN {p} > 1 OR isnan({p}) THEN 'grande' END"""

# Refined history: the previous calendar day's row of the same series by a
# self-join instead of a window.
REFINED_CTE = SNAPSHOT_CTE + """,
refined AS (
  SELECT s.index_code, s.anomesdia, s.codigo AS ticker, s.acao, s.tipo,
         s.qtde_teorica AS n_acoes_teoricas, s.part_pct,
         s.part_pct - p.part_pct AS diff_part_pct,
         """ + TIER_SQL.format(p="s.part_pct") + """ AS nivel_participacao,
         p.anomesdia AS prev_day, p.part_pct AS prev_part_pct
  FROM snap s LEFT JOIN snap p
    ON p.index_code = s.index_code AND p.codigo = s.codigo AND p.acao = s.acao
   AND p.tipo = s.tipo AND p.anomesdia = s.anomesdia - 1)
"""

def refined_from_sql(src: str) -> str:
    """SELECT refining the distinct rows of relation ``src`` (raw names)."""
    return """
SELECT s.index_code, s.anomesdia, s.codigo AS ticker, s.acao, s.tipo,
       s.qtde_teorica AS n_acoes_teoricas, s.part_pct, s.part_pct - p.part_pct AS diff_part_pct,
       """ + TIER_SQL.format(p="s.part_pct") + """ AS nivel_participacao
FROM (SELECT DISTINCT * FROM """ + src + """) s
LEFT JOIN (SELECT DISTINCT * FROM """ + src + """) p
  ON p.index_code = s.index_code AND p.codigo = s.codigo AND p.acao = s.acao
 AND p.tipo = s.tipo AND p.anomesdia = s.anomesdia - 1"""


REFINE_HISTORY_SQL = "WITH " + REFINED_CTE + """
SELECT index_code, anomesdia, ticker, acao, tipo, n_acoes_teoricas, part_pct,
       diff_part_pct, nivel_participacao FROM refined"""

TICKER_HISTORY_SQL = REFINE_HISTORY_SQL + " WHERE ticker = 'QZMA3'"

DAILY_INDEX_TOTALS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT index_code, anomesdia, count(*) AS n_constituents, sum(part_pct) AS weight_sum,
       sum(qtde_teorica) AS qty_sum, count(*) FILTER (WHERE part_pct = 0) AS n_zero_weight
FROM snap GROUP BY index_code, anomesdia"""

WEIGHT_SUM_DEVIATION_SQL = """
SELECT index_code, anomesdia, weight_sum, weight_sum - 100 AS deviation, n_constituents
FROM (""" + DAILY_INDEX_TOTALS_SQL + """) t
WHERE weight_sum IS NULL OR isnan(weight_sum) OR abs(weight_sum - 100) > 0.5"""

TOP_CONSTITUENTS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT * FROM (
  SELECT index_code, anomesdia,
         CAST(row_number() OVER (PARTITION BY index_code, anomesdia
              ORDER BY part_pct DESC, codigo) AS INTEGER) AS weight_rank,
         codigo, acao, part_pct
  FROM snap WHERE part_pct IS NOT NULL AND NOT isnan(part_pct)) WHERE weight_rank <= 10"""

CUMULATIVE_WEIGHT_CURVE_SQL = "WITH " + SNAPSHOT_CTE + """,
ranked AS (
  SELECT index_code, anomesdia, codigo, part_pct,
         CAST(row_number() OVER (PARTITION BY index_code, anomesdia
              ORDER BY part_pct DESC, codigo) AS INTEGER) AS weight_rank
  FROM snap WHERE part_pct IS NOT NULL AND NOT isnan(part_pct))
SELECT a.index_code, a.anomesdia, a.weight_rank, a.codigo, a.part_pct, sum(b.part_pct) AS cum_weight
FROM ranked a JOIN ranked b ON a.index_code = b.index_code AND a.anomesdia = b.anomesdia
 AND b.weight_rank <= a.weight_rank
GROUP BY a.index_code, a.anomesdia, a.weight_rank, a.codigo, a.part_pct"""

CONCENTRATION_BY_DAY_SQL = "WITH " + SNAPSHOT_CTE + """,
ranked AS (
  SELECT index_code, anomesdia, part_pct,
         row_number() OVER (PARTITION BY index_code, anomesdia ORDER BY part_pct DESC, codigo) AS rk
  FROM snap WHERE part_pct IS NOT NULL AND NOT isnan(part_pct))
SELECT index_code, anomesdia, sum((part_pct / 100) * (part_pct / 100)) AS hhi,
       CASE WHEN sum((part_pct / 100) * (part_pct / 100)) <> 0
            THEN 1 / sum((part_pct / 100) * (part_pct / 100)) END AS effective_n,
       sum(part_pct) FILTER (WHERE rk <= 5) AS top5_share
FROM ranked GROUP BY index_code, anomesdia"""

CROSS_INDEX_PRESENCE_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT codigo, anomesdia, count(DISTINCT index_code) AS n_indexes, sum(part_pct) AS weight_sum,
       max(part_pct) AS max_weight
FROM snap GROUP BY codigo, anomesdia"""

COMPANY_WEIGHTS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT index_code, anomesdia, acao, count(*) AS n_codes, sum(part_pct) AS company_weight,
       sum(qtde_teorica) AS company_qty
FROM snap GROUP BY index_code, anomesdia, acao"""

TIER_COUNTS_BY_DAY_SQL = "WITH " + REFINED_CTE + """
SELECT index_code, anomesdia, nivel_participacao, count(*) AS n_rows, sum(part_pct) AS tier_weight
FROM refined GROUP BY index_code, anomesdia, nivel_participacao"""

REFINED_TIER_SUMMARY_SQL = "WITH " + REFINED_CTE + """
SELECT anomesdia, nivel_participacao, count(*) AS n_rows, max(part_pct) AS max_part_pct
FROM refined GROUP BY anomesdia, nivel_participacao"""

DAILY_TOP_MOVERS_SQL = "WITH " + REFINED_CTE + """
SELECT * FROM (
  SELECT index_code, anomesdia,
         CAST(row_number() OVER (PARTITION BY index_code, anomesdia
              ORDER BY abs(diff_part_pct) DESC, ticker) AS INTEGER) AS move_rank,
         ticker, part_pct, diff_part_pct
  FROM refined WHERE diff_part_pct IS NOT NULL AND NOT isnan(diff_part_pct))
WHERE move_rank <= 5"""

TIER_TRANSITIONS_SQL = "WITH " + REFINED_CTE + """,
tiers AS (SELECT index_code, anomesdia, ticker, acao, tipo, part_pct, nivel_participacao FROM refined)
SELECT c.index_code, c.anomesdia, c.ticker, p.nivel_participacao AS prev_tier,
       c.nivel_participacao AS tier, p.part_pct AS prev_part_pct, c.part_pct
FROM tiers c JOIN tiers p ON p.index_code = c.index_code AND p.ticker = c.ticker
 AND p.acao = c.acao AND p.tipo = c.tipo AND p.anomesdia = c.anomesdia - 1
WHERE p.nivel_participacao IS DISTINCT FROM c.nivel_participacao"""

TIER_MIGRATION_MATRIX_SQL = """
SELECT date_trunc('month', anomesdia)::DATE AS month_start, prev_tier, tier, count(*) AS n_moves,
       avg(prev_part_pct) AS mean_prev_part_pct, avg(part_pct) AS mean_part_pct
FROM (""" + TIER_TRANSITIONS_SQL + """) t GROUP BY ALL"""

WEEKLY_WEIGHT_CHANGE_SQL = "WITH " + REFINED_CTE + """
SELECT c.index_code, c.anomesdia, c.ticker, c.part_pct, c.part_pct - p.part_pct AS week_diff
FROM refined c LEFT JOIN refined p ON p.index_code = c.index_code AND p.ticker = c.ticker
 AND p.acao = c.acao AND p.tipo = c.tipo AND p.anomesdia = c.anomesdia - 7"""

MOVING_AVERAGE_WEIGHT_SQL = "WITH " + REFINED_CTE + """
SELECT c.index_code, c.anomesdia, c.ticker, c.part_pct, avg(p.part_pct) AS ma_part_pct,
       count(p.part_pct) AS n_obs
FROM refined c JOIN refined p ON p.index_code = c.index_code AND p.ticker = c.ticker
 AND p.acao = c.acao AND p.tipo = c.tipo AND p.anomesdia BETWEEN c.anomesdia - 6 AND c.anomesdia
GROUP BY c.index_code, c.anomesdia, c.ticker, c.acao, c.tipo, c.part_pct"""

WEIGHT_DELTA_ANY_GAP_SQL = "WITH " + REFINED_CTE + """,
prev AS (
  SELECT c.index_code, c.anomesdia, c.ticker, c.acao, c.tipo, max(p.anomesdia) AS prev_anomesdia
  FROM refined c LEFT JOIN refined p ON p.index_code = c.index_code AND p.ticker = c.ticker
   AND p.acao = c.acao AND p.tipo = c.tipo AND p.anomesdia < c.anomesdia
  GROUP BY c.index_code, c.anomesdia, c.ticker, c.acao, c.tipo)
SELECT c.index_code, c.anomesdia, c.ticker, c.acao, c.tipo, c.part_pct, prev.prev_anomesdia,
       c.part_pct - p.part_pct AS diff_part_pct
FROM refined c JOIN prev USING (index_code, anomesdia, ticker, acao, tipo)
LEFT JOIN refined p ON p.index_code = c.index_code AND p.ticker = c.ticker AND p.acao = c.acao
 AND p.tipo = c.tipo AND p.anomesdia = prev.prev_anomesdia"""

MONTHLY_WEIGHT_EXTREMES_SQL = "WITH " + REFINED_CTE + """,
v AS (SELECT *, date_trunc('month', anomesdia)::DATE AS month_start FROM refined
      WHERE part_pct IS NOT NULL AND NOT isnan(part_pct))
SELECT index_code, ticker, acao, tipo, month_start,
       min(part_pct) AS min_part_pct, arg_min(anomesdia, (part_pct, anomesdia)) AS min_day,
       max(part_pct) AS max_part_pct, arg_min(anomesdia, (-part_pct, anomesdia)) AS max_day,
       arg_min(part_pct, anomesdia) AS first_part_pct, arg_max(part_pct, anomesdia) AS last_part_pct,
       count(*) AS n_days
FROM v GROUP BY index_code, ticker, acao, tipo, month_start"""

WEIGHT_VOLATILITY_SQL = "WITH " + REFINED_CTE + """
SELECT index_code, ticker, acao, tipo, date_trunc('month', anomesdia)::DATE AS month_start,
       count(*) AS n_diffs, avg(abs(diff_part_pct)) AS mean_abs_diff,
       stddev_samp(diff_part_pct) AS stddev_diff
FROM refined WHERE diff_part_pct IS NOT NULL AND NOT isnan(diff_part_pct)
GROUP BY index_code, ticker, acao, tipo, month_start"""

MEMBERSHIP_CHANGES_SQL = "WITH " + SNAPSHOT_CTE + """,
days AS (SELECT DISTINCT index_code, anomesdia FROM snap),
both_days AS (SELECT d.index_code, d.anomesdia FROM days d
              JOIN days p ON p.index_code = d.index_code AND p.anomesdia = d.anomesdia - 1)
SELECT b.index_code, b.anomesdia, c.codigo, 'entered' AS change, c.part_pct
FROM both_days b JOIN snap c ON c.index_code = b.index_code AND c.anomesdia = b.anomesdia
WHERE NOT EXISTS (SELECT 1 FROM snap p WHERE p.index_code = b.index_code
                  AND p.anomesdia = b.anomesdia - 1 AND p.codigo = c.codigo)
UNION ALL
SELECT b.index_code, b.anomesdia, p.codigo, 'exited', p.part_pct
FROM both_days b JOIN snap p ON p.index_code = b.index_code AND p.anomesdia = b.anomesdia - 1
WHERE NOT EXISTS (SELECT 1 FROM snap c WHERE c.index_code = b.index_code
                  AND c.anomesdia = b.anomesdia AND c.codigo = p.codigo)"""

QUANTITY_REBALANCES_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT c.index_code, c.anomesdia, c.codigo, p.qtde_teorica AS prev_qtde, c.qtde_teorica AS qtde,
       CASE WHEN p.qtde_teorica <> 0 THEN c.qtde_teorica::DOUBLE / p.qtde_teorica END AS ratio
FROM snap c JOIN snap p ON p.index_code = c.index_code AND p.codigo = c.codigo
 AND p.anomesdia = c.anomesdia - 1
WHERE c.qtde_teorica <> p.qtde_teorica"""

REBALANCE_CALENDAR_SQL = "WITH " + SNAPSHOT_CTE + """,
both_days AS (
  SELECT c.index_code, c.anomesdia, count(*) AS n_common,
         count(*) FILTER (WHERE c.qtde_teorica <> p.qtde_teorica) AS n_changed
  FROM snap c JOIN snap p ON p.index_code = c.index_code AND p.codigo = c.codigo
   AND p.anomesdia = c.anomesdia - 1
  GROUP BY c.index_code, c.anomesdia)
SELECT index_code, anomesdia, n_common, n_changed, n_changed / n_common AS changed_share
FROM both_days WHERE n_changed / n_common >= 0.5"""

SERIES_BREAKS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT c.index_code, c.anomesdia, c.codigo, p.acao AS prev_acao, c.acao, p.tipo AS prev_tipo, c.tipo,
       CASE WHEN c.acao <> p.acao AND c.tipo <> p.tipo THEN 'both'
            WHEN c.acao <> p.acao THEN 'acao' ELSE 'tipo' END AS changed
FROM snap c JOIN snap p ON p.index_code = c.index_code AND p.codigo = c.codigo
 AND p.anomesdia = c.anomesdia - 1
WHERE c.acao <> p.acao OR c.tipo <> p.tipo"""
MEMBERSHIP_STREAKS_SQL = """
WITH p AS (SELECT DISTINCT index_code, codigo, anomesdia FROM constituent_rows),
starts AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.index_code = p.index_code
           AND q.codigo = p.codigo AND q.anomesdia = p.anomesdia - 1)),
ends AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.index_code = p.index_code
         AND q.codigo = p.codigo AND q.anomesdia = p.anomesdia + 1))
SELECT s.index_code, s.codigo, s.anomesdia AS streak_start, min(e.anomesdia) AS streak_end,
       CAST(min(e.anomesdia) - s.anomesdia + 1 AS INTEGER) AS n_days
FROM starts s JOIN ends e ON e.index_code = s.index_code AND e.codigo = s.codigo
 AND e.anomesdia >= s.anomesdia
GROUP BY s.index_code, s.codigo, s.anomesdia"""

SNAPSHOT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT index_code, anomesdia FROM constituent_rows),
n AS (SELECT a.index_code, a.anomesdia, min(b.anomesdia) AS nxt FROM d a JOIN d b
      ON b.index_code = a.index_code AND b.anomesdia > a.anomesdia GROUP BY a.index_code, a.anomesdia)
SELECT index_code, anomesdia + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(nxt - anomesdia - 1 AS INTEGER) AS n_days
FROM n WHERE nxt - anomesdia > 1"""

MISSING_RUNS_SQL = """
WITH span AS (SELECT min(anomesdia) AS lo, max(anomesdia) AS hi FROM constituent_rows),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS anomesdia FROM span),
expected AS (SELECT r.index_code, d.anomesdia FROM index_registry r, days d
             WHERE d.anomesdia >= r.listed_since
               AND (r.delisted_on IS NULL OR d.anomesdia <= r.delisted_on))
SELECT index_code, anomesdia FROM expected
EXCEPT SELECT DISTINCT index_code, anomesdia FROM constituent_rows"""

INDEX_TURNOVER_MONTHLY_SQL = """
WITH changes AS (""" + MEMBERSHIP_CHANGES_SQL + """),
""" + SNAPSHOT_CTE + """,
base AS (SELECT index_code, date_trunc('month', anomesdia)::DATE AS month_start,
                count(DISTINCT anomesdia) AS n_days, count(DISTINCT codigo) AS n_codes
         FROM snap GROUP BY ALL),
moves AS (SELECT index_code, date_trunc('month', anomesdia)::DATE AS month_start,
                 count(*) FILTER (WHERE change = 'entered') AS n_entered,
                 count(*) FILTER (WHERE change = 'exited') AS n_exited
          FROM changes GROUP BY ALL)
SELECT b.index_code, b.month_start, n_days, n_codes, coalesce(n_entered, 0) AS n_entered,
       coalesce(n_exited, 0) AS n_exited
FROM base b LEFT JOIN moves m USING (index_code, month_start)"""

REGISTRY_COVERAGE_SQL = """
WITH codes AS (SELECT index_code FROM index_registry UNION SELECT index_code FROM constituent_rows
               UNION SELECT index_code FROM portfolio_pages)
SELECT c.index_code,
  c.index_code IN (SELECT index_code FROM index_registry) AS registered,
  c.index_code IN (SELECT index_code FROM constituent_rows) AS in_store,
  c.index_code IN (SELECT index_code FROM portfolio_pages) AS in_landing,
  (SELECT min(anomesdia) FROM constituent_rows r WHERE r.index_code = c.index_code) AS first_day,
  (SELECT max(anomesdia) FROM constituent_rows r WHERE r.index_code = c.index_code) AS last_day
FROM codes c"""

NEWEST_SNAPSHOT_FILES_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT n.index_code, n.anomesdia, n.source_file, n.ts AS file_modified_at,
  (SELECT count(*) FROM files f WHERE f.index_code = n.index_code AND f.anomesdia = n.anomesdia) AS n_files,
  (SELECT count(*) FROM snap s WHERE s.source_file = n.source_file) AS n_rows
FROM newest n"""

SUPERSEDED_FILES_SQL = "WITH " + SNAPSHOT_CTE + """,
ranked AS (SELECT f.*, (SELECT count(*) FROM files g WHERE g.index_code = f.index_code
             AND g.anomesdia = f.anomesdia AND (g.ts > f.ts OR (g.ts = f.ts AND g.source_file < f.source_file)))
             + 1 AS file_rank FROM files f)
SELECT r.index_code, r.anomesdia, r.source_file, r.ts AS file_modified_at,
       CAST(r.file_rank AS INTEGER) AS file_rank, n.source_file AS newest_file, r.n_rows
FROM ranked r JOIN newest n ON n.index_code = r.index_code AND n.anomesdia = r.anomesdia
WHERE r.file_rank > 1"""

RERUN_DIFFERENCES_SQL = "WITH " + SNAPSHOT_CTE + """,
sup AS (SELECT f.source_file, n.source_file AS newest_file, f.index_code, f.anomesdia
        FROM files f JOIN newest n ON n.index_code = f.index_code AND n.anomesdia = f.anomesdia
        WHERE f.source_file <> n.source_file),
d AS (SELECT DISTINCT source_file, codigo, acao, tipo, qtde_teorica, part_pct FROM constituent_rows),
o AS (SELECT s.*, d.codigo, d.acao, d.tipo, d.qtde_teorica, d.part_pct FROM sup s JOIN d USING (source_file)),
nw AS (SELECT s.*, d.codigo, d.acao, d.tipo, d.qtde_teorica, d.part_pct FROM sup s
       JOIN d ON d.source_file = s.newest_file)
SELECT o.index_code, o.anomesdia, o.source_file, o.newest_file, o.codigo, 'removed' AS change,
       o.part_pct AS old_part_pct, NULL::DOUBLE AS new_part_pct
FROM o WHERE NOT EXISTS (SELECT 1 FROM nw WHERE nw.source_file = o.source_file AND nw.codigo = o.codigo)
UNION ALL
SELECT nw.index_code, nw.anomesdia, nw.source_file, nw.newest_file, nw.codigo, 'added', NULL, nw.part_pct
FROM nw WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.source_file = nw.source_file AND o.codigo = nw.codigo)
UNION ALL
SELECT o.index_code, o.anomesdia, o.source_file, o.newest_file, o.codigo, 'changed', o.part_pct, nw.part_pct
FROM o JOIN nw ON nw.source_file = o.source_file AND nw.codigo = o.codigo
WHERE o.acao IS DISTINCT FROM nw.acao OR o.tipo IS DISTINCT FROM nw.tipo
   OR o.qtde_teorica IS DISTINCT FROM nw.qtde_teorica
   OR (o.part_pct IS DISTINCT FROM nw.part_pct
       AND NOT coalesce(isnan(o.part_pct) AND isnan(nw.part_pct), false))"""

FILE_ARRIVAL_LAG_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT f.source_file, f.index_code, f.anomesdia, f.ts AS file_modified_at,
       (epoch_us(f.ts) - epoch_us(f.anomesdia::TIMESTAMP)) / 3600000000.0 AS lag_hours,
       f.source_file IN (SELECT source_file FROM newest) AS is_newest
FROM files f"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT *, count(*) AS n_occurrences FROM constituent_rows GROUP BY ALL HAVING count(*) > 1"""

SNAPSHOT_QUALITY_FLAGS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT n.index_code, n.anomesdia,
  count(*) FILTER (WHERE s.codigo = '') AS n_blank_code,
  count(*) FILTER (WHERE regexp_matches(s.codigo, '\\p{Ll}')) AS n_lower_code,
  count(*) FILTER (WHERE s.part_pct = 0) AS n_zero_weight,
  count(*) FILTER (WHERE s.part_pct IS NULL) AS n_null_weight,
  count(*) FILTER (WHERE isnan(s.part_pct)) AS n_nan_weight,
  count(*) FILTER (WHERE s.qtde_teorica = 0) AS n_zero_qty,
  max(n.n_rows) - count(*) AS n_repeated_rows,
  max((SELECT count(*) FROM files f WHERE f.index_code = n.index_code AND f.anomesdia = n.anomesdia)) AS n_files
FROM newest n JOIN snap s ON s.source_file = n.source_file
GROUP BY n.index_code, n.anomesdia"""


# --- jobs ------------------------------------------------------------------

def refine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight change since the previous calendar day and weight tier of
    every constituent of every index and day in the raw store."""
    return C.refined(spark, tables_dir)


def ticker_history(spark: SparkSession, tables_dir: str, code: str = "QZMA3") -> DataFrame:
    """The refined history of one constituent code across every index."""
    return C.refined(spark, tables_dir).where(F.col("ticker") == F.lit(code))


def daily_index_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and day: constituents, weight sum, quantity sum, zeros."""
    return X.daily_index_totals(C.snapshots(spark, tables_dir))


def weight_sum_deviation(spark: SparkSession, tables_dir: str,
                         max_deviation: float = 0.5) -> DataFrame:
    """Snapshots whose weights do not add up to 100 percent."""
    return X.weight_sum_deviation(daily_index_totals(spark, tables_dir), max_deviation)


def top_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest constituents of every index and day."""
    return X.top_constituents(C.snapshots(spark, tables_dir))


def cumulative_weight_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents ranked by weight with the running cumulative weight."""
    return X.cumulative_weight_curve(C.snapshots(spark, tables_dir))


def concentration_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Herfindahl index, effective constituents and top-5 share per day."""
    return X.concentration_by_day(C.snapshots(spark, tables_dir))


def cross_index_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many indexes hold each code each day, with its total weight."""
    return X.cross_index_presence(C.snapshots(spark, tables_dir))


def company_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each company per index and day over all its codes."""
    return X.company_weights(C.snapshots(spark, tables_dir))


def tier_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents and weight per index, day and tier."""
    return X.tier_counts_by_day(C.refined(spark, tables_dir))


def refined_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and largest weight per day and tier."""
    return X.refined_tier_summary(C.refined(spark, tables_dir))


def daily_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest absolute weight changes per index and day."""
    return X.daily_top_movers(C.refined(spark, tables_dir))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents whose tier changed since the previous calendar day."""
    return R.tier_transitions(C.refined(spark, tables_dir))


def tier_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of constituents moving between weight tiers."""
    return X.tier_migration_matrix(R.tier_transitions(C.refined(spark, tables_dir)))


def weekly_weight_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight change against the same series seven calendar days earlier."""
    return R.weekly_weight_change(C.refined(spark, tables_dir))


def moving_average_weight(spark: SparkSession, tables_dir: str,
                          window_days: int = 7) -> DataFrame:
    """Trailing seven-calendar-day mean weight of every series."""
    return R.moving_average_weight(C.refined(spark, tables_dir), window_days)


def weight_delta_any_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight change against the series' last available day."""
    return R.weight_delta_any_gap(C.rows(spark, tables_dir))


def monthly_weight_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and month: lowest, highest, first and last weight."""
    return X.monthly_weight_extremes(C.refined(spark, tables_dir))


def weight_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and month: spread of the daily weight changes."""
    return X.weight_volatility(C.refined(spark, tables_dir))


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily weight percentiles across all indexes."""
    return X.approx_weight_quantiles(C.refined(spark, tables_dir))


def approx_distinct_codes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct codes per month in the raw store."""
    return X.approx_distinct_codes_by_month(C.rows(spark, tables_dir))


def sample_refined_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """A reproducible ~1% uniform sample of the refined rows."""
    return X.sample_rows(C.refined(spark, tables_dir), ["index_code", "anomesdia", "ticker"],
                         fraction, seed)


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents entering or leaving each index from one day to the next."""
    return M.membership_changes(C.snapshots(spark, tables_dir))


def quantity_rebalances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theoretical-quantity changes from the previous calendar day."""
    return M.quantity_rebalances(C.snapshots(spark, tables_dir))


def rebalance_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index-days on which most constituents changed theoretical quantity."""
    return M.rebalance_calendar(C.snapshots(spark, tables_dir))


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-name or share-type changes from the previous calendar day."""
    return M.series_breaks(C.snapshots(spark, tables_dir))


def membership_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days on which a code belongs to an index."""
    return M.membership_streaks(C.rows(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without a snapshot inside each index's history."""
    return M.snapshot_gaps(C.rows(spark, tables_dir))


def missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index-days the registry expects but the raw store lacks."""
    return M.missing_runs(C.registry(spark, tables_dir), C.rows(spark, tables_dir))


def index_turnover_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct constituents, entries and exits of every index."""
    snap = C.snapshots(spark, tables_dir)
    return M.index_turnover_monthly(snap, M.membership_changes(snap))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered indexes versus indexes seen in the store and the landing."""
    return M.registry_coverage(C.registry(spark, tables_dir), C.rows(spark, tables_dir),
                               C.pages(spark, tables_dir))


def newest_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file that counts as each index-day's snapshot."""
    return S.newest_snapshot_files(C.rows(spark, tables_dir))


def superseded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files hidden by a newer file of the same index and day."""
    return S.superseded_files(C.rows(spark, tables_dir))


def rerun_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rerun changed, code by code."""
    return S.rerun_differences(C.rows(spark, tables_dir))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between each file's snapshot day and its write time."""
    return S.file_arrival_lag(C.rows(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored more than once, identical in every column."""
    return S.duplicate_raw_rows(C.rows(spark, tables_dir))


def snapshot_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces of collection failures in each chosen snapshot."""
    return S.snapshot_quality_flags(C.rows(spark, tables_dir))


CONSTITUENT_VERSIONS_SQL = """
WITH r AS (""" + REFINE_HISTORY_SQL + """),
d AS (SELECT index_code, anomesdia, row_number() OVER (PARTITION BY index_code ORDER BY anomesdia) AS n
      FROM (SELECT DISTINCT index_code, anomesdia FROM r)),
g AS (SELECT r.*, n, n - row_number() OVER (
        PARTITION BY r.index_code, ticker, acao, tipo, n_acoes_teoricas ORDER BY n) AS run
      FROM r JOIN d USING (index_code, anomesdia))
SELECT index_code, ticker, acao, tipo, n_acoes_teoricas, min(anomesdia) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM d WHERE d.index_code = g.index_code) THEN max(anomesdia) END AS valid_to
FROM g GROUP BY index_code, ticker, acao, tipo, n_acoes_teoricas, run"""


def constituent_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a constituent's name, type and quantity stayed the same."""
    return M.constituent_versions(C.refined(spark, tables_dir))
