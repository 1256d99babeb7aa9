"""Jobs about how codes and indexes relate: issuer groups, nearest index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import graph as G
from carteira.operators import similarity as SIM
from carteira.plans import common as C

# Components by a recursive walk over code -> name -> code links.
COMPANY_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT codigo, acao FROM constituent_rows WHERE codigo <> ''),
reach(codigo, other) AS (
  SELECT DISTINCT codigo, codigo FROM e
  UNION
  SELECT r.codigo, e2.codigo FROM reach r JOIN e e1 ON e1.codigo = r.other
  JOIN e e2 ON e2.acao = e1.acao)
SELECT r.codigo, min(r.other) AS group_id, count(DISTINCT r.other) AS n_codes,
       (SELECT count(DISTINCT e.acao) FROM e WHERE e.codigo IN
          (SELECT other FROM reach r2 WHERE r2.codigo = r.codigo)) AS n_names
FROM reach r GROUP BY r.codigo"""


def company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes grouped into issuers through shared company names."""
    return G.company_groups(C.rows(spark, tables_dir))


def nearest_index_by_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each index, the index most similar by weights on the last day."""
    rows = C.rows(spark, tables_dir)
    last_day = rows.agg(F.max("anomesdia")).first()[0]
    snap = C.snapshots(spark, tables_dir).where(F.col("anomesdia") == F.lit(last_day))
    return SIM.nearest_neighbours(snap)
