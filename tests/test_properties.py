"""Laws that hold without a fixed expected output: partitioning does not
change results, keep-first is idempotent, reruns change nothing,
approximations stay within their bounds, and models beat their baselines."""

import math
import os

from pyspark.sql import functions as F
from carteira.operators.metrics import sample_rows
from carteira.operators.refine import refine_history
from carteira.plans import history, structure
from carteira.sources.tables import read_table
from tests.helpers import rows_of, sql_rows


def test_refinement_ignores_input_partitioning(spark, tiny):
    rows = read_table(spark, tiny, "constituent_rows")
    base = rows_of(refine_history(rows))
    assert rows_of(refine_history(rows.repartition(7, "codigo"))) == base
    assert rows_of(refine_history(rows.coalesce(1))) == base


def test_sample_is_reproducible_and_sized(spark, data_root):
    refined = history.refine_history(spark, os.path.join(data_root, "sf0.01"))
    keys = ["index_code", "anomesdia", "ticker"]
    a = rows_of(sample_rows(refined, keys, 0.01, seed=3))
    assert a == rows_of(sample_rows(refined, keys, 0.01, seed=3))
    assert a != rows_of(sample_rows(refined, keys, 0.01, seed=4))
    per_index = {r.index_code: r["count"] for r in refined.groupBy("index_code").count().collect()}
    got = {r.index_code: r["count"] for r in
           sample_rows(refined, keys, 0.01, seed=3).groupBy("index_code").count().collect()}
    for idx, n in per_index.items():
        k = got.get(idx, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_quantiles_within_rank_bound(spark, tiny):
    q = {r.anomesdia: r for r in history.approx_weight_quantiles(spark, tiny).collect()}
    refined = history.refine_history(spark, tiny).where(
        F.col("part_pct").isNotNull() & ~F.isnan("part_pct"))
    weights = {}
    for r in refined.select("anomesdia", "part_pct").collect():
        weights.setdefault(r.anomesdia, []).append(r.part_pct)
    for day, ws in weights.items():
        n = len(ws)
        for frac, got in ((0.5, q[day].p50), (0.9, q[day].p90), (0.99, q[day].p99)):
            below = sum(w < got for w in ws)
            at_or_below = sum(w <= got for w in ws)
            assert below <= frac * n + 0.01 * n and at_or_below >= frac * n - 0.01 * n
        assert q[day].n_rows == n


def test_distinct_codes_within_five_percent(spark, tiny):
    exact = {r[0]: (r[1], r[2]) for r in sql_rows(tiny, """
        SELECT date_trunc('month', anomesdia)::DATE, count(DISTINCT codigo), count(*)
        FROM constituent_rows GROUP BY 1""")}
    for r in history.approx_distinct_codes_by_month(spark, tiny).collect():
        codes, n = exact[r.month_start]
        assert abs(r.approx_codes - codes) <= 0.05 * codes and r.n_rows == n


def test_nearest_index_matches_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = {r.index_code: (r.neighbour, r.similarity)
           for r in structure.nearest_index_by_weights(spark, sf).collect()}
    pairs = sql_rows(sf, """
      WITH files AS (SELECT index_code, anomesdia, source_file, max(file_modified_at) ts
                     FROM constituent_rows GROUP BY ALL),
      newest AS (SELECT * FROM files f WHERE NOT EXISTS (SELECT 1 FROM files g
                 WHERE g.index_code = f.index_code AND g.anomesdia = f.anomesdia
                 AND (g.ts > f.ts OR (g.ts = f.ts AND g.source_file < f.source_file)))),
      v AS (SELECT DISTINCT r.* FROM constituent_rows r JOIN newest n USING (source_file)
            WHERE r.anomesdia = (SELECT max(anomesdia) FROM constituent_rows)
              AND r.part_pct IS NOT NULL AND NOT isnan(r.part_pct)),
      idx AS (SELECT DISTINCT index_code FROM v),
      norms AS (SELECT index_code, sqrt(sum(part_pct * part_pct)) nrm FROM v GROUP BY 1),
      dots AS (SELECT a.index_code i, b.index_code j, sum(a.part_pct * b.part_pct) d
               FROM v a JOIN v b ON a.codigo = b.codigo AND a.index_code <> b.index_code GROUP BY 1, 2)
      SELECT x.index_code, y.index_code,
             coalesce(d / nullif(nx.nrm * ny.nrm, 0), 0.0)
      FROM idx x JOIN idx y ON x.index_code <> y.index_code
      JOIN norms nx ON nx.index_code = x.index_code JOIN norms ny ON ny.index_code = y.index_code
      LEFT JOIN dots ON dots.i = x.index_code AND dots.j = y.index_code""")
    best, sim = {}, {}
    for i, j, s in pairs:
        best[i] = max(best.get(i, -1.0), s)
        sim[(i, j)] = s
    assert set(got) == set(best)
    for i, (j, s) in got.items():
        assert abs(s - sim[(i, j)]) < 1e-6 and s >= best[i] - 0.01
    # With every code treated as widely held, prefix filtering must still
    # find a partner within the slack of the best.
    from carteira.operators.similarity import nearest_neighbours
    from carteira.plans import common as C
    rows = C.rows(spark, sf)
    last = rows.agg(F.max("anomesdia")).first()[0]
    snap = C.snapshots(spark, sf).where(F.col("anomesdia") == last)
    for i, j, s in [tuple(r) for r in nearest_neighbours(snap).collect()]:
        assert abs(s - sim[(i, j)]) < 1e-6 and s >= best[i] - 0.01


def test_company_groups_law(spark, tiny):
    groups = {r.codigo: r.group_id for r in structure.company_groups(spark, tiny).collect()}
    shared = sql_rows(tiny, """SELECT DISTINCT a.codigo, b.codigo FROM constituent_rows a
        JOIN constituent_rows b ON a.acao = b.acao WHERE a.codigo <> '' AND b.codigo <> ''""")
    assert all(groups[a] == groups[b] for a, b in shared)
    assert all(g <= c for c, g in groups.items())
