"""DataFrame-to-DataFrame jobs.  Each takes and returns DataFrames and
leaves session settings alone.

pages        which landed pages count (the page walk) and their records
cleaning     table-level text and number cleaning, parse-failure report
ingest       typed records, keep-first per code, run report, local export
snapshots    newest file per index-day, superseded files, reruns, quality
refine       day-over-day change per series, tiers, trailing windows
metrics      daily and monthly aggregates, rankings, quantiles, sampling
membership   entries and exits, rebalances, series breaks, streaks, gaps
landing      landed snapshots against the store, refreshing refined days
arrivals     notifications to per-file refinement, listing reconciliation
graph        issuer groups as connected components of codes and names
similarity   nearest index by cosine of weight vectors
models       weight forecast, tier-change risk, weight anomalies
"""
