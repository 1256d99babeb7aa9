"""Comparison helpers: rows as sorted, normalised tuples."""

import math
import uuid

import duckdb

TABLES = ["index_registry", "portfolio_pages", "constituent_rows", "raw_objects",
          "arrival_events", "constituent_prices"]


def norm(v, digits=6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def tasks_of(spark, run):
    """How many tasks Spark planned while ``run`` was called."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, group)
    run()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    return sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
