"""Plan shape: built-in expressions only, pruned scans, shared shuffles."""

from carteira.plans import history


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_refinement_stays_in_the_jvm(spark, tiny):
    plan = plan_text(history.refine_history(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = history.snapshot_gaps(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<index_code:string,anomesdia:date>" in plan


def test_code_lookup_is_pushed_to_the_scan(spark, tiny):
    plan = plan_text(history.ticker_history(spark, tiny))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(codigo,QZMA3)" in line for line in pushed)


def test_series_window_shares_the_dedupe_shuffle(spark, tiny):
    plan = history.refine_history(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    # One hash exchange on the series key feeds both duplicate removal and
    # the window; the other exchanges belong to the small file table.
    series_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(index_code" in line and "codigo" in line]
    assert len(series_exchanges) == 1


def test_hot_code_aggregates_combine_before_the_shuffle(spark, tiny):
    # one code sits in almost every index: its per-day totals must be
    # pre-aggregated in every task before rows meet by code
    plan = history.cross_index_presence(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum(part_pct" in plan and "partial_max(part_pct" in plan


def test_repeated_rows_are_found_by_hash(spark, tiny):
    # whole rows are grouped only where a hash repeats
    plan = history.duplicate_raw_rows(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = ["".join(plan[i + 1:i + 3]) for i, line in enumerate(plan) if "Aggregate [source_file" in line]
    assert below and all("Join LeftSemi" in lines for lines in below)


def test_only_files_with_reruns_are_made_distinct(spark, tiny):
    plan = history.rerun_differences(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = ["".join(plan[i + 1:i + 3]) for i, line in enumerate(plan)
             if "Aggregate [" in line and "codigo" in line and "part_pct" in line]
    assert below and all("Join LeftSemi" in lines for lines in below)
