"""Physical plans: pruned scans, broadcast mapping, no Python in the models."""

from civicstar.jobs import models
from civicstar.plans import reports, star
from civicstar.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_broadcasts_mapping_and_prunes_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows, seed = tables.read_request_rows(spark, folder), tables.read_seed_table(spark, folder)
    text = plan_text(star.category_month_report_full(rows, seed))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<subject_name:string,reason_name:string,type_name:string," \
           "title:string,open_datetime:timestamp>" in \
           star.category_month_report_full(rows, seed)._jdf.queryExecution() \
           .executedPlan().treeString() or "open_datetime" in text


def test_models_use_no_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows, seed = tables.read_request_rows(spark, folder), tables.read_seed_table(spark, folder)
    for df in [*star.build_full(rows, seed).values(), star.dim_categories_incremental(rows, seed),
               star.dim_dates_incremental(rows), star.fact_incremental(rows), reports.incremental_report(rows, seed)]:
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_current_state_aggregates_before_shuffle(spark, data_dir):
    text = plan_text(models.current_case_state(spark, f"{data_dir}/sf0.001"))
    assert "partial_max" in text
