"""Plan shape: filters reach the scan, the per-file layout side is broadcast, and no
row-at-a-time Python runs in the billing and text jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from lineforge.plans import billing, words
from lineforge.sources.files import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_adjustment_prefix_filter_is_pushed_and_layouts_broadcast(spark, tables):
    lines = read_table(spark, f"{tables}/sf0.01", "bill_lines")
    adjustments = billing.billing_adjustments(lines)
    adjustments.collect()
    plan = _plan(adjustments)
    assert "StringStartsWith(line,ADJUSTMENTS)" in plan
    final = plan.split("Final Plan")[1].split("Initial Plan")[0] if "Final Plan" in plan else plan
    assert "BroadcastHashJoin" in final
    assert "SortMergeJoin" not in final
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_large_layout_table_joins_with_split_of_a_hot_file(spark, tables):
    lines = read_table(spark, f"{tables}/sf0.1", "bill_lines")
    expected = billing.billing_adjustments(lines).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        adjustments = billing.billing_adjustments(lines)
        rows = len(adjustments.collect())
        plan = _plan(adjustments)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert "skew=true" in plan
    assert rows == expected


def test_scans_read_only_needed_columns(spark, tables):
    files = read_table(spark, f"{tables}/sf0.01", "bill_files")
    lines = read_table(spark, f"{tables}/sf0.01", "bill_lines")
    plan = _plan(billing.record_presence(lines))
    assert "ReadSchema: struct<file_path:string,line_no:bigint,line:string>" in plan
    plan = _plan(billing.load_report(files, lines))
    assert "size_bytes" in plan and "modified_at" not in plan


def test_word_count_combines_map_side_without_python(spark, tables):
    lines = read_table(spark, f"{tables}/sf0.01", "text_lines")
    plan = _plan(words.word_count(lines))
    assert plan.count("HashAggregate") >= 4
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _jobs_run(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))
