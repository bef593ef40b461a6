"""Physical-plan checks: the operators stay in the JVM and aggregate map-side."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from weblex.operators import documents as docs
from weblex.operators import logs, text
from weblex.plans import text_jobs
from weblex.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def log(spark):
    return read_table(spark, data_dir("sf0.01"), "access_log", ["line_id", "line"])


def corpus(spark):
    return read_table(spark, data_dir("sf0.01"), "corpus_lines", ["line_id", "work", "line"])


@pytest.mark.parametrize("build", [
    lambda s: logs.ip_count(log(s)),
    lambda s: logs.status_count(log(s)),
    lambda s: logs.image_request_count(log(s)),
    lambda s: logs.ip_count_by_month(log(s)),
    lambda s: logs.ip_count_by_hour(log(s)),
    lambda s: logs.parsed_requests(log(s)),
    lambda s: logs.rejected_lines(log(s)),
    lambda s: text.word_count(corpus(s)),
    lambda s: text.long_word_count(corpus(s)),
], ids=["ip", "status", "image", "month", "hour", "parse", "rejected", "words", "long_words"])
def test_no_python_evaluation(spark, build):
    p = plan_of(build(spark))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_counts_aggregate_before_the_shuffle(spark):
    for df in (logs.ip_count(log(spark)), text.word_count(corpus(spark)),
               logs.ip_count_by_month(log(spark))):
        p = plan_of(df)
        assert "partial_count" in p
        assert p.index("Exchange hashpartitioning") < p.index("partial_count")


def test_words_are_counted_before_the_vocabulary_join(spark):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan_of(text_jobs.vocabulary_word_count_by_work(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert p.index("LeftSemi") < p.index("partial_count")


@pytest.mark.parametrize("build", [logs.ip_count, logs.ip_count_by_month, logs.ip_count_by_hour, logs.parsed_requests])
def test_a_line_is_cut_once(spark, build):
    p = plan_of(build(log(spark))).split("FileScan")[0]
    assert p.count("split(") + p.count("regexp_extract(line") <= 2


def test_loads_write_straight_from_the_scan(spark):
    for build in (docs.monthly_documents, docs.access_log_documents, docs.all_collection_documents):
        assert "Exchange" not in plan_of(build(log(spark)))


def test_top_clients_are_cut_before_they_meet(spark):
    for build in (logs.top_clients, logs.top_clients_per_month):
        p = plan_of(build(log(spark)))
        assert p.count("WindowGroupLimit") == 2 and p.count("Exchange") == 2


def test_scans_read_only_used_columns(spark):
    df = logs.ip_count(read_table(spark, data_dir("sf0.01"), "access_log"))
    p = plan_of(df)
    assert "ReadSchema: struct<line:string>" in p
