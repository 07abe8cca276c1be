"""Layered pipeline, exports and the streaming upkeep: file round trips,
idempotent reruns, missing tables, and restarts of the stream."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillage.plans import jobs, pipeline
from tillage.sources import payloads
from tillage.streaming import changes, dealer_sales, exporter_totals


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_csv_round_trip_keeps_every_value(spark, sf001):
    back = pipeline.csv_typed_ingest(spark, sf001)
    original = spark.read.parquet(os.path.join(sf001, "brand_shares.parquet"))
    assert _bag(back) == _bag(original)


def test_csv_round_trip_odd_text(spark):
    # Made-up brand rows with commas, doubled quotes, an en dash, leading
    # spaces, a line break, an empty string and nulls.
    rows = [("IN", "  Acme, Ltd", 'He said "go"', None, 12.5, "20–75 HP", "A-1, A-2", "line one\nline two"),
            ("IN", "Others", None, "", None, None, None, None)]
    df = spark.createDataFrame(rows, pipeline.BRAND_SCHEMA)
    path = tempfile.mkdtemp(prefix="tillage-csv-")
    pipeline.write_delimited(df, os.path.join(path, "out"), pipeline.BRAND_EXPORT_HEADER)
    assert _bag(pipeline.read_delimited(spark, os.path.join(path, "out"), pipeline.BRAND_SCHEMA)) == _bag(df)


def test_json_export_reads_back_equal(spark, sf001):
    back = pipeline.gold_json_export(spark, sf001)
    assert _bag(back) == _bag(jobs.market_summary(spark, sf001))


def test_inventory_reports_missing_table(spark, sf001):
    rows = {r.table_name: r for r in pipeline.layer_inventory(spark, sf001).collect()}
    assert rows["value_chain"].status == "missing" and rows["value_chain"].row_count is None
    assert rows["trade_flows"].column_count == 12


def test_bronze_rerun_replaces(spark, sf001):
    first = {r.table_name: r.row_count for r in pipeline.bronze_ingest(spark, sf001).collect()}
    second = {r.table_name: (r.row_count, r.column_count) for r in pipeline.bronze_ingest(spark, sf001).collect()}
    assert {k: v[0] for k, v in second.items()} == first
    assert second["season_weights"][1] == 6 + 3


def test_failed_payloads_give_no_rows(spark):
    # Made-up API responses: one good body, one error body, one truncated body.
    good = '{"data": [{"period": 2024, "reporterDesc": "Ålandia", "reporterCode": 1, "qty": null, "flowCode": "X"}]}'
    bodies = [(1, 2024, "X", good), (2, 2024, "X", '{"error": "rate limited"}'), (3, 2024, "X", '{"data": [{"per')]
    df = spark.createDataFrame(bodies, "payload_id long, year int, flow_code string, body string")
    recs = payloads.trade_payload_ingest(df).collect()
    assert [(r.payload_id, r.record_index, r.reporter_desc, r.qty) for r in recs] == [(1, 1, "Ålandia", None)]
    assert sorted(r.payload_id for r in payloads.failed_trade_payloads(df).collect()) == [2, 3]


def test_series_payloads_with_only_old_observations_failed(spark):
    # Made-up API responses.
    bodies = [(1, '{"observations": [{"date": "1999-12-01", "value": "1"}]}'), (2, '{"observations": []}'),
              (3, '{"observations": [{"date": "1999-12-01"}, {"date": "2000-01-01", "value": "2"}]}'), (4, None)]
    df = spark.createDataFrame(bodies, "payload_id long, body string")
    assert sorted(r.payload_id for r in payloads.failed_series_payloads(df).collect()) == [1, 2, 4]


def test_payload_ingest_lands_records_and_failures(spark, sf001):
    from tillage.session import lake_dir
    landed = jobs.trade_payload_ingest(spark, sf001)
    assert landed.count() == jobs.Tables(spark, sf001).trade_records.count()
    failed = spark.read.parquet(os.path.join(lake_dir(spark), "bronze", "trade_records_failed"))
    assert not set(r.payload_id for r in failed.collect()) & set(r.payload_id for r in landed.select("payload_id").collect())


def test_stream_restart_gives_batch_result(spark, sf001):
    reports = spark.read.parquet(os.path.join(sf001, "dealer_sales.parquet"))
    work = tempfile.mkdtemp(prefix="tillage-stream-")
    source, sink, ckpt = (os.path.join(work, n) for n in ("source", "sink", "ckpt"))
    parts = reports.withColumn("_part", F.pmod(F.col("report_id"), F.lit(3)))
    # First run sees two files, including repeats of later reports.
    for i in (0, 1):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
    dealer_sales.start_upkeep(spark, source, sink, ckpt, max_files=1, fold_every=2).awaitTermination()
    # Restart after more reports (late ones included) have landed.
    parts.where(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(source)
    reports.limit(50).write.mode("append").parquet(source)
    dealer_sales.start_upkeep(spark, source, sink, ckpt, max_files=1, fold_every=2).awaitTermination()
    assert os.path.exists(os.path.join(sink, "folded", "batch=3", "_SUCCESS"))
    got = dealer_sales.current_table(spark, sink)
    assert _bag(got) == _bag(jobs.monthly_sales_clean(spark, sf001))


def test_unfinished_fold_is_ignored_and_written_again(spark):
    table = tempfile.mkdtemp(prefix="tillage-fold-")

    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def batch(k, v):
        return spark.createDataFrame([(k, v)], "k string, v int")

    changes.write_changes(batch("a", 1), table, 0, newest, fold_every=2)
    changes.write_changes(batch("a", 2), table, 1, newest, fold_every=2)
    os.remove(os.path.join(table, "folded", "batch=1", "_SUCCESS"))
    schema = batch("a", 1).schema
    assert _bag(newest(changes.read_changes(spark, table, schema))) == [("a", 2)]
    changes.write_changes(batch("a", 2), table, 1, newest, fold_every=2)
    changes.write_changes(batch("b", 5), table, 2, newest, fold_every=2)
    assert _bag(changes.read_changes(spark, table, schema)) == [("a", 2), ("b", 5)]


def test_refetched_responses_replace_whatever_their_order(spark):
    # Made-up API responses: a request fetched twice, a later failure, an unnamed request.
    def body(*records):
        return json.dumps({"data": [dict(zip(("period", "reporterCode", "reporterDesc", "partnerCode", "primaryValue", "qty",
                                              "flowCode"), r)) for r in records]})

    old = body((2020, 1, "Å", 2, 10.0, 1, "X"), (2020, 9, "Gone", 2, 99.0, 1, "X"))
    new = body((2020, 1, "Å", 2, 20.0, None, "X"), (2020, 1, "Å", 2, 20.0, None, "X"), (2020, 1, "Å", None, 5.0, None, "X"),
               (2020, 1, "Å", 0, 45.0, 7, "X"), (2020, 1, "Å", 3, 0.0, 7, "X"), (2020, 1, "Å", 3, 8.0, 7, "M"))
    rows = [(2, 2020, "X", "2024-01-02", new), (1, 2020, "X", "2024-01-01", old), (3, 2020, "X", "2024-01-03", '{"data": []}'),
            (4, None, None, "2024-01-01", body((2021, 1, "Å", 2, 1.0, 3, "X")))]
    for order in (rows, rows[::-1]):
        source, sink, ckpt = (tempfile.mkdtemp(prefix="tillage-trade-") for _ in range(3))
        for i, row in enumerate(order):
            df = spark.createDataFrame([row], "payload_id long, year int, flow_code string, fetched_at string, body string")
            df.withColumn("fetched_at", F.to_timestamp("fetched_at")).coalesce(1).write.mode("append").parquet(source)
            if i % 2:
                exporter_totals.start_upkeep(spark, source, sink, ckpt, max_files=1, fold_every=3).awaitTermination()
        assert _bag(exporter_totals.current_totals(spark, sink)) == [(2020, 1, "Å", 45.0, None, 1), (2021, 1, "Å", 1.0, 3, 1)]
        assert [r.payload_id for r in spark.read.parquet(f"{sink}/quarantine").collect()] == [3]


@pytest.mark.parametrize("job", ["silver_quality_gate", "gold_quality_gate"])
def test_gates_pass_on_sample_tables(spark, sf001, job):
    statuses = {r.status for r in getattr(pipeline, job)(spark, sf001).collect()}
    assert "FAIL" not in statuses
