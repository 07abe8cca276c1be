"""Stored tables: refreshed years, settled flows, dealer summaries and checks taken
while tables are written."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillage.operators import quality
from tillage.operators.series import as_of_join
from tillage.plans import silver, upkeep
from tillage.sources.layers import Lake

FLOWS = ("year int, reporter_code int, flow_code string, partner_code int, cmd_code string, mot_code int, customs_code string, "
         "qty int, net_wgt_kg double, fob_value_usd double, primary_value_usd double, released_at timestamp")


def flow(year, partner, value, released, reporter=1, cmd="870110", qty=2, weight=1.0):
    return year, reporter, "X", partner, cmd, 0, None, qty, weight, value, value, dt.datetime.fromisoformat(released)


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([(1, "AA", "Aland"), (2, "BB", "Beland")], "m49_code int, iso2_code string, country_name string")


def files(lake: Lake) -> set[tuple[str, int]]:
    root = lake.path(*upkeep.TRADE_BY_YEAR)
    return {(os.path.join(folder, name), os.stat(os.path.join(folder, name)).st_mtime_ns)
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def bag(df):
    return sorted(map(repr, df.collect()))


def test_refresh_replaces_touched_years_only(spark, codes, tmp_path):
    lake = Lake(spark, str(tmp_path))
    old = [flow(2020, 2, 10.0, "2021-01-01"), flow(2021, 2, 20.0, "2022-01-01"), flow(2022, 9, 30.0, "2023-01-01")]
    new = [flow(2021, 2, 20.0, "2025-02-01", weight=5.0), flow(2022, 2, 7.0, "2025-02-01"), flow(2023, 2, None, "2025-01-01")]
    table, early = spark.createDataFrame(old + new, FLOWS), spark.createDataFrame(old, FLOWS)
    upkeep.build_trade_table(lake, early, codes)
    before = files(lake)
    late = table.where(F.col("released_at") >= "2025-01-01")
    for _ in range(2):
        assert upkeep.refresh_trade_table(lake, table, codes, late) == [2021, 2022, 2023]
        full = silver.trade_flows_enriched(table, codes)
        assert bag(lake.read(*upkeep.TRADE_BY_YEAR).select(*full.columns)) == bag(full)
        assert {path for path, _ in before & files(lake)} == {path for path, _ in before if "year=2020" in path}
    found = upkeep.trade_table_refresh(lake, table, codes).orderBy("year").collect()
    assert [tuple(r) for r in found] == [(2020, 1, 10.0, False), (2021, 1, 20.0, True), (2022, 2, 37.0, True), (2023, 1, None, True)]


def test_revisions_compare_first_and_latest_versions(spark, tmp_path):
    rows = [flow(2020, 2, 100.0, "2021-01-01"), flow(2020, 2, 90.0, "2021-01-01"), flow(2020, 2, 150.0, "2022-01-01"),
            flow(2020, 3, 50.0, "2021-01-01"), flow(2020, 3, 50.0, "2021-01-01"), flow(2020, 4, None, "2021-01-01"),
            flow(2020, 4, 70.0, "2022-01-01"), flow(2021, 2, None, "2022-01-01")]
    found = upkeep.trade_flow_revisions(Lake(spark, str(tmp_path)), spark.createDataFrame(rows, FLOWS)).orderBy("year").collect()
    assert [tuple(r) for r in found] == [(2020, 1, "X", 3, 2, 150.0, 200.0, pytest.approx(100 / 3)), (2021, 1, "X", 1, 0, None, None, None)]


def test_dealers_of_any_span_from_yearly_summaries(spark, tmp_path):
    # Dealers 0-2999 report in 2020, 2000-4999 in 2021, 0-9 in 2023; a small country has one.
    reports = spark.range(3000).selectExpr("id dealer_id", "'AA' country_code", "2020 year").union(
        spark.range(2000, 5000).selectExpr("id", "'AA'", "2021")).union(spark.range(10).selectExpr("id", "'AA'", "2023")).union(
        spark.sql("select 7L, 'BB', 2021"))
    lake = Lake(spark, str(tmp_path))
    upkeep.store_dealer_summaries(lake, reports.union(reports))
    found = {tuple(r)[:3]: r.dealer_count for r in upkeep.active_dealers_by_period(lake).collect()}
    exact = {("AA", 2020, 2020): 3000, ("AA", 2020, 2021): 5000, ("AA", 2020, 2023): 5000, ("AA", 2021, 2021): 3000,
             ("AA", 2021, 2023): 3010, ("AA", 2023, 2023): 10, ("BB", 2021, 2021): 1}
    assert set(found) == set(exact)
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_as_of_join_takes_the_latest_earlier_row(spark):
    left = spark.createDataFrame([("a", 5), ("a", 2), ("a", None), ("b", 9), (None, 3)], "k string, t int")
    right = spark.createDataFrame([("a", 3, 30), ("a", 5, 50), ("a", 8, 80), ("b", 10, 1), (None, 1, 7), ("a", None, 0)], "k string, s int, v int")
    found = {(r.k, r.t): r.v for r in as_of_join(left, right, ["k"], "t", "s", ["v"]).collect()}
    assert found == {("a", 5): 50, ("a", 2): None, ("a", None): None, ("b", 9): None, (None, 3): 7}


def checks() -> list[quality.Check]:
    return [quality.min_rows("t", 3), quality.not_null("t", ["k"]), quality.value_range("t", "v", 0, 60),
            quality.sums_to("t", "v", ["k"], 100.0, 0.5), quality.sums_to("t", "v", ["k"], 100.0, 50.0, warn_only=True)]


@pytest.mark.parametrize("rows, failed", [
    ([("a", 40.0), ("a", 60.0), ("b", 50.0), ("b", 50.2)], []),
    ([("a", 40.0), ("a", 59.0), ("b", 50.0), ("b", 51.0)], [("sums_to:t.v", 2)]),
    ([(None, 100.0), ("b", 100.0)], [("min_rows:t", 2), ("not_null:t.k", 1), ("range:t.v", 2)]),
    ([("a", None), ("a", 100.0), ("b", None)], [("range:t.v", 1), ("sums_to:t.v", 1)])])
def test_checks_during_the_write_equal_those_of_the_stored_table(spark, tmp_path, rows, failed):
    lake = Lake(spark, str(tmp_path))
    table = spark.createDataFrame(rows, "k string, v double")
    assert lake.write(table, "silver", "t", checks=checks()) == len(rows)
    assert lake.read("silver", "t").columns == ["k", "v"]
    assert lake.report == [tuple(r) for r in quality.checked(table, "t", checks()).collect()]
    assert [(c, int(n)) for c, status, n, _ in lake.report if status == "FAIL"] == failed
    if failed:
        with pytest.raises(quality.QualityGateError):
            quality.enforce_gate(lake.report, "gate")
    else:
        quality.enforce_gate(lake.report, "gate")
