"""Tests for physical plan properties that determine cost at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ratemill.jobs import get_all_jobs
from ratemill.operators.entries import extract_answered_entries, quarantined
from ratemill.operators.payloads import filter_month_range
from ratemill.operators.quotes import get_effective_rate_pairs
from ratemill.operators.reports import build_daily_rows, report_lines
from ratemill.plans.harvest import Harvest
from ratemill.settings import SMALL_INPUT_BYTES
from ratemill.sources.landing import LandingZone
from tests.support import day


@pytest.fixture
def landing(spark, sample_dir) -> LandingZone:
    """Return the sample tables in a session that does not treat them as small inputs."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, 0)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return LandingZone(session, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_parsing_all_shapes_uses_one_scan_one_shuffle_and_one_python_eval(
    landing, plan_of
):
    december_df = filter_month_range(
        landing.payloads, day("2025-12-01"), day("2025-12-01")
    )
    plan = plan_of(quarantined(extract_answered_entries(december_df, landing.specs)))
    assert (
        plan.count("raw_payload.parquet"),
        count_shuffles(plan),
        plan.count("EvalPython"),
    ) == (1, 1, 1)
    assert "EqualTo(status,200)" in plan or "EqualNullSafe(status,200)" in plan
    assert "LessThanOrEqual(payload_date,2025-12-31)" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_report_without_skewed_source_months_uses_one_shuffle(landing, plan_of):
    for shape in ("paged_class", "long_csv"):
        entries_df = Harvest.of(landing.payloads, landing.specs, [shape]).entries
        assert (
            count_shuffles(
                plan_of(report_lines(build_daily_rows(entries_df, None, [shape]), None))
            )
            == 1
        )


def test_quotes_use_filter_pushdown_and_partial_aggregation(landing, plan_of):
    plan = plan_of(get_effective_rate_pairs(landing.quotes, landing.specs))
    assert "In(currency, [EUR,USD])" in plan
    assert (
        count_shuffles(plan) == 1 and "partial_max" in plan.partition(" Exchange ")[2]
    )


@pytest.mark.parametrize("name", ["fetch_status_audit", "fetch_retry_recovery"])
def test_fetch_audits_prune_body_column(landing, plan_of, name):
    assert "body" not in plan_of(get_all_jobs()[name](landing.spark, landing.folder))


@pytest.mark.parametrize(
    "name",
    [
        "asof_rate_lookup",
        "known_at_rate_lookup",
        "convert_at_monthly_average",
        "cross_rate_outliers",
        "grid_unpivot",
    ],
)
def test_lookups_and_comparisons_avoid_cross_joins_and_single_partition(
    landing, plan_of, name
):
    plan = plan_of(get_all_jobs()[name](landing.spark, landing.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def shuffled_columns(plan) -> set[str]:
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    exchange_columns = (
        plan.schema().fieldNames() if plan.nodeName() == "Exchange" else []
    )
    return set(exchange_columns).union(*map(shuffled_columns, children))


@pytest.mark.parametrize(
    "name",
    ["monthly_run", "backfill_all_sources", "extract_quotes", "report_release_gate"],
)
def test_payload_bodies_are_not_shuffled(landing, monkeypatch, name):
    shuffled = set()
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args) -> None:
        if writer._spark is landing.spark:
            plan = writer._df._jdf.queryExecution().executedPlan()
            shuffled.update(
                shuffled_columns(
                    plan.initialPlan()
                    if plan.nodeName() == "AdaptiveSparkPlan"
                    else plan
                )
            )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    get_all_jobs()[name](landing.spark, landing.folder)
    assert "lines" in shuffled and not shuffled & {"body", "body_text"}
