"""A fixture that captures the physical plan of every DataFrame an operator stages."""

import pytest
from pyspark.sql import DataFrame

from ratemill.llm import steps


class QueryPlans(list):
    def add(self, df: DataFrame) -> DataFrame:
        self.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def mention(self, *substrings: str) -> bool:
        return any(substring in plan for plan in self for substring in substrings)

    def leave_the_jvm(self) -> bool:
        return self.mention("Python", "Pandas", "InArrow")


@pytest.fixture
def plans(monkeypatch) -> QueryPlans:
    captured_plans = QueryPlans()
    original_stage = steps.stage
    monkeypatch.setattr(
        steps, "stage", lambda df: original_stage(captured_plans.add(df))
    )
    return captured_plans
