"""Rows are dealt out before a task has to keep them."""

import pytest

from shelfline.operators.cleaning import clean_daily_ops
from shelfline.operators.current import current_records
from shelfline.sources.tables import read_daily_ops


def steps_before_dealing(df):
    """What each read of a table passes through up to its first shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    for at in (i for i, line in enumerate(lines) if "Scan parquet" in line):
        above = at
        while above and "Exchange" not in lines[above]:
            above -= 1
        yield "\n".join(lines[above + 1:at])


def check(df):
    found = list(steps_before_dealing(df))
    assert found and not any("Aggregate" in steps or "Sort" in steps for steps in found)


@pytest.mark.parametrize("step", [clean_daily_ops, current_records])
def test_no_task_gathers_an_input_file(spark, sf001, step):
    check(step(read_daily_ops(spark, sf001)))
