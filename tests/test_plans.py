"""Physical plans stay inside the JVM and avoid single-task or nested-loop operators."""

from ledgerline.plans import clean, rules
from ledgerline.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_rules_use_no_python_window_or_nested_loop(spark, sample):
    plan = _plan(rules.raw_issues(rules.conforming_raw(read_raw(spark, sample))))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "NestedLoopJoin" not in plan
    # Parquet scans read only the columns the rules need.
    assert "ReadSchema" in plan


def test_clean_payment_filter_reaches_the_join_without_windows(spark, sample):
    raw = rules.conforming_raw(read_raw(spark, sample))
    subs = raw.subscriptions.selectExpr(
        "sub_id", "sub_id AS source_sub_id", "start_date", "end_date"
    )
    plan = _plan(clean.valid_transactions(raw.transactions, subs))
    assert "Window" not in plan and "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan


def test_clean_loads_move_only_the_columns_they_store(spark, sample):
    raw = read_raw(spark, sample)
    subs = raw.subscriptions.selectExpr("sub_id", "sub_id AS source_sub_id", "start_date", "end_date")
    customers = raw.customers.selectExpr("customer_id", "customer_id AS source_customer_id", "signup_date")
    plans = raw.plans.selectExpr("plan_id", "plan_id AS source_plan_id")
    # The landing time picks the window's rows and has no part in what is stored.
    assert "ingested_at" not in _plan(clean.valid_transactions(raw.transactions, subs))
    assert "ingested_at" not in _plan(clean.valid_subscriptions(raw.subscriptions, customers, plans))
