"""Quality rules on hand-built rows, including the rule pairs that share a log key."""

from ledgerline.plans import rules

from helpers import D, raw


def _issues(spark, **tables):
    r = rules.conforming_raw(raw(spark, **tables))
    return sorted((x.table_name, x.record_id, x.issue_type, x.detail_key, x.detail) for x in rules.raw_issues(r).collect())


def test_plan_type_and_category_share_a_key_and_category_wins(spark):
    got = _issues(spark, pl=[(1, "P", "monthly", 1, "Gold", 10), (2, "Q", "Annual", 0, "Starter", -5)])
    assert got == [
        ("raw.raw_plans", 1, "INVALID_CATEGORY", "", "category = Gold"),
        ("raw.raw_plans", 2, "NEGATIVE_NUMBER", "", "base_price = -5.00, billing_cycle_months = 0"),
    ]


def test_null_amount_wins_over_missing_parts(spark):
    got = _issues(spark, tx=[(1, None, D(2025, 1, 1), None, None)])
    assert got == [("raw.raw_transactions", 1, "NULL_VALUE", "", "amount IS NULL")]


def test_date_bounds_and_zero_amount(spark):
    got = _issues(
        spark,
        cust=[(1, "A", "X", "I", D(2019, 12, 31)), (2, "B", "X", "I", D(2020, 1, 1)), (3, "C", "X", "I", D(2030, 12, 31)), (4, "D", "X", "I", D(2031, 1, 1))],
        pl=[(1, "P", "Monthly", 1, "Starter", 5)],
        subs=[(1, 2, 1, D(2025, 1, 1), None, 0), (2, 2, 1, D(2025, 2, 1), None, -8)],
    )
    assert ("raw.raw_customers", 1, "DATE_OUT_OF_RANGE", "", "signup_date = 2019-12-31") in got
    assert ("raw.raw_customers", 4, "DATE_OUT_OF_RANGE", "", "signup_date = 2031-01-01") in got
    assert not any(r[1] in (2, 3) and r[0] == "raw.raw_customers" for r in got)
    assert ("raw.raw_subscriptions", 1, "NEGATIVE_NUMBER", "", "amount = 0 (zero-amount subscriptions are not allowed)") in got
    assert ("raw.raw_subscriptions", 2, "NEGATIVE_NUMBER", "", "amount = -8.00") in got


def test_duplicates_fold_case_fully_but_keep_spaces(spark):
    got = _issues(
        spark,
        cust=[
            (1, "Straße", "de", "I", D(2021, 1, 1)),
            (2, "STRASSE", "DE", "J", D(2021, 1, 1)),
            (3, "Straße ", "DE", "I", D(2021, 1, 1)),
        ],
    )
    assert got == [("raw.raw_customers", 2, "DUPLICATE", "", "duplicate of customer_id = 1")]


def test_missing_parents_and_date_logic(spark):
    got = _issues(
        spark,
        cust=[(1, "A", "X", "I", D(2025, 3, 1))],
        pl=[(1, "P", "Monthly", 1, "Starter", 5)],
        subs=[(1, 1, 7, D(2025, 2, 1), D(2025, 1, 1), 10), (2, 8, None, D(2025, 5, 1), D(2025, 6, 1), 10)],
        tx=[(1, 2, D(2025, 4, 1), "Success", 1), (2, 2, D(2025, 7, 1), "success", 1), (3, 5, D(2025, 5, 5), "Failed", 0)],
    )
    assert ("raw.raw_subscriptions", 1, "MISSING_FK", "plan_id", "plan_id = 7 not found in raw.raw_plans") in got
    assert ("raw.raw_subscriptions", 1, "DATE_LOGIC_ERROR_SIGNUP", "", "signup_date (2025-03-01) > start_date (2025-02-01)") in got
    assert ("raw.raw_subscriptions", 1, "DATE_LOGIC_ERROR_DATES", "", "end_date (2025-01-01) < start_date (2025-02-01)") in got
    assert ("raw.raw_subscriptions", 2, "MISSING_FK", "customer_id", "customer_id = 8 not found in raw.raw_customers") in got
    assert ("raw.raw_transactions", 1, "DATE_LOGIC_ERROR_DATES", "", "tx_date (2025-04-01) < start_date (2025-05-01)") in got
    assert ("raw.raw_transactions", 2, "DATE_LOGIC_ERROR_DATES", "", "tx_date (2025-07-01) > end_date (2025-06-01)") in got
    assert ("raw.raw_transactions", 2, "INVALID_CATEGORY", "", "status = success") in got
    assert ("raw.raw_transactions", 3, "MISSING_FK", "", "sub_id = 5 not found in raw.raw_subscriptions") in got


def test_quarantined_rows_are_absent(spark):
    long_name = "N" * 101
    got = _issues(spark, cust=[(1, long_name, None, "I", D(2021, 1, 1)), (2, "Ok", None, "I", D(2021, 1, 1))])
    assert got == [("raw.raw_customers", 2, "NULL_VALUE", "", "country IS NULL")]
