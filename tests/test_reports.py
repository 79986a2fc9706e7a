"""Each job against DuckDB SQL that states what it returns."""

import pytest
from comparing import assert_same_rows

from batchmind.plans import (
     feedback_reports,
)


def test_labelled_reports_match_sql(spark, sf001):
    fb = feedback_reports.read_table(spark, sf001, "feedback")
    calls = feedback_reports.read_table(spark, sf001, "llm_calls")
    assert_same_rows(feedback_reports.sentiment_daily_by_shop(fb, calls), feedback_reports.SENTIMENT_DAILY_SQL, sf001)
    assert_same_rows(feedback_reports.customer_sentiment_profile(fb, calls), feedback_reports.CUSTOMER_PROFILE_SQL, sf001)
