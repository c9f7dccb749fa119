from tests.oracle import compare, duck
from tillstack.plans import jobs
from tillstack.plans import expected_sql as ref


def test_daily_sales_report_matches_duckdb(spark, sf001):
    compare(jobs.daily_sales_report(spark, sf001), duck(sf001), ref.DAILY_SALES_REPORT_SQL)
