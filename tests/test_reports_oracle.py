from adfunnel.plans import match_reports as jobs
from adfunnel.plans import reference_sql as ref
from adfunnel.plans.reference_sql import report_facts_sql
from tests.compare import assert_same_rows, duck


def test_report_facts_match_sql(spark, sf001):
    assert_same_rows(jobs.report_facts(spark, sf001), duck(sf001, report_facts_sql()))


def test_visit_counts_match_sql(spark, odd):
    assert_same_rows(jobs.page_views(spark, odd), duck(odd, ref.page_views_sql()))
    assert_same_rows(jobs.unique_visitors(spark, odd), duck(odd, ref.unique_visitors_sql()))


def test_changelog_state_matches_sql(spark, odd):
    assert_same_rows(jobs.apply_registry_changelog(spark, odd), duck(odd, ref.registry_state_sql()))
