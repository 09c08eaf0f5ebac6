from quarry.plans import crashes, reference_sql
from tests.conftest import assert_same_rows, duck_run


def test_class_rates_matches_sql(spark, sf001):
    assert_same_rows(crashes.class_rates(spark, sf001), duck_run(sf001, reference_sql("class_rates")))
