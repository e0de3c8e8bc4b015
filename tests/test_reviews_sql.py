"""Review queries against their plain-SQL statements, on two table sets."""

import pytest

from plexus.plans import reviews as jobs
from plexus.plans.reviews import sql_statements as sql
from tests.oracle import assert_matches

CASES = [
    ("clean_businesses", sql.CLEAN_BUSINESSES_SQL, False),
    ("ratings_in_category", sql.RATINGS_IN_CATEGORY_SQL, False),
    ("top_rated_in_state", sql.TOP_RATED_IN_STATE_SQL, True),
    ("top_rated_per_state", sql.TOP_RATED_PER_STATE_SQL, False),
    ("business_mean_ratings", sql.BUSINESS_MEAN_RATINGS_SQL, False),
    ("category_mean_ratings", sql.CATEGORY_MEAN_RATINGS_SQL, False),
    ("reviews_unknown_business", sql.REVIEWS_UNKNOWN_BUSINESS_SQL, False),
    ("duplicate_businesses", sql.DUPLICATE_BUSINESSES_SQL, False),
    ("reviews_with_business", sql.REVIEWS_WITH_BUSINESS_SQL, False),
    ("top_reviewers", sql.TOP_REVIEWERS_SQL, True),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, tables, name, statement, ordered):
    data_dir = request.getfixturevalue(tables)
    assert_matches(getattr(jobs, name)(spark, data_dir), statement, data_dir, ordered=ordered)
