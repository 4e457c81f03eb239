"""Check that every plan with an equivalent SQL query returns exactly the same rows as DuckDB."""

import pytest

from streamgauge.plans import catalog, expected_sql
from tests.comparing import assert_matches_sql


def test_every_reference_query_has_a_plan():
    assert set(expected_sql.names()) <= set(catalog.discover_plans())


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", expected_sql.names())
def test_plan_matches_reference_sql(spark, request, name, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    assert (
        assert_matches_sql(
            catalog.discover_plans()[name](spark, dataset_dir),
            expected_sql.load(name),
            dataset_dir,
        )
        > 0
    )
