"""Test every job against its SQL definition on typical, edge-case and empty tables, and validate its physical plan."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from reelmill.plans.definitions import SQL_FOLDER, sql_definitions
from reelmill.plans.registry import TABLE_JOBS
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql
from tests.watching import PYTHON_OPERATORS, UNSCALABLE_OPERATORS, written_plans

DEFINITIONS = sql_definitions(SQL_FOLDER)
FORBIDDEN_OPERATORS = (*UNSCALABLE_OPERATORS, *PYTHON_OPERATORS)
SORTED_BY = {
    "user_activity": ("user_count", True),
    "rating_extremes": ("best_rating", True),
    "reviews_per_movie": ("comment_count", True),
    "rating_by_year": ("year", False),
    "rating_by_duration": ("duration_group", True),
    "rating_by_duration_lenient": ("duration_group", True),
    "top_critic_reviews_by_publisher": ("review_count", True),
    "top_critic_reviews_by_critic": ("review_count", True),
    "newest_fresh_windows": ("window_json", True),
    "movies_by_listed_rating": ("listed_rating", True),
}
CASES = [
    *((name, "small_data") for name in DEFINITIONS),
    *((name, data) for data in ("odd_data", "empty_data") for name in TABLE_JOBS),
]


@pytest.fixture(scope="module")
def plans():
    with written_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def outcomes(request, spark, plans):
    """Submit the selected cases to a thread pool up front, since jobs on tables this small are mostly idle."""

    def run_job(name: str, data_dir: str):
        result_df = TABLE_JOBS[name](spark, data_dir)
        return result_df, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job(request, outcomes, name, data):
    result_df, rows = outcomes[name, data].result()

    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in DEFINITIONS:
        expected_columns, expected_rows = run_sql(
            request.getfixturevalue(data), DEFINITIONS[name]
        )
        assert result_df.columns == expected_columns
        assert_same_rows(rows, expected_rows)
    elif data == "empty_data":
        assert rows == []
    if name in SORTED_BY:
        sort_column, descending = SORTED_BY[name]
        values = [row[result_df.columns.index(sort_column)] for row in rows]
        assert values == sorted(
            values, key=lambda value: (value is not None, value), reverse=descending
        )


def test_intermediate_writes_use_no_forbidden_operators(outcomes, plans):
    wait(outcomes.values())
    assert len(plans) >= len(outcomes)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in FORBIDDEN_OPERATORS)
    ]


def test_every_sql_definition_has_a_registered_job():
    assert set(DEFINITIONS) <= set(TABLE_JOBS)
