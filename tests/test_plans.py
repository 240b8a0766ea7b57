"""Compare each plan with its SQL definition on the site selected by ``--site``."""

from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from zoneflow.plans import get_all_plans
from zoneflow.plans.definitions import list_sql_plans, get_plan_sql

PLANS = get_all_plans()


def normalize_ids_by_description(table: pa.Table) -> pa.Table:
    """Reassign case IDs in description order, as concurrent writers claim them in any order."""
    descriptions = table["case_describe"].to_pylist()
    case_ids = table["case_id"].to_pylist()
    id_by_description = dict(
        zip(sorted(set(descriptions)), sorted(set(case_ids)), strict=True)
    )
    assert len(set(zip(descriptions, case_ids))) == len(id_by_description)
    normalized_ids = pa.array(map(id_by_description.get, descriptions), pa.int64())
    return table.set_column(
        table.column_names.index("case_id"), "case_id", normalized_ids
    )


@pytest.mark.parametrize("plan", PLANS)
def test_plan_matches_sql_definition(plan, plan_results, site_dir):
    """Estimates and models have no SQL definition, so they are only run here and tested elsewhere."""
    actual = plan_results[plan].result()
    if plan == "save_cases_concurrently":
        actual = normalize_ids_by_description(actual)
    if plan in list_sql_plans():
        assert_same_rows(actual, run_sql(get_plan_sql(plan), site_dir))


@pytest.mark.parametrize(
    "name",
    ["run_presence_job", "run_transition_case", "hourly_arrivals", "spatial_join"],
)
def test_main_plans_match_sql_on_sample_data(name, spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = PLANS[name](spark, str(data_dir)).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(get_plan_sql(name), data_dir))


def test_every_sql_definition_has_a_plan_and_every_plan_is_documented():
    assert set(list_sql_plans()) <= PLANS.keys()
    assert all(plan.__doc__ for plan in PLANS.values())
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"`{name}`" not in plan_docs] == []
