"""Tests for the cube's aggregates on edge-case data and the shuffles in its physical plan."""

import random
import re

import pytest

from casemart.queries.reporting import type_agency_safety_cube
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_executed_plan,
    rows_of,
    write_dataset,
)


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    # Synthetic data: null and orphan keys, null and empty dimension values, keys that share a
    # value, duplicate rows, and a skewed subject that covers a third of the cases.
    rng = random.Random(3)
    subjects = [None, "", *["luz"] * 30, *(f"subject {n}" for n in range(60))]
    keys = [None, 1, 2, 3, 4, 99]
    fact_rows = [
        (*rng.choices(keys, k=3), None, rng.choice(subjects), 1) for _ in range(900)
    ]
    tables = {
        "pub_fato": fact_rows + fact_rows[::5],
        "pub_dim_tipo": [(1, None), (2, ""), (3, "Elogio"), (4, "elogio")],
        "pub_dim_orgao": [
            (0, "B"),
            (1, "A"),
            (2, None),
            (3, "B"),
            (4, "A"),
            (5, "unused"),
        ],
        "pub_dim_safety": [(1, "none", "none"), (2, "pii", "none"), (3, "none", "pii")],
    }
    return write_dataset(tmp_path_factory.mktemp("star"), tables)


@pytest.mark.parametrize("session", ["spark", "many_tasks"])
def test_cube_counts_distinct_subjects_per_group(request, session, star_dir):
    cube = type_agency_safety_cube(request.getfixturevalue(session), star_dir)
    assert_same_rows(
        rows_of(cube), rows_of(run_reference_query(star_dir, "type_agency_safety_cube"))
    )


def test_cube_does_not_shuffle_subjects_per_grouping_set(spark, star_dir):
    plan = get_executed_plan(type_agency_safety_cube(spark, star_dir))
    (grouping_exchange,) = re.findall(r"Exchange hashpartitioning.*grouping_id.*", plan)
    assert "assunto" not in grouping_exchange
