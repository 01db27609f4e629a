"""Payroll analyses: reference SQL on whole tables, and hand-built edge rows."""

from __future__ import annotations

import pytest

from tessera.jobs import payroll as jobs
from tessera.plans import payroll as plan
from tests.compare import assert_matches_sql, rows

CASES = [
    (jobs.avg_salary_by_dept, plan.AVG_SALARY_BY_DEPT_SQL),
    (jobs.headcount_by_dept, plan.HEADCOUNT_BY_DEPT_SQL),
    (jobs.employees_with_dept, plan.EMPLOYEES_WITH_DEPT_SQL),
    (jobs.high_earners, plan.HIGH_EARNERS_SQL),
    (jobs.top_salary_dept, plan.TOP_SALARY_DEPT_SQL),
    (jobs.empty_departments, plan.EMPTY_DEPARTMENTS_SQL),
    (jobs.total_headcount, plan.TOTAL_HEADCOUNT_SQL),
    (jobs.employees_in_region, plan.EMPLOYEES_IN_REGION_SQL),
    (jobs.payroll_by_city, plan.PAYROLL_BY_CITY_SQL),
    (jobs.headcount_by_first_names, plan.HEADCOUNT_BY_FIRST_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.fixture()
def staff(spark):
    """Employees made up for the test: a null id, a repeated row, a padded first name, no department."""
    employees = spark.createDataFrame(
        [(1, "A", "Zoé", 1, "Paris", 60000.0), (None, "B", "Zoé", 1, "paris", 70000.0),
         (3, "C", " Zoé", 2, "Paris", 70000.0), (3, "C", " Zoé", 2, "Paris", 70000.0),
         (4, "D", "Paul", None, None, None), (5, "E", "Inès", 9, "Lyon", 10.0)],
        "id bigint, nom string, prenom string, depno int, region string, salaire double")
    departments = spark.createDataFrame([(1, "Sales"), (2, "Sales"), (3, "Empty"), (4, None)],
                                        "depno int, name string")
    return employees, departments


def test_heads_skip_null_ids(staff):
    employees, _ = staff
    assert rows(plan.total_headcount(employees)) == [(5,)]
    assert dict(rows(plan.headcount_by_dept(employees))) == {None: 1, 1: 1, 2: 2, 9: 1}


def test_total_headcount_on_empty_input(spark):
    empty = spark.createDataFrame([], "id bigint, salaire double")
    assert rows(plan.total_headcount(empty)) == [(0,)]


def test_empty_departments_counts_null_id_rows(staff):
    employees, departments = staff
    got = sorted(rows(plan.empty_departments(departments, employees)), key=str)
    assert got == sorted([(1, "Sales"), (3, "Empty"), (4, None)], key=str)


def test_top_salary_tie_goes_to_smallest_number(staff):
    employees, _ = staff
    assert rows(plan.top_salary_dept(employees)) == [(1, 70000.0)]


def test_thresholds_are_strict_and_names_exact(staff):
    employees, departments = staff
    assert {r[5] for r in rows(plan.high_earners(employees))} == {70000.0}
    assert rows(plan.headcount_by_first_names(employees, departments, ("Zoé",))) == [("Sales", 1)]
    assert [r[0] for r in rows(plan.employees_in_region(employees, departments))] == [1, 3, 3]


def test_means_and_sums_worked_out_by_hand(staff):
    employees, _ = staff
    assert dict(rows(plan.avg_salary_by_dept(employees))) == {None: None, 1: 65000.0, 2: 70000.0, 9: 10.0}
    assert dict(rows(plan.payroll_by_city(employees))) == {None: None, "Paris": 200000.0, "paris": 70000.0, "Lyon": 10.0}
