"""Payroll jobs over the employees and departments tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import payroll as plan
from tessera.sources import read_table


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def _d(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def avg_salary_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per department number, by number. Reads employees."""
    return plan.avg_salary_by_dept(_e(spark, folder))


def headcount_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Heads per department number, by number. Reads employees."""
    return plan.headcount_by_dept(_e(spark, folder))


def employees_with_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with their department's name, by id. Reads employees, departments."""
    return plan.employees_with_dept(_e(spark, folder), _d(spark, folder))


def high_earners(spark: SparkSession, folder: str) -> DataFrame:
    """Employees paid more than 60000, best paid first. Reads employees."""
    return plan.high_earners(_e(spark, folder))


def top_salary_dept(spark: SparkSession, folder: str) -> DataFrame:
    """The department number holding the highest salary: one row, ties to the smallest number. Reads employees."""
    return plan.top_salary_dept(_e(spark, folder))


def empty_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Departments left-joined with employees, keeping the joined rows whose employee id is null.

    Reads employees, departments.
    """
    return plan.empty_departments(_d(spark, folder), _e(spark, folder))


def total_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of heads (0 on empty input). Reads employees."""
    return plan.total_headcount(_e(spark, folder))


def employees_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Employees of one region (exact match) with their department name, by id. Reads employees, departments."""
    return plan.employees_in_region(_e(spark, folder), _d(spark, folder))


def payroll_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Total salary per region as written, highest first. Reads employees."""
    return plan.payroll_by_city(_e(spark, folder))


def headcount_by_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per department name, heads with one of the listed first names (exact match), most first.

    Reads employees, departments.
    """
    return plan.headcount_by_first_names(_e(spark, folder), _d(spark, folder))
