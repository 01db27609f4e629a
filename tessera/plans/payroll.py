"""Payroll analytics over ``employees`` and ``departments``.

A head is a row with a non-null id: counts over a group of employees skip rows whose id is
null. Departments are few. Joins that keep one row per employee let Spark broadcast the
departments, which passes its size check. Questions answered per department count employees per
``depno`` before any join, so a handful of department keys never carries a shuffle of every
employee row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First names the head-count question looks for.
FIRST_NAMES = ("Camille", "Elise", "Fanny", "Inès", "Maëlle", "Romane", "Victoire", "Zoé", "Anaïs", "Oriane")


def avg_salary_by_dept(employees: DataFrame) -> DataFrame:
    """Mean salary per department number, by number."""
    return (employees.groupBy("depno").agg(F.avg("salaire").alias("salaire_moyen"))
            .orderBy(F.asc_nulls_first("depno")))


def headcount_by_dept(employees: DataFrame) -> DataFrame:
    """Heads per department number, by number."""
    return (employees.groupBy("depno").agg(F.count("id").alias("nb_employes"))
            .orderBy(F.asc_nulls_first("depno")))


def employees_with_dept(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with their department's name, by id."""
    d = departments.select("depno", F.col("name").alias("departement"))
    return (employees.join(d, "depno")
            .select("id", "nom", "prenom", "departement", "region", "salaire")
            .orderBy(F.asc_nulls_first("id")))


def high_earners(employees: DataFrame, more_than: float = 60000) -> DataFrame:
    """Employees paid more than ``more_than``, best paid first."""
    return (employees.where(F.col("salaire") > more_than)
            .select("id", "nom", "prenom", "depno", "region", "salaire")
            .orderBy(F.desc("salaire"), F.asc_nulls_first("id")))


def top_salary_dept(employees: DataFrame) -> DataFrame:
    """The department number holding the highest salary: one row, ties to the smallest number."""
    best = (employees.groupBy("depno").agg(F.max("salaire").alias("max_salaire"))
            .where(F.col("max_salaire").isNotNull()))
    return best.orderBy(F.desc("max_salaire"), F.asc_nulls_first("depno")).limit(1)


def empty_departments(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Departments left-joined with employees, keeping the joined rows whose employee id is null.

    That is the union of two cheap parts. Each employee row with a null id and a known department
    gives its department once. Each department with no employee row at all gives itself once.
    Only the null-id rows and the distinct department numbers of the employees move, never every
    employee row or a per-department array.
    """
    d = departments.select("depno", "name")
    orphans = employees.where(F.col("id").isNull() & F.col("depno").isNotNull()).select("depno")
    staffed = employees.where(F.col("depno").isNotNull()).select("depno").distinct()
    return (orphans.join(d, "depno").select("depno", "name")
            .unionByName(d.join(staffed, "depno", "left_anti")))


def total_headcount(employees: DataFrame) -> DataFrame:
    """One row: the number of heads (0 on empty input)."""
    return employees.agg(F.count("id").alias("total_employes"))


def employees_in_region(employees: DataFrame, departments: DataFrame, region: str = "Paris") -> DataFrame:
    """Employees of one region (exact match) with their department name, by id."""
    d = departments.select("depno", F.col("name").alias("departement"))
    return (employees.where(F.col("region") == region).join(d, "depno")
            .select("id", "nom", "prenom", "departement", "salaire")
            .orderBy(F.asc_nulls_first("id")))


def payroll_by_city(employees: DataFrame) -> DataFrame:
    """Total salary per region as written, highest first."""
    return (employees.groupBy(F.col("region").alias("ville"))
            .agg(F.sum("salaire").alias("salaire_total"))
            .orderBy(F.desc("salaire_total"), "ville"))


def headcount_by_first_names(employees: DataFrame, departments: DataFrame,
                             names: tuple[str, ...] = FIRST_NAMES) -> DataFrame:
    """Per department name, heads whose first name is in ``names`` (exact match), most first."""
    per_dept = (employees.where(F.col("prenom").isin(*names))
                .groupBy("depno").agg(F.count("id").alias("n")))
    return (per_dept.join(departments, "depno")
            .groupBy(F.col("name").alias("departement"))
            .agg(F.sum("n").cast("bigint").alias("nb_femmes"))
            .orderBy(F.desc("nb_femmes"), "departement"))


# Reference SQL (DuckDB, over views employees and departments) stating each result.
AVG_SALARY_BY_DEPT_SQL = "SELECT depno, avg(salaire) AS salaire_moyen FROM employees GROUP BY depno ORDER BY depno"
HEADCOUNT_BY_DEPT_SQL = ("SELECT depno, CAST(count(id) AS BIGINT) AS nb_employes FROM employees "
                         "GROUP BY depno ORDER BY depno")
EMPLOYEES_WITH_DEPT_SQL = """
SELECT e.id, e.nom, e.prenom, d.name AS departement, e.region, e.salaire
FROM employees e JOIN departments d ON e.depno = d.depno ORDER BY e.id
"""
HIGH_EARNERS_SQL = """
SELECT id, nom, prenom, depno, region, salaire FROM employees WHERE salaire > 60000 ORDER BY salaire DESC
"""
TOP_SALARY_DEPT_SQL = """
SELECT depno, max(salaire) AS max_salaire FROM employees GROUP BY depno HAVING max(salaire) IS NOT NULL
ORDER BY max_salaire DESC, depno NULLS FIRST LIMIT 1
"""
EMPTY_DEPARTMENTS_SQL = """
SELECT d.depno, d.name FROM departments d LEFT JOIN employees e ON d.depno = e.depno WHERE e.id IS NULL
"""
TOTAL_HEADCOUNT_SQL = "SELECT CAST(count(id) AS BIGINT) AS total_employes FROM employees"
EMPLOYEES_IN_REGION_SQL = """
SELECT e.id, e.nom, e.prenom, d.name AS departement, e.salaire
FROM employees e JOIN departments d ON e.depno = d.depno WHERE e.region = 'Paris' ORDER BY e.id
"""
PAYROLL_BY_CITY_SQL = """
SELECT region AS ville, sum(salaire) AS salaire_total FROM employees GROUP BY region ORDER BY salaire_total DESC
"""
HEADCOUNT_BY_FIRST_NAMES_SQL = """
SELECT d.name AS departement, CAST(count(e.id) AS BIGINT) AS nb_femmes
FROM employees e JOIN departments d ON e.depno = d.depno
WHERE e.prenom IN ('Camille', 'Elise', 'Fanny', 'Inès', 'Maëlle', 'Romane', 'Victoire', 'Zoé', 'Anaïs', 'Oriane')
GROUP BY d.name ORDER BY nb_femmes DESC
"""
EMPLOYEES_ROWS_SQL = "SELECT id, nom, prenom, depno, region, salaire FROM employees"
