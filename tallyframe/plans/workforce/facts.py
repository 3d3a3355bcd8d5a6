"""Shared constants and helpers for the workforce reports."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.bands import Bands

ACTIVE, ON_LEAVE, SEPARATED = EMPLOYMENT_STATUSES = ("active", "on_leave", "separated")
MALE, FEMALE, OTHER_GENDER = GENDERS = ("M", "F", "Other")
VOLUNTARY = "voluntary"
SEPARATION_TYPES = (VOLUNTARY, "involuntary", "retirement", "contract_end")

# Tenure bands in completed months of employment.
TENURE_BANDS = Bands(
    edges=(-math.inf, 6, 13, 25, 49, math.inf),
    labels=("0–6 months", "6–12 months", "13–24 months", "25–48 months", "4+ years"),
    upper_included=False,
)


def active(employees: DataFrame) -> DataFrame:
    """Filter to active employees, excluding those on leave."""
    return employees.filter(F.col("employment_status") == ACTIVE)


def with_department_name(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Add `dept_name`, dropping rows with no matching department."""
    return df.join(departments.select("dept_id", "dept_name"), "dept_id")
