"""Headcount job: a small parameterised job that doubles as a deployment smoke test."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from rowtide.jobs.preview import log_preview

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HeadcountRun:
    """Job result: the filtered employees, a one-row summary, and the smoke test rows."""

    employees: DataFrame
    summary: DataFrame
    squares: list[Row]


def run_headcount(employees: DataFrame, dept: str = "offices") -> HeadcountRun:
    """Filter and count a department's employees, then run the smoke test."""
    dept_employees = filter_by_department(employees, dept)
    spark = employees.sparkSession
    log_preview(f"employees in {dept}", dept_employees)
    smoke_rows = squares(spark, 1, 10).collect()
    log.info(
        "smoke step made %d rows on Spark %s: %s",
        len(smoke_rows),
        spark.version,
        dict(smoke_rows),
    )
    return HeadcountRun(dept_employees, headcount(employees, dept), smoke_rows)


def filter_by_department(employees: DataFrame, dept: str) -> DataFrame:
    return employees.filter(col("dept") == dept)


def headcount(employees: DataFrame, dept: str) -> DataFrame:
    count = F.count("*")
    return filter_by_department(employees, dept).agg(
        lit(dept).alias("dept"),
        count.alias("employee_count"),
        concat(lit(f"Department '{dept}' has "), count, lit(" employees")).alias(
            "summary"
        ),
    )


def squares(spark: SparkSession, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).withColumn("squared", col("id") * col("id"))
