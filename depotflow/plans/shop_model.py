"""The normalised shop database: tasks, mechanics, cars and clients, and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import drop_initials
from depotflow.operators import assign_dense_ids, last_wins, null_safe_join, stored
from depotflow.plans.conform import conform_tasks
from depotflow.plans.staging import stage_clients
from depotflow.plans.warehouse import client_name_quarantine, mechanic_keys, split_client_names
from depotflow.sinks import Release

PERSON = ["passport", "last_name", "first_name", "patronymic"]

#: The published tables: four of entities, two of links.
TABLES = ["tasks", "mechanics", "cars", "clients", "mechanic_tasks", "client_cars"]


def cars(tasks: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per VIN of the tasks and the register, described by the latest task on the car (nulls without one)."""
    described = ["manufacture_year", "manufacturer", "model"]
    worked_on = tasks.select("vin", "row_id", *described)
    registered = staged.select("vin", *[F.lit(None).cast(worked_on.schema[c].dataType).alias(c) for c in ["row_id", *described]])
    seen = worked_on.unionByName(registered).filter(F.col("vin") != "")
    return seen.groupBy("vin").agg(F.max_by(F.struct(*described), "row_id").alias("latest")).select("vin", "latest.*")


def clients(named: DataFrame) -> DataFrame:
    """One row per person, whatever their licences, numbered by first register line.

    ``named`` is the staged register with name parts.
    """
    people = named.groupBy(*PERSON).agg(F.min("line_id").alias("first_line"))
    return assign_dense_ids(people, "first_line").select("id", *PERSON)


def mechanic_tasks(tasks: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Which mechanics a task may belong to, by surname: ``(row_id, emp_num)``."""
    staff = mechanic_keys(mechanics).distinct()
    return tasks.select("row_id", drop_initials("master").alias("surname")).join(
        staff, F.col("surname") == F.col("_master_key")).select("row_id", "emp_num").distinct()


def client_cars(named: DataFrame, people: DataFrame) -> DataFrame:
    """Which cars are registered to a client: ``(client_id, vin)``."""
    owned = named.filter(F.col("vin") != "").select(*PERSON, "vin").distinct()
    known = people.select(F.col("id").alias("client_id"), *[F.col(c).alias(f"known_{c}") for c in PERSON])
    return null_safe_join(owned, known, [(c, f"known_{c}") for c in PERSON], "inner").select("client_id", "vin")


def build_normalised_model(spark: SparkSession, lines: DataFrame, mechanics: DataFrame, sheets: DataFrame,
                           rows: DataFrame, out_root: str) -> DataFrame:
    """Publish the six tables as a new release under ``out_root`` and return ``(table_name, row_count)``.

    ``mechanics`` carries ``_ord``, the stored row position; the last record of a number describes the mechanic.
    Register lines whose name has more than three parts name no client and go to ``client_quarantine`` in the same
    release; their cars are kept.
    """
    release = Release(spark, out_root)
    staged = stored(stage_clients(lines), "clients")
    named = split_client_names(staged).filter(F.col("name_parts") <= 3)
    tasks = release.write("tasks", conform_tasks(sheets, rows))
    staff = [c for c in mechanics.columns if c not in ("emp_num", "_ord")]
    release.write("mechanics", last_wins(mechanics, ["emp_num"], staff, "_ord"))
    release.write("cars", cars(tasks, staged))
    people = release.write("clients", clients(named))
    release.write("mechanic_tasks", mechanic_tasks(tasks, mechanics))
    release.write("client_cars", client_cars(named, people))
    release.write("client_quarantine", client_name_quarantine(staged))
    release.publish()
    return spark.createDataFrame([(name, count) for name, _, count in release.entries if name in TABLES],
                                 "table_name string, row_count bigint")
