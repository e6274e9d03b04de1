"""The repair-shop warehouse: six dimensions and the order fact (a snowflake schema).

Surrogate ids number members 1..n in order of first appearance in the source (register line
or task row), computed with bucketed numbering rather than a global sort.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import drop_initials, split_name, strip_ws
from depotflow.operators import assign_dense_ids, null_safe_join, stored
from depotflow.plans.conform import conform_tasks
from depotflow.plans.staging import stage_clients
from depotflow.sinks import Release, compare_tables, read_release

CLIENT_MEMBER = ["passport", "license", "last_name", "first_name", "patronymic"]


def dim_mechanic(mechanics: DataFrame) -> DataFrame:
    """Distinct staff records after dropping initials from the three name fields."""
    return mechanics.select(
        "emp_num",
        drop_initials("last_name").alias("last_name"),
        drop_initials("first_name").alias("first_name"),
        drop_initials("second_name").alias("patronymic"),
        "coeff").distinct()


def split_client_names(staged: DataFrame) -> DataFrame:
    """Staged register rows with name parts; ``name_parts`` is the number of parts."""
    parts = split_name("full_client_name")
    return staged.select(
        "*", F.get(parts, 0).alias("last_name"), F.get(parts, 1).alias("first_name"),
        F.get(parts, 2).alias("patronymic"), F.size(parts).alias("name_parts"))


def client_name_quarantine(staged: DataFrame) -> DataFrame:
    """Register rows whose name has more than three parts; they get no client member."""
    return split_client_names(staged).filter(F.col("name_parts") > 3).select(
        "line_id", "full_client_name", "passport", "license", "vin")


def dim_client(staged: DataFrame) -> DataFrame:
    """Distinct (passport, licence, name parts) with ids in order of their first register line."""
    split = split_client_names(staged).filter(F.col("name_parts") <= 3)
    members = split.groupBy(*CLIENT_MEMBER).agg(F.min("line_id").alias("_first"))
    return assign_dense_ids(members, "_first").select("id", *CLIENT_MEMBER)


def _first_seen_dimension(tasks: DataFrame, cols: list[str]) -> DataFrame:
    members = tasks.groupBy(*cols).agg(F.min("row_id").alias("_first"))
    return assign_dense_ids(members, "_first")


def dim_manufacturer(tasks: DataFrame) -> DataFrame:
    """Distinct maker names (exact text, null a member) numbered by first task row."""
    return _first_seen_dimension(tasks, ["manufacturer"]).select("id", F.col("manufacturer").alias("name"))


def dim_operation(tasks: DataFrame) -> DataFrame:
    """Distinct operations (exact text, null a member) numbered by first task row."""
    return _first_seen_dimension(tasks, ["operation"]).select("id", F.col("operation").alias("name"))


def model_members(tasks: DataFrame) -> DataFrame:
    """Distinct (model, manufacturer) pairs with their dimension ids: ``(id, model, manufacturer)``."""
    return _first_seen_dimension(tasks, ["model", "manufacturer"]).select("id", "model", "manufacturer")


def dim_model(tasks: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Distinct (model, manufacturer) pairs numbered by first task row, with the maker's id.

    ``manufacturers``, like the dimensions that other tables here look up, should be stored already.
    """
    models = model_members(tasks)
    makers = manufacturers.select(F.col("id").alias("manufacturer_id"), F.col("name").alias("_maker"))
    joined = null_safe_join(models, makers, [("manufacturer", "_maker")])
    return joined.select("id", F.col("model").alias("name"), "manufacturer_id")


def dim_car(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Distinct (VIN, year, model id); the model is found by its name alone, highest id winning."""
    cars = tasks.select("vin", "manufacture_year", "model").distinct()
    by_name = models.groupBy(F.col("name").alias("_model")).agg(F.max("id").alias("model_id"))
    joined = null_safe_join(cars, stored(by_name), [("model", "_model")])
    return joined.select("vin", "manufacture_year", "model_id").distinct()


def dim_car_by_model_and_maker(tasks: DataFrame) -> DataFrame:
    """Distinct (VIN, year, model id) with the model found by (model, manufacturer)."""
    cars = tasks.select("vin", "manufacture_year", "model", "manufacturer").distinct()
    pairs = model_members(tasks).select(F.col("id").alias("model_id"), F.col("model").alias("_model"),
                                        F.col("manufacturer").alias("_maker"))
    joined = null_safe_join(cars, stored(pairs), [("model", "_model"), ("manufacturer", "_maker")])
    return joined.select("vin", "manufacture_year", "model_id").distinct()


def mechanic_keys(mechanics: DataFrame) -> DataFrame:
    """Mechanics records keyed by cleaned surname, repeats kept: ``(_master_key, emp_num)``."""
    return mechanics.select(drop_initials("last_name").alias("_master_key"), "emp_num")


def register_clients(staged: DataFrame, clients: DataFrame) -> DataFrame:
    """Register rows ``(_vin, client_id)``; the id is the highest dim_client id of the passport."""
    best = clients.groupBy(F.col("passport").alias("_passport")).agg(F.max("id").alias("client_id"))
    lines = staged.select(F.col("vin").alias("_vin"), F.col("passport"))
    return lines.join(best, lines["passport"] == best["_passport"], "left").select("_vin", "client_id")


def fact_order(tasks: DataFrame, mechanics: DataFrame, staged: DataFrame, clients: DataFrame,
               operations: DataFrame) -> DataFrame:
    """Each task times its matching mechanics records times its matching register lines.

    Nothing is deduplicated: namesakes, repeated records, co-owners and repeated register
    lines all repeat a task. A task without a match keeps one row with a null key.
    """
    keyed = tasks.withColumn("_task_master", drop_initials("master"))
    mech = mechanic_keys(mechanics)
    with_mech = keyed.join(mech, keyed["_task_master"] == mech["_master_key"], "left")
    reg = register_clients(staged, clients)
    with_client = with_mech.join(reg, with_mech["vin"] == reg["_vin"], "left")
    ops = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("_op"))
    with_op = null_safe_join(with_client, ops, [("operation", "_op")])
    return with_op.select(
        "row_id", "client_id", "operation_id", "emp_num", "vin",
        F.col("date").alias("work_date"), F.col("number_of_hours").alias("hours"),
        F.col("price_of_repair").alias("price"))


#: The seven tables of the warehouse, in the order in which they are built.
TABLES = ["dim_mechanic", "dim_client", "dim_manufacturer", "dim_model", "dim_car", "dim_operation", "fact_order"]


def build_warehouse_tables(staged: DataFrame, mechanics: DataFrame, tasks: DataFrame,
                           write: Callable[[str, DataFrame], DataFrame] = lambda name, table: stored(table, name)) -> dict[str, DataFrame]:
    """All warehouse tables from staged register lines, staff records and conformed tasks.

    ``write`` stores a table under its name and returns it as stored; later tables read it from there, so every
    dimension is numbered once.
    """
    found = {"dim_mechanic": write("dim_mechanic", dim_mechanic(mechanics)), "dim_client": write("dim_client", dim_client(staged)),
             "dim_manufacturer": write("dim_manufacturer", dim_manufacturer(tasks))}
    found["dim_model"] = write("dim_model", dim_model(tasks, found["dim_manufacturer"]))
    found["dim_car"] = write("dim_car", dim_car(tasks, found["dim_model"]))
    found["dim_operation"] = write("dim_operation", dim_operation(tasks))
    found["fact_order"] = write("fact_order", fact_order(tasks, mechanics, staged, found["dim_client"], found["dim_operation"]))
    return found


def build_warehouse(spark: SparkSession, lines: DataFrame, mechanics: DataFrame, sheets: DataFrame,
                    rows: DataFrame, out_root: str) -> DataFrame:
    """Publish the warehouse as a new release under ``out_root`` and return ``(table_name, row_count)``.

    Readers see either all tables of this run or all of the one before (``read_release``). The staged register and
    the conformed tasks are first written once, so that no input is parsed again. Register lines whose name
    cannot be split are in the same release, as ``client_quarantine``.
    """
    release = Release(spark, out_root)
    staged, tasks = stored(stage_clients(lines), "clients"), stored(conform_tasks(sheets, rows), "tasks")
    build_warehouse_tables(staged, mechanics, tasks, release.write)
    release.write("client_quarantine", client_name_quarantine(staged))
    release.publish()
    return spark.createDataFrame([(name, count) for name, _, count in release.entries if name in TABLES],
                                 "table_name string, row_count bigint")


def release_changes(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """How the rows of each warehouse table changed from one release to another (see ``compare_tables``)."""
    old, new = read_release(spark, root, before), read_release(spark, root, after)
    changes = [compare_tables(old[name], new[name]).select(F.lit(name).alias("table_name"), "*") for name in TABLES]
    return reduce(DataFrame.unionByName, changes)


# The key design: columns that identify a row of a table, and columns that point to another table's column.
PRIMARY_KEYS = {
    "dim_mechanic": ["emp_num"],
    "dim_client": ["id"],
    "dim_manufacturer": ["id"],
    "dim_model": ["id"],
    "dim_car": ["vin"],
    "dim_operation": ["id"],
    "fact_order": ["client_id", "operation_id", "emp_num", "vin"],
}
LINKS = [
    ("fact_order", "client_id", "dim_client", "id"),
    ("fact_order", "operation_id", "dim_operation", "id"),
    ("fact_order", "emp_num", "dim_mechanic", "emp_num"),
    ("fact_order", "vin", "dim_car", "vin"),
    ("dim_car", "model_id", "dim_model", "id"),
    ("dim_model", "manufacturer_id", "dim_manufacturer", "id"),
]


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows break each primary key and each link: ``(rule, row_count, violations)``.

    A row breaks a key when a key column is null or another row has the same key, and a link when its value is
    null or missing from the table it points to. Rows are counted per value before values are compared.
    """
    def per_value(table: str, columns: list[str]) -> DataFrame:
        return tables[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))

    def counted(rule: str, values: DataFrame, broken: Column) -> DataFrame:
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                          F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias("violations")).select(
            F.lit(rule).alias("rule"), "row_count", "violations")

    rules = []
    for table, key in PRIMARY_KEYS.items():
        missing = reduce(or_, [F.col(c).isNull() for c in key])
        rules.append(counted(f"{table}({', '.join(key)})", per_value(table, key), missing | (F.col("n") > 1)))
    for table, column, target, target_column in LINKS:
        known = tables[target].select(F.col(target_column).alias("known")).distinct()
        values = per_value(table, [column]).join(known, F.col(column) == F.col("known"), "left")
        rules.append(counted(f"{table}.{column} -> {target}.{target_column}", values, F.col("known").isNull()))
    return reduce(DataFrame.unionByName, rules)


def initials(name: Column | str) -> Column:
    """The initials in a written name, in order: 'Лапин А. Б.' and 'А.Б. Лапин' both give А and Б."""
    words = F.filter(F.split(strip_ws(name), r"(?U)\s+"), lambda word: word.contains("."))
    pieces = F.filter(F.split(F.array_join(words, "."), r"\."), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.lower(F.substring(piece, 1, 1)))


def resolve_task_mechanics(tasks: DataFrame, mechanics: DataFrame) -> DataFrame:
    """The one mechanic behind each task: ``(row_id, emp_num, candidates, status)``.

    Candidates share the task's surname; initials written with it must agree with their names where both are
    known. ``status`` is matched, ambiguous, contradicted (no candidate fits) or unknown (no candidate). Each
    distinct surname with initials is resolved once, however many tasks carry it.
    """
    written = initials("master")
    asked = ["surname", "first_initial", "second_initial"]
    named = tasks.select("row_id", drop_initials("master").alias("surname"), F.get(written, 0).alias("first_initial"),
                         F.get(written, 1).alias("second_initial"))
    staff = mechanics.select(drop_initials("last_name").alias("surname"), "emp_num", "first_name", "second_name")

    def agrees(name: str, initial: str) -> Column:
        known = F.lower(F.substring(strip_ws(name), 1, 1))
        return F.coalesce((known == "") | (known == F.col(initial)), F.lit(True))

    fits = agrees("first_name", "first_initial") & agrees("second_name", "second_initial")
    candidates = named.select(*asked).distinct().join(staff, "surname").groupBy(*asked, "emp_num").agg(F.max(fits).alias("fits"))
    answers = candidates.groupBy(*asked).agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("fits").alias("fitting"),
        F.max(F.when(F.col("fits"), F.col("emp_num"))).alias("fitting_emp_num"))
    answers = answers.select(*[F.col(c).alias(f"answer_{c}") for c in asked], "candidates", "fitting", "fitting_emp_num")
    found = null_safe_join(named, stored(answers), [(c, f"answer_{c}") for c in asked])
    status = (F.when(F.col("candidates").isNull(), "unknown").when(F.col("fitting") == 1, "matched")
              .when(F.col("fitting") > 1, "ambiguous").otherwise("contradicted"))
    return found.select("row_id", F.when(F.col("fitting") == 1, F.col("fitting_emp_num")).alias("emp_num"),
                        F.coalesce("candidates", F.lit(0)).alias("candidates"), status.alias("status"))


def resolve_task_clients(tasks: DataFrame, staged: DataFrame, clients: DataFrame) -> DataFrame:
    """The one register client behind each task: ``(row_id, client_id, owners, status)``.

    VINs compare without outer white space and case. ``owners`` counts the passports registered with the car;
    ``status`` is unknown, matched or co-owned. Only a matched task has a client, the latest one of that passport.
    The register is brought down to one row per car before the join, so no car multiplies its tasks.
    """
    def car(vin: str) -> Column:
        cleaned = F.upper(strip_ws(vin))
        return F.when(cleaned != "", cleaned)

    latest = clients.groupBy("passport").agg(F.max("id").alias("latest"))
    owned = staged.select(car("vin").alias("car"), "passport").filter((F.col("passport") != "") & F.col("car").isNotNull()).distinct()
    owners = owned.join(latest, "passport", "left").groupBy("car").agg(
        F.count(F.lit(1)).alias("owners"), F.max("latest").alias("latest"))
    found = tasks.select("row_id", car("vin").alias("car")).join(stored(owners, "car_owners"), "car", "left")
    status = F.when(F.col("owners").isNull(), "unknown").when(F.col("owners") == 1, "matched").otherwise("co-owned")
    return found.select("row_id", F.when(F.col("owners") == 1, F.col("latest")).alias("client_id"),
                        F.coalesce("owners", F.lit(0)).alias("owners"), status.alias("status"))
