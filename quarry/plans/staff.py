"""Staff-table jobs: summaries, searches, lookups, table setup, validation and keyed changes.

The staff table is keyed by ``emp_id``. API requests (POST, PUT, PATCH,
DELETE) and submitted new-hire forms are applied as set-based Spark jobs:
each job validates a whole batch, joins it to the table and writes a new
table plus one outcome row per request.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import to_cents
from quarry.operators import changes, profile, quality
from quarry.operators.hierarchy import totals_below
from quarry.operators.ordinal import with_position
from quarry.operators.relational import found_flags, orphans
from quarry.session import checkpoint_root, output_path, scratch_path, store_table
from quarry.sources.tables import read_table, table_path

DEPARTMENTS = quality.DEPARTMENTS
EDITABLE = ["emp_name", "emp_title", "emp_salary"]
STAFF_COLUMNS = ["emp_id", "emp_name", "emp_title", "department", "emp_salary", "manager_id",
                 "hire_date", "address"]


def _staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff")


def _requests(spark: SparkSession, root: str, method: str) -> DataFrame:
    return read_table(spark, root, "staff_requests").filter(F.col("method") == method)


def _arrival():
    """Arrival order of requests: receive time, then request id."""
    return F.struct(F.col("received_at"), F.col("request_id"))


# ---------------------------------------------------------------- read-only reports

def salary_summary_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Head count and salary statistics per department, plus an 'ALL' row (a rollup)."""
    s = F.col("emp_salary")
    agg = _staff(spark, root).rollup("department").agg(
        F.grouping("department").alias("_all"), F.count(F.lit(1)).alias("employees"),
        F.count(s).alias("salaried"), F.sum(s).alias("total"), F.avg(s).cast("double").alias("mean"),
        F.min(s).alias("min"), F.max(s).alias("max"))
    return agg.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("department")).alias("department"),
                      "employees", "salaried", F.col("total").cast("decimal(28,2)").alias("total"),
                      "mean", "min", "max")


SALARY_SUMMARY_BY_DEPARTMENT_SQL = """
SELECT coalesce(department, 'ALL') AS department, count(*)::BIGINT AS employees,
       count(emp_salary)::BIGINT AS salaried, sum(emp_salary)::DECIMAL(28,2) AS total,
       avg(emp_salary)::DOUBLE AS mean, min(emp_salary) AS min, max(emp_salary) AS max
FROM staff GROUP BY ROLLUP (department)
"""


def staff_sorted_by_salary(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's position by salary, highest first, missing salaries first."""
    order = [F.col("emp_salary").desc_nulls_first(), F.col("emp_id").asc()]
    return with_position(_staff(spark, root).select("emp_id", "emp_salary"), order, "position")


STAFF_SORTED_BY_SALARY_SQL = """
SELECT emp_id, emp_salary, row_number() OVER (ORDER BY emp_salary DESC NULLS FIRST, emp_id) AS position
FROM staff
"""


def staff_above_average(spark: SparkSession, root: str, view: str = "staff_above_average") -> DataFrame:
    """Employees earning more than the mean salary, as a stored view that outlives the session."""
    # The view names the files' folder, not a list of files, so it follows later changes.
    source = f"parquet.`{table_path(root, 'staff')}`"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT emp_id, emp_name, emp_title, emp_salary FROM {source}
        WHERE emp_salary > (SELECT avg(emp_salary) FROM {source})""")
    return spark.table(view)


STAFF_ABOVE_AVERAGE_SQL = """
SELECT emp_id, emp_name, emp_title, emp_salary FROM staff
WHERE emp_salary > (SELECT avg(emp_salary) FROM staff)
"""


def staff_title_salary_having(spark: SparkSession, root: str, cap: float = 130000,
                              floor: float = 100000) -> DataFrame:
    """Mean salary per title among salaries under ``cap``, kept when above ``floor`` (HAVING)."""
    return (_staff(spark, root).filter(F.col("emp_salary") < cap).groupBy("emp_title")
            .agg(F.avg("emp_salary").cast("double").alias("avg_salary"))
            .filter(F.col("avg_salary") > floor))


STAFF_TITLE_SALARY_HAVING_SQL = """
SELECT emp_title, avg(emp_salary)::DOUBLE AS avg_salary FROM staff WHERE emp_salary < 130000
GROUP BY emp_title HAVING avg(emp_salary) > 100000
"""


def staff_salary_range_count(spark: SparkSession, root: str, lo: float = 90000,
                             hi: float = 160000) -> DataFrame:
    """Employees with lo <= salary <= hi, through a registered SQL function ``salary_range_count``."""
    # The view names the files' folder, not a list of files, so it follows later changes.
    source = f"parquet.`{table_path(root, 'staff')}`"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION salary_range_count(lo DECIMAL(18,2), hi DECIMAL(18,2))
        RETURNS BIGINT
        RETURN (SELECT count(*) FROM {source} WHERE emp_salary BETWEEN lo AND hi)""")
    return spark.sql("SELECT salary_range_count(:lo, :hi) AS salary_count",
                     args={"lo": Decimal(str(lo)), "hi": Decimal(str(hi))})


STAFF_SALARY_RANGE_COUNT_SQL = """
SELECT count(*)::BIGINT AS salary_count FROM staff WHERE emp_salary BETWEEN 90000 AND 160000
"""


def staff_supervisor_join(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the name of their manager (self join; NULL when none)."""
    s = _staff(spark, root)
    e = s.select("emp_id", "emp_name", "manager_id").alias("e")
    m = s.select(F.col("emp_id").alias("m_id"), F.col("emp_name").alias("manager_name")).alias("m")
    return e.join(m, F.col("e.manager_id") == F.col("m.m_id"), "left").select(
        "emp_id", "emp_name", "manager_id", "manager_name")


STAFF_SUPERVISOR_JOIN_SQL = """
SELECT e.emp_id, e.emp_name, e.manager_id, m.emp_name AS manager_name
FROM staff e LEFT JOIN staff m ON e.manager_id = m.emp_id
"""


def staff_paginate(spark: SparkSession, root: str, department: str | None = None, skip: int = 0,
                   limit: int = 5) -> DataFrame:
    """One page of employees in emp_id order, optionally for one department."""
    if department is not None and department not in DEPARTMENTS:
        raise ValueError(f"unknown department: {department!r}")
    s = _staff(spark, root)
    if department is not None:
        s = s.filter(F.col("department") == department)
    page = s.select("emp_id", "emp_name", "emp_title", "emp_salary", "department").orderBy(
        "emp_id").offset(skip).limit(limit)
    # The window runs over the page only (at most ``limit`` rows).
    return page.withColumn("position", (F.row_number().over(Window.orderBy("emp_id")) + skip).cast("int"))


STAFF_PAGINATE_SQL = """
SELECT emp_id, emp_name, emp_title, emp_salary, department,
       (row_number() OVER (ORDER BY emp_id))::INT AS position
FROM staff ORDER BY emp_id LIMIT 5
"""


def staff_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct employee id named by a request, whether it exists, and its name and department."""
    keys = read_table(spark, root, "staff_requests").select("emp_id").filter(
        F.col("emp_id").isNotNull()).distinct()
    return found_flags(keys, _staff(spark, root), "emp_id", ["emp_name", "department"])


STAFF_KEY_LOOKUP_SQL = """
SELECT k.emp_id, s.emp_id IS NOT NULL AS found, s.emp_name, s.department
FROM (SELECT DISTINCT emp_id FROM staff_requests WHERE emp_id IS NOT NULL) k
LEFT JOIN staff s USING (emp_id)
"""


def serialize_staff_json(spark: SparkSession, root: str) -> DataFrame:
    """Each employee as a JSON object with exactly the response fields; NULLs written as null."""
    body = F.to_json(F.struct("emp_id", "emp_name", "emp_title", "emp_salary"),
                     {"ignoreNullFields": "false"})
    return _staff(spark, root).select("emp_id", body.alias("json"))


def staff_filter_search(spark: SparkSession, root: str, pattern: str = "%son%", lo: float = 50000,
                        hi: float = 90000, departments: Sequence[str] = ("Engineering", "Finance")) -> DataFrame:
    """Employees matching a case-insensitive LIKE pattern, a salary range, departments and an address."""
    s = _staff(spark, root)
    cond = (F.lower("emp_name").like(pattern.lower()) & F.col("emp_salary").between(lo, hi)
            & F.col("department").isin(*departments) & F.col("address").isNotNull())
    return s.filter(cond).select("emp_id", "emp_name", "emp_title", "emp_salary", "department")


STAFF_FILTER_SEARCH_SQL = """
SELECT emp_id, emp_name, emp_title, emp_salary, department FROM staff
WHERE lower(emp_name) LIKE '%son%' AND emp_salary BETWEEN 50000 AND 90000
  AND department IN ('Engineering', 'Finance') AND address IS NOT NULL
"""


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    """(emp_id, rule) for each declared column rule a staff row breaks."""
    name, title, sal = F.col("emp_name"), F.col("emp_title"), F.col("emp_salary")
    rules = [
        ("emp_name_not_null", name.isNull()),
        ("emp_name_min_length", F.char_length(name) <= 1),
        ("emp_name_max_length", F.char_length(name) > 200),
        ("emp_title_max_length", F.char_length(title) > 100),
        ("emp_salary_not_null", sal.isNull()),
        ("emp_salary_positive", sal <= 0),
    ]
    return quality.row_rule_violations(_staff(spark, root), "emp_id", rules)


CHECK_ROW_RULES_SQL = """
SELECT emp_id, rule FROM (
  SELECT emp_id, 'emp_name_not_null' AS rule FROM staff WHERE emp_name IS NULL UNION ALL
  SELECT emp_id, 'emp_name_min_length' FROM staff WHERE length(emp_name) <= 1 UNION ALL
  SELECT emp_id, 'emp_name_max_length' FROM staff WHERE length(emp_name) > 200 UNION ALL
  SELECT emp_id, 'emp_title_max_length' FROM staff WHERE length(emp_title) > 100 UNION ALL
  SELECT emp_id, 'emp_salary_not_null' FROM staff WHERE emp_salary IS NULL UNION ALL
  SELECT emp_id, 'emp_salary_positive' FROM staff WHERE emp_salary <= 0)
"""


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child key values without a parent: sold products not in the catalogue, unknown managers."""
    feed = read_table(spark, root, "sales_feed")
    products = read_table(spark, root, "products")
    staff = _staff(spark, root)
    a = orphans(feed, "product_id", products, "product_id").select(
        F.lit("sales_feed.product_id").alias("check"), F.col("product_id").cast("string").alias("value"), "rows")
    b = orphans(staff, "manager_id", staff, "emp_id").select(
        F.lit("staff.manager_id").alias("check"), F.col("manager_id").cast("string").alias("value"), "rows")
    return a.unionByName(b)


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'sales_feed.product_id' AS "check", product_id AS value, count(*)::BIGINT AS rows FROM sales_feed
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'staff.manager_id', manager_id::VARCHAR, count(*)::BIGINT FROM staff
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM staff WHERE emp_id IS NOT NULL)
GROUP BY manager_id
"""


# ---------------------------------------------------------------- storage round trips

def staff_table_setup(spark: SparkSession, root: str, table: str = "quarry_hr.staff") -> DataFrame:
    """Create a typed staff table, load it, add a column, truncate it; describe its final columns.

    VARCHAR lengths are enforced on insert: a longer name or title fails the load.
    A later run finds the empty table and uses it again; one that holds rows is refused.
    """
    columns = "emp_id, emp_name, emp_title, emp_salary"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (emp_id BIGINT, emp_name VARCHAR(200), emp_title VARCHAR(100),
                  emp_salary DECIMAL(18,2)) USING parquet""")
    if spark.table(table).limit(1).count():
        raise ValueError(f"{table} holds rows; this job empties only what it loaded itself")
    spark.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{staff}}", staff=_staff(spark, root))
    if "department" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (department STRING)")
    spark.sql(f"TRUNCATE TABLE {table}")
    described = spark.sql(f"DESCRIBE TABLE {table}").filter(
        ~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
    rows = described.select("col_name", F.lower("data_type").alias("data_type"))
    # DESCRIBE yields one small local partition in column order.
    return rows.withColumn("position", F.row_number().over(
        Window.orderBy(F.monotonically_increasing_id())).cast("int")).select("position", "col_name", "data_type")


def staff_schema_rebuild(spark: SparkSession, root: str, schema: str = "quarry_rebuild") -> DataFrame:
    """Build a schema with the staff table and drop both again; the state after each step.

    ``schema`` belongs to this job. What a stopped run left in it goes in the
    first step of the next. The table's files lie in the shared checkpoint
    folder, in a new place for each run, so no step deletes another run's files.
    """
    home = scratch_path(spark, schema)
    columns = ["emp_id", "emp_name", "emp_title", "emp_salary"]
    rows = _staff(spark, root).select(*columns)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    steps = [
        ("drop schema", lambda: spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")),
        ("create schema", lambda: spark.sql(f"CREATE SCHEMA {schema} LOCATION '{home}'")),
        ("create table", lambda: spark.sql(f"CREATE TABLE {schema}.employees ({types}) USING parquet LOCATION '{home}-employees'")),
        ("insert rows", lambda: rows.write.insertInto(f"{schema}.employees")),
        ("drop table", lambda: spark.sql(f"DROP TABLE {schema}.employees")),
        ("drop schema", lambda: spark.sql(f"DROP SCHEMA {schema} CASCADE")),
    ]
    states = []
    try:
        for k, (action, run) in enumerate(steps, 1):
            run()
            exists = spark.catalog.databaseExists(schema)
            tables = spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").count() if exists else 0
            states.append((k, action, exists, tables, spark.table(f"{schema}.employees").count() if tables else None))
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
    return spark.createDataFrame(states, "step INT, action STRING, schema_exists BOOLEAN, tables INT, row_count LONG")


def parquet_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                      codecs: Sequence[str] = ("snappy", "gzip", "zstd")) -> DataFrame:
    """Write staff once per codec and read back only emp_id, emp_name and address."""
    staff = _staff(spark, root)
    parts = []
    for codec in codecs:
        path = output_path(spark, out_dir, f"staff_{codec}")
        staff.write.mode("errorifexists").option("compression", codec).parquet(path)
        back = spark.read.parquet(path).select("emp_id", "emp_name", "address")
        parts.append(back.select(F.lit(codec).alias("codec"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def database_table_copy(spark: SparkSession, root: str, url: str | None = None,
                        partitions: int = 4, batch_size: int = 1000) -> DataFrame:
    """Copy staff (address flattened) into a JDBC table in batches; read it back in emp_id ranges.

    Without ``url`` an embedded in-memory Derby database is used. It lives in
    the Spark driver's JVM, so it serves local runs only; on a cluster pass the
    URL of a database every executor can reach.
    """
    url = url or f"jdbc:derby:memory:quarry_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}
    table = f"STAFF_COPY_{uuid.uuid4().hex[:8].upper()}"
    flat = _staff(spark, root).select(
        "emp_id", "emp_name", "emp_title", "department", "emp_salary", "manager_id", "hire_date",
        F.col("address.street").alias("address_street"), F.col("address.city").alias("address_city"),
        F.col("address.postcode").alias("address_postcode"))
    flat.write.mode("errorifexists").option("batchsize", batch_size).jdbc(url, table, properties=props)
    # The writer creates quoted, case-preserving column names.
    bounds = spark.read.jdbc(url, f'(SELECT MIN("emp_id") AS LO, MAX("emp_id") AS HI FROM {table}) b',
                             properties=props).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    back = spark.read.jdbc(url, table, column='"emp_id"', lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)
    return back.select(*flat.columns)


# ---------------------------------------------------------------- keyed changes

def staff_raise_update(spark: SparkSession, root: str, department: str = "Engineering", factor: float = 1.1,
                       out_dir: str | None = None) -> DataFrame:
    """Raise every salary of one department by ``factor`` (cents, half up); write the new table."""
    s = _staff(spark, root)
    raised = to_cents(F.col("emp_salary") * F.lit(Decimal(str(factor))))
    salary = F.when(F.col("department") == department, raised).otherwise(F.col("emp_salary"))
    new = s.withColumn("emp_salary", salary)
    path = output_path(spark, out_dir, "staff_raised")
    new.write.mode("errorifexists").parquet(path)
    return s.select("emp_id", "department", F.col("emp_salary").alias("old_salary"),
                    salary.alias("emp_salary"))


def _outcome(spark: SparkSession, requests: DataFrame, status, out_dir, name):
    outcomes = requests.select("request_id", "emp_id", status.alias("status"))
    outcomes.write.mode("errorifexists").parquet(output_path(spark, out_dir, name))
    return outcomes


def staff_patch_by_key(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply PATCH requests: each non-NULL field sent replaces the value, in arrival order.

    A request is 'rejected' for a salary that is not above 0, 'not_found' for
    an unknown employee, else 'applied'. Writes the new table and the outcomes.
    """
    staff = _staff(spark, root)
    reqs = changes.known_keys(_requests(spark, root, "PATCH"), staff, "emp_id")
    status = (F.when(F.col("emp_salary").isNotNull() & (F.col("emp_salary") <= 0), "rejected")
              .when(~F.col("_known"), "not_found").otherwise("applied"))
    reqs = reqs.withColumn("_status", status)
    applied = reqs.filter(F.col("_status") == "applied").withColumn("emp_salary", to_cents("emp_salary"))
    new = changes.patch_by_key(staff, applied, "emp_id", EDITABLE, _arrival(), "patches")
    path = output_path(spark, out_dir, "staff_patched")
    new.select(*STAFF_COLUMNS).write.mode("errorifexists").parquet(path)
    _outcome(spark, reqs, F.col("_status"), out_dir, "patch_outcomes")
    # The result reads the written table back; only the small per-employee count is recomputed.
    counts = applied.groupBy("emp_id").agg(F.count(F.lit(1)).cast("int").alias("patches"))
    return (spark.read.parquet(path).join(counts, "emp_id", "left")
            .select("emp_id", *EDITABLE, F.coalesce("patches", F.lit(0)).alias("patches")))


def staff_patch_sent_fields(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply PATCH requests by the keys sent: a field that was sent wins even when it is null.

    Writes the new table and one outcome per request, 'applied' or 'not_found'.
    """
    staff = _staff(spark, root)
    reqs = changes.known_keys(_requests(spark, root, "PATCH"), staff, "emp_id").withColumn(
        "emp_salary", to_cents("emp_salary"))
    sent = {f: F.coalesce(F.array_contains("present_fields", f), F.lit(False)) for f in EDITABLE}
    last = reqs.filter("_known").groupBy("emp_id").agg(
        F.count(F.lit(1)).cast("int").alias("patches"),
        *[F.max_by(F.struct(f), F.when(sent[f], _arrival())).alias(f"_sent_{f}") for f in EDITABLE],
        *[F.bool_or(sent[f]).alias(f"_any_{f}") for f in EDITABLE])
    new = staff.join(last, "emp_id", "left").withColumns({
        f: F.when(F.coalesce(f"_any_{f}", F.lit(False)), F.col(f"_sent_{f}")[f]).otherwise(F.col(f)) for f in EDITABLE})
    new = new.withColumn("patches", F.coalesce("patches", F.lit(0)))
    path = output_path(spark, out_dir, "staff_patched_as_sent")
    new.select(*STAFF_COLUMNS).write.mode("errorifexists").parquet(path)
    _outcome(spark, reqs, F.when(F.col("_known"), "applied").otherwise("not_found"), out_dir, "patch_sent_outcomes")
    return new.select("emp_id", *EDITABLE, "patches")


STAFF_PATCH_SENT_FIELDS_SQL = """
WITH p AS (SELECT * FROM staff_requests WHERE method = 'PATCH'),
n AS (SELECT emp_id,
        arg_max({'v': emp_name}, (received_at, request_id)) FILTER (list_contains(present_fields, 'emp_name')) AS a,
        arg_max({'v': emp_title}, (received_at, request_id)) FILTER (list_contains(present_fields, 'emp_title')) AS b,
        arg_max({'v': emp_salary}, (received_at, request_id)) FILTER (list_contains(present_fields, 'emp_salary')) AS c,
        count(*)::INT AS patches FROM p GROUP BY emp_id)
SELECT s.emp_id, CASE WHEN a IS NULL THEN emp_name ELSE a.v END AS emp_name,
       CASE WHEN b IS NULL THEN emp_title ELSE b.v END AS emp_title,
       CASE WHEN c IS NULL THEN emp_salary ELSE round(c.v::DECIMAL(28,6), 2)::DECIMAL(18,2) END AS emp_salary,
       coalesce(patches, 0)::INT AS patches
FROM staff s LEFT JOIN n USING (emp_id)
"""


def staff_replace_by_key(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply PUT requests: the last valid request for a known employee overwrites all fields."""
    staff = _staff(spark, root)
    reqs = changes.known_keys(_requests(spark, root, "PUT"), staff, "emp_id")
    bad = (F.col("emp_name").isNull() | F.col("emp_title").isNull() | F.col("emp_salary").isNull()
           | (F.col("emp_salary") <= 0))
    status = F.when(bad, "rejected").when(~F.col("_known"), "not_found").otherwise("applied")
    reqs = reqs.withColumn("_status", status)
    applied = reqs.filter(F.col("_status") == "applied").withColumn("emp_salary", to_cents("emp_salary"))
    new = changes.replace_by_key(staff, applied, "emp_id", EDITABLE, _arrival(), "replaced")
    path = output_path(spark, out_dir, "staff_replaced")
    new.select(*STAFF_COLUMNS).write.mode("errorifexists").parquet(path)
    _outcome(spark, reqs, F.col("_status"), out_dir, "put_outcomes")
    touched = applied.select("emp_id").distinct().withColumn("replaced", F.lit(True))
    return (spark.read.parquet(path).join(touched, "emp_id", "left")
            .select("emp_id", *EDITABLE, F.coalesce("replaced", F.lit(False)).alias("replaced")))


def staff_guarded_delete(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply DELETE requests: executives are refused, unknown or already deleted ids not found."""
    staff = _staff(spark, root)
    reqs = _requests(spark, root, "DELETE")
    info = staff.select("emp_id", (F.col("department") == "Executive").alias("_exec"))
    first = changes.first_per_key(reqs.filter(F.col("emp_id").isNotNull()), "emp_id",
                                  ["received_at", "request_id"], "request_id")
    j = reqs.join(info, "emp_id", "left").join(first, "emp_id", "left")
    outcome = (F.when(F.col("_exec").isNull(), "not_found")
               .when(F.col("_exec"), "refused")
               .when(F.col("request_id") == F.col("_first_id"), "deleted")
               .otherwise("not_found"))
    result = j.select("request_id", "emp_id", outcome.alias("outcome"))
    deleted = result.filter(F.col("outcome") == "deleted").select("emp_id")
    path = output_path(spark, out_dir, "staff_after_delete")
    staff.join(deleted, "emp_id", "left_anti").select(*STAFF_COLUMNS).write.mode("errorifexists").parquet(path)
    return result


def _post_requests(spark: SparkSession, root: str, staff: DataFrame, start=None, step: int = 2):
    reqs = _requests(spark, root, "POST")
    ok = (F.col("emp_name").isNotNull() & F.col("emp_title").isNotNull() & F.col("emp_salary").isNotNull()
          & (F.col("emp_salary") > 0))
    reqs = reqs.withColumn("_ok", ok)
    start_col = F.lit(start) if start is not None else staff.agg(F.max("emp_id") + 2).scalar()
    created = changes.assign_ids(reqs.filter("_ok").drop("emp_id"), [F.col("received_at"), F.col("request_id")],
                                 start_col, step, "emp_id")
    rejected = reqs.filter(~F.col("_ok")).withColumn("emp_id", F.lit(None).cast("long"))
    cols = ["request_id", "received_at", "emp_id", "emp_name", "emp_title", "emp_salary"]
    return (created.select(*cols, F.lit("created").alias("status"))
            .unionByName(rejected.select(*cols, F.lit("rejected").alias("status"))))


def staff_create_with_ids(spark: SparkSession, root: str, start: int | None = None, step: int = 2,
                          out_dir: str | None = None) -> DataFrame:
    """Create employees from POST requests with ids ``start + step*(k-1)``; append them to staff."""
    staff = _staff(spark, root)
    posts = _post_requests(spark, root, staff, start, step).withColumn("emp_salary", to_cents("emp_salary"))
    new_rows = posts.filter(F.col("status") == "created").select(
        "emp_id", "emp_name", "emp_title", F.lit(None).cast("string").alias("department"), "emp_salary",
        F.lit(None).cast("long").alias("manager_id"), F.to_date("received_at").alias("hire_date"),
        F.lit(None).cast(staff.schema["address"].dataType).alias("address"))
    path = output_path(spark, out_dir, "staff_created")
    staff.select(*STAFF_COLUMNS).unionByName(new_rows).write.mode("errorifexists").parquet(path)
    return posts.select("request_id", "status", "emp_id", "emp_name", "emp_title", "emp_salary")


def staff_apply_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay all requests (POST, PUT, PATCH, DELETE) in arrival order and publish the new table.

    POSTs create employees with fresh ids (start above the largest id, step 2);
    from its creation on, a created employee can be changed or deleted like
    any other. Per employee the replay reduces to aggregates: a request finds
    the employee only if it arrives after the employee exists; the first
    effective DELETE cuts off everything after it; the last valid PUT before
    the cut sets all fields; PATCH fields sent after that PUT (and before the
    cut) override one by one. Outcomes per request are written beside the
    table. The result is the new staff table.
    """
    path, _ = _replay(spark, root, read_table(spark, root, "staff_requests").filter("method <> 'POST'"), out_dir)
    return spark.read.parquet(path)


def staff_request_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One outcome per request of a replay that includes the follow-ups on newly created employees.

    A follow-up names the POST that created its employee. The replayed table is
    written beside the outcomes.
    """
    follow_ups = read_table(spark, root, "staff_followups")
    _, outcomes = _replay(spark, root, read_table(spark, root, "staff_requests").filter("method <> 'POST'"), out_dir,
                          follow_ups)
    return outcomes.select("request_id", "method", "emp_id", F.col("status").alias("outcome"))


def _replay(spark: SparkSession, root: str, reqs: DataFrame, out_dir: str | None,
            follow_ups: DataFrame | None = None) -> tuple[str, DataFrame]:
    """(path of the new staff table, written outcomes) after all POSTs, ``reqs`` and ``follow_ups``."""
    staff = _staff(spark, root)
    order = _arrival()
    posts = store_table(_post_requests(spark, root, staff).withColumn("emp_salary", to_cents("emp_salary")), "posts")
    if follow_ups is not None:
        born = posts.filter(F.col("status") == "created").select(
            F.col("request_id").alias("created_by"), F.col("emp_id"), F.struct("received_at", "request_id").alias("_at"))
        targeted = follow_ups.join(born, "created_by", "left")
        fields = ["request_id", "received_at", "method", *EDITABLE]
        reqs = reqs.select("emp_id", *fields).unionByName(targeted.select(
            F.when(F.col("_at") < F.struct("received_at", "request_id"), F.col("emp_id")).alias("emp_id"), *fields))
    created = posts.filter(F.col("status") == "created").select(
        "emp_id", "emp_name", "emp_title", F.lit(None).cast("string").alias("department"), "emp_salary",
        F.lit(None).cast("long").alias("manager_id"), F.to_date("received_at").alias("hire_date"),
        F.lit(None).cast(staff.schema["address"].dataType).alias("address"),
        F.struct("received_at", "request_id").alias("_born"))
    people = staff.select(*STAFF_COLUMNS, F.lit(None).cast(created.schema["_born"].dataType).alias("_born")
                          ).unionByName(created)
    info = people.select("emp_id", F.coalesce(F.col("department") == "Executive", F.lit(False)).alias("_exec"),
                         "_born")
    keyed = (reqs.withColumn("_order", order)
             .join(info, "emp_id", "left"))
    known = F.col("_exec").isNotNull() & (F.col("_born").isNull() | (F.col("_order") > F.col("_born")))
    valid = (F.when(F.col("method") == "PATCH", F.col("emp_salary").isNull() | (F.col("emp_salary") > 0))
             .when(F.col("method") == "PUT", F.col("emp_name").isNotNull() & F.col("emp_title").isNotNull()
                   & F.col("emp_salary").isNotNull() & (F.col("emp_salary") > 0))
             .otherwise(F.lit(True)))
    keyed = keyed.withColumn("_valid", valid).withColumn("_known", known)
    cut = (keyed.filter((F.col("method") == "DELETE") & F.col("_known") & ~F.col("_exec"))
           .groupBy("emp_id").agg(F.min("_order").alias("_cut")))
    k = keyed.join(cut, "emp_id", "left")
    before_cut = F.col("_cut").isNull() | (F.col("_order") < F.col("_cut"))
    status = (F.when(~F.col("_valid"), "rejected")
              .when(~F.col("_known"), "not_found")
              .when((F.col("method") == "DELETE") & F.col("_exec"), "refused")
              .when((F.col("method") == "DELETE") & (F.col("_order") == F.col("_cut")), "deleted")
              .when(before_cut & (F.col("method") != "DELETE"), "applied")
              .otherwise("not_found"))
    # PUT, PATCH, deletes and the outcomes all read the judged requests: store them once.
    k = store_table(k.withColumn("_status", status).withColumn("emp_salary", to_cents("emp_salary")), "judged")
    applied = k.filter(F.col("_status") == "applied")
    last_put = (applied.filter(F.col("method") == "PUT").groupBy("emp_id")
                .agg(F.max_by(F.struct(*EDITABLE, F.col("_order").alias("_at")), F.col("_order")).alias("_put")))
    patches = applied.filter(F.col("method") == "PATCH").join(last_put, "emp_id", "left").filter(
        F.col("_put").isNull() | (F.col("_order") > F.col("_put._at")))
    per_patch = patches.groupBy("emp_id").agg(
        *[changes.last_non_null(F.col(f), F.col("_order")).alias(f"_p_{f}") for f in EDITABLE])
    deleted = k.filter(F.col("_status") == "deleted").select("emp_id").distinct()
    new = people.join(deleted, "emp_id", "left_anti").join(last_put, "emp_id", "left").join(
        per_patch, "emp_id", "left")
    for f in EDITABLE:
        new = new.withColumn(f, F.coalesce(F.col(f"_p_{f}"), F.col(f"_put.{f}"), F.col(f)))
    path = output_path(spark, out_dir, "staff_replayed")
    new.select(*STAFF_COLUMNS).write.mode("errorifexists").parquet(path)
    outcomes = k.select("request_id", "method", "emp_id", F.col("_status").alias("status")).unionByName(
        posts.select("request_id", F.lit("POST").alias("method"), "emp_id", "status"))
    outcomes_path = output_path(spark, out_dir, "request_outcomes")
    outcomes.write.mode("errorifexists").parquet(outcomes_path)
    return path, spark.read.parquet(outcomes_path)


# ---------------------------------------------------------------- new-hire forms

def validate_staff_intake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Judge every submitted form; write accepted records and a quarantine of rejected ones."""
    judged = quality.validate_intake(read_table(spark, root, "staff_intake"))
    path = output_path(spark, out_dir, "intake_judged")
    judged.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    back.filter(F.col("status") == "accepted").drop("errors").write.mode("errorifexists").parquet(
        output_path(spark, out_dir, "intake_validated"))
    back.filter(F.col("status") == "rejected").select("intake_id", "batch_id", "errors").write.mode(
        "errorifexists").parquet(output_path(spark, out_dir, "intake_quarantine"))
    return back.select("intake_id", "batch_id", "status", "errors", "emp_id", "emp_name", "department", "salary")


def gated_staff_batch_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply submitted batches all-or-nothing, in batch order.

    A batch applies when none of its records is rejected and none of its
    accepted ids clashes with staff, with another record of the batch, or with
    an id of an earlier applied batch. The last condition chains batches; it
    is settled in rounds: a clean batch whose ids occur in no earlier clean
    batch is applied, one whose id occurs in an earlier applied batch is not,
    and the rest wait for the next round. Each round is a join and an
    aggregate over the ids that several clean batches share. It settles at
    least the earliest open batch, so the rounds end with every batch decided.
    """
    staff = _staff(spark, root)
    judged = quality.validate_intake(read_table(spark, root, "staff_intake"))
    checkpoint_root(spark)
    acc = judged.filter(F.col("status") == "accepted").select("batch_id", "intake_id", "emp_id", "emp_name",
                                                              "department", "salary", "address")
    in_staff = staff.select(F.col("emp_id")).withColumn("_in_staff", F.lit(True))
    dup = acc.groupBy("batch_id", "emp_id").agg(F.count(F.lit(1)).alias("_n"))
    acc = (acc.join(in_staff, "emp_id", "left").join(dup, ["batch_id", "emp_id"], "left")
           .withColumn("_local_clash", F.coalesce("_in_staff", F.lit(False)) | (F.col("_n") > 1)))
    per_batch = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.count_if(F.col("status") == "rejected").cast("int").alias("rejected"))
    local = acc.groupBy("batch_id").agg(F.bool_or("_local_clash").alias("_lc"))
    batches = per_batch.join(local, "batch_id", "left").withColumn(
        "_clean", (F.col("rejected") == 0) & ~F.coalesce("_lc", F.lit(False)))
    # decision: NULL undecided, True applied, False not applied
    decided = batches.withColumn("applied", F.when(~F.col("_clean"), F.lit(False))).checkpoint()
    ids = acc.select("batch_id", "emp_id").distinct().checkpoint()
    clean_ids = ids.join(batches.filter("_clean").select("batch_id"), "batch_id")
    shared = clean_ids.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("emp_id")
    contested = clean_ids.join(shared, "emp_id", "left_semi").checkpoint()
    while not decided.filter(F.col("applied").isNull()).isEmpty():
        state = contested.join(decided.select("batch_id", "applied", "_clean"), "batch_id")
        # Per id: the earliest applied batch and the earliest clean undecided batch holding it.
        per_id = state.groupBy("emp_id").agg(
            F.min(F.when(F.coalesce(F.col("applied"), F.lit(False)), F.col("batch_id"))).alias("_first_applied"),
            F.min(F.when(F.col("_clean") & F.col("applied").isNull(), F.col("batch_id"))).alias("_first_open"))
        per_batch_outcome = (state.filter(F.col("applied").isNull()).join(per_id, "emp_id")
                   .groupBy("batch_id").agg(
                       F.bool_or(F.col("_first_applied") < F.col("batch_id")).alias("_blocked"),
                       F.bool_or(F.col("_first_open") < F.col("batch_id")).alias("_waiting")))
        decided = (decided.join(per_batch_outcome, "batch_id", "left")
                   .withColumn("applied", F.when(F.col("applied").isNotNull(), F.col("applied"))
                               .when(F.coalesce("_blocked", F.lit(False)), F.lit(False))
                               .when(~F.coalesce("_waiting", F.lit(False)), F.lit(True)))
                   .drop("_blocked", "_waiting").checkpoint())
    first_applied = (ids.join(decided.filter("applied").select("batch_id"), "batch_id")
                     .groupBy("emp_id").agg(F.min("batch_id").alias("_first_applied")))
    acc = acc.join(first_applied, "emp_id", "left").withColumn(
        "_clash", F.col("_local_clash") | F.coalesce(F.col("_first_applied") < F.col("batch_id"), F.lit(False)))
    clashes = acc.groupBy("batch_id").agg(F.count_if("_clash").cast("int").alias("clashes"))
    result = (decided.join(clashes, "batch_id", "left")
              .select("batch_id", "records", "rejected", F.coalesce("clashes", F.lit(0)).alias("clashes"),
                      F.col("applied")))
    new_rows = acc.join(decided.filter("applied").select("batch_id"), "batch_id").select(
        "emp_id", "emp_name", F.lit(None).cast("string").alias("emp_title"), "department",
        to_cents("salary").alias("emp_salary"), F.lit(None).cast("long").alias("manager_id"),
        F.lit(None).cast("date").alias("hire_date"), "address")
    path = output_path(spark, out_dir, "staff_loaded")
    staff.select(*STAFF_COLUMNS).unionByName(new_rows).write.mode("errorifexists").parquet(path)
    return result


def intake_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Proposed ids (sign and digits) already in staff ('exists') or on several forms ('repeated')."""
    from quarry.functions.text import strip_all
    intake = read_table(spark, root, "staff_intake")
    t = strip_all(F.col("id"))
    ids = intake.select(F.when(t.rlike(quality.SIGNED_INT), t.try_cast("long")).alias("id")).filter(
        F.col("id").isNotNull())
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("intake_rows"))
    staff_ids = _staff(spark, root).select(F.col("emp_id").alias("id")).distinct()
    exists = counts.join(staff_ids, "id", "left_semi").select("id", F.lit("exists").alias("reason"), "intake_rows")
    repeated = counts.filter(F.col("intake_rows") >= 2).select("id", F.lit("repeated").alias("reason"),
                                                                "intake_rows")
    return exists.unionByName(repeated)


def sparse_column_flags(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Columns of the submitted forms more than ``threshold`` percent missing."""
    return profile.missing_share(read_table(spark, root, "staff_intake"), threshold).drop("position")


# ---------------------------------------------------------------- reference queries (DuckDB dialect)

PARQUET_ROUNDTRIP_SQL = """
SELECT codec, emp_id, emp_name, address FROM (SELECT unnest(['snappy', 'gzip', 'zstd']) AS codec), staff
"""

DATABASE_TABLE_COPY_SQL = """
SELECT emp_id, emp_name, emp_title, department, emp_salary, manager_id, hire_date,
       address.street AS address_street, address.city AS address_city, address.postcode AS address_postcode
FROM staff
"""

STAFF_RAISE_UPDATE_SQL = """
SELECT emp_id, department, emp_salary AS old_salary,
       CASE WHEN department = 'Engineering' THEN round(emp_salary * 1.1, 2)::DECIMAL(18,2) ELSE emp_salary END
         AS emp_salary
FROM staff
"""

STAFF_PATCH_BY_KEY_SQL = """
WITH r AS (SELECT * FROM staff_requests WHERE method = 'PATCH'),
ok AS (SELECT r.* FROM r JOIN staff s USING (emp_id) WHERE r.emp_salary IS NULL OR r.emp_salary > 0),
p AS (SELECT emp_id, count(*) AS patches,
             arg_max(emp_name, (received_at, request_id)) FILTER (WHERE emp_name IS NOT NULL) AS n,
             arg_max(emp_title, (received_at, request_id)) FILTER (WHERE emp_title IS NOT NULL) AS t,
             arg_max(emp_salary, (received_at, request_id)) FILTER (WHERE emp_salary IS NOT NULL) AS sal
      FROM ok GROUP BY emp_id)
SELECT s.emp_id, coalesce(p.n, s.emp_name) AS emp_name, coalesce(p.t, s.emp_title) AS emp_title,
       coalesce(round(p.sal::DECIMAL(38,10), 2)::DECIMAL(18,2), s.emp_salary) AS emp_salary,
       coalesce(p.patches, 0)::INT AS patches
FROM staff s LEFT JOIN p USING (emp_id)
"""

STAFF_REPLACE_BY_KEY_SQL = """
WITH r AS (SELECT * FROM staff_requests WHERE method = 'PUT'),
ok AS (SELECT r.* FROM r JOIN staff s USING (emp_id)
       WHERE r.emp_name IS NOT NULL AND r.emp_title IS NOT NULL AND r.emp_salary IS NOT NULL AND r.emp_salary > 0),
p AS (SELECT emp_id, arg_max({'n': emp_name, 't': emp_title, 's': emp_salary}, (received_at, request_id)) AS v
      FROM ok GROUP BY emp_id)
SELECT s.emp_id, coalesce(p.v.n, s.emp_name) AS emp_name, coalesce(p.v.t, s.emp_title) AS emp_title,
       coalesce(round(p.v.s::DECIMAL(38,10), 2)::DECIMAL(18,2), s.emp_salary) AS emp_salary,
       p.v IS NOT NULL AS replaced
FROM staff s LEFT JOIN p USING (emp_id)
"""

STAFF_GUARDED_DELETE_SQL = """
WITH r AS (SELECT * FROM staff_requests WHERE method = 'DELETE'),
j AS (SELECT r.request_id, r.emp_id, s.department,
             row_number() OVER (PARTITION BY r.emp_id ORDER BY r.received_at, r.request_id) AS k
      FROM r LEFT JOIN staff s USING (emp_id))
SELECT request_id, emp_id,
       CASE WHEN department IS NULL THEN 'not_found' WHEN department = 'Executive' THEN 'refused'
            WHEN k = 1 THEN 'deleted' ELSE 'not_found' END AS outcome
FROM j
"""

STAFF_CREATE_WITH_IDS_SQL = """
WITH r AS (SELECT *, emp_name IS NOT NULL AND emp_title IS NOT NULL AND emp_salary IS NOT NULL AND emp_salary > 0
                     AS ok FROM staff_requests WHERE method = 'POST'),
c AS (SELECT request_id, row_number() OVER (ORDER BY received_at, request_id) AS k FROM r WHERE ok)
SELECT r.request_id, CASE WHEN r.ok THEN 'created' ELSE 'rejected' END AS status,
       CASE WHEN r.ok THEN (SELECT max(emp_id) FROM staff) + 2 + 2 * (c.k - 1) END AS emp_id,
       r.emp_name, r.emp_title, round(r.emp_salary::DECIMAL(38,10), 2)::DECIMAL(18,2) AS emp_salary
FROM r LEFT JOIN c USING (request_id)
"""

WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

INTAKE_ID_CONFLICTS_SQL = f"""
WITH ids AS (SELECT trim(id, {WS})::BIGINT AS id FROM staff_intake
             WHERE regexp_full_match(trim(id, {WS}), '[+-]?[0-9]+')),
c AS (SELECT id, count(*)::BIGINT AS intake_rows FROM ids GROUP BY id)
SELECT id, 'exists' AS reason, intake_rows FROM c WHERE id IN (SELECT emp_id FROM staff)
UNION ALL
SELECT id, 'repeated', intake_rows FROM c WHERE intake_rows >= 2
"""

SPARSE_COLUMN_FLAGS_SQL = f"""
WITH m AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE intake_id IS NULL) AS intake_id, count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
  count(*) FILTER (WHERE record_no IS NULL) AS record_no,
  count(*) FILTER (WHERE submitted_at IS NULL) AS submitted_at,
  count(*) FILTER (WHERE id IS NULL OR trim(id, {WS}) = '') AS id,
  count(*) FILTER (WHERE name IS NULL OR trim(name, {WS}) = '') AS name,
  count(*) FILTER (WHERE department IS NULL OR trim(department, {WS}) = '') AS department,
  count(*) FILTER (WHERE salary IS NULL OR trim(salary, {WS}) = '') AS salary,
  count(*) FILTER (WHERE manager IS NULL OR trim(manager, {WS}) = '') AS manager,
  count(*) FILTER (WHERE address IS NULL) AS address FROM staff_intake)
SELECT column_name, 100.0 * missing / total AS missing_pct, 100.0 * missing / total > 20 AS sparse
FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE missing)
"""

VALIDATE_STAFF_INTAKE_SQL = f"""
WITH t AS (SELECT intake_id, batch_id, trim(id, {WS}) AS id, trim(name, {WS}) AS name,
                  trim(department, {WS}) AS department, trim(salary, {WS}) AS salary, address FROM staff_intake),
e AS (SELECT *, list_filter([
    CASE WHEN id IS NULL THEN 'id_missing' END,
    CASE WHEN id IS NOT NULL AND NOT regexp_full_match(id, '[+-]?[0-9]+') THEN 'id_invalid' END,
    CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN name IS NOT NULL AND NOT length(name) BETWEEN 2 AND 100 THEN 'name_length' END,
    CASE WHEN name IS NOT NULL AND NOT contains(name, ' ') THEN 'name_no_space' END,
    CASE WHEN department IS NULL THEN 'department_missing' END,
    CASE WHEN department IS NOT NULL AND department NOT IN ('Engineering', 'Executive', 'Marketing', 'Finance')
         THEN 'department_invalid' END,
    CASE WHEN salary IS NULL THEN 'salary_missing' END,
    CASE WHEN salary IS NOT NULL AND NOT regexp_full_match(salary, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'salary_invalid' END,
    CASE WHEN regexp_full_match(salary, '[+-]?[0-9]+(\\.[0-9]+)?') AND salary::DOUBLE <= 0
         THEN 'salary_not_positive' END,
    CASE WHEN address IS NOT NULL AND (address.street IS NULL OR address.city IS NULL OR address.postcode IS NULL)
         THEN 'address_incomplete' END,
    CASE WHEN address IS NOT NULL AND address.postcode IS NOT NULL AND NOT length(address.postcode) BETWEEN 5 AND 10
         THEN 'postcode_length' END], lambda x: x IS NOT NULL) AS errs FROM t),
f AS (SELECT *, CASE WHEN len(errs) = 0 AND department = 'Executive' AND salary::DOUBLE < 80000
                     THEN list_append(errs, 'executive_salary') ELSE errs END AS errors FROM e)
SELECT intake_id, batch_id, CASE WHEN len(errors) = 0 THEN 'accepted' ELSE 'rejected' END AS status, errors,
       CASE WHEN len(errors) = 0 THEN id::BIGINT END AS emp_id,
       CASE WHEN len(errors) = 0 THEN array_to_string(list_transform(regexp_extract_all(name, '\\p{{L}}+|\\P{{L}}+'),
            lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
       END AS emp_name,
       CASE WHEN len(errors) = 0 THEN department END AS department,
       CASE WHEN len(errors) = 0 THEN salary::DOUBLE END AS salary
FROM f
"""


def manager_span_of_control(spark: SparkSession, root: str) -> DataFrame:
    """Per manager present in staff: direct reports, their mean salary and the manager's own salary.

    Reports are counted by ``manager_id`` first (a partial aggregate), then
    joined to the managers' rows, so a manager with very many reports is one
    count, not a group of rows.
    """
    s = _staff(spark, root)
    reports = (s.filter(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("emp_id"))
               .agg(F.count(F.lit(1)).alias("direct_reports"),
                    F.avg("emp_salary").cast("double").alias("reports_mean_salary")))
    return s.select("emp_id", "emp_name", "department", "emp_salary").join(reports, "emp_id").select(
        F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"), "department",
        F.col("emp_salary").alias("manager_salary"), "direct_reports", "reports_mean_salary")


MANAGER_SPAN_OF_CONTROL_SQL = """
SELECT m.emp_id AS manager_id, m.emp_name AS manager_name, m.department, m.emp_salary AS manager_salary,
       r.direct_reports, r.reports_mean_salary
FROM staff m JOIN (SELECT manager_id, count(*)::BIGINT AS direct_reports,
                          avg(emp_salary)::DOUBLE AS reports_mean_salary
                   FROM staff WHERE manager_id IS NOT NULL GROUP BY manager_id) r ON r.manager_id = m.emp_id
"""


def manager_org_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per manager everyone below them at any depth: how many, over how many levels, and their payroll."""
    staff = _staff(spark, root)
    below = totals_below(staff, "emp_id", "manager_id", "emp_salary")
    return below.join(staff.select("emp_id", "emp_name"), "emp_id").select(
        "emp_id", "emp_name", F.col("direct").alias("direct_reports"), "people", "levels", F.col("total").alias("payroll"))


MANAGER_ORG_ROLLUP_SQL = """
WITH RECURSIVE up(emp_id, boss, path) AS (
    SELECT emp_id, emp_id, [emp_id] FROM staff
    UNION ALL
    SELECT up.emp_id, m.emp_id, list_append(path, m.emp_id) FROM up JOIN staff s ON s.emp_id = up.boss
    JOIN staff m ON m.emp_id = s.manager_id WHERE NOT list_contains(path, m.emp_id))
SELECT m.emp_id, m.emp_name, count(*) FILTER (len(path) = 2) AS direct_reports, count(*) AS people,
       max(len(path) - 1)::INT AS levels, sum(s.emp_salary)::DECIMAL(28,2) AS payroll
FROM up JOIN staff m ON m.emp_id = up.boss JOIN staff s ON s.emp_id = up.emp_id
WHERE up.boss <> up.emp_id GROUP BY m.emp_id, m.emp_name
"""
