"""Weekly duty rotas of the teams in the staff table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logic import arange
from quarry.sources.tables import read_table


def team_duty_rota(spark: SparkSession, root: str, first_monday: dt.date = dt.date(2024, 1, 1), weeks: int = 52) -> DataFrame:
    """Who is on duty in each team and week, who stands in, and the order of the others.

    Each week the first person moves to the end. People not hired yet are passed
    over, and the manager comes last. The rota holds whole teams by its nature.
    """
    staff = read_table(spark, root, "staff")
    teams = staff.filter("manager_id IS NOT NULL AND manager_id <> emp_id").groupBy("manager_id").agg(
        F.array_sort(F.collect_list(F.struct("emp_id", "hire_date"))).alias("team"))
    teams = teams.join(staff.select(F.col("emp_id").alias("manager_id")), "manager_id", "left_semi")
    calendar = F.broadcast(arange(spark, 0, weeks, name="k"))  # one row a week
    monday = F.date_add(F.lit(first_monday), (F.col("k") * 7).cast("int"))
    moved = (F.col("k") % F.size("team")).cast("int")
    turned = F.concat(F.slice("team", moved + 1, F.size("team")), F.slice("team", F.lit(1), moved))
    hired = F.filter("turned", lambda x: ~F.coalesce(x["hire_date"] > F.col("week"), F.lit(False)))
    queue = F.array_append(F.transform(hired, lambda x: x["emp_id"]), F.col("manager_id"))
    return teams.join(calendar, F.lit(True)).select("manager_id", monday.alias("week"), turned.alias("turned")).select(
        "manager_id", "week", queue.alias("queue")).select(
        "manager_id", "week", F.get("queue", F.lit(0)).alias("on_duty"), F.slice("queue", 2, 2).alias("stand_ins"), "queue")


TEAM_DUTY_ROTA_SQL = """
WITH t AS (SELECT manager_id, emp_id, hire_date, row_number() OVER (PARTITION BY manager_id ORDER BY emp_id) - 1 AS place,
                  count(*) OVER (PARTITION BY manager_id) AS size
           FROM staff WHERE manager_id <> emp_id AND manager_id IN (SELECT emp_id FROM staff)),
w AS (SELECT k, (DATE '2024-01-01' + (7 * k)::INT)::DATE AS week FROM range(52) r(k)),
q AS (SELECT manager_id, week, list_append(coalesce(list(emp_id ORDER BY (place - k % size + size) % size)
                                                    FILTER (hire_date <= week), []), manager_id) AS queue
      FROM t, w GROUP BY manager_id, week)
SELECT manager_id, week, queue[1] AS on_duty, queue[2:3] AS stand_ins, queue FROM q
"""
