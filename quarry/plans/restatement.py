"""Monthly revenue as it was known at month end, and how corrections and late lines changed it since.

Every state of a sale is valid from the moment it was received. The state known
at month end is therefore the last one received before the next month began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_label, parse_mixed_date
from quarry.operators.relational import for_lookup
from quarry.plans.sale_versions import SALES_FEED_LATEST_LINES_SQL, with_sale
from quarry.plans.sales import SALE_DAY_SQL
from quarry.session import store_table
from quarry.sources.tables import read_table

MONEY = "decimal(28,2)"


def state(rank: int, received: Column | str, number: Column, day: str = "sale_date") -> Column:
    """One state of a sale, ordered by when it was sent: the month it is dated in, and its value there."""
    amount = F.round(F.col("quantity") * F.col("unit_price").cast("decimal(20,6)"), 2).cast(MONEY)
    return F.struct(F.lit(rank).alias("rank"), F.col(received).alias("received_at"), number.alias("number"),
                    month_label(parse_mixed_date(day)).alias("month"), F.coalesce(amount, F.lit(0).cast(MONEY)).alias("value"))


def micros(column: Column) -> Column:
    return F.unix_micros(column.cast("timestamp"))


def month_value(month: Column, of: str) -> Column:
    """The value that state ``of`` of a sale has in ``month``."""
    return F.when(F.col(f"{of}.month") == month, F.col(f"{of}.value")).otherwise(F.lit(0).cast(MONEY))


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per month: revenue reported at month end, later changes to those sales, sales that came late, and revenue now.

    A correction names a line and applies to that line's sale from the moment
    that both are there; the last one sent counts. Sales without a correction keep
    one state and need no comparison. Lines that were neither re-sent nor corrected
    are such sales, so only the others are joined.
    """
    corrections = read_table(spark, root, "sales_corrections").withColumnRenamed("received_at", "sent_at")
    line = F.xxhash64("feed_file", "line_no").alias("_line")
    touched = for_lookup(corrections.select(line).distinct().withColumn("touched", F.lit(True)))
    lines = with_sale(read_table(spark, root, "sales_feed"), columns=["sale_date", "quantity", "unit_price"])
    lines = store_table(lines.select("*", line).join(touched, "_line", "left").drop("_line"), "sale-lines")
    alone = F.col("touched").isNull() & ~F.col("compared")
    named = lines.filter(~alone).select("feed_file", "line_no", "received_at", "sale")
    changes = store_table(corrections.join(named, ["feed_file", "line_no"]).select(
        "sale", micros(F.greatest("sent_at", "received_at")).alias("at"),
        state(1, "sent_at", F.col("correction_id")).alias("state")), "sale-changes")
    own = [micros(F.col("received_at")).alias("at"), state(0, "received_at", F.lit(None).cast("long")).alias("state")]
    first = lines.filter(~alone & (F.col("sale") == F.struct("received_at", "feed_file", "line_no"))).select("sale", *own)

    month_end = micros(F.add_months(F.to_date("month", "yyyy-MM"), 1).cast("timestamp"))
    corrected = changes.select("sale").distinct()
    states = first.join(corrected, "sale", "left_semi").unionByName(changes)
    months = states.select("sale", F.col("state.month").alias("month")).filter("month IS NOT NULL").distinct()
    asked = months.select("sale", "month", month_end.alias("at"))
    whole = Window.partitionBy("sale")
    known = states.unionByName(asked, allowMissingColumns=True).select(
        "month", F.max("state").over(whole.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)).alias("then"),
        F.max("state").over(whole).alias("now")).filter("month IS NOT NULL")
    single = lines.filter(alone).select(*own).unionByName(
        first.join(corrected, "sale", "left_anti").drop("sale")).select(
        F.col("state.month").alias("month"), "at", F.col("state").alias("now")).filter("month IS NOT NULL").select(
        "month", F.when(F.col("at") < month_end, F.col("now")).alias("then"), "now")

    month, late = F.col("month"), F.col("then").isNull()
    values = single.unionByName(known).select(
        "month", late.alias("late"), month_value(month, "then").alias("reported"), month_value(month, "now").alias("current"))
    change = F.col("current") - F.col("reported")
    nothing = F.lit(0).cast(MONEY)
    return values.groupBy("month").agg(*[F.sum(c).cast(MONEY).alias(n) for n, c in {
        "reported": F.col("reported"), "resent": F.when(F.col("late"), nothing).otherwise(change),
        "late": F.when(F.col("late"), F.col("current")).otherwise(nothing), "current": F.col("current")}.items()])


# For each month, the sales and corrections received before it ended, compared line by line.
SALES_RESTATEMENT_SQL = f"""
WITH v AS ({SALES_FEED_LATEST_LINES_SQL.split("SELECT feed_file, line_no, received_at, product_id", 1)[0].strip()}
           SELECT feed_file, line_no, received_at, sale_date, quantity, unit_price,
                  min((received_at, feed_file, line_no)) OVER (PARTITION BY sale_file, sale_line, orphan) AS sale FROM k),
c AS (SELECT v.sale, greatest(c.received_at, v.received_at) AS seen, (1, c.received_at, c.correction_id) AS place,
             c.sale_date, c.quantity, c.unit_price
      FROM sales_corrections c JOIN v USING (feed_file, line_no)),
e AS (SELECT sale, seen, place, strftime({SALE_DAY_SQL}, '%Y-%m') AS month,
             coalesce(round(quantity * unit_price::DECIMAL(20,6), 2), 0)::DECIMAL(28,2) AS value
      FROM (SELECT sale, received_at AS seen, (0, received_at, 0) AS place, sale_date, quantity, unit_price FROM v
            UNION ALL SELECT * FROM c)),
m AS (SELECT DISTINCT sale, month, strptime(month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS month_end
      FROM e WHERE month IS NOT NULL),
s AS (SELECT m.month, m.sale, count(*) FILTER (seen < month_end) = 0 AS is_late,
             arg_max((e.month, value), place) FILTER (seen < month_end) AS known, arg_max((e.month, value), place) AS now
      FROM m JOIN e USING (sale) GROUP BY ALL),
w AS (SELECT month, is_late, CASE WHEN known[1] = month THEN known[2] ELSE 0 END AS reported,
             CASE WHEN now[1] = month THEN now[2] ELSE 0 END AS current FROM s)
SELECT month, sum(reported)::DECIMAL(28,2) AS reported,
       sum(CASE WHEN is_late THEN 0 ELSE current - reported END)::DECIMAL(28,2) AS resent,
       sum(CASE WHEN is_late THEN current ELSE 0 END)::DECIMAL(28,2) AS late, sum(current)::DECIMAL(28,2) AS current
FROM w GROUP BY month
"""
