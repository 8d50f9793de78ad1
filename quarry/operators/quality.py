"""Rule-based validation: every record gets all its error codes, then accepted or rejected.

Rules are plain column expressions collected into an ``array<string>`` with
``array_compact``; nothing leaves the JVM and the check is a single narrow
projection over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_all, title_words

DEPARTMENTS = ["Engineering", "Executive", "Marketing", "Finance"]

SIGNED_INT = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def rule(code: str, failed: Column) -> Column:
    """``code`` when ``failed`` is true; NULL (no error) when it is false or unknown."""
    return F.when(failed, F.lit(code))


def errors_of(rules: Sequence[Column]) -> Column:
    return F.array_compact(F.array(*rules))


def validate_intake(forms: DataFrame, departments: Sequence[str] = DEPARTMENTS,
                    executive_floor: float = 80000.0) -> DataFrame:
    """Judge new-hire forms; see the rule list in the body.

    Top-level text is stripped first (not the address fields). Each field
    yields at most its missing code or its format and value codes; the
    executive salary rule only runs for records with no other error.
    """
    t = {c: strip_all(F.col(c)) for c in ("id", "name", "department", "salary")}
    f = forms.select("intake_id", "batch_id", "record_no", "address",
                     *[v.alias(k) for k, v in t.items()])
    id_, name, dept, sal = F.col("id"), F.col("name"), F.col("department"), F.col("salary")
    sal_ok = sal.rlike(PLAIN_DECIMAL)
    sal_val = F.when(sal_ok, sal.try_cast("double"))
    addr = F.col("address")
    pc_len = F.char_length(addr["postcode"])
    field_rules = [
        rule("id_missing", id_.isNull()),
        rule("id_invalid", id_.isNotNull() & (~id_.rlike(SIGNED_INT) | id_.try_cast("long").isNull())),
        rule("name_missing", name.isNull()),
        rule("name_length", name.isNotNull() & ~F.char_length(name).between(2, 100)),
        rule("name_no_space", name.isNotNull() & ~name.contains(" ")),
        rule("department_missing", dept.isNull()),
        rule("department_invalid", dept.isNotNull() & ~dept.isin(*departments)),
        rule("salary_missing", sal.isNull()),
        rule("salary_invalid", sal.isNotNull() & ~sal_ok),
        rule("salary_not_positive", sal_ok & (sal_val <= 0)),
        rule("address_incomplete", addr.isNotNull() & (addr["street"].isNull() | addr["city"].isNull()
                                                        | addr["postcode"].isNull())),
        rule("postcode_length", addr.isNotNull() & addr["postcode"].isNotNull() & ~pc_len.between(5, 10)),
    ]
    judged = f.withColumn("errors", errors_of(field_rules)).withColumn("_salary", sal_val)
    exec_rule = (F.size("errors") == 0) & (dept == "Executive") & (F.col("_salary") < executive_floor)
    judged = judged.withColumn("errors", F.when(exec_rule, F.array_append("errors", F.lit("executive_salary")))
                               .otherwise(F.col("errors")))
    ok = F.size("errors") == 0
    return judged.select(
        "intake_id", "batch_id", "record_no", "address",
        F.when(ok, "accepted").otherwise("rejected").alias("status"), "errors",
        F.when(ok, id_.try_cast("long")).alias("emp_id"),
        F.when(ok, title_words(name)).alias("emp_name"),
        F.when(ok, dept).alias("department"),
        F.when(ok, F.col("_salary")).alias("salary"))


def row_rule_violations(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(key, rule) for every rule a row breaks. A rule breaks only when its test is true."""
    codes = errors_of([rule(name, failed) for name, failed in rules])
    return df.select(key, F.explode(codes).alias("rule"))
