"""Tables that jobs write beside their result, against a plain replay of the same requests."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from quarry.plans import logs, sales, scores, staff

FIELDS = ["emp_name", "emp_title", "emp_salary"]


def cents(x):
    return None if x is None else Decimal(repr(float(x))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def table(spark, path):
    return [r.asDict(recursive=True) for r in spark.read.parquet(str(path)).collect()]


def replay(spark, root, follow_ups):
    """(employees, outcomes) after all requests, one by one in arrival order."""
    people = {r["emp_id"]: dict(r) for r in table(spark, f"{root}/staff.parquet")}
    calls = [(r, False) for r in table(spark, f"{root}/staff_requests.parquet")]
    calls += [(r, True) for r in table(spark, f"{root}/staff_followups.parquet")] if follow_ups else []
    top, made, outcomes = max(people), {}, {}
    for r, follow_up in sorted(calls, key=lambda c: (c[0]["received_at"], c[0]["request_id"])):
        low = r["emp_salary"] is not None and r["emp_salary"] <= 0
        bad = low or r["method"] in ("POST", "PUT") and any(r[f] is None for f in FIELDS)
        target = made.get(r["created_by"]) if follow_up else r["emp_id"]
        if r["method"] == "POST":
            target = None if bad else top + 2 * (len(made) + 1)
            if not bad:
                made[r["request_id"]] = target
                people[target] = {f: r[f] for f in FIELDS} | {"emp_salary": cents(r["emp_salary"]), "department": None}
            said = "rejected" if bad else "created"
        elif bad and r["method"] != "DELETE":
            said = "rejected"
        elif target not in people:
            said = "not_found"
        elif r["method"] == "DELETE":
            said = "refused" if people[target]["department"] == "Executive" else "deleted"
            if said == "deleted":
                del people[target]
        else:
            said = "applied"
            sent = {f: r[f] for f in FIELDS if r[f] is not None}
            people[target] |= {k: cents(v) if k == "emp_salary" else v for k, v in sent.items()}
        outcomes[r["request_id"]] = (r["method"], target, said)
    return people, outcomes


@pytest.mark.parametrize("follow_ups", [False, True])
def test_replayed_staff_and_outcomes(spark, odd, tmp_path, follow_ups):
    job = staff.staff_request_outcomes if follow_ups else staff.staff_apply_requests
    job(spark, odd, str(tmp_path))
    people, outcomes = replay(spark, odd, follow_ups)
    got = {r["request_id"]: (r["method"], r["emp_id"], r["status"]) for r in table(spark, tmp_path / "request_outcomes")}
    assert got == outcomes
    new = {r["emp_id"]: [r[f] for f in FIELDS] for r in table(spark, tmp_path / "staff_replayed")}
    assert new == {k: [p[f] for f in FIELDS] for k, p in people.items()}


def test_patch_put_and_post_outputs(spark, odd, tmp_path):
    people = {r["emp_id"] for r in table(spark, f"{odd}/staff.parquet")}
    requests = table(spark, f"{odd}/staff_requests.parquet")
    for job, method, name in ((staff.staff_patch_by_key, "PATCH", "patch"), (staff.staff_replace_by_key, "PUT", "put")):
        job(spark, odd, str(tmp_path))
        expected = {}
        for r in (r for r in requests if r["method"] == method):
            bad = r["emp_salary"] is not None and r["emp_salary"] <= 0
            bad |= method == "PUT" and any(r[f] is None for f in FIELDS)
            expected[r["request_id"]] = "rejected" if bad else "applied" if r["emp_id"] in people else "not_found"
        assert {r["request_id"]: r["status"] for r in table(spark, tmp_path / f"{name}_outcomes")} == expected
    result = staff.staff_create_with_ids(spark, odd, out_dir=str(tmp_path)).filter("status = 'created'").collect()
    added = {r["emp_id"]: r["emp_name"] for r in table(spark, tmp_path / "staff_created") if r["emp_id"] not in people}
    assert added == {r.emp_id: r.emp_name for r in result} and added


def test_intake_tables_split_the_forms(spark, odd, tmp_path):
    judged = {r.intake_id: r for r in staff.validate_staff_intake(spark, odd, str(tmp_path)).collect()}
    good = {r["intake_id"]: r["emp_id"] for r in table(spark, tmp_path / "intake_validated")}
    bad = {r["intake_id"]: r["errors"] for r in table(spark, tmp_path / "intake_quarantine")}
    assert good == {k: r.emp_id for k, r in judged.items() if r.status == "accepted"}
    assert bad == {k: r.errors for k, r in judged.items() if r.status == "rejected"} and all(bad.values())


def test_typed_csv_rejects(spark, odd, tmp_path):
    from quarry.plans.files import csv_typed_load
    kept = csv_typed_load(spark, odd, str(tmp_path))
    feed = pd.read_parquet(os.path.join(odd, "sales_feed.parquet"))
    assert kept.count() == len(feed)
    rejects = table(spark, tmp_path / "sales_feed_rejects")
    assert len(rejects) == feed["sale_date"].notna().sum() - kept.filter("sale_date IS NOT NULL").count() > 0


def test_order_invoices_add_up(spark, odd):
    from quarry.plans.orders import order_invoices
    for r in order_invoices(spark, odd).collect():
        amounts = sum((x.amount for x in r.lines if x.amount is not None), Decimal(0))
        assert r.n_lines == len(r.lines) and (r.order_total is None or amounts == r.order_total)


def test_routed_and_unrouted_log_folders(spark, odd, tmp_path):
    result = logs.route_logs(spark, odd, out_dir=str(tmp_path))
    lines = sorted(r.value for r in spark.read.option("lineSep", "\n").text(str(tmp_path / "routed_logs")).collect())
    assert lines == sorted(part for r in result.select("line").collect() for part in r.line.split("\n"))
    levels = {r.level for r in spark.read.parquet(str(tmp_path / "unrouted_logs")).select("level").collect()}
    assert levels and not levels & {"DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"}


def test_user_function_curves_scores(spark, odd):
    for r in scores.curve_scores(spark, odd, lambda s: s // 2).collect():
        assert r.curved == (None if r.score is None else r.score // 2)
        assert (r.curved_grade is None) == (r.score is None)


def test_schema_rebuild_leaves_nothing(spark, odd):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = [tuple(r) for r in staff.staff_schema_rebuild(spark, odd).collect()]
    n = spark.read.parquet(f"{odd}/staff.parquet").count()
    assert rows == [(1, "drop schema", False, 0, None), (2, "create schema", True, 0, None),
                    (3, "create table", True, 1, 0), (4, "insert rows", True, 1, n), (5, "drop table", True, 0, None),
                    (6, "drop schema", False, 0, None)]
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_user_function_with_fractions(spark, odd):
    for r in scores.curve_scores(spark, odd, lambda s: s * 1.1).collect():
        assert r.curved == (None if r.score is None else math.floor(r.score * 1.1 + 0.5))
    with pytest.raises(Exception, match="must return a number"):
        scores.curve_scores(spark, odd, lambda s: f"{s} points").collect()


def test_published_rows_replace_earlier_ones(spark, odd, sf001, tmp_path):
    other = spark.newSession()
    first = sales.clean_sales_feed(spark, odd, str(tmp_path)).count()
    assert other.table("clean_sales").count() == first
    running = other.table("clean_sales")
    second = sales.clean_sales_feed(spark, sf001, str(tmp_path)).count()
    assert second != first and other.table("clean_sales").count() == second
    assert running.count() == first  # a query that began before


def test_stored_view_is_seen_by_other_sessions(spark, odd):
    n = staff.staff_above_average(spark, odd).count()
    assert spark.newSession().table("staff_above_average").count() == n


def test_table_setup_again_leaves_one_table(spark, odd):
    for _ in range(2):
        assert [r.col_name for r in staff.staff_table_setup(spark, odd).collect()] == [
            "emp_id", "emp_name", "emp_title", "emp_salary", "department"]
    assert spark.sql("SHOW TABLES IN quarry_hr").filter("NOT isTemporary").count() == 1


def test_schema_rebuild_after_a_stopped_run(spark, odd):
    spark.sql("CREATE SCHEMA quarry_rebuild")
    spark.sql("CREATE TABLE quarry_rebuild.left_over (a INT) USING parquet")
    staff.staff_schema_rebuild(spark, odd)
    assert not spark.catalog.databaseExists("quarry_rebuild")
