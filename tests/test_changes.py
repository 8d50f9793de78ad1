"""Keyed changes and batch loads against a sequential replay in plain Python."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from quarry.plans import staff


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _cents(x):
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.fixture(params=["given", "targets_created"])
def replay_root(request, spark, root, tmp_path):
    """The given tables, or a copy whose requests also target employees created earlier in the replay."""
    if request.param == "given":
        return root
    from pyspark.sql import functions as F
    folder = str(tmp_path / "tables")
    staff_df = spark.read.parquet(os.path.join(root, "staff.parquet"))
    staff_df.write.parquet(os.path.join(folder, "staff.parquet"))
    reqs = spark.read.parquet(os.path.join(root, "staff_requests.parquet"))
    first_new = staff_df.agg(F.max("emp_id")).first()[0] + 2
    late = F.col("received_at") > F.lit("2024-06-01").cast("timestamp_ntz")
    # Some later non-POST requests are pointed at the ids the first POSTs create.
    retarget = F.when(late & (F.col("method") != "POST") & (F.col("request_id") % 5 == 0),
                      F.lit(first_new) + 2 * (F.col("request_id") % 3)).otherwise(F.col("emp_id"))
    reqs.withColumn("emp_id", retarget.cast("long")).write.parquet(os.path.join(folder, "staff_requests.parquet"))
    return folder


def test_apply_requests_matches_sequential_replay(spark, replay_root, out_dir):
    root = replay_root
    base = pd.read_parquet(os.path.join(root, "staff.parquet"))
    reqs = pd.read_parquet(os.path.join(root, "staff_requests.parquet")).sort_values(
        ["received_at", "request_id"], kind="mergesort")
    table = {int(r.emp_id): {"emp_name": r.emp_name, "emp_title": r.emp_title,
                             "emp_salary": _none(r.emp_salary), "department": r.department}
             for r in base.itertuples()}
    next_id = max(table) + 2
    for r in reqs.itertuples():
        name, title, sal = _none(r.emp_name), _none(r.emp_title), _none(r.emp_salary)
        eid = None if _none(r.emp_id) is None else int(r.emp_id)
        if r.method == "POST":
            if name is not None and title is not None and sal is not None and sal > 0:
                table[next_id] = {"emp_name": name, "emp_title": title, "emp_salary": _cents(sal),
                                  "department": None}
                next_id += 2
        elif r.method == "PUT":
            ok = name is not None and title is not None and sal is not None and sal > 0
            if ok and eid in table:
                table[eid].update(emp_name=name, emp_title=title, emp_salary=_cents(sal))
        elif r.method == "PATCH":
            ok = sal is None or sal > 0
            if ok and eid in table:
                if name is not None:
                    table[eid]["emp_name"] = name
                if title is not None:
                    table[eid]["emp_title"] = title
                if sal is not None:
                    table[eid]["emp_salary"] = _cents(sal)
        elif r.method == "DELETE":
            if eid in table and table[eid]["department"] != "Executive":
                del table[eid]
    got = {r["emp_id"]: r for r in staff.staff_apply_requests(spark, root, out_dir=out_dir).collect()}
    assert set(got) == set(table)
    for eid, want in table.items():
        row = got[eid]
        assert row["emp_name"] == want["emp_name"]
        assert row["emp_title"] == want["emp_title"]
        w = want["emp_salary"]
        assert (row["emp_salary"] is None and w is None) or Decimal(row["emp_salary"]) == Decimal(w)


def test_gated_batch_load_matches_sequential_replay(spark, root, out_dir):
    judged = staff.validate_staff_intake(spark, root, out_dir=out_dir).toPandas()
    staff_ids = set(pd.read_parquet(os.path.join(root, "staff.parquet"))["emp_id"].dropna().astype(int))
    applied_ids = set()
    want = {}
    for batch_id, g in judged.sort_values("batch_id").groupby("batch_id", sort=True):
        acc = g[g["status"] == "accepted"]
        ids = acc["emp_id"].astype(int).tolist()
        clashes = sum(1 for i in ids if i in staff_ids or ids.count(i) > 1 or i in applied_ids)
        rejected = int((g["status"] == "rejected").sum())
        applied = rejected == 0 and clashes == 0
        if applied:
            applied_ids.update(ids)
        want[int(batch_id)] = (len(g), rejected, clashes, applied)
    got = {r["batch_id"]: (r["records"], r["rejected"], r["clashes"], r["applied"])
           for r in staff.gated_staff_batch_load(spark, root, out_dir=out_dir).collect()}
    assert got == want
    loaded = spark.read.parquet(os.path.join(out_dir, "staff_loaded"))
    assert loaded.count() == len(staff_ids) + sum(1 for b in want.values() if b[3]
                                                  for _ in range(b[0]))


def test_guarded_delete_writes_table_without_deleted(spark, root, out_dir):
    out = staff.staff_guarded_delete(spark, root, out_dir=out_dir).toPandas()
    after = spark.read.parquet(os.path.join(out_dir, "staff_after_delete")).toPandas()
    base = pd.read_parquet(os.path.join(root, "staff.parquet"))
    deleted = set(out.loc[out["outcome"] == "deleted", "emp_id"])
    assert set(after["emp_id"]) == set(base["emp_id"]) - deleted
    assert not (base.set_index("emp_id").loc[list(deleted), "department"] == "Executive").any()
