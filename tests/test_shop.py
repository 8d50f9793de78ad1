"""Active customers from daily sketches, and product documents."""

import json
import os

import pytest

from quarry.plans.merchandise import product_documents
from quarry.plans.sale_versions import sales_feed_latest_lines
from quarry.plans.shop import ACTIVE_CUSTOMERS_SQL, active_customers, active_in_periods, daily_customers
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_active_customers_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.day: tuple(r)[1:] for r in active_customers(spark, root).collect()}
    want = {r[0]: r[1:] for r in duck(root).execute(ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, (orders, *counts) in want.items():
        assert got[day][0] == orders and got[day][1:] == pytest.approx(counts, rel=0.05)


def test_sketches_of_many_customers(spark):
    orders = spark.range(120_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 3)) AS order_date", "sha1(string(id % 50000)) AS cust_pass")
    counts = [r.active_7 for r in active_in_periods(daily_customers(orders)).orderBy("day").collect()]
    exact = [len({i % 50_000 for i in range(120_000) if i % 3 <= d}) for d in range(3)]
    assert counts == pytest.approx(exact, rel=0.05)


def test_documents_leave_out_fields_that_hold_nothing(spark, odd, tmp_path):
    sales = {}
    for r in sales_feed_latest_lines(spark, odd).collect():
        sales.setdefault(r.product_id, []).append(r.sales_office)
    got = {r.product_id: json.loads(r.document) for r in product_documents(spark, odd, str(tmp_path)).collect()}
    products = spark.read.parquet(f"{odd}/products.parquet").collect()
    assert len(got) == len(products)
    for p in products:
        document = got[p.product_id]
        want = {k: v for k, v in p.asDict().items() if v not in (None, 0, "")}
        assert {k: document.get(k) for k in ("item_name", "supplier", "department")} == {
            k: want.get(k) for k in ("item_name", "supplier", "department")}
        assert set(document) - {"last_sold"} == set(want) | ({"sales", "offices"} if p.product_id in sales else set())
        assert document.get("sales", 0) == len(sales.get(p.product_id, []))
        assert document.get("offices", []) == sorted(set(sales.get(p.product_id, [])))
    assert sum(1 for _ in spark.read.text(f"{tmp_path}/product-documents").collect()) == len(products)
