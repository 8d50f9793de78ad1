"""Added reports without reference SQL, against brute-force pandas versions."""

import json
import math
import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from quarry.plans import catalog, games, orders, sales


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


ITEM = re.compile(r"^(.*) x([0-9]+) @ (\S+)$")


def _items(text):
    if text is None:
        return []
    out = []
    for piece in re.split(r"[,;]", text):
        piece = piece.strip()
        if not piece:
            continue
        m = ITEM.match(piece)
        if m:
            try:
                price = Decimal(m.group(3))
            except Exception:
                price = None
            out.append((m.group(1).strip(), int(m.group(2)), price))
        else:
            out.append((piece, None, None))
    return out


def test_order_total_check(spark, root):
    got = {r["order_ref"]: r for r in orders.order_total_check(spark, root).collect()}
    raw = pdf(root, "raw_orders")
    assert set(got) == set(raw["order_ref"])
    for r in raw.itertuples():
        items = _items(r.order_items)
        row = got[r.order_ref]
        assert row["n_items"] == len(items)
        complete = all(q is not None and p is not None for _, q, p in items)
        total = None if r.order_total is None or (isinstance(r.order_total, float) and math.isnan(r.order_total)) \
            else Decimal(str(r.order_total))
        if total is None or not complete:
            assert row["status"] == "unknown"
            continue
        items_total = sum((q * p for _, q, p in items), Decimal("0"))
        assert Decimal(row["items_total"]) == items_total
        want = "match" if total == items_total else "surcharge" if total - items_total == Decimal("4.95") \
            else "mismatch"
        assert row["status"] == want


def test_customer_item_changes(spark, root):
    got = {r["cust_pass"]: r for r in orders.customer_item_changes(spark, root).collect()}
    raw = pdf(root, "raw_orders").sort_values(["order_date", "order_ref"])
    for cust, g in raw.groupby("cust_pass"):
        latest = g.iloc[-1]
        latest_items = sorted({n for n, _, _ in _items(latest["order_items"])})
        earlier = sorted({n for t in g.iloc[:-1]["order_items"] for n, _, _ in _items(t)})
        row = got[cust]
        assert row["latest_order"] == latest["order_ref"]
        assert row["latest_items"] == latest_items
        assert row["earlier_items"] == earlier
        assert row["new_items"] == sorted(set(latest_items) - set(earlier))
        assert row["repeat_items"] == sorted(set(latest_items) & set(earlier))
        assert row["all_items"] == sorted(set(latest_items) | set(earlier))


def test_embedding_row_stats(spark, root):
    got = {r["vec_id"]: r for r in catalog.embedding_row_stats(spark, root, blocks=8).collect()}
    emb = pdf(root, "embeddings")
    for r in emb.itertuples():
        if r.embedding is None:
            assert r.vec_id not in got
            continue
        vals = [float(x) for x in r.embedding if x is not None and not (isinstance(x, float) and math.isnan(x))]
        row = got[r.vec_id]
        assert row["size"] == len(vals)
        assert row["sum"] == pytest.approx(sum(vals), abs=1e-6)
        assert row["min"] == pytest.approx(min(vals)) and row["max"] == pytest.approx(max(vals))
        if len(r.embedding) % 8 == 0:
            parts = np.split(np.array(r.embedding, dtype=float), 8)
            assert row["block_means"] == pytest.approx([float(np.nanmean(p)) for p in parts], abs=1e-6)


def test_event_props_with_defaults(spark, root):
    def key(eid, filled, forced):
        return (eid, json.dumps(filled, sort_keys=True), json.dumps(forced, sort_keys=True))

    got = sorted(key(r["event_id"], r["filled"], r["forced"])
                 for r in catalog.event_props_with_defaults(spark, root).collect())
    defaults = {"k": "-1", "source": "unknown"}
    want = []
    for r in pdf(root, "events").itertuples():
        try:
            props = json.loads(r.props) if r.props is not None else {}
            props = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in props.items()} \
                if isinstance(props, dict) else {}
        except ValueError:
            props = {}
        want.append(key(r.event_id, {**defaults, **props}, {**props, **defaults}))
    assert got == sorted(want)


def test_side_by_side_and_table_info(spark, root):
    side = games.platform_publisher_side_by_side(spark, root).orderBy("position").collect()
    plat = games.platform_top_regions(spark, root).orderBy("rank").collect()
    pub = games.publisher_top_regions(spark, root).orderBy("rank").collect()
    assert [r["platform"] for r in side] == [r["platform"] for r in plat]
    assert [r["publisher"] for r in side] == [r["publisher"] for r in pub]
    info = {r["column_name"]: r for r in sales.sales_table_info(spark, root).collect()}
    feed = pdf(root, "sales_feed")
    for c in feed.columns:
        assert info[c]["non_null"] == feed[c].notna().sum() and info[c]["rows"] == len(feed)
    totals = games.overall_totals(spark, root).first()
    chart = pdf(root, "game_titles").dropna(subset=["title", "genre", "platform"])
    assert totals["total_records"] == len(chart)
    assert totals["total_global_sales"] == pytest.approx(chart["global_sales"].sum())
