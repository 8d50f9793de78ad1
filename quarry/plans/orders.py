"""Web-order jobs: item lists to rows and arrays, customer summaries and normal forms.

``order_items`` holds '<item name> x<qty> @ <unit price>' pieces separated by
commas or semicolons with irregular blanks. Parsing is native string work
(split, trim, regexp) over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_first
from quarry.operators.ordinal import with_position
from quarry.session import output_path, store_table
from quarry.sources.tables import read_table

ITEM_SEPARATORS = "[,;]"
# '<name> x<qty> @ <price>': a greedy name keeps the last ' x<digits> @ ' as the split point.
ITEM_PATTERN = r"^(.*) x([0-9]+) @ (\S+)$"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def item_pieces(col: Column | str) -> Column:
    """Trimmed, non-empty pieces of an item list, in written order (empty array for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(F.coalesce(c, F.lit("")), ITEM_SEPARATORS), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


def piece_fields(piece: Column) -> tuple[Column, Column, Column]:
    """(item name, quantity, price text) of one piece; quantity and price NULL when not in the form."""
    ok = piece.rlike(ITEM_PATTERN)
    name = F.when(ok, F.trim(F.regexp_extract(piece, ITEM_PATTERN, 1))).otherwise(piece)
    qty = F.when(ok, F.regexp_extract(piece, ITEM_PATTERN, 2).try_cast("int"))
    price = F.when(ok, F.regexp_extract(piece, ITEM_PATTERN, 3))
    return name, qty, price


def normalize_orders_1nf(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordered item (item 0 with NULL fields for an empty list); name split in two."""
    o = _orders(spark, root)
    exploded = o.select("*", F.posexplode_outer(F.when(F.size(item_pieces("order_items")) > 0,
                                                        item_pieces("order_items"))).alias("_pos", "_piece"))
    name, qty, price = piece_fields(F.col("_piece"))
    first, rest = split_first(F.trim("cust_name"), " ")
    return exploded.select(
        "order_ref", F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("item_no"),
        name.alias("item_name"), qty.alias("item_quantity"),
        price.try_cast("decimal(18,2)").alias("item_price"), "order_total", "order_date",
        first.alias("cust_firstname"), rest.alias("cust_lastname"), "cust_address", "cust_email", "cust_pass")


MONEY = "decimal(18,2)"


def invoice_line(name, quantity, price, amount):
    return F.struct(name.alias("item_name"), quantity.cast("int").alias("quantity"), price.cast(MONEY).alias("price"),
                    amount.cast(MONEY).alias("amount"))


def priced_lines(orders: DataFrame) -> DataFrame:
    """``orders`` with their item lists as ``lines`` of name, quantity, price and amount.

    Item names may hold commas and semicolons, so an item ends at its first
    quantity and price that a separator or the end of the text follows.
    """
    item = r"(?s)(.*?) x([0-9]+) @ ([0-9]+(?:\.[0-9]+)?)\s*(?:[,;]|\z)"
    edge = r"^[\s,;]+|[\s,;]+\z"
    text = F.coalesce(F.col("order_items"), F.lit(""))
    names, amounts, prices = (F.regexp_extract_all(text, F.lit(item), F.lit(k)) for k in (1, 2, 3))

    none = F.lit(None)
    lines = F.transform(F.arrays_zip(names.alias("n"), amounts.alias("q"), prices.alias("p")), lambda x: invoice_line(
        F.regexp_replace(x["n"], edge, ""), x["q"].try_cast("int"), x["p"].try_cast(MONEY),
        x["q"].try_cast("int") * x["p"].try_cast(MONEY)))
    left = F.regexp_replace(F.regexp_replace(text, item, ""), edge, "")
    rest = F.when(left != "", F.array(invoice_line(left, none, none, none))).otherwise(F.array().cast(
        f"array<struct<item_name:string,quantity:int,price:{MONEY},amount:{MONEY}>>"))
    return orders.withColumn("lines", F.concat(lines, rest))


def order_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Each web order as an invoice: priced lines, and an adjustment when they miss the order total."""
    priced = priced_lines(_orders(spark, root)).select("order_ref", "order_total", "lines")
    total = F.aggregate("lines", F.lit(0).cast("decimal(28,2)"), lambda a, x: (
        a + F.coalesce(x["amount"], F.lit(0).cast(MONEY))).cast("decimal(28,2)"))
    missing = F.col("order_total") - total
    full = F.when(missing != 0, F.array_append("lines", invoice_line(F.lit("Adjustment"), F.lit(None), F.lit(None), missing))).otherwise(
        F.col("lines"))
    return priced.select("order_ref", "order_total", full.alias("lines")).select(
        "order_ref", "order_total", F.size("lines").alias("n_lines"), "lines")


def order_item_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each order's item names as an array with count, first, last, sorted distinct and reversed."""
    items = F.transform(item_pieces("order_items"), lambda p: piece_fields(p)[0])
    o = _orders(spark, root).select("order_ref", items.alias("items"))
    return o.select("order_ref", "items", F.size("items").alias("n_items"),
                    F.array_sort(F.array_distinct("items")).alias("distinct_sorted"),
                    F.get("items", 0).alias("first_item"),
                    F.get("items", F.size("items") - 1).alias("last_item"),
                    F.reverse("items").alias("reversed"))


def customer_order_refs(spark: SparkSession, root: str) -> DataFrame:
    """Per customer (cust_pass): name, number of orders and their refs in date order, space-joined."""
    o = _orders(spark, root)
    refs = F.array_sort(F.collect_list(F.struct("order_date", "order_ref")))
    return o.groupBy("cust_pass").agg(
        F.min("cust_name").alias("cust_name"), F.count(F.lit(1)).alias("orders"),
        F.array_join(F.transform(refs, lambda r: r["order_ref"]), " ").alias("order_refs"))


CUSTOMER_ORDER_REFS_SQL = """
SELECT cust_pass, min(cust_name) AS cust_name, count(*)::BIGINT AS orders,
       string_agg(order_ref, ' ' ORDER BY order_date, order_ref) AS order_refs
FROM raw_orders GROUP BY cust_pass
"""


def normalize_orders_entities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Second and third normal form of the raw orders, written as five tables.

    customers (customer_id, cust_pass, cust_firstname, cust_lastname),
    logins (login_id, customer_id, cust_pass), products (product_id,
    item_name), orders (order_id, order_ref, customer_id, order_date,
    order_total, cust_address, cust_email: address and e-mail vary between a
    customer's orders, so they stay with the order) and order_items
    (order_id, item_no, product_id, item_quantity, item_price). Surrogate keys
    are dense positions over the sorted natural keys. Returns one row per table
    with its row count, plus a row 'rejoined' whose ``lossless`` tells whether
    joining the five tables back gives exactly the first normal form.
    """
    flat = store_table(normalize_orders_1nf(spark, root), "order-lines")
    customers = with_position(flat.select("cust_pass", "cust_firstname", "cust_lastname").dropDuplicates(
        ["cust_pass"]), [F.col("cust_pass")], "customer_id")
    logins = with_position(customers.select("customer_id", "cust_pass"), [F.col("customer_id")], "login_id")
    products = with_position(flat.select("item_name").filter(F.col("item_name").isNotNull()).distinct(),
                             [F.col("item_name")], "product_id")
    orders = with_position(flat.select("order_ref", "cust_pass", "order_date", "order_total", "cust_address",
                                       "cust_email").dropDuplicates(["order_ref"]),
                           [F.col("order_ref")], "order_id")
    orders = orders.join(customers.select("cust_pass", "customer_id"), "cust_pass").drop("cust_pass")
    items = (flat.select("order_ref", "item_no", "item_name", "item_quantity", "item_price")
             .join(orders.select("order_ref", "order_id"), "order_ref")
             .join(products, "item_name", "left")
             .select("order_id", "item_no", "product_id", "item_quantity", "item_price"))
    tables = {"customers": customers, "logins": logins, "products": products, "orders": orders,
              "order_items": items}
    for name, df in tables.items():
        path = output_path(spark, out_dir, f"orders_{name}")
        df.write.mode("errorifexists").parquet(path)
        tables[name] = spark.read.parquet(path)  # the counts and the check below read what was written
    customers, logins, products, orders, items = tables.values()
    rebuilt = (items.join(products, "product_id", "left").join(orders, "order_id")
               .join(customers, "customer_id").join(logins.select("customer_id", "login_id"), "customer_id")
               .select(*flat.columns))
    lossless = ((rebuilt.exceptAll(flat).limit(1).agg(F.count(F.lit(1))).scalar() == 0)
                & (flat.exceptAll(rebuilt).limit(1).agg(F.count(F.lit(1))).scalar() == 0))
    counts = None
    for name, df in tables.items():
        row = df.agg(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("rows"), F.lit(None).cast("boolean")
                     .alias("lossless"))
        counts = row if counts is None else counts.unionByName(row)
    check = flat.agg(F.lit("rejoined").alias("entity"), F.count(F.lit(1)).alias("rows"), lossless.alias("lossless"))
    return counts.unionByName(check)


# ---------------------------------------------------------------- reference queries (DuckDB dialect)

_PIECES_SQL = """list_filter(list_transform(string_split_regex(coalesce(order_items, ''), '[,;]'), lambda p: trim(p)),
                             lambda p: p <> '')"""
_ITEM_RE = "'^(.*) x([0-9]+) @ (\\S+)$'"

NORMALIZE_ORDERS_1NF_SQL = f"""
WITH o AS (SELECT *, {_PIECES_SQL} AS pieces FROM raw_orders),
x AS (SELECT o.*, unnest(CASE WHEN len(pieces) > 0 THEN pieces ELSE [NULL] END) AS piece,
             unnest(CASE WHEN len(pieces) > 0 THEN range(1, len(pieces) + 1) ELSE [0] END) AS item_no FROM o)
SELECT order_ref, item_no::INT AS item_no,
       CASE WHEN regexp_matches(piece, {_ITEM_RE}) THEN trim(regexp_extract(piece, {_ITEM_RE}, 1)) ELSE piece END
         AS item_name,
       CASE WHEN regexp_matches(piece, {_ITEM_RE}) THEN TRY_CAST(regexp_extract(piece, {_ITEM_RE}, 2) AS INT) END
         AS item_quantity,
       CASE WHEN regexp_matches(piece, {_ITEM_RE})
            THEN TRY_CAST(regexp_extract(piece, {_ITEM_RE}, 3) AS DECIMAL(18,2)) END AS item_price,
       order_total, order_date,
       CASE WHEN contains(trim(cust_name), ' ') THEN split_part(trim(cust_name), ' ', 1) ELSE trim(cust_name) END
         AS cust_firstname,
       CASE WHEN contains(trim(cust_name), ' ') THEN trim(cust_name)[strpos(trim(cust_name), ' ') + 1:] END
         AS cust_lastname,
       cust_address, cust_email, cust_pass
FROM x
"""

ORDER_ITEM_ARRAYS_SQL = f"""
WITH o AS (SELECT order_ref, list_transform({_PIECES_SQL},
             lambda p: CASE WHEN regexp_matches(p, {_ITEM_RE}) THEN trim(regexp_extract(p, {_ITEM_RE}, 1)) ELSE p END)
             AS items FROM raw_orders)
SELECT order_ref, items, len(items)::INT AS n_items, list_sort(list_distinct(items)) AS distinct_sorted,
       items[1] AS first_item, items[-1] AS last_item, list_reverse(items) AS reversed
FROM o
"""


def _items_with_amounts(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root)
    pieces = item_pieces("order_items")
    parsed = F.transform(pieces, lambda p: F.struct(
        piece_fields(p)[0].alias("name"), piece_fields(p)[1].alias("qty"),
        piece_fields(p)[2].try_cast("decimal(18,2)").alias("price")))
    return o.select("order_ref", "order_date", "cust_pass", "order_total", parsed.alias("items"))


def order_total_check(spark: SparkSession, root: str, surcharge: float = 4.95) -> DataFrame:
    """Order totals recomputed from the item list: sum of quantity x price folded over the items.

    ``status`` is 'match', 'surcharge' (stated total is the item sum plus the
    surcharge), 'mismatch', or 'unknown' when the total or an item amount is missing.
    """
    o = _items_with_amounts(spark, root)
    amounts = F.transform("items", lambda it: it["qty"] * it["price"])
    complete = F.forall("items", lambda it: it["qty"].isNotNull() & it["price"].isNotNull())
    items_total = F.aggregate(amounts, F.lit(0).cast("decimal(28,2)"),
                              lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast("decimal(28,2)"))
    diff = F.col("order_total") - F.col("items_total")
    status = (F.when(F.col("order_total").isNull() | ~F.col("_complete"), "unknown")
              .when(diff == 0, "match").when(diff == F.lit(surcharge).cast("decimal(18,2)"), "surcharge")
              .otherwise("mismatch"))
    return (o.select("order_ref", "order_total", F.size("items").alias("n_items"),
                     complete.alias("_complete"), items_total.cast("decimal(28,2)").alias("items_total"))
            .select("order_ref", "n_items", "order_total", "items_total", diff.alias("difference"),
                    status.alias("status")))


def customer_item_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: items of the latest order against all items of earlier orders.

    new_items = latest minus earlier, repeat_items = both, all_items = union
    (distinct, sorted). The latest order is a ``max_by`` aggregate and the
    earlier items are distinct (customer, item) pairs, so a customer with many
    orders is never gathered as a list of orders.
    """
    o = _items_with_amounts(spark, root).select(
        "cust_pass", "order_ref", "order_date", F.transform("items", lambda it: it["name"]).alias("names"))
    latest = o.groupBy("cust_pass").agg(F.max_by(F.struct("order_ref", "names"),
                                                 F.struct("order_date", "order_ref")).alias("_l"))
    latest = latest.select("cust_pass", F.col("_l.order_ref").alias("latest_order"),
                           F.array_sort(F.array_distinct("_l.names")).alias("latest_items"))
    earlier = (o.join(latest.select("cust_pass", "latest_order"), "cust_pass")
               .filter(F.col("order_ref") != F.col("latest_order"))
               .select("cust_pass", F.explode("names").alias("item")).distinct()
               .groupBy("cust_pass").agg(F.array_sort(F.collect_list("item")).alias("earlier_items")))
    j = latest.join(earlier, "cust_pass", "left").withColumn(
        "earlier_items", F.coalesce("earlier_items", F.array().cast("array<string>")))
    return j.select("cust_pass", "latest_order", "latest_items", "earlier_items",
                    F.array_sort(F.array_except("latest_items", "earlier_items")).alias("new_items"),
                    F.array_sort(F.array_intersect("latest_items", "earlier_items")).alias("repeat_items"),
                    F.array_sort(F.array_union("latest_items", "earlier_items")).alias("all_items"))


def customer_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: canonical e-mail (trimmed, lower case) and address (trimmed, single blanks).

    ``email_variants`` and ``address_variants`` count the spellings as written
    on the customer's orders; the canonical form is the most frequent
    normalised value (ties: smallest).
    """
    from quarry.functions.text import strip_all
    o = _orders(spark, root)
    email = F.lower(strip_all("cust_email"))
    address = F.regexp_replace(strip_all("cust_address"), r"\s+", " ")
    per = o.select("cust_pass", "cust_email", "cust_address", email.alias("_e"), address.alias("_a"))
    e_counts = per.filter(F.col("_e").isNotNull()).groupBy("cust_pass", "_e").agg(F.count(F.lit(1)).alias("_n"))
    a_counts = per.groupBy("cust_pass", "_a").agg(F.count(F.lit(1)).alias("_n"))
    best_e = e_counts.groupBy("cust_pass").agg(F.min_by("_e", F.struct(-F.col("_n"), F.col("_e"))).alias("email"))
    best_a = a_counts.groupBy("cust_pass").agg(F.min_by("_a", F.struct(-F.col("_n"), F.col("_a"))).alias("address"))
    variants = per.groupBy("cust_pass").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("cust_email").alias("email_variants"),
        F.count_distinct("cust_address").alias("address_variants"))
    return (variants.join(best_e, "cust_pass", "left").join(best_a, "cust_pass", "left")
            .select("cust_pass", "orders", "email", "email_variants", "address", "address_variants"))


CUSTOMER_CONTACTS_SQL = """
WITH p AS (SELECT cust_pass, cust_email, cust_address,
                  lower(trim(cust_email, ' ' || chr(9) || chr(10) || chr(13))) AS e,
                  regexp_replace(trim(cust_address, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g') AS a
           FROM raw_orders),
ec AS (SELECT cust_pass, e, count(*) AS n FROM p WHERE e IS NOT NULL GROUP BY ALL),
ac AS (SELECT cust_pass, a, count(*) AS n FROM p GROUP BY ALL),
be AS (SELECT cust_pass, arg_min(e, (-n, e)) AS email FROM ec GROUP BY cust_pass),
ba AS (SELECT cust_pass, arg_min(a, (-n, a)) AS address FROM ac GROUP BY cust_pass),
v AS (SELECT cust_pass, count(*)::BIGINT AS orders, count(DISTINCT cust_email)::BIGINT AS email_variants,
             count(DISTINCT cust_address)::BIGINT AS address_variants FROM p GROUP BY cust_pass)
SELECT v.cust_pass, orders, email, email_variants, address, address_variants
FROM v LEFT JOIN be USING (cust_pass) LEFT JOIN ba USING (cust_pass)
"""
