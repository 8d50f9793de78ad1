"""File round trips over the retail tables: CSV, JSON, NDJSON, text and clustered Parquet.

Each job writes a table in one format to a fresh location and reads it back,
so the result shows exactly what the format keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import output_path
from quarry.sources import csv, json, layout, text
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import read_table


def csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales feed as CSV with a header; read it back with the declared schema."""
    path = output_path(spark, out_dir, "sales_feed_csv")
    csv.write_csv(read_table(spark, root, "sales_feed"), path)
    return csv.read_csv(spark, path, SCHEMAS["sales_feed"])


def csv_null_tokens(spark: SparkSession, root: str, tokens=("n/a", "N/A", "TBD", ""),
                    out_dir: str | None = None) -> DataFrame:
    """Read the feed's CSV as text with placeholder tokens as NULL, then type the numbers."""
    feed = read_table(spark, root, "sales_feed")
    path = output_path(spark, out_dir, "sales_feed_csv_text")
    csv.write_csv(feed, path)
    raw = csv.read_csv_text(spark, path, feed.columns, tokens)
    typed = raw.select("feed_file", F.col("line_no").try_cast("int").alias("line_no"), "sale_date", "state",
                       "department", F.col("quantity").try_cast("int").alias("quantity"),
                       F.col("unit_price").try_cast("double").alias("unit_price"))
    return typed.dropDuplicates(["feed_file", "line_no"])


def csv_typed_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load some columns of the feed's CSV with declared types; dates must be month/day/year.

    Lines with another date text get a null date and are also written, with
    that text, to a table of rejects.
    """
    schema = SCHEMAS["sales_feed"]
    path = output_path(spark, out_dir, "sales_feed_csv_typed")
    csv.write_csv(read_table(spark, root, "sales_feed"), path)
    lines = csv.read_csv(spark, path, schema).select(
        "feed_file", "line_no", "sale_date", "product_id", "department", "item_name", "quantity", "unit_price")
    fits = F.col("sale_date").rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    day = F.when(fits, F.try_to_date("sale_date", "M/d/yyyy"))
    lines.filter(F.col("sale_date").isNotNull() & day.isNull()).write.mode("errorifexists").parquet(
        output_path(spark, out_dir, "sales_feed_rejects"))
    return lines.select("feed_file", "line_no", "product_id", day.alias("sale_date"), "department", "item_name",
                        "quantity", "unit_price")


CSV_TYPED_LOAD_SQL = """
SELECT feed_file, line_no, product_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sale_date,
       department, item_name, quantity, unit_price
FROM sales_feed
"""


def csv_row_window(spark: SparkSession, root: str, skip: int = 2, n: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    """Write each feed file as one CSV (lines in order); read rows skip+1..skip+n of every file."""
    lines = read_table(spark, root, "sales_feed").dropDuplicates(["feed_file", "line_no"]).select(
        "feed_file", "line_no", "product_id", "sale_date")
    path = output_path(spark, out_dir, "feed_files_csv")
    csv.write_csv_by_key(lines, path, "feed_file", ["line_no"])
    back = csv.read_csv(spark, path, "feed_file STRING, line_no INT, product_id STRING, sale_date STRING")
    numbered = csv.with_row_in_file(back, last=skip + n)
    return (numbered.filter(F.col("row_in_file").between(skip + 1, skip + n))
            .select("feed_file", "row_in_file", "line_no", "product_id", "sale_date"))


def json_records_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as array-of-records JSON documents and read them back."""
    path = output_path(spark, out_dir, "products_json")
    json.write_record_arrays(read_table(spark, root, "products"), path)
    return json.read_record_arrays(spark, path, SCHEMAS["products"])


def json_keyed_export(spark: SparkSession, root: str) -> DataFrame:
    """The office table as keyed JSON: by office name ('index') and by column ('columns')."""
    offices = read_table(spark, root, "offices")
    return (json.keyed_document(offices, "office_name", "index").select(F.lit("index").alias("orient"), "document")
            .unionByName(json.keyed_document(offices, "office_name", "columns")
                         .select(F.lit("columns").alias("orient"), "document")))


def ndjson_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the log table as JSON lines and read it back with its schema."""
    path = output_path(spark, out_dir, "app_logs_ndjson")
    json.write_ndjson(read_table(spark, root, "app_logs"), path)
    return json.read_ndjson(spark, path, SCHEMAS["app_logs"])


def log_text_line(ts_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"):
    """'ts | level | logger | message' with NULL fields as empty text."""
    parts = [F.date_format("ts", ts_format), F.col("level"), F.col("logger"), F.col("message")]
    return F.concat_ws(" | ", *[F.coalesce(p, F.lit("")) for p in parts])


def text_rewrite(spark: SparkSession, root: str, old: str = "ERROR", new: str = "ERR",
                 mode: str = "overwrite", out_dir: str | None = None) -> DataFrame:
    """Write log records as text lines, read them back, replace ``old`` by ``new`` and rewrite.

    The folder is this run's own. It is never overwritten while it is read:
    the replaced lines first go to a second folder of this run, and the
    first folder is then rewritten from that copy (``mode``: 'overwrite'
    replaces, 'append' adds the lines a second time).
    """
    path = output_path(spark, out_dir, "app_logs_text")
    text.write_lines(read_table(spark, root, "app_logs").select(log_text_line().alias("value")), path)
    staged = output_path(spark, out_dir, "app_logs_text_replaced")
    replaced = text.read_lines(spark, path).select(F.replace(F.col("value"), F.lit(old), F.lit(new)).alias("value"))
    text.write_lines(replaced, staged)
    text.write_lines(text.read_lines(spark, staged), path, mode)
    return text.read_lines(spark, path).select(F.col("value").alias("line"))


def clustered_write(spark: SparkSession, root: str, files: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Rewrite the sales feed range-partitioned and sorted by product; return the written rows."""
    path = output_path(spark, out_dir, "sales_feed_by_product")
    layout.write_clustered(read_table(spark, root, "sales_feed"), path, "product_id", files)
    return spark.read.schema(SCHEMAS["sales_feed"]).parquet(path)
