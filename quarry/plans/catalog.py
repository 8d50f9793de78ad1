"""Catalogue, office, event and embedding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import safe_divide
from quarry.operators import clean, reshape
from quarry.sources.tables import read_table

DIRECTIONS = ["North", "South", "East", "West"]


def price_per_kg(spark: SparkSession, root: str) -> DataFrame:
    """List price per kilogram, rounded half up to cents; NULL for a missing or zero weight."""
    p = read_table(spark, root, "products")
    ratio = safe_divide(F.col("list_price").cast("double"), F.col("weight_kg"))
    return p.select("product_id", "list_price", "weight_kg", F.round(ratio, 2).alias("price_per_kg"))


PRICE_PER_KG_SQL = """
SELECT product_id, list_price, weight_kg,
       CASE WHEN weight_kg IS NULL OR weight_kg = 0 THEN NULL ELSE round(list_price::DOUBLE / weight_kg, 2) END
         AS price_per_kg
FROM products
"""


def minmax_scaled_prices(spark: SparkSession, root: str) -> DataFrame:
    """List prices scaled to 0..1 over the catalogue; NULL when all prices are equal."""
    p = read_table(spark, root, "products").select("product_id", "list_price")
    return clean.minmax_scale(p, "list_price", "scaled")


MINMAX_SCALED_PRICES_SQL = """
SELECT product_id, list_price,
       (list_price - (SELECT min(list_price) FROM products))::DOUBLE
       / nullif((SELECT max(list_price) - min(list_price) FROM products), 0)::DOUBLE AS scaled
FROM products
"""


def office_manager_grid(spark: SparkSession, root: str) -> DataFrame:
    """Region managers by state (rows) and compass direction (columns); fails on a repeated cell."""
    o = read_table(spark, root, "offices").withColumn(
        "direction", F.element_at(F.split(F.col("office_name"), " "), -1))
    return reshape.strict_pivot(o, "state", "direction", "region_manager", DIRECTIONS)


OFFICE_MANAGER_GRID_SQL = """
SELECT state,
  max(region_manager) FILTER (WHERE split_part(office_name, ' ', -1) = 'North') AS North,
  max(region_manager) FILTER (WHERE split_part(office_name, ' ', -1) = 'South') AS South,
  max(region_manager) FILTER (WHERE split_part(office_name, ' ', -1) = 'East') AS East,
  max(region_manager) FILTER (WHERE split_part(office_name, ' ', -1) = 'West') AS West
FROM offices GROUP BY state
"""


def event_props_map(spark: SparkSession, root: str, key: str = "k", default: int = -1) -> DataFrame:
    """Each event's JSON properties: sorted top-level keys and the integer value of ``key``."""
    e = read_table(spark, root, "events")
    v = F.try_parse_json("props")
    val = F.try_variant_get(v, f"$.{key}", "variant")
    is_int = F.schema_of_variant(val) == "BIGINT"
    keys = F.when(v.isNotNull(), F.array_sort(F.json_object_keys("props")))
    return e.select("event_id", keys.alias("keys"),
                    F.coalesce(F.when(is_int, F.try_variant_get(v, f"$.{key}", "bigint")),
                               F.lit(default).cast("long")).alias("k_value"))


def embedding_position_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per vector position: non-NULL elements, sum, mean, min and max over all vectors."""
    e = read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull())
    cells = e.select(F.posexplode("embedding").alias("pos", "x")).filter(F.col("x").isNotNull())
    x = F.col("x").cast("double")
    return cells.groupBy(F.col("pos").cast("int").alias("pos")).agg(
        F.count(x).alias("vectors"), F.sum(x).alias("sum"), F.avg(x).alias("mean"), F.min(x).alias("min"),
        F.max(x).alias("max"))


EMBEDDING_POSITION_STATS_SQL = """
SELECT (pos - 1)::INT AS pos, count(x)::BIGINT AS vectors, sum(x::DOUBLE) AS sum, avg(x::DOUBLE) AS mean,
       min(x::DOUBLE) AS min, max(x::DOUBLE) AS max
FROM (SELECT unnest(embedding) AS x, generate_subscripts(embedding, 1) AS pos FROM embeddings
      WHERE embedding IS NOT NULL)
WHERE x IS NOT NULL GROUP BY pos
"""


EVENT_PROPS_MAP_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props::JSON) = 'OBJECT'
            THEN list_sort(json_keys(props::JSON)) END AS keys,
       coalesce(CASE WHEN json_valid(props) AND json_type(props::JSON) = 'OBJECT'
                      AND json_type(props::JSON, '$.k') IN ('BIGINT', 'UBIGINT')
                     THEN (props::JSON->>'k')::BIGINT END, -1) AS k_value
FROM events
"""

JSON_RECORDS_ROUNDTRIP_SQL = "SELECT * FROM products"


def embedding_row_stats(spark: SparkSession, root: str, blocks: int = 8) -> DataFrame:
    """Per vector (axis 1): size, sum, mean, min, max, and the means of ``blocks`` equal slices."""
    from quarry.functions.arrays import row_stats, split_equal
    e = read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull())
    pieces = split_equal("embedding", blocks)
    block_means = F.transform(pieces, lambda p: row_stats(p)["mean"])
    return e.select("vec_id", row_stats("embedding").alias("s"), block_means.alias("block_means")).select(
        "vec_id", "s.*", "block_means")


def event_props_with_defaults(spark: SparkSession, root: str, defaults: dict | None = None) -> DataFrame:
    """Each event's properties merged with defaults: ``filled`` keeps the event's values, ``forced`` the defaults'."""
    from quarry.functions.arrays import map_setdefault, map_update
    defaults = defaults or {"k": "-1", "source": "unknown"}
    d = F.create_map(*[F.lit(x) for kv in defaults.items() for x in kv])
    m = F.from_json("props", "map<string,string>")
    return read_table(spark, root, "events").select(
        "event_id", map_setdefault(F.coalesce(m, F.create_map().cast("map<string,string>")), d).alias("filled"),
        map_update(F.coalesce(m, F.create_map().cast("map<string,string>")), d).alias("forced"))
