"""Market-list responses: the subscription list and listing changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKET_ITEM = T.StructType([T.StructField(n, T.VariantType()) for n in
                            ["market", "english_name", "local_name", "market_warning"]])


# Reference SQL (DuckDB, table `market_lists`): successful responses, one row per (fetch, item).
MARKET_ITEMS_SQL = """
WITH r AS (
  SELECT DISTINCT fetched_at AT TIME ZONE 'UTC' AS fetched_at, status, body FROM market_lists
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
ok AS (
  SELECT fetched_at, body FROM r
  WHERE coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                             lambda x: json_type(x) = 'OBJECT')), true))
SELECT fetched_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS item FROM ok
"""

# Reference SQL for the KRW markets of the latest successful response.
KRW_MARKETS_SQL = f"""
WITH items AS (
  SELECT fetched_at, json_extract_string(item, '$.market') AS market,
         CASE WHEN json_type(item, '$.english_name') = 'VARCHAR'
              THEN json_extract_string(item, '$.english_name') END AS english_name,
         CASE WHEN json_type(item, '$.market_warning') = 'VARCHAR'
              THEN json_extract_string(item, '$.market_warning') END AS market_warning
  FROM ({MARKET_ITEMS_SQL}) i)
SELECT market, any_value(english_name) AS english_name, any_value(market_warning) AS market_warning,
       any_value(fetched_at) AS fetched_at
FROM items
WHERE fetched_at = (SELECT max(fetched_at) FROM items) AND starts_with(market, 'KRW-')
GROUP BY market
"""

# Reference SQL for listings and delistings between successive successful responses.
MARKET_LIST_CHANGES_SQL = f"""
WITH sets AS (
  SELECT DISTINCT fetched_at, json_extract_string(item, '$.market') AS market
  FROM ({MARKET_ITEMS_SQL}) i
  WHERE json_type(item, '$.market') = 'VARCHAR'),
fetches AS (
  SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at
  FROM (SELECT DISTINCT fetched_at FROM ({MARKET_ITEMS_SQL}) i2) f)
SELECT f.fetched_at, s.market, 'listed' AS change, f.previous_fetched_at
FROM fetches f JOIN sets s ON s.fetched_at = f.fetched_at
WHERE f.previous_fetched_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.fetched_at = f.previous_fetched_at AND p.market = s.market)
UNION ALL
SELECT f.fetched_at, p.market, 'delisted' AS change, f.previous_fetched_at
FROM fetches f JOIN sets p ON p.fetched_at = f.previous_fetched_at
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.fetched_at = f.fetched_at AND s.market = p.market)
"""


def _text(value: Column) -> Column:
    """The text of a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def successful_responses(lists: DataFrame) -> DataFrame:
    """Distinct status-200 rows whose body is exactly one JSON array of objects,
    with the parsed `items`. A field that is no JSON string reads as null."""
    body = F.col("body")
    arr = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.ArrayType(MARKET_ITEM)),
                      {"allowSingleQuotes": "false"})
    r = lists.where(F.col("status") == 200).select("fetched_at", "status", "body").distinct()
    r = r.select("fetched_at", "body", arr.alias("_a"))
    first = F.get(F.col("_a"), F.lit(0))
    ok = ((F.size("_a") == 1) & first.isNotNull() & body.rlike(r"\][ \t\r\n]*$")
          & F.forall(first, lambda x: x.isNotNull()))
    items = F.transform(first, lambda x: F.struct(*[_text(x[f]).alias(f) for f in MARKET_ITEM.names]))
    return r.where(F.coalesce(ok, F.lit(False))).select("fetched_at", items.alias("items"))


def krw_markets(lists: DataFrame, prefix: str = "KRW-") -> DataFrame:
    """Markets with the prefix in the latest successful response.

    Distinct responses fetched at the same instant count as one response (the
    union of their items), here and in `market_list_changes`."""
    resp = successful_responses(lists)
    # One row, so the bodies stay where they were parsed.
    newest = resp.agg(F.max("fetched_at").alias("fetched_at"))
    latest = resp.join(F.broadcast(newest), "fetched_at")
    items = latest.select("fetched_at", F.explode("items").alias("i")).select("fetched_at", "i.*")
    items = items.where(F.col("market").startswith(prefix))
    return (items.groupBy("market").agg(F.first("english_name").alias("english_name"),
                                        F.first("market_warning").alias("market_warning"),
                                        F.first("fetched_at").alias("fetched_at")))


def listed_markets(lists: DataFrame) -> DataFrame:
    """Every market string any successful response listed."""
    resp = successful_responses(lists)
    return resp.select(F.explode("items").alias("i")).select(F.col("i.market").alias("market")).where(
        F.col("market").isNotNull()).distinct()


def market_list_changes(lists: DataFrame) -> DataFrame:
    resp = successful_responses(lists)
    # One row per response: the list of responses is small (one per fetch).
    order = resp.select("fetched_at").distinct().withColumn(
        "previous_fetched_at", F.lag("fetched_at").over(Window.orderBy("fetched_at")))
    sets = resp.select("fetched_at", F.explode("items.market").alias("market")).where(
        F.col("market").isNotNull()).distinct()
    cur = sets.join(order, "fetched_at")
    prev = sets.select(F.col("fetched_at").alias("previous_fetched_at"), "market")
    listed = (cur.where(F.col("previous_fetched_at").isNotNull())
              .join(prev, ["previous_fetched_at", "market"], "left_anti")
              .select("fetched_at", "market", F.lit("listed").alias("change"), "previous_fetched_at"))
    nxt = order.where(F.col("previous_fetched_at").isNotNull())
    before = sets.withColumnRenamed("fetched_at", "previous_fetched_at").join(nxt, "previous_fetched_at")
    delisted = (before.join(sets, ["fetched_at", "market"], "left_anti")
                .select("fetched_at", "market", F.lit("delisted").alias("change"), "previous_fetched_at"))
    return listed.unionByName(delisted)
