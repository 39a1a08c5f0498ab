"""Regional product popularity: which products are clicked most in each area.

The plan aggregates clicks per area and product before attaching product
details, so the product join sees one row per (area, product) instead of one
per click. City and product tables are dimensions: the joins carry no hint,
and Spark broadcasts them only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by adaptive
execution), falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.labels import area_tier, product_status as status_label
from clickflow.functions.text import integer_or_null
from clickflow.functions.times import strict_date


def valid_product_clicks(actions: DataFrame) -> DataFrame:
    """Day, city and product of actions whose clicked product id is an integer.

    ``NULL``, ``'NULL'``, ``'null'``, empty and other text drop out.
    """
    product = integer_or_null(F.col("click_product_id"))
    return (
        actions.where(F.col("click_product_id").isNotNull())
        .select(
            strict_date(F.col("date")).alias("date"),
            "city_id",
            product.alias("click_product_id"),
        )
        .where(F.col("click_product_id").isNotNull())
    )


def join_cities(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach city name and area; clicks in NULL or unknown cities drop out."""
    return clicks.join(cities.select("city_id", "city_name", "area"), "city_id", "inner").select(
        "date", "city_id", "city_name", "area", "click_product_id"
    )


def city_label():
    """The ``id:name`` label of a city."""
    return F.concat(F.col("city_id").cast("string"), F.lit(":"), F.col("city_name"))


def label_cities(joined: DataFrame) -> DataFrame:
    """Add the ``city_info`` label ``id:name`` to each click joined to its city."""
    return joined.select("date", "city_id", "area", "click_product_id", city_label().alias("city_info"))


def distinct_concat(column: str):
    """Aggregate: distinct non-NULL values sorted by code point, joined by commas.

    An empty group gives the empty text.
    """
    return F.array_join(F.array_sort(F.collect_set(column)), ",")


def group_distinct_concat(cities: DataFrame) -> DataFrame:
    """Per area, the distinct ``id:name`` labels of its cities joined by commas."""
    return (
        cities.select("area", city_label().alias("label"))
        .groupBy("area")
        .agg(distinct_concat("label").alias("cities"))
    )


def area_product_clicks(labeled: DataFrame, by: tuple[str, ...] = ("area",)) -> DataFrame:
    """Clicks per area (or ``by`` day and area) and product with the distinct city labels they came from.

    Clicks are counted per city first, so labels are only collected over that small table.
    """
    per_city = labeled.groupBy(*by, "click_product_id", "city_info").agg(F.count(F.lit(1)).alias("clicks"))
    return per_city.groupBy(*by, "click_product_id").agg(
        F.sum("clicks").alias("click_count"),
        distinct_concat("city_info").alias("city_infos"),
    )


def join_products(counts: DataFrame, products: DataFrame, by: tuple[str, ...] = ("area",)) -> DataFrame:
    """Attach product name and raw details; unknown products drop out."""
    details = products.select(
        F.col("product_id").alias("click_product_id"), "product_name", "extend_info"
    )
    return counts.join(details, "click_product_id", "inner").select(
        *by, "click_product_id", "click_count", "city_infos", "product_name", "extend_info"
    )


def product_status(products: DataFrame) -> DataFrame:
    """Label each product self-operated or third-party from its JSON details."""
    return products.select(
        "product_id", "product_name", status_label(F.col("extend_info")).alias("product_status")
    )


def area_tiers(cities: DataFrame) -> DataFrame:
    """Each city's area with its tier label."""
    return cities.select("city_id", "area", area_tier(F.col("area")).alias("area_level"))


def top_products_by_area(joined: DataFrame, n: int = 3, by: tuple[str, ...] = ("area",)) -> DataFrame:
    """The ``n`` most-clicked products per area, ties to the smaller product id.

    The per-area limit is planned as a group limit ahead of the window, so each
    area keeps at most ``n`` rows per partition before ranking.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("click_count"), F.asc("click_product_id"))
    return (
        joined.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select(
            *by,
            area_tier(F.col("area")).alias("area_level"),
            "rank",
            "click_product_id",
            "click_count",
            "city_infos",
            "product_name",
            status_label(F.col("extend_info")).alias("product_status"),
        )
    )


def area_product_report(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3, by: tuple[str, ...] = ("area",)) -> DataFrame:
    """Valid clicks -> cities -> labels -> per area and product -> products -> top n; ``by`` may add the day to the area."""
    labeled = label_cities(join_cities(valid_product_clicks(actions), cities))
    return top_products_by_area(join_products(area_product_clicks(labeled, by), products, by), n, by)
