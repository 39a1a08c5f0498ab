"""Products recommended to users, learned from what everybody clicks, orders and pays for."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import integer_items
from clickflow.functions.times import strict_date
from clickflow.runtime import new_work_dir

#: How much each kind of action says about a user's interest in a product.
ACTION_WEIGHTS = {"click_product_id": 1.0, "order_product_ids": 2.0, "pay_product_ids": 4.0}
NUMBERING_BUCKETS = 4096
#: Products with the longest factors, which are looked at first; 20 bytes each go to every executor.
LEADING_PRODUCTS = 100_000


def _mentions(name: str, weight: float) -> Column:
    """The products of one column as structs; an empty array for NULL."""
    def mention(item: Column) -> Column:
        return F.struct(item.alias("product_id"), F.lit(weight).alias("weight"), F.lit(name == "pay_product_ids").alias("paid"))

    return F.transform(F.coalesce(integer_items(F.col(name)), F.array().cast("array<bigint>")), mention)


def product_interest(actions: DataFrame, until: str) -> DataFrame:
    """``user_id, product_id, interest, paid`` from all actions dated before ``until``."""
    day = strict_date(F.col("date"))
    mentions = F.concat(*(_mentions(name, weight) for name, weight in ACTION_WEIGHTS.items()))
    history = actions.where(day < F.lit(until).cast("date")).select("user_id", F.inline(mentions))
    return history.groupBy("user_id", "product_id").agg(F.sum("weight").alias("interest"), F.max("paid").alias("paid"))


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """The distinct values of the only column of ``ids`` with numbers from 0 in column ``name``, without gaps."""
    (key,) = ids.columns
    buckets = ids.distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS)))
    sizes = buckets.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")  # one row per bucket
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return buckets.join(sizes.select("_bucket", before.alias("_before")), "_bucket").select(key, (F.col("_before") + place).cast("int").alias(name))


def best_of_leading(users: np.ndarray, products: np.ndarray, lengths: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``ids`` with the ``wanted`` greatest products of factors for each user, and whether no later product can be among them.

    ``products`` come by falling length; ``lengths`` has one more, which no product beyond them
    exceeds, negative if there are none. No score exceeds the product of both lengths, so most users are settled by few products.
    """
    best = np.zeros((len(users), wanted), dtype=np.int32)
    settled = np.zeros(len(users), dtype=bool)
    seen = min(len(products), 4 * wanted)
    while seen >= wanted and not settled.all():
        open_ = np.flatnonzero(~settled)
        for rows in np.array_split(open_, 1 + len(open_) * seen // (1 << 21)):
            scores = (users[rows] @ products[:seen].T).astype(np.float32)
            order = np.lexsort((np.broadcast_to(-ids[:seen], scores.shape), -scores), axis=1)[:, :wanted]
            least = np.take_along_axis(scores, order[:, -1:], axis=1)[:, 0]
            best[rows] = ids[order]
            settled[rows] = (lengths[seen] < 0) | (least > np.linalg.norm(users[rows], axis=1) * lengths[seen] * (1 + 1e-6))
        if seen == len(products):
            break
        seen = min(len(products), 8 * seen)
    return best, settled


def best_products(model: ALSModel, asked: DataFrame, wanted: int, n_products: int) -> DataFrame:
    """``user, place, product``: the ``wanted`` products with the highest scores for each user in ``asked``.

    Users whom the leading products do not settle are compared with all products.
    """
    spark = asked.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    leading = model.itemFactors.select("id", "features", length.alias("length")).orderBy(F.desc("length"), "id").limit(LEADING_PRODUCTS).toArrow()
    products = np.array(leading["features"].to_pylist(), dtype=np.float64)
    lengths = leading["length"].to_numpy()
    beyond = lengths[-1] if n_products > len(lengths) else -1.0
    shared = spark.sparkContext.broadcast((products, np.append(lengths, beyond), leading["id"].to_numpy()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = np.array(batch.column(1).to_pylist(), dtype=np.float64).reshape(-1, shared.value[0].shape[1])
            best, settled = best_of_leading(factors, *shared.value, wanted)
            found = pa.array([row if done else None for row, done in zip(best.tolist(), settled.tolist(), strict=True)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["user", "products"])

    factors = model.userFactors.withColumnRenamed("id", "user").join(asked, "user", "left_semi").select("user", "features")
    path = new_work_dir(spark, "best-products")
    factors.mapInArrow(find, "user int, products array<int>").write.parquet(path)
    found = spark.read.parquet(path)
    best = found.select("user", F.posexplode("products").alias("place", "product"))
    rest = found.where("products is null").select("user")
    if rest.isEmpty():
        return best
    compared = model.recommendForUserSubset(rest, wanted).select("user", F.posexplode("recommendations").alias("place", "best"))
    return best.union(compared.select("user", "place", "best.product"))


def recommend_products(actions: DataFrame, until: str, n: int = 10, factors: int = 4,
                       regularisation: float = 1.0, iterations: int = 10) -> DataFrame:
    """``user_id, rank, product_id``: the ``n`` most promising products that each user has not paid for.

    Users and products get factors by alternating least squares over all actions before
    ``until``. Few factors and strong regularisation keep to what many users share: what is
    popular among people with similar interests. Users who have already paid for most of their
    best products are asked again for twice as many, until each has ``n`` or has run out of
    products. Users without a product in their history get no rows.
    """
    spark = actions.sparkSession
    work = new_work_dir(spark, "recommendations")
    interest = product_interest(actions, until)
    interest.write.parquet(f"{work}/interest")
    interest = spark.read.parquet(f"{work}/interest")
    numbered(interest.select("user_id"), "user").write.parquet(f"{work}/users")
    numbered(interest.select("product_id"), "product").write.parquet(f"{work}/products")
    users, products = spark.read.parquet(f"{work}/users"), spark.read.parquet(f"{work}/products")
    n_products = products.count()
    if n_products == 0:
        return spark.createDataFrame([], "user_id bigint, rank int, product_id bigint")
    strength = F.log1p("interest").alias("interest")
    interest.join(users, "user_id").join(products, "product_id").select("user", "product", strength, "paid").write.parquet(f"{work}/ratings")
    ratings = spark.read.parquet(f"{work}/ratings")

    als = ALS(rank=factors, maxIter=iterations, regParam=regularisation, implicitPrefs=True,
              userCol="user", itemCol="product", ratingCol="interest", seed=17)
    model = als.fit(ratings)
    paid = ratings.where("paid").select("user", "product")
    asked, wanted, found = users.select("user"), 2 * n, []
    while True:
        wanted = min(wanted, n_products)
        unpaid = best_products(model, asked, wanted, n_products).join(paid, ["user", "product"], "left_anti")
        order = Window.partitionBy("user").orderBy("place")
        top = unpaid.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user", "rank", "product")
        top.write.parquet(f"{work}/top-{wanted}")
        top = spark.read.parquet(f"{work}/top-{wanted}")
        full = top.where(F.col("rank") == n).select("user")
        if wanted == n_products:
            found.append(top)
            break
        found.append(top.join(full, "user", "left_semi"))
        asked = asked.join(full, "user", "left_anti")
        if asked.isEmpty():
            break
        wanted *= 2
    result = reduce(DataFrame.union, found)
    return result.join(users, "user").join(products, "product").select("user_id", "rank", "product_id")
