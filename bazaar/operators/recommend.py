"""Products that users may want next, learned from what all users like, want and buy.

The model gives every user and product a short vector (implicit-feedback matrix
factorisation); the product of two vectors is the predicted interest.  All users
are scored against the products with the longest vectors, a fixed number of them.
A product with a shorter vector is compared only with users who may like it better
than the best found so far, which few are, so that the result is still that of all
users against all products.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.schemas import INTEREST_ACTIONS
from bazaar.operators.numbering import numbered

#: Users of one block, and products that each of them is scored against; their factors take a few megabytes.
BLOCK_SIZE = 16_384
#: Users scored at once within a block, so that the scores take some 16 MB.
USERS_AT_ONCE = 256
#: Users of one direction differ by less than one part of so many in each of the first dimensions.
DIRECTION_PARTS = 8
#: Scores are rounded to single precision, so limits are lowered by this share.
ROUNDING = 1e-5


def interests(events: DataFrame) -> DataFrame:
    """Each user's products with the number of interactions and the first line (``events`` have a ``line_id``)."""
    meant = F.col("action_type").isin(*INTEREST_ACTIONS) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    return (
        events.where(meant)
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("times"), F.min("line_id").alias("first_line"))
    )


def hold_out_newest(found: DataFrame) -> DataFrame:
    """``interests`` with ``held_out``: true for the newest of each user with two or more."""
    newest = found.groupBy("user_id").agg(F.max("first_line").alias("newest"), F.count(F.lit(1)).alias("products"))
    held_out = (F.col("products") > 1) & (F.col("first_line") == F.col("newest"))
    return found.join(newest, "user_id").select(*found.columns, held_out.alias("held_out"))


@dataclass
class Recommender:
    """A trained model with the numbers that its users and products have in it."""

    factors: ALSModel
    users: DataFrame
    products: DataFrame

    @classmethod
    def train(
        cls, known: DataFrame, rank: int = 4, iterations: int = 8, regularisation: float = 1.0, confidence: float = 10.0, seed: int = 7
    ) -> Recommender:
        """Learn from ``user_id, product_id, times``, one row per interest.

        Few dimensions suit users with few products each; ``confidence`` weighs what is known against what is not.
        """
        users = numbered(known.select("user_id").distinct(), "user_id")
        products = numbered(known.select("product_id").distinct(), "product_id")
        pairs = cls._numbers(known, users, products).withColumn("strength", F.log1p("times").cast("float"))
        als = ALS(
            rank=rank, maxIter=iterations, regParam=regularisation, implicitPrefs=True, alpha=confidence, seed=seed,
            userCol="user", itemCol="product", ratingCol="strength", checkpointInterval=4,
        )
        return cls(als.fit(pairs), users, products)

    def save(self, path: str) -> None:
        self.factors.write().save(f"{path}/factors")
        self.users.write.parquet(f"{path}/users")
        self.products.write.parquet(f"{path}/products")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        users, products = (spark.read.parquet(f"{path}/{name}") for name in ("users", "products"))
        return cls(ALSModel.load(f"{path}/factors"), users, products)

    @staticmethod
    def _numbers(pairs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
        named = pairs.join(users.withColumnRenamed("number", "user"), "user_id")
        return named.join(products.withColumnRenamed("number", "product"), "product_id")

    def recommend(self, known: DataFrame, count: int = 10) -> DataFrame:
        """The ``count`` products of greatest predicted interest for each user, without those in ``known``.

        Returns ``user_id, rank, product_id, score``, ties by ``product_id``; fewer rows for users who know nearly all.
        """
        block = lambda number: F.floor(F.col(number) / BLOCK_SIZE).cast("int").alias("block")
        blocks = F.explode(F.sequence(F.lit(0), F.lit(max(self.users.count() - 1, 0) // BLOCK_SIZE))).alias("block")
        length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
        leaders = self.factors.itemFactors.orderBy(length.desc(), "id").limit(BLOCK_SIZE).checkpoint()
        factors = self.factors.userFactors.select(F.lit(True).alias("is_user"), "id", "features", block("id")).unionByName(
            leaders.select(F.lit(False).alias("is_user"), "id", "features", blocks)
        )
        seen = self._numbers(known, self.users, self.products).select("user", "product").checkpoint()
        seen_leaders = seen.join(F.broadcast(leaders.select(F.col("id").alias("product"))), "product", "left_semi")
        best = factors.groupBy("block").cogroup(seen_leaders.select("user", "product", block("user")).groupBy("block")).applyInPandas(
            lambda vectors, pairs: _best_of_block(vectors, pairs, count), "user int, product int, score double"
        ).checkpoint()
        others = self.factors.itemFactors.join(F.broadcast(leaders.select("id")), "id", "left_anti")
        better = self._better(best, others, count).join(seen, ["user", "product"], "left_anti")
        named = best.unionByName(better).join(self.products.withColumnRenamed("number", "product"), "product")
        order = Window.partitionBy("user").orderBy(F.col("score").desc(), "product_id")
        ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        return ranked.join(self.users.withColumnRenamed("number", "user"), "user").select("user_id", "rank", "product_id", "score")

    def _better(self, best: DataFrame, others: DataFrame, count: int) -> DataFrame:
        """The ``others`` that a user may like as much as the last of the ``count`` in ``best``: ``user, product, score``."""
        users, reachable = self._within_reach(best, others, count)
        score = _total(F.col(f"u{i}") * F.col(f"p{i}") for i in range(self.factors.rank))
        pairs = users.join(reachable, "direction").where(score >= F.col("least"))
        return pairs.select("user", "product", score.cast("float").cast("double").alias("score"))

    def _within_reach(self, best: DataFrame, others: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
        """Users by direction of their vectors, and for each direction the ``others`` that any of its users may want.

        Within a direction every component of the vectors, scaled to length 1, lies between two limits.  They give the
        greatest score that a product can reach there, to be compared with the least that would still be of use.
        """
        dimensions = range(self.factors.rank)
        found = best.groupBy("user").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last"))
        least = F.when(F.col("found") >= count, F.col("last") - F.abs("last") * ROUNDING).otherwise(F.lit(float("-inf")))
        vectors = self.factors.userFactors.select(
            F.col("id").alias("user"), *(F.col("features")[i].cast("double").alias(f"u{i}") for i in dimensions)
        )
        length = F.sqrt(_total(F.col(f"u{i}") * F.col(f"u{i}") for i in dimensions))
        placed = (
            vectors.join(found, "user", "left")
            .withColumns({"least": least, "length": F.when(length > 0, length).otherwise(1.0)})
            .withColumn("scaled", F.col("least") / F.col("length"))
        )
        # users of one direction want much the same, save those who know most of it already
        parts = [F.round(F.col(f"u{i}") / F.col("length") * DIRECTION_PARTS).cast("int") for i in dimensions[:4]]
        users = placed.withColumn("direction", F.struct(*parts, F.round(F.log2("scaled") * 4).cast("int").alias("demand")))
        limits = [f(F.col(f"u{i}") / F.col("length")).alias(f"{name}{i}") for i in dimensions for name, f in (("low", F.min), ("high", F.max))]
        directions = users.groupBy("direction").agg(F.min("scaled").alias("scaled"), *limits)
        products = others.select(
            F.col("id").alias("product"), *(F.col("features")[i].cast("double").alias(f"p{i}") for i in dimensions)
        )
        reach = _total(F.greatest(F.col(f"low{i}") * F.col(f"p{i}"), F.col(f"high{i}") * F.col(f"p{i}")) for i in dimensions)
        lowest = F.col("scaled") - F.abs("scaled") * ROUNDING
        reachable = products.join(F.broadcast(directions), reach >= F.when(F.col("scaled") > float("-inf"), lowest).otherwise(F.col("scaled")))
        return users, reachable.select("direction", "product", *(f"p{i}" for i in dimensions))


def _total(terms: Iterable[Column]) -> Column:
    return reduce(Column.__add__, terms)


def _best_of_block(vectors: pd.DataFrame, pairs: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best unknown products of a block for each of its users."""
    users, products = vectors[vectors.is_user].sort_values("id"), vectors[~vectors.is_user].sort_values("id")
    found = []
    if len(users) and len(products):
        of_users, of_products = np.stack(users.features), np.stack(products.features).T
        user_ids, product_ids = users.id.to_numpy(), products.id.to_numpy()
        pairs = pairs.sort_values("user")
        row, column = np.searchsorted(user_ids, pairs.user), np.searchsorted(product_ids, pairs["product"])
        for start in range(0, len(users), USERS_AT_ONCE):
            scores = of_users[start : start + USERS_AT_ONCE] @ of_products
            first, last = np.searchsorted(row, [start, start + len(scores)])
            scores[row[first:last] - start, column[first:last]] = -np.inf
            kept = min(count, scores.shape[1])
            top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            best = np.take_along_axis(scores, top, axis=1).ravel()
            of = np.repeat(user_ids[start : start + len(scores)], kept)
            found.append(pd.DataFrame({"user": of, "product": product_ids[top.ravel()], "score": best})[np.isfinite(best)])
    return pd.concat(found) if found else pd.DataFrame({"user": [], "product": [], "score": []})


def hit_rates(recommended: DataFrame, split: DataFrame, count: int = 10) -> DataFrame:
    """How often the held-out product is recommended, beside giving everyone the products with the most users.

    One row: ``users`` with a held-out product, ``hit_rate`` and ``popular_hit_rate``.  A user's own known products
    are skipped in the popular list, so a product's place in it is its place among all less the known ones before it.
    """
    known = split.where(~F.col("held_out"))
    sizes = known.groupBy("product_id").agg((-F.count(F.lit(1))).alias("fewer"))
    places = numbered(sizes, "fewer", "product_id").select("product_id", "number")
    wanted = split.where("held_out").select("user_id", "product_id")
    placed = wanted.join(places, "product_id", "left").withColumnRenamed("number", "place")
    own = known.join(places, "product_id").select("user_id", "number")
    skipped = own.join(placed.select("user_id", "place"), "user_id").where("number < place").groupBy("user_id").count()
    popular = F.coalesce(F.col("place") - F.coalesce("count", F.lit(0)) < count, F.lit(False))
    hits = recommended.select("user_id", "product_id", F.lit(True).alias("hit"))
    judged = placed.join(skipped, "user_id", "left").join(hits, ["user_id", "product_id"], "left")
    share = lambda hit: F.coalesce(F.avg(hit.cast("int")), F.lit(0.0))
    return judged.agg(
        F.count(F.lit(1)).alias("users"),
        share(F.coalesce("hit", F.lit(False))).alias("hit_rate"),
        share(popular).alias("popular_hit_rate"),
    )
