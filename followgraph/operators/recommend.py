"""Follow suggestions and similar accounts, both from counting whom two accounts have in common.

A user meets the candidates of each of their followees, an account those of each of its
followers. Such meetings far outnumber the follows, so they are not moved one by one: a
follower's or followee's accounts travel as a list, once to every block of users that needs
them, and the meetings are counted and ranked where the lists arrive. The few users with
very many meetings are counted across all tasks instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.operators.skew import salted_join
from followgraph.session import materialize, materialize_by_key, materialize_observed

LIST_SIZE = 1000
MEETINGS_PER_BLOCK = 1_000_000


def _lists(rows: DataFrame, *keys: str) -> DataFrame:
    """The other columns of ``rows`` as lists of up to ``LIST_SIZE`` values, several for a frequent key."""
    values = [c for c in rows.columns if c not in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(values[0]))
    cut = rows.withColumn("part", F.floor((place - 1) / LIST_SIZE))
    listed = cut.groupBy(*keys, "part").agg(F.collect_list(F.struct(*values)).alias("all"))
    return listed.select(*keys, *[F.col("all")[c].alias(c) for c in values])


def _meetings(asks: DataFrame, offers: DataFrame, celebrities: bool) -> list[tuple[DataFrame, list[str]]]:
    """Every row of ``asks(m, k, ...)`` with every row of ``offers(m, v, ...)`` of the same ``m``.

    ``offers`` lie in buckets of ``m``. So should ``asks``, unless an ``m`` can be among
    ``celebrities`` with a large share of them, who are then split across tasks.

    Each returned table comes with the columns that identify ``k`` in it. All tables but that
    of the hubs lie partitioned by the first of these, so that counting and ranking by them
    moves nothing. A hub has more meetings than a block should hold, so there are fewer hubs
    than blocks and their names can be broadcast.
    """
    sizes = offers.groupBy("m").agg(F.count(F.lit(1)).alias("size"))
    loads = asks.join(sizes, "m").groupBy("k").agg(F.sum("size").alias("load"))
    loads, seen = materialize_observed(loads, total=F.sum("load"), most=F.max("load"))
    total = seen["total"] or 0
    blocks = max(int(asks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // MEETINGS_PER_BLOCK))
    has_hubs = (seen["most"] or 0) > MEETINGS_PER_BLOCK
    block = F.pmod(F.xxhash64("k"), F.lit(blocks))
    if has_hubs:
        hubs = loads.where(F.col("load") > MEETINGS_PER_BLOCK).select("k", F.lit(True).alias("hub"))
        asks = asks.join(F.broadcast(hubs), "k", "left")
        asks = asks.withColumn("block", F.when(F.col("hub"), -1).otherwise(block)).drop("hub")
    else:
        asks = asks.withColumn("block", block)
    asked, offered = _lists(asks, "m", "block"), _lists(offers, "m")
    if celebrities:
        asked = materialize(asked).withColumn("ha", F.xxhash64("block", "k"))
        offered = offered.withColumnRenamed("m", "m2").withColumn("hb", F.xxhash64("v"))
        sent = salted_join(asked, offered, "m", "m2", "ha", "hb")
    else:
        sent = asked.join(offered, "m")

    def unfolded(lists: DataFrame) -> DataFrame:
        of_k, of_v = ([c for c in side.columns if c not in ("m", "block")] for side in (asks, offers))
        zipped = lists.select("block", "m", F.arrays_zip(*of_k).alias("ks"), F.arrays_zip(*of_v).alias("vs"))
        return zipped.select("block", "m", "vs", F.inline("ks")).select("block", "m", *of_k, F.inline("vs"))

    found = [(unfolded(sent.where("block >= 0").repartition(blocks, "block")), ["block", "k"])]
    if has_hubs:
        found.append((unfolded(sent.where("block < 0")), ["k"]))
    return found


def _first(scored: DataFrame, by: list[str], order: list[Column], n: int) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return scored.withColumn("position", position).where(F.col("position") <= n)


def follow_recommendations(pairs: DataFrame, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, candidate, position, score)`` from distinct non-loop pairs ``(src, dst)``.

    ``users(src)`` names those who get suggestions; without it, everyone does. Users also meet
    the accounts they follow already, through themselves, which rules these out.
    """
    pairs, _ = materialize_by_key(pairs.select("src", "dst"), "src")
    asking = pairs if users is None else pairs.join(users, "src", "left_semi")
    themselves = asking.select(F.col("src").alias("m"), F.col("src").alias("k")).distinct()
    asks = asking.select(F.col("dst").alias("m"), F.col("src").alias("k")).union(themselves)
    best = None
    for met, by in _meetings(asks, pairs.toDF("m", "v"), celebrities=True):
        followed = F.col("m") == F.col("k")
        scored = met.where("k <> v").groupBy(*by, "v").agg(F.count(F.lit(1)).alias("score"), F.max(followed).alias("followed"))
        ranked = _first(scored.where("not followed"), by, [F.col("score").desc(), F.col("v")], n)
        ranked = ranked.select(F.col("k").alias("user_id"), F.col("v").alias("candidate"), "position", "score")
        best = ranked if best is None else best.union(ranked)
    return best


def similar_accounts(pairs: DataFrame, n: int = 10) -> DataFrame:
    """``(user_id, similar_id, position, shared, similarity)``: the ``n`` accounts whose followers
    overlap most with an account's own, from distinct non-loop pairs ``(src, dst)``.

    Similarity is the share of common followers among the followers of either. Two accounts
    meet once per common follower.
    """
    followers = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("f"))
    sized, _ = materialize_by_key(pairs.join(followers, "dst").select("src", "dst", "f"), "src")
    best = None
    for met, by in _meetings(sized.toDF("m", "k", "fk"), sized.toDF("m", "v", "fv"), celebrities=False):
        shared = met.where("k <> v").groupBy(*by, "fk", "v", "fv").agg(F.count(F.lit(1)).alias("shared"))
        scored = shared.withColumn("similarity", F.col("shared") / (F.col("fk") + F.col("fv") - F.col("shared")))
        ranked = _first(scored, by, [F.col("similarity").desc(), F.col("v")], n)
        ranked = ranked.select(F.col("k").alias("user_id"), F.col("v").alias("similar_id"), "position", "shared", "similarity")
        best = ranked if best is None else best.union(ranked)
    return best


def recommendation_backtest(follows: DataFrame, cutoff: datetime, n: int = 10) -> DataFrame:
    """``(position, users, suggested, hits, popular_hits)``: how well suggestions made at ``cutoff`` foretold later follows.

    ``follows(src, dst, followed_at)`` has no nulls or self-follows; ``cutoff`` must carry its
    time zone. Users who followed someone both before and after it get the ``n`` accounts of
    :func:`follow_recommendations` and, to compare, the ``n`` most followed accounts that they
    don't follow. A hit is an account that they then did follow. There is a row for every position.
    """
    first = follows.groupBy("src", "dst").agg(F.min("followed_at").alias("first"))
    dated = materialize(first.select("src", "dst", (F.col("first") < F.lit(cutoff.isoformat()).cast("timestamp")).alias("old")))
    old, new = (dated.where(side).select("src", "dst") for side in ("old", "not old"))
    users = materialize(old.select("src").distinct().join(new.select("src").distinct(), "src"))
    later = new.join(users, "src").select(F.col("src").alias("user_id"), F.col("dst").alias("candidate"), F.lit(1).alias("hit"))
    found = follow_recommendations(old, n, users).join(later, ["user_id", "candidate"], "left").groupBy("position")
    found = found.agg(F.count(F.lit(1)).alias("suggested"), F.count("hit").alias("hits"))
    popular = _popular_positions(old.join(users, "src"), new.join(users, "src"), _most_followed(old, n))
    popular = popular.where(F.col("position") <= n).groupBy("position").agg(F.count(F.lit(1)).alias("popular_hits"))
    positions = old.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("position"))
    report = positions.crossJoin(F.broadcast(users.agg(F.count(F.lit(1)).alias("users"))))
    report = report.join(found, "position", "left").join(popular, "position", "left")
    return report.select("position", "users", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("suggested", "hits", "popular_hits")])


def _most_followed(pairs: DataFrame, n: int) -> DataFrame:
    """``(dst, place)``: the most followed accounts, as many as anyone needs to find ``n`` that they don't follow."""
    most = pairs.groupBy("src").count().agg(F.max("count")).first()[0] or 0
    top = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("f")).orderBy(F.col("f").desc(), "dst").limit(most + n + 1)
    return top.select("dst", F.row_number().over(Window.orderBy(F.col("f").desc(), "dst")).alias("place"))


def _popular_positions(old: DataFrame, new: DataFrame, top: DataFrame) -> DataFrame:
    """``(position)`` of every new follow in its user's list of popular accounts.

    That is the account's place less the places before it that the user takes up: their
    own, and those of accounts they follow already.
    """
    own = old.select("src", F.col("src").alias("dst")).distinct()
    taken = old.select("src", "dst").union(own).withColumn("taken", F.lit(1))
    placed = taken.union(new.select("src", "dst", F.lit(0))).join(top, "dst")
    position = F.col("place") - F.sum("taken").over(Window.partitionBy("src").orderBy("place"))
    return placed.withColumn("position", position).where("taken = 0").select("position")
