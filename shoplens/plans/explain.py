"""Explanations of the fitted forecast members: importances and Shapley attributions.

* ``tree_importance``: each tree member's share of total split gain per feature.
* ``shapley_attributions``: permutation-sampling Shapley values (Strumbelj and
  Kononenko, 2014) as one Spark job. Every sampled row is paired with every
  row of a small seeded background sample and one seeded feature order per
  pair; the d + 1 hybrid rows that move from the background row to the real
  one are scored in a single ``transform``, and successive differences are
  averaged. The attributions of a row add up exactly to its output minus the
  mean output over the background, and a feature the model never uses gets 0.
* ``permutation_importance``: the fall in R-squared of a member's own
  predictions when one feature is shuffled. Shuffling uses hash buckets and
  two seeded orderings within each bucket, so no global sort or single-task
  window is needed.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .features import dense_features, tree_features
from .models import MEASURES, TREE_MEMBERS, Ensemble

DENSE_MEMBERS = ["dense_small", "dense_large"]


def tree_importance(spark: SparkSession, ens: Ensemble, k: int = 15) -> DataFrame:
    """Gain-share importance of the 12 tree features per measure and tree member, top k."""
    ens.fit(TREE_MEMBERS)
    rows = []
    for m in MEASURES:
        names = tree_features(m)
        for member in TREE_MEMBERS:
            imp = ens.model(m, member).gain
            total = float(sum(imp))
            for name, v in zip(names, imp):
                rows.append((m, member, name, float(v) / total if total > 0 else 0.0))
    df = spark.createDataFrame(rows, "measure string, member string, feature string, importance double")
    w = Window.partitionBy("measure", "member").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def seeded_sample(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """The n rows with the smallest seeded hash of (key, date): a repeatable sample."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key), F.col("date")), key, "date").limit(n)


def _feature_array(cols: list[str]) -> F.Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])


def shapley_attributions(ens: Ensemble, n: int = 1000, seed: int = 42,
                         background: int = 16) -> DataFrame:
    """Per sampled history row, tree member, measure and feature: value and attribution.

    Attributions are in the member's own output space (log or square-root
    scale for the transformed members).
    """
    ens.fit(TREE_MEMBERS)
    key = ens.key
    history = ens.features.where(F.col("is_history"))
    sample = seeded_sample(history, n, seed, key)
    bg = seeded_sample(history, background, seed + 1, key)
    bg = bg.withColumn("bg_idx", (F.row_number().over(Window.orderBy(key, "date")) - 1).cast("int"))
    parts = []
    for m in MEASURES:
        cols = tree_features(m)
        d = len(cols)
        xs = sample.select(key, "date", _feature_array(cols).alias("x"))
        zs = bg.select("bg_idx", _feature_array(cols).alias("z"))
        pairs = xs.withColumn("bg_idx", F.explode(F.sequence(F.lit(0), F.lit(background - 1))))
        pairs = pairs.join(F.broadcast(zs), "bg_idx")
        order = F.array_sort(F.array(*[
            F.struct(F.xxhash64(F.lit(seed), F.col(key), F.col("date"), F.col("bg_idx"), F.lit(j)).alias("h"),
                     F.lit(j).alias("j")) for j in range(d)]))
        pairs = pairs.withColumn("perm", F.transform(order, lambda s: s["j"]))
        steps = pairs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(d))))
        hybrid = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda j: F.when(
            F.array_position(F.col("perm"), j) - 1 < F.col("k"), F.col("x")[j]).otherwise(F.col("z")[j]))
        steps = steps.withColumn("tree_x", hybrid)
        for member in TREE_MEMBERS:
            scored = ens.model(m, member).transform(steps).select(key, "date", "bg_idx", "k", "perm", "x",
                                                                   F.col("prediction").alias("out"))
            w = Window.partitionBy(key, "date", "bg_idx").orderBy("k")
            diffs = (scored.withColumn("delta", F.lead("out").over(w) - F.col("out"))
                     .where(F.col("k") < d)
                     .withColumn("j", F.col("perm")[F.col("k")]))
            att = diffs.groupBy(key, "date", "j").agg(F.avg("delta").alias("attribution"),
                                                      F.first(F.col("x")[F.col("j")]).alias("feature_value"))
            names = F.array(*[F.lit(c) for c in cols])
            parts.append(att.select(F.lit(m).alias("measure"), F.lit(member).alias("member"), key, "date",
                                    names[F.col("j")].alias("feature"), "feature_value", "attribution"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per measure, member and feature, ranked; rank 1 is the top feature."""
    t = attributions.groupBy("measure", "member", "feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    w = Window.partitionBy("measure", "member").orderBy(F.col("mean_abs_attribution").desc(), F.col("feature"))
    t = t.withColumn("rank", F.row_number().over(w).cast("int"))
    return t.withColumn("is_top", F.col("rank") == 1)


def top_feature_dependence(attributions: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Feature value and attribution of every sampled row for each member's top feature."""
    top = summary.where(F.col("is_top")).select("measure", "member", "feature")
    return attributions.join(F.broadcast(top), ["measure", "member", "feature"], "left_semi").select(
        "measure", "member", "feature", key, "date", "feature_value", "attribution")


def both_predictions(model, rows: DataFrame) -> DataFrame:
    """A member's predictions from the original features (``own_x``) as ``p0`` and the shuffled ones (``dense_x``) as ``p1``."""
    swap = {"own_x": F.col("dense_x"), "dense_x": F.col("own_x")}
    original = model.transform(rows.withColumns(swap)).withColumnRenamed("prediction", "p0")
    return model.transform(original.withColumns(swap)).withColumnRenamed("prediction", "p1")


def permutation_importance(ens: Ensemble, repeats: int = 3, seed: int = 42,
                           bucket_rows: int = 10000) -> DataFrame:
    """Mean fall in R-squared of each dense member's own predictions per shuffled feature.

    Rows are hashed into buckets of about ``bucket_rows``; within a bucket two
    seeded orderings pair every row with a partner, whose feature value it
    takes. R-squared is taken against the unshuffled predictions, so the
    unshuffled baseline is 1.
    """
    ens.fit(DENSE_MEMBERS)
    key = ens.key
    history = ens.features.where(F.col("is_history"))
    n_rows = history.count()
    buckets = max(1, math.ceil(n_rows / bucket_rows))
    parts = []
    for m in MEASURES:
        cols = dense_features(m)
        d = len(cols)
        z = F.array(*[F.coalesce((F.col(c).cast("double") - ens.scaling[(m, c)][0]) / ens.scaling[(m, c)][1],
                                 F.lit(0.0)) for c in cols])
        base = history.select(key, "date", z.alias("z"))
        reps = base.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        reps = reps.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), F.col("rep"), F.col(key), F.col("date")),
                                                F.lit(buckets)))
        wa = Window.partitionBy("rep", "bucket").orderBy(F.xxhash64(F.lit(seed), F.lit("a"), F.col("rep"),
                                                                     F.col(key), F.col("date")), key, "date")
        wb = Window.partitionBy("rep", "bucket").orderBy(F.xxhash64(F.lit(seed), F.lit("b"), F.col("rep"),
                                                                     F.col(key), F.col("date")), key, "date")
        ranked = reps.withColumns({"ra": F.row_number().over(wa), "rb": F.row_number().over(wb)})
        donors = ranked.select("rep", "bucket", F.col("rb").alias("ra"), F.col("z").alias("z_donor"))
        paired = ranked.join(donors, ["rep", "bucket", "ra"])
        shuffled = paired.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(d - 1))))
        shuffled = shuffled.withColumn("dense_x", array_to_vector(F.transform(
            F.col("z"), lambda v, i: F.when(i == F.col("f"), F.col("z_donor")[i]).otherwise(v))))
        shuffled = shuffled.select("rep", "f", array_to_vector("z").alias("own_x"), "dense_x")
        for member in DENSE_MEMBERS:
            per = both_predictions(ens.model(m, member), shuffled).groupBy("f", "rep").agg(
                F.sum((F.col("p0") - F.col("p1")) ** 2).alias("sse"),
                F.var_pop("p0").alias("v0"), F.count(F.lit(1)).alias("n"))
            per = per.withColumn("drop", F.when(F.col("v0") > 0, F.col("sse") / (F.col("v0") * F.col("n")))
                                 .otherwise(F.lit(0.0)))
            imp = per.groupBy("f").agg(F.avg("drop").alias("importance"),
                                       F.stddev_pop("drop").alias("importance_sd"))
            names = F.array(*[F.lit(c) for c in cols])
            parts.append(imp.select(F.lit(m).alias("measure"), F.lit(member).alias("member"),
                                    names[F.col("f")].alias("feature"), "importance", "importance_sd"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
