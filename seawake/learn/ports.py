"""Where a ship sails next: a Markov model over port calls, with contexts of varying length.

A context is the port a ship leaves and those it called at before, the latest first.
Its next ports are blended with those of the context without the oldest port: the
more different ports followed a context, and the fewer voyages it rests on, the more
the shorter one counts (prediction by partial matching). Longer contexts only add to
the chances of ports that followed them, so each context's best port comes from its
own next ports and the best one of the shorter context.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.operators.sequence import with_previous

# Width of the time slices that split a ship's voyages over tasks.
SLICE_SECONDS = 30 * 86_400


def with_contexts(voyages: DataFrame, longest: int = 3) -> DataFrame:
    """Adds `ports`, up to `longest` ports that the ship called at until it departed, the latest first."""
    order, last = ["departed_at", "from_port_id"], "from_port_id"
    for _ in range(longest - 1):
        voyages = with_previous(voyages, ["mmsi"], order, [last], SLICE_SECONDS)
        last = f"prev_{last}"
    called = [f"{'prev_' * i}from_port_id" for i in range(longest)]
    return voyages.withColumn("ports", F.array_compact(F.array(*called))).drop(*called[1:])


def learn_next_ports(voyages: DataFrame, materialize, longest: int = 3) -> DataFrame:
    """(context, best, chance): the likeliest next port after each context of the voyages.

    `voyages` has `ports` and to_port_id. The empty context stands for all voyages.
    Ties go to the smallest port id.
    """
    def best(port: str, chance: Column) -> Column:
        return F.min(F.struct((-chance).alias("minus"), F.col(port).alias("port")))

    contexts = F.explode(F.transform(F.sequence(F.lit(0), F.size("ports")), lambda n: F.slice("ports", 1, n)))
    followed = materialize(voyages.select(contexts.alias("context"), "to_port_id").groupBy("context", "to_port_id").agg(
        F.count(F.lit(1)).alias("n")))
    sizes = followed.groupBy("context").agg(F.sum("n").alias("voyages"), F.count(F.lit(1)).alias("ports"))
    counts = followed.join(sizes, "context")
    chances = counts.where(F.size("context") == 0).select("context", "to_port_id", (F.col("n") / F.col("voyages")).alias("chance"))
    bests = chances.groupBy("context").agg(best("to_port_id", F.col("chance")).alias("best"))
    model = bests
    for length in range(1, longest + 1):
        shorter = F.slice("context", 1, length - 1).alias("shorter")
        weight = F.col("voyages") + F.col("ports")
        chances = counts.where(F.size("context") == length).select("*", shorter).join(
            chances.select(F.col("context").alias("shorter"), "to_port_id", F.col("chance").alias("before")),
            ["shorter", "to_port_id"]).select(
            "context", "to_port_id", ((F.col("n") + F.col("ports") * F.col("before")) / weight).alias("chance"))
        rest = sizes.where(F.size("context") == length).select("*", shorter).join(
            bests.select(F.col("context").alias("shorter"), "best"), "shorter").select(
            "context", F.col("best.port").alias("to_port_id"), (-F.col("ports") * F.col("best.minus") / weight).alias("chance"))
        bests = materialize(chances.unionByName(rest).groupBy("context").agg(best("to_port_id", F.col("chance")).alias("best")))
        chances = materialize(chances)
        model = model.unionByName(bests)
    return model.select("context", F.col("best.port").alias("best"), (-F.col("best.minus")).alias("chance"))


def next_port_forecast(voyages: DataFrame, since: datetime, materialize, longest: int = 3) -> DataFrame:
    """A forecast for each voyage that departed at `since` or later, learned from those that had arrived before.

    The longest context that the model knows decides. Without any voyage to learn
    from, the forecast is NULL.
    """
    known = materialize(with_contexts(voyages, longest))
    model = materialize(learn_next_ports(known.where(F.col("arrived_at") < F.lit(since)), materialize, longest))
    key = ["mmsi", "from_port_id", "departed_at", "to_port_id"]
    asked = known.where(F.col("departed_at") >= F.lit(since))
    contexts = F.explode(F.transform(F.sequence(F.lit(1), F.size("ports")), lambda n: F.slice("ports", 1, n)))
    found = asked.select(*key, contexts.alias("context")).join(model, "context", "left").groupBy(*key).agg(
        F.max_by("best", F.when(F.col("best").isNotNull(), F.size("context"))).alias("_known"))
    # One row at most.
    usual = F.broadcast(model.where(F.size("context") == 0).select(F.col("best").alias("_usual"), F.lit(1).alias("_one")))
    return found.withColumn("_one", F.lit(1)).join(usual, "_one", "left").select(
        *key, F.coalesce("_known", "_usual").alias("forecast_port_id"))
