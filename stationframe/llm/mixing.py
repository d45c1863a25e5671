"""Mixing of sources to target weights by budgets handed down a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationframe.llm.components import kept

PATH = ["domain", "lang", "source"]
SLICES = 4096


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Give each node its part of the parent's ``given`` tokens by ``weight``, at most its ``supply``.

    What a node cannot use goes to its siblings by their weights. In order of supply
    per weight, every node before the first that has enough is used up.
    """
    order = Window.partitionBy(*parent).orderBy((F.col("supply") / F.col("weight")), *PATH[:len(parent) + 1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("given") - F.coalesce(F.sum("supply").over(before), F.lit(0))) / F.sum("weight").over(onward))
    return (nodes.withColumn("level", level).withColumn("short", F.col("supply") / F.col("weight") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("short"), F.col("level"))).over(Window.partitionBy(*parent)))
            .withColumn("given", F.when(F.col("short"), F.col("supply").cast("double")).otherwise(F.col("level") * F.col("weight")))
            .drop("level", "short", "weight"))


def leaf_budgets(leaves: DataFrame, tokens: float, weights: dict[str, dict[str, float]], epochs: float = 1) -> DataFrame:
    """``given`` tokens for each leaf (domain, lang, source, held).

    ``tokens`` go down the tree: at each level siblings share their parent's by
    ``weights[level][name]``, 1 if not named. A leaf can take its ``held`` tokens
    ``epochs`` times. A shortage goes to the siblings first, and only what a whole
    branch cannot use reaches the branches beside it.
    """
    def weight(level: str) -> Column:
        named = weights.get(level, {})
        if any(w <= 0 for w in named.values()):
            raise ValueError("weights must be above 0")
        if not named:
            return F.lit(1.0)
        pairs = [F.lit(x) for name, w in named.items() for x in (name, float(w))]
        return F.coalesce(F.element_at(F.create_map(*[p.cast("string") if k % 2 == 0 else p for k, p in enumerate(pairs)]), F.col(level)), F.lit(1.0))

    leaves = leaves.withColumn("supply", F.col("held") * F.lit(float(epochs))).where("supply > 0")
    given = None
    for depth, level in enumerate(PATH, 1):
        names, parent = PATH[:depth], PATH[:depth - 1]
        nodes = leaves.groupBy(*names).agg(F.sum("supply").alias("supply")).withColumn("weight", weight(level))
        nodes = nodes.withColumn("given", F.lit(float(tokens))) if given is None else nodes.join(given, parent)
        given = _shared_out(nodes, parent).select(*names, "given")
    return given


def mix_sources(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 0.5,
                epochs: float = 1, seed: int = 0) -> DataFrame:
    """Documents chosen so that domains, languages and sources get their target share of tokens.

    Tokens are white-space separated words. The mixture holds ``share`` of all tokens
    times ``epochs``; see ``leaf_budgets`` for the weights. Null domains, languages
    and sources are branches named ``""``. Each leaf orders its documents by a hash of ``doc_id``
    and an epoch's seed and takes them in that order until its budget is used; the
    document that crosses the budget is included. An epoch starts only when the one
    before is used up. Documents without words cost nothing and go with their place in
    the order. Columns: ``doc_id``, ``domain``, ``lang``, ``source``, ``n_words``,
    ``epoch`` (from 0), one row per use of a document.

    No leaf is ordered as a whole: token sums of hash slices tell which slice the
    budget ends in, and only that slice is put in order.
    """
    branch = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    counted = kept(docs.select("doc_id", *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in branch.items()),
                               F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_words")))
    leaves = counted.groupBy(*PATH).agg(F.sum("n_words").alias("held"))
    total = leaves.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, total * share * epochs, weights, epochs).join(leaves, PATH)
    turns = budgets.select(*PATH, F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("given") / F.col("held") - 1e-9), F.lit(1)).cast("int") - 1)).alias("epoch"),
                           "given", "held").withColumn("left", F.col("given") - F.col("epoch") * F.col("held")).drop("given", "held")
    place = F.xxhash64("doc_id", F.lit(seed), "epoch")
    used = counted.join(turns, PATH).withColumn("place", place).withColumn("slice", F.pmod(F.shiftright("place", 40), F.lit(SLICES)))
    sums = used.groupBy(*PATH, "epoch", "slice").agg(F.sum("n_words").alias("words"))
    earlier = Window.partitionBy(*PATH, "epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    placed = used.join(sums, [*PATH, "epoch", "slice"]).where("before < left")
    columns = ["doc_id", *PATH, "n_words", "epoch"]
    inside = placed.where("before + words <= left").select(*columns)
    within = Window.partitionBy(*PATH, "epoch", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.where("before + words > left").withColumn("so_far", F.col("before") + F.coalesce(F.sum("n_words").over(within), F.lit(0)))
            .where("so_far < left").select(*columns))
    return inside.union(edge)
