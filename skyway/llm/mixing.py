"""Mix sources to target weights.

Each source gets a budget of words. Whole passes over the source come first;
the rest of the budget is a subset-sum problem over the source's documents. It
is solved on the histogram of document lengths: an equal share of every length,
then a bounded knapsack that fits the words still missing. Which documents of a
length are taken is decided by a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyway.session import shared_dir

WEIGHTS = (3, 1, 2)
#: Words that a mix takes for each word of its documents, and the most of one source or document.
SHARE, LIMIT = 1.5, 2.0
#: The knapsack fits the last words of a budget: so many or the longest document's at first, and at most so many or twice the longest's.
FITTED_WORDS, MOST_FITTED_WORDS = 1 << 14, 1 << 22
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str, int], weights: dict[str, float], share: float, limit: float) -> dict[str, float]:
    """Words to take of each source: `share` of all words by weight, at most `limit` times the source's own.

    What a source can't take is shared by weight among those below their limit.
    """
    full: dict[str, float] = {}
    while True:
        open_ = [s for s in sizes if s not in full]
        left = share * sum(sizes.values()) - sum(full.values())
        total = sum(weights[s] for s in open_)
        due = {s: left * weights[s] / total for s in open_}
        above = [s for s in open_ if due[s] > limit * sizes[s]]
        if not above:
            return full | due
        full |= {s: limit * sizes[s] for s in above}


def _largest_sum(lengths: np.ndarray, counts: np.ndarray, limit: int, order: np.ndarray) -> np.ndarray:
    """How many of each length, at most `counts`, make the largest sum up to `limit`; lengths are tried in `order`."""
    taken = np.zeros(len(lengths), np.int64)
    # The bits of `reached` are the sums found so far, and `made_by` tells the group of documents that each was first made with.
    within, reached, groups = (1 << limit + 1) - 1, 1, []
    made_by = np.zeros(limit + 1, np.int32)
    for i in order:
        left, n = min(int(counts[i]), limit // int(lengths[i])), 1
        while left > 0:  # groups of 1, 2, 4 and so on make every number of documents
            n = min(n, left)
            new = (reached << n * int(lengths[i]) & within) & ~reached
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(limit // 8 + 1, "little"), np.uint8), bitorder="little")
                made_by[np.flatnonzero(bits)] = len(groups)
                groups.append((i, n))
                reached |= new
            left, n = left - n, 2 * n
        if reached >> limit:
            break
    rest = reached.bit_length() - 1
    while rest:
        i, n = groups[made_by[rest]]
        taken[i] += n
        rest -= n * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near to `budget` as they can from below.

    If words stay missing, the knapsack takes over more and more of the budget
    from the equal share, up to all of it or `MOST_FITTED_WORDS`.
    """
    best = np.zeros(len(lengths), np.int64)
    filled = (lengths > 0) & (counts > 0)
    if not filled.any() or budget <= 0:
        return best
    total, longest, unit = int((lengths * counts).sum()), int(lengths[filled].max()), int(np.gcd.reduce(lengths[filled]))
    goal = min(budget - budget % unit, total)
    order = np.random.default_rng(seed).permutation(np.flatnonzero(filled))
    fitted, most, shared = max(FITTED_WORDS, longest), max(MOST_FITTED_WORDS, 2 * longest), goal
    while True:
        taken = np.minimum(np.floor(counts * (shared / total)).astype(np.int64), counts) * filled
        left = goal - int((lengths * taken).sum())
        for i in order:
            if left <= fitted:
                break
            more = min(int(counts[i] - taken[i]), 1 + (left - fitted) // int(lengths[i]) if shared < goal else 1)
            taken[i] += more
            left -= more * int(lengths[i])
        taken += _largest_sum(lengths, counts - taken, left, order)
        if (lengths * taken).sum() > (lengths * best).sum():
            best = taken
        if (lengths * best).sum() == goal or fitted >= min(goal, most):
            return best
        fitted = min(2 * fitted, most)
        shared = max(goal - fitted, 0)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, limit: float = LIMIT, seed: int = 0
) -> DataFrame:
    """`docs` with `size`, `source_size`, `target`, `copies` and `taken`: how the mix takes each document.

    `size` is the number of words of the text (0 if null) and `source_size` that
    of its source. Sources in the order of their names, null last, take the
    `weights` in turn. `copies` says how often the document is in the mix, and
    `taken` is `copies * size`. Documents without words are taken 0 times. The
    result is the same in every run.
    """
    names = ("size", "source_size", "target", "copies", "taken")
    columns = [f.name for f in docs.schema.fields if f.name.lower() not in names]
    sized = docs.select(*columns).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_order": F.xxhash64("doc_id", F.lit(seed)),
    })
    # 1024 even ranges of the order, so that a length shared by very many documents isn't ranked in one task
    shared_dir(docs.sparkSession)
    lean = sized.select("size", "_source", "_order", F.shiftright("_order", 54).alias("_bucket")).checkpoint()

    sizes = {r["_source"]: r["n"] for r in lean.groupBy("_source").agg(F.sum("size").alias("n")).collect()}  # a row per source
    ordered = sorted(sizes, key=lambda s: (s == "", s))
    due = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, share, limit) if sizes else {}
    passes = {s: int(due[s] // sizes[s]) if sizes[s] else 0 for s in ordered}
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(due[s]), passes[s], round(due[s]) - passes[s] * sizes[s]) for s in ordered],
        "_source string, source_size long, target double, _passes long, _budget long",
    )

    buckets = lean.groupBy("_source", "size", "_bucket").agg(F.count("*").alias("n")).checkpoint()

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        take = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), int(group["_budget"].iloc[0]), seed)
        return pd.DataFrame({"_source": key[0], "size": group["size"], "_take": take})

    histogram = buckets.groupBy("_source", "size").agg(F.sum("n").alias("n")).join(plan.select("_source", "_budget"), "_source")
    take = histogram.groupBy("_source").applyInPandas(fit, "_source string, size long, _take long").where("_take > 0")

    # The document that is the last one taken of each source and length, by its place in the seeded order.
    upto = F.sum("n").over(Window.partitionBy("_source", "size").orderBy("_bucket"))
    edge = (
        buckets.withColumn("_upto", upto).join(take, ["_source", "size"])
        .where("_upto - n < _take AND _take <= _upto")
        .select("_source", "size", "_bucket", (F.col("_take") - F.col("_upto") + F.col("n")).alias("_rank"))
    )
    rank = F.row_number().over(Window.partitionBy("_source", "size", "_bucket").orderBy("_order"))
    last = (
        lean.join(edge, ["_source", "size", "_bucket"]).withColumn("_at", rank).where("_at = _rank")
        .select("_source", "size", F.col("_order").alias("_last"))
    )
    mixed = sized.join(plan.drop("_budget"), "_source").join(last, ["_source", "size"], "left")
    more = F.coalesce((F.col("_order") <= F.col("_last")).cast("long"), F.lit(0))
    copies = F.when(F.col("size") > 0, F.col("_passes") + more).otherwise(0).cast("long")
    return mixed.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).select(*columns, *names)


def source_mix(docs: DataFrame) -> DataFrame:
    """How the mix takes each document: its size and what is taken of it, with its source's size and target."""
    return mix_sources(docs.select("doc_id", "source", "text")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with the columns of `docs`, whatever their names, a document taken twice as two rows."""
    read = ["doc_id", "source", "text"]
    others = [c for c in docs.columns if c not in read]
    held = docs.select(*read, F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    mixed = mix_sources(held).where("copies > 0")
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select(*[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])
