"""Mix documents of possibly overlapping sources to target word counts.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
routes each pattern's words to the quotas of its sources; every further repetition of a pattern
costs more than the one before, so text is repeated only where nothing fresher is left. The flow
sees one total per pattern, never documents. Its result is turned into documents in seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A run of characters other than space and the controls 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the seeded order that are summed before single documents are looked at.
STEPS = 4096


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, limit: float) -> list[float]:
    """Split ``total`` by weight, no share above ``limit`` times its size; the excess goes to the others by weight."""
    shares: dict[int, float] = {}
    while len(shares) < len(sizes):
        rest = [i for i in range(len(sizes)) if i not in shares]
        each = (total - sum(shares.values())) / sum(weights[i] for i in rest)
        over = {i: float(limit * sizes[i]) for i in rest if each * weights[i] > limit * sizes[i]}
        shares |= over or {i: each * weights[i] for i in rest}
    return [shares[i] for i in range(len(sizes))]


def route(sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Words to take of each pattern so that quotas are met as far as possible at the least cost.

    Using a pattern's words for the k-th time costs k. Costs lie only on the way into a pattern, so
    the cheapest augmenting paths are found by opening first, second and further uses in turn.
    """
    left, taken = list(quotas), [0] * len(sizes)
    flow: list[dict[int, int]] = [dict.fromkeys(m, 0) for m in members]
    users: list[set[int]] = [set() for _ in quotas]
    for _ in range(repeats):
        for start, spare in enumerate(sizes):
            while spare:
                came: dict[int, tuple[int, int]] = {}
                seen, queue, end = {start}, deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in flow[pattern]:
                        if source in came:
                            continue
                        came[source] = (pattern, -1)
                        if left[source]:
                            end = source
                            break
                        for other in users[source] - seen:
                            seen.add(other)
                            queue.append(other)
                            came[-other - 1] = (-1, source)
                if end is None:
                    break
                path, source = [], end
                while True:
                    pattern = came[source][0]
                    back = None if pattern == start else came[-pattern - 1][1]
                    path.append((pattern, source, back))
                    if back is None:
                        break
                    source = back
                pushed = min(spare, left[end], *(flow[p][b] for p, _, b in path if b is not None))
                for pattern, source, back in path:
                    flow[pattern][source] += pushed
                    users[source].add(pattern)
                    if back is not None:
                        flow[pattern][back] -= pushed
                        if not flow[pattern][back]:
                            users[back].discard(pattern)
                left[end] -= pushed
                taken[start] += pushed
                spare -= pushed
    return taken


def mix(
    docs: DataFrame,
    members: Column,
    weigh: Callable[[int], float],
    repeats: int = 3,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``members``, ``source_size``, ``target`` and ``taken``.

    ``members`` is an array of the sources a document belongs to; null is a source too, ordered
    last. The i-th source weighs ``weigh(i)``. All targets together are the words of all
    documents, and no source gets more than ``repeats`` times its own. ``size`` counts words, 0 for a null
    text. ``taken`` is 0 to ``repeats`` times ``size``. ``source_size`` and ``target`` are those
    of the first member. Documents without members are never taken and have no target.

    The driver holds one total per pattern and per source.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array_distinct(F.coalesce(members, F.array().cast("array<string>"))).alias("members"),
    ).withColumn("turn", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")))

    patterns = rows.groupBy("members").agg(F.sum("size").alias("size")).collect()
    patterns = sorted(patterns, key=lambda p: [(s is None, s or "") for s in p.members])
    sources = sorted({s for p in patterns for s in p.members}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(sources)}
    sizes = [0] * len(sources)
    for p in patterns:
        for s in p.members:
            sizes[number[s]] += p.size
    total = sum(p.size for p in patterns if p.members)
    targets = capped_shares(sizes, [weigh(i) for i in range(len(sources))], total, repeats)
    words = route([p.size for p in patterns], [[number[s] for s in p.members] for p in patterns], [round(t) for t in targets], repeats)
    plan = [
        (p.members, *((sizes[number[p.members[0]]], targets[number[p.members[0]]]) if p.members else (None, None)),
         w // p.size if p.size else 0, w % p.size if p.size else 0)
        for p, w in zip(patterns, words, strict=True)
    ]
    plan = spark.createDataFrame(plan, "members array<string>, source_size long, target double, whole long, rest long")

    step = F.floor(F.col("turn") / 2**52) + STEPS // 2  # the upper 12 bits
    planned = _match(rows, plan).withColumn("step", step.cast("int")).withColumn("pattern", F.xxhash64("members"))
    order = Window.partitionBy("pattern").orderBy("step")
    edge = (
        planned.groupBy("pattern", "step", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .where("before <= rest AND before + words > rest")
        .groupBy("pattern")
        .agg(F.min(F.struct("step", "before")).alias("edge"))
    )
    planned = planned.join(edge, "pattern", "left")
    inside = Window.partitionBy("pattern", "step").orderBy("turn", "doc_id", "size")
    at_edge = planned.where("step = edge.step").withColumn("sum", F.sum("size").over(inside) + F.col("edge.before"))
    others = planned.where("edge IS NULL OR step != edge.step").withColumn("sum", F.lit(None).cast("long"))
    extra = F.when(F.col("sum").isNotNull(), F.col("sum") <= F.col("rest")).otherwise(
        F.coalesce(F.col("step") < F.col("edge.step"), F.col("rest") > 0)
    )
    picked = at_edge.unionByName(others).withColumn("extra", extra).checkpoint()

    # Words that the next document would have overshot go to smaller ones: the largest that fits of
    # each size class, in turn.
    gaps = picked.groupBy("pattern", "rest").agg(F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("got"))
    gaps = gaps.select("pattern", (F.col("rest") - F.col("got")).alias("gap")).where("gap > 0")
    one = F.struct("size", "turn", "doc_id")
    fits = (
        picked.join(gaps, "pattern")
        .where("NOT extra AND size <= gap AND size > 0")
        .groupBy("pattern", "gap", F.floor(F.log2("size")))
        .agg(F.max(one).alias("one"))
        .groupBy("pattern", "gap")
        .agg(F.sort_array(F.collect_list("one"), asc=False).alias("ones"))
    )
    filled = F.expr(
        "aggregate(ones, struct(gap AS left, slice(ones, 1, 0) AS used), (done, one) -> IF(one.size <= done.left,"
        " struct(done.left - one.size AS left, concat(done.used, array(one)) AS used), done)).used"
    )
    fits = fits.select("pattern", filled.alias("fill"))
    fills = ~F.col("extra") & F.coalesce(F.array_contains("fill", one), F.lit(False))
    times = F.col("whole") + F.when(F.col("extra") | fills, 1).otherwise(0)
    return picked.join(fits, "pattern", "left").select(
        "doc_id", "size", "members", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def _match(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join on the membership array, nulls inside it included."""
    return rows.join(plan.withColumnRenamed("members", "of"), F.col("members").eqNullSafe(F.col("of"))).drop("of")


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix documents that each have one ``source``, weighted 5, 2, 1 in turn over the sources in order."""
    return mix(docs, F.array("source"), lambda i: (5, 2, 1)[i % 3])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of the ``documents`` table the mix takes."""
    mixed = mix_by_source(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
