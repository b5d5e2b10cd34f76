"""Graph algorithms over order links, as iterated DataFrame joins and aggregations.

Graphs here are bipartite edge lists (customer-maker, record-key). No algorithm builds pairs of
nodes that share a neighbour: a customer linked to a third of all makers would make such pairs
quadratic. Every iteration is a few joins on the edge list and grouped minimums or sums, so
work per iteration grows linearly with edges, and the hot node's edges are spread over tasks
by the skew-join handling of adaptive execution. Lineage is cut with ``checkpoint()`` each
iteration, in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.context import written_once

#: Edge lists up to this length (16 MB) are worked on in one task, which saves all shuffles of a round.
IN_ONE_TASK = 1_000_000


def _in_one_task(edges: DataFrame) -> DataFrame:
    """``edges`` as one partition of known size.

    Spark joins single partitions without a shuffle only where it expects them to be small. It overrates
    what comes out of joins, checkpointed or not, but knows the size of files.
    """
    return written_once(edges.coalesce(1), "edges").coalesce(1)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)`` edges of orderable nodes.

    Returns ``node`` and ``label``, the smallest node of its component, for every node of an edge.
    Each round points every node's larger neighbours, then its smaller ones, at the smallest node
    it knows, which shortens chains by halves: rounds grow with the logarithm of the longest
    chain. It stops when a round changes no edge, so no limit on rounds is needed.
    """
    loops = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("b").alias("label"))
    edges = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(state).first()[0]

    def ends(*pairs: tuple[str, str]) -> F.Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))

    while before[0]:
        few = before[0] <= IN_ONE_TASK
        if few:
            edges = _in_one_task(edges)
        both = edges.select(ends(("a", "b"), ("b", "a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where(F.col("b") > F.col("a")).join(lowest, "a")
        edges = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        if few:
            edges = _in_one_task(edges)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").select(ends(("b", "low"), ("a", "low")))
        edges = smaller.where(F.col("a") != F.col("b")).distinct().checkpoint()
        after = edges.agg(state).first()[0]
        if after == before:
            break
        before = after
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label"))
    return labels.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("label").alias("label"))


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as ``(node, link)`` edges.

    Returns one row per node: ``node`` and ``label``, the smallest ``node`` of its component. All
    nodes of a link are tied to the link's smallest node, never to each other.
    """
    edges = edges.select("node", "link").distinct()
    lowest = edges.groupBy("link").agg(F.min("node").alias("b"))
    return components(edges.join(lowest, "link").select(F.col("node").alias("a"), "b"))


def customer_craftsman_components(lines: DataFrame) -> DataFrame:
    """Connected groups of customers and makers linked by orders: per customer, the smallest
    customer id of its group and the group's numbers of customers and makers."""
    edges = lines.select(F.col("customer_id").alias("node"), F.col("craftsman_id").alias("link"))
    labels = bipartite_components(edges)
    customers = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_customers"))
    makers = (
        edges.join(labels, "node")
        .groupBy("link")
        .agg(F.min("label").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("component_craftsmen"))
    )
    return labels.join(customers, "label").join(makers, "label").select(
        F.col("node").alias("customer_id"),
        F.col("label").alias("component"),
        "component_customers",
        "component_craftsmen",
    )


def craftsman_pagerank(lines: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank of makers over the maker -> customer -> maker walk.

    A step from maker a goes to one of its customers c with probability n(a,c)/n(a), then to a
    maker b of c with probability n(c,b)/n(c). Each iteration moves rank over both halves as
    joins on the weighted edge list instead of materialising the maker-maker matrix.
    """
    pairs = lines.groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # Totals per node come from grouped sums joined back, not from windows, so a customer with
    # a large share of all pairs is never one task's partition.
    maker_total = pairs.groupBy("craftsman_id").agg(F.sum("n").alias("n_maker"))
    customer_total = pairs.groupBy("customer_id").agg(F.sum("n").alias("n_customer"))
    edges = (
        pairs.join(maker_total, "craftsman_id")
        .join(customer_total, "customer_id")
        .select(
            "craftsman_id",
            "customer_id",
            (F.col("n") / F.col("n_maker")).alias("to_customer"),
            (F.col("n") / F.col("n_customer")).alias("to_craftsman"),
        )
        .checkpoint()
    )
    makers = edges.select("craftsman_id").distinct().checkpoint()
    n = makers.count()
    rank = makers.select("craftsman_id", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(iterations):
        at_customer = (
            edges.join(rank, "craftsman_id")
            .groupBy("customer_id")
            .agg(F.sum(F.col("rank") * F.col("to_customer")).alias("mass"))
        )
        arrived = (
            edges.join(at_customer, "customer_id")
            .groupBy("craftsman_id")
            .agg(F.sum(F.col("mass") * F.col("to_craftsman")).alias("mass"))
        )
        rank = (
            makers.join(arrived, "craftsman_id", "left")
            .select(
                "craftsman_id",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("mass", F.lit(0.0))).alias("rank"),
            )
            .checkpoint()
        )
    return rank


BIRTHDAY_PLACEHOLDER = "1900-01-01"


def customer_identity_resolution(staged: DataFrame) -> DataFrame:
    """Cluster customer records (name, email) that belong to one person.

    Records link when their emails match after trimming surrounding white space and
    lower-casing, or when their names match exactly and both carry the same real birthday on
    some staged row. Clusters are connected components; each is named by its smallest
    (name, email) record in binary order.
    """
    rows = staged.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull())
    record = F.struct(F.col("customer_name").alias("name"), F.col("customer_email").alias("email"))
    email_key = F.lower(F.regexp_replace("customer_email", r"(?U)^\s+|\s+$", ""))

    def link(kind: str, key, day) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), day.alias("day"))

    by_email = rows.select(record.alias("node"), link("email", email_key, F.lit(None).cast("date")).alias("link"))
    real_birthday = F.col("customer_birthday").isNotNull() & (
        F.col("customer_birthday") != F.lit(BIRTHDAY_PLACEHOLDER).cast("date")
    )
    by_birthday = rows.where(real_birthday).select(
        record.alias("node"), link("name_birthday", F.col("customer_name"), F.col("customer_birthday")).alias("link")
    )
    labels = bipartite_components(by_email.unionByName(by_birthday))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node.name").alias("customer_name"),
        F.col("node.email").alias("customer_email"),
        F.col("label.name").alias("cluster_name"),
        F.col("label.email").alias("cluster_email"),
        "cluster_size",
    )
