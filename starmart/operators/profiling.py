"""Feed quality checks over the raw source tables and the staged orders.

All are grouping aggregates; exact-repeat detection groups on every column (NULL equal to
NULL). Per-group collections (``collect_set``) are only used where the group's values are
bounded by a small domain: the four source numbers, or one person's email spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import report_period
from starmart.schemas import ORDER_STATUSES, STAGED_COLUMNS
from starmart.sources.feeds import SourceTables, source_row_sets


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_order_state(orders: DataFrame, table_name: str) -> DataFrame:
    """Each order identity's latest state and its number of distinct versions.

    Identity: (order_id, customer_id, order_created_date). The state is the row with the
    greatest ingested_at, ties to the greatest (order_status, order_completion_date), NULL
    lowest. Exact repeats count as one version.
    """
    ident = ["order_id", "customer_id", "order_created_date"]
    versions = orders.distinct()
    return versions.groupBy(*ident).agg(
        F.max(F.struct("ingested_at", "order_status", "order_completion_date")).alias("s"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *ident,
        F.col("s.order_status").alias("order_status"),
        F.col("s.order_completion_date").alias("order_completion_date"),
        F.col("s.ingested_at").alias("ingested_at"),
        "versions",
    )


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct rows (all columns, NULL equal to NULL) and their difference.

    One grouping on all columns (repeats combined map-side), then one global sum.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def cross_feed_overlap(src: SourceTables) -> DataFrame:
    """Order identities delivered by more than one source, with their distinct variants."""
    ident = ["order_id", "order_created_date", "customer_name", "customer_email"]
    rows = source_row_sets(src, with_source=True).select(*STAGED_COLUMNS, "source").distinct()
    per = rows.groupBy(*ident).agg(
        F.array_sort(F.collect_set(F.col("source").cast("int"))).alias("sources"),
        F.count_distinct(F.struct(*STAGED_COLUMNS)).alias("variants"),
    )
    return per.where(F.size("sources") >= 2).select(*ident, "sources", "variants")


def orphan_orders(src: SourceTables) -> DataFrame:
    """Order rows that staging drops because a catalogue entry, maker or customer is missing."""
    oc = src.craft_market_orders_customers
    cat = src.craft_market_masters_products.select("product_id", "craftsman_id").distinct()
    p2 = oc.join(cat, ["product_id", "craftsman_id"], "left_anti").select(
        F.lit("craft_market_orders_customers").alias("table_name"), "order_id", "ingested_at",
        F.lit("catalogue").alias("missing"),
    )
    o3 = src.craft_market_orders
    makers = src.craft_market_craftsmans.select("craftsman_id", F.lit(True).alias("_m"))
    people = src.craft_market_customers.select("customer_id", F.lit(True).alias("_c"))
    j3 = o3.join(makers, "craftsman_id", "left").join(people, "customer_id", "left")
    p3 = j3.where(F.col("_m").isNull() | F.col("_c").isNull()).select(
        F.lit("craft_market_orders").alias("table_name"), "order_id", "ingested_at",
        F.when(F.col("_m").isNull(), F.lit("craftsman")).otherwise(F.lit("customer")).alias("missing"),
    )
    ext = src.external_customers.select("customer_id")
    p4 = src.craft_products_orders.join(ext, "customer_id", "left_anti").select(
        F.lit("craft_products_orders").alias("table_name"), "order_id", "ingested_at",
        F.lit("customer").alias("missing"),
    )
    return _union([p2, p3, p4])


ENTITIES = {
    "craftsman": (["craftsman_name", "craftsman_email"], ["craftsman_address", "craftsman_birthday"]),
    "customer": (["customer_name", "customer_email"], ["customer_address", "customer_birthday"]),
    "product": (["product_name", "product_description", "product_price"], ["product_type"]),
}


def conflicting_attributes(staged: DataFrame) -> DataFrame:
    """Natural keys whose staged rows carry more than one attribute tuple (NULL a value)."""
    parts = []
    for entity, (keys, attrs) in ENTITIES.items():
        keyed = staged.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
        agg = keyed.groupBy(*keys).agg(F.count_distinct(F.struct(*attrs)).alias("variants"))
        key_text = [F.col(k).cast("string") for k in keys]
        if len(key_text) == 2:
            key_text.append(F.lit(None).cast("string"))
        parts.append(
            agg.where(F.col("variants") > 1).select(
                F.lit(entity).alias("entity"),
                key_text[0].alias("key_1"),
                key_text[1].alias("key_2"),
                key_text[2].alias("key_3"),
                "variants",
            )
        )
    return _union(parts)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column, in one pass each."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_d{i}").alias("distinct_values"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        "rows",
        F.col("e.nulls").alias("nulls"),
        F.col("e.distinct_values").alias("distinct_values"),
    )


def status_audit(orders: DataFrame, table_name: str) -> DataFrame:
    """Rows per exact status spelling, flagging those outside the four known statuses."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        "order_status",
        "rows",
        F.coalesce(F.col("order_status").isin(ORDER_STATUSES), F.lit(False)).alias("canonical"),
    )


def late_arrivals(orders: DataFrame, table_name: str, late_days: int = 14) -> DataFrame:
    """How late rows arrive after the event they report, per creation month."""
    event = F.when(
        F.col("order_completion_date").isNotNull()
        & (F.col("order_completion_date") > F.col("order_created_date")),
        F.col("order_completion_date"),
    ).otherwise(F.col("order_created_date"))
    lag = F.datediff(F.to_date(F.col("ingested_at")), event)
    return (
        orders.select(report_period().alias("report_period"), lag.alias("lag"))
        .groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_days).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .select(F.lit(table_name).alias("table_name"), "report_period", "rows", "late_rows", "max_lag_days")
    )


def normalize_email(c) -> F.Column:
    """White space trimmed at both ends (Unicode white space), then lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def email_spelling_variants(staged: DataFrame) -> DataFrame:
    """People whose email arrives in several spellings differing only in case or padding."""
    parts = []
    for entity in ("craftsman", "customer"):
        name, email = f"{entity}_name", f"{entity}_email"
        spellings = (
            staged.where(F.col(email).isNotNull())
            .select(F.col(name).alias("name"), F.col(email).alias("email"))
            .distinct()
            .withColumn("normalized_email", normalize_email("email"))
        )
        grouped = spellings.groupBy("name", "normalized_email").agg(
            F.array_sort(F.collect_list("email")).alias("spellings")
        )
        parts.append(
            grouped.where(F.size("spellings") > 1).select(
                F.lit(entity).alias("entity"),
                "name",
                "normalized_email",
                "spellings",
                F.size("spellings").cast("long").alias("spelling_count"),
            )
        )
    return _union(parts)
