"""The ledger of payouts to makers: what each order is due, settled after every load.

Lines are only ever appended. When an order changes after it was paid, the next settlement adds the
difference, which may be negative, so an order's lines always sum to what it is due now. Only orders
that loads have changed since the last settlement are looked at, and only their parts of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import ts_literal
from starmart.operators.report import fee
from starmart.plans.deliveries import ORDER_FACT, Delivered, changed_ids
from starmart.plans.parts import KeyedTable
from starmart.plans.report_counts import PRODUCTS
from starmart.plans.store import TableStore

LEDGER = "craftsman_payouts"
LINE = "load_dttm timestamp_ntz, order_id long, craftsman_id long, amount decimal(15,2)"


def payout_ledger(ledger: TableStore) -> DataFrame:
    """All lines of committed settlements, with the run and part they are stored under."""
    runs = ledger.committed_runs()
    if not runs:
        return ledger.spark.createDataFrame([], f"{LINE}, run string, part int")
    return ledger.spark.read.schema(f"{LINE}, run string, part int").parquet(f"{ledger.root}/{LEDGER}").where(F.col("run").isin(runs))


def settle(ledger: TableStore, warehouse: Delivered) -> DataFrame:
    """Append what orders of ``warehouse`` are due beyond what they were paid; returns the whole ledger.

    An order is due its price less the platform's fee once its status is exactly 'done', else nothing.
    A warehouse version is settled once: repeating it, or settling one without changes, pays nothing.
    """
    run_id, store = warehouse.run_id, warehouse.store
    if run_id not in ledger.committed_runs():
        base = ledger.base_run(run_id)
        before = Delivered(store, base or "", store.manifest(base))
        changed = changed_ids(before, warehouse, ORDER_FACT, ["order_status", "product_id"])
        orders = store.read(ORDER_FACT, warehouse.manifest, warehouse.changed_parts(before, ORDER_FACT)).join(changed, "order_id", "left_semi")
        prices = warehouse.table(PRODUCTS).select("product_id", "product_price")
        due = F.when(F.col("order_status") == "done", F.col("product_price") - fee("product_price")).otherwise(0)
        orders = orders.join(prices, "product_id").select("order_id", "craftsman_id", due.alias("due"))
        paid_in = KeyedTable(LEDGER, "", ["order_id"], [], orders.schema)
        orders = orders.withColumn("part", store.part_of(paid_in)).checkpoint()

        parts = [r.part for r in orders.select("part").distinct().collect()]
        paid = payout_ledger(ledger).where(F.col("part").isin(parts)).groupBy("order_id").agg(F.sum("amount").alias("paid"))
        time = store.store.load_time(run_id)
        lines = orders.join(paid, "order_id", "left").select(
            ts_literal(time).alias("load_dttm"),
            "order_id",
            "craftsman_id",
            (F.col("due") - F.coalesce("paid", F.lit(0))).cast("decimal(15,2)").alias("amount"),
            "part",
        )
        lines.where("amount != 0").repartition("part").write.mode("overwrite").partitionBy("part").parquet(ledger.path(LEDGER, run_id))
        ledger.commit(run_id, time)
    return payout_ledger(ledger)
