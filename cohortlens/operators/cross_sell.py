"""Take-up of products by clients who hold other ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import encode_flag
from ..spec import DEFAULT_SPEC, PanelSpec


def product_states(panel: DataFrame, products: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client and calendar month with a next one in the panel: arrays ``now`` and ``next`` of 1, 0 or null by product."""
    month = F.trunc(F.col(spec.month_col).cast("date"), "month")
    states = panel.groupBy(spec.id_col, month.alias("month")).agg(F.array(*[F.max(encode_flag(p)) for p in products]).alias("now"))
    by_client = Window.partitionBy(spec.id_col).orderBy("month")
    follow = states.select(spec.id_col, "month", "now", F.lead("now").over(by_client).alias("next"),
                           F.lead("month").over(by_client).alias("_then"))
    return follow.filter(F.col("_then") == F.add_months("month", 1)).drop("_then")


def cross_sell_rates(panel: DataFrame, products: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per ordered pair of products: how often clients who hold one take the other up within a month.

    A chance is a client's month without the offered product whose next month
    is known; it is a take-up if the client has the product then. Each client
    month goes once to every product held and once to the base line, with all
    offered products counted side by side, so that map tasks send at most one
    row per held product.
    """
    n = len(products)
    held = F.filter(F.sequence(F.lit(-1), F.lit(n - 1)), lambda i: (i < 0) | (F.get("now", i) == 1))
    missing = [(F.col("now")[i] == 0) & F.col("next")[i].isNotNull() for i in range(n)]
    counts = product_states(panel, products, spec).select("now", "next", F.explode(held).alias("held")).groupBy("held").agg(
        F.array(*[F.struct(F.count_if(chance).alias("chances"), F.count_if(chance & (F.col("next")[i] == 1)).alias("takeups"))
                  for i, chance in enumerate(missing)]).alias("by_offer"))
    none = F.struct(F.lit(0).cast("bigint").alias("chances"), F.lit(0).cast("bigint").alias("takeups"))
    # At most one row per product from here on.
    rows = panel.sparkSession.range(-1, n, 1, 1).select(F.col("id").cast("int").alias("held")).join(counts, "held", "left").select(
        "held", F.posexplode(F.coalesce("by_offer", F.array_repeat(none, n))).alias("offered", "count"))
    names = F.array(*map(F.lit, products))

    def rate(count):
        return F.when(count["chances"] > 0, F.lit(100.0) * count["takeups"] / count["chances"])

    base = F.max(F.when(F.col("held") < 0, rate(F.col("count")))).over(Window.partitionBy("offered"))
    rated = rows.select("held", "offered", "count.*", rate(F.col("count")).alias("rate"), base.alias("base_rate"))
    return rated.filter((F.col("held") >= 0) & (F.col("held") != F.col("offered"))).select(
        F.get(names, F.col("held")).alias("held"), F.get(names, F.col("offered")).alias("offered"), "chances", "takeups", "rate",
        "base_rate", F.when(F.col("base_rate") > 0, F.col("rate") / F.col("base_rate")).alias("lift"))
