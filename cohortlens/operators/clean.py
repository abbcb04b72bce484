"""Cleaning: imputation, attribute lookup, flag encoding and date parsing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import encode_flag, strict_date
from ..spec import DEFAULT_SPEC, PanelSpec
from .cohort import Windows


def fill_average_balance(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Missing average balance becomes the midpoint of the first-day and last-day balances."""
    avg, first, last = ("SavingAccount_Balance_Average", "SavingAccount_Balance_FirstDate",
                        "SavingAccount_Balance_LastDate")
    return rows.withColumn(avg, F.coalesce(F.col(avg), (F.col(first) + F.col(last)) / F.lit(2.0)))


def commonest_value(df: DataFrame, column: str) -> object:
    """The most frequent non-null value, ties to the smallest; a single scalar to the driver."""
    row = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(column).alias("v"))).alias("m"))
           .first())
    return None if row is None or row["m"] is None else row["m"]["v"]


def value_at_month(panel: DataFrame, column: str, month: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client with a row at ``month``: the smallest non-null value of ``column`` there."""
    return (panel.filter(F.col(spec.month_col) == F.lit(month))
            .groupBy(spec.id_col).agg(F.min(column).alias("_at_month")))


def region_from_month(feature_rows: DataFrame, panel: DataFrame, month: str,
                      spec: PanelSpec = DEFAULT_SPEC, column: str = "Region") -> DataFrame:
    """Replace ``column`` on every row by the client's value at ``month``.

    A client whose value there is missing gets the commonest value of that
    month; a client with no row at that month gets null.
    """
    fill = commonest_value(panel.filter(F.col(spec.month_col) == F.lit(month)), column)
    lookup = value_at_month(panel, column, month, spec).withColumn(
        "_at_month", F.coalesce(F.col("_at_month"), F.lit(fill)))
    return (feature_rows.drop(column).join(lookup, spec.id_col, "left")
            .withColumnRenamed("_at_month", column))


@dataclass
class CardProductFill:
    rows: DataFrame        # feature rows with the filled product and the rule taken
    rule_counts: DataFrame  # rows per rule
    commonest: object


def lookup_card_product(rows: DataFrame, panel: DataFrame, month: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace the card product on every row by the client's smallest product at ``month``."""
    product = "CreditCard_Product"
    return (rows.drop(product)
            .join(value_at_month(panel, product, month, spec), spec.id_col, "left")
            .withColumnRenamed("_at_month", product))


def card_product_by_rule(commonest: object) -> tuple[Column, Column]:
    """The rule that a row's looked-up product and its card's activity lead to, and the product it gives."""
    active, product = F.col("CreditCard_Active"), F.col("CreditCard_Product")
    rule = (F.when(active == "No", F.lit(1)).when(product.isNotNull(), F.lit(2))
            .when(active == "Yes", F.lit(3)).otherwise(F.lit(4)))
    value = (F.when(rule == 1, F.lit("0")).when(rule == 2, product)
             .when(rule == 3, F.lit(commonest).cast("string")).otherwise(F.lit("0")))
    return rule, value


def card_product_fill(feature_rows: DataFrame, panel: DataFrame, month: str,
                      spec: PanelSpec = DEFAULT_SPEC, commonest: object = None) -> CardProductFill:
    """Card product from ``month``, then the active-card rules in order:

    1. card inactive ("No") -> "0";  2. a known product stays;
    3. card active ("Yes") -> the commonest product;  4. otherwise "0".

    The commonest product is counted over the given rows unless passed in.
    """
    product = "CreditCard_Product"
    looked = lookup_card_product(feature_rows, panel, month, spec)
    if commonest is None:
        commonest = commonest_value(looked, product)
    rule, value = card_product_by_rule(commonest)
    rows = looked.withColumn("rule", rule).withColumn(product, value)
    return CardProductFill(rows, rows.groupBy("rule").count(), commonest)


def encode_flags(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exactly "Yes"/"M" -> 1, "No"/"F" -> 0, anything else -> null, on every flag column."""
    return rows.withColumns({c: encode_flag(c) for c in spec.flags})


@dataclass
class ParsedDates:
    rows: DataFrame
    unparsable: DataFrame  # per column: non-null values that did not parse


def parse_dates(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> ParsedDates:
    cols = {"month_date": spec.month_col, "first_product_date": spec.first_date_col,
            "last_product_date": spec.last_date_col}
    rows = raw.select(F.col(spec.id_col).alias("client_id"), F.col(spec.month_col).alias("month_text"),
                      *[strict_date(src).alias(name) for name, src in cols.items()])
    bad = raw.agg(*[F.count_if(F.col(src).isNotNull() & strict_date(src).isNull()).alias(src)
                    for src in cols.values()])
    unparsable = bad.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols.values()]), F.array(*[F.col(c) for c in cols.values()])))
        .alias("column_name", "unparsable"))
    return ParsedDates(rows, unparsable)


def product_date_features(rows: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Tenure (first to last product date) and recency (last product date to the
    first day after the cutoff month), in days, unclamped."""
    first, last = strict_date(spec.first_date_col), strict_date(spec.last_date_col)
    return rows.withColumns({
        "Days_between_first_and_last_product": F.datediff(last, first).cast("int"),
        "Recency_in_days": F.datediff(F.lit(w.after_cutoff).cast("date"), last).cast("int"),
    })
