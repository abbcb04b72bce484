"""Row-level monthly features.

Each feature is a named Spark expression over the raw monthly columns. The
93 of them are applied in two projections (totals first, then everything
that divides by a total), never with a loop of ``withColumn``.

Shares follow one rule: ``(100 x part) / whole`` with a zero whole read as 1,
so 5 over 0 is 500 and 0 over 0 is 0; nothing is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import encode_flag, pct, safe_ratio, sum_or_null
from ..spec import (CARD_LIMIT_SHARES, CARD_PAYMENT_CHANNELS, CARD_PAYMENT_DIGITAL, CARD_PAYMENT_IN_PERSON,
                    CARD_SPENDING_SHARES, COMMON_PRODUCTS, DEFAULT_SPEC, MOST_COMMON_PRODUCTS,
                    NON_PRODUCT_FLAGS, OPERATION_CHANNELS, OPERATION_DIGITAL, OPERATION_IN_PERSON,
                    SA_CREDIT_KINDS, SA_KINDS, PanelSpec)

SA = "SavingAccount"
OPS = "Operations"
CCP = "CreditCard_Payment"


def channel_total_columns() -> dict[str, Column]:
    """Channel-group sums of operations and card payments; a null term nulls the sum."""
    return {
        f"{OPS}_total": sum_or_null([f"{OPS}_{c}" for c in OPERATION_CHANNELS]),
        f"{OPS}_digitales": sum_or_null([f"{OPS}_{c}" for c in OPERATION_DIGITAL]),
        f"{OPS}_in_person": sum_or_null([f"{OPS}_{c}" for c in OPERATION_IN_PERSON]),
        f"{CCP}_total": sum_or_null([f"{CCP}_{c}" for c in CARD_PAYMENT_CHANNELS]),
        f"{CCP}_digitales": sum_or_null([f"{CCP}_{c}" for c in CARD_PAYMENT_DIGITAL]),
        f"{CCP}_in_person": sum_or_null([f"{CCP}_{c}" for c in CARD_PAYMENT_IN_PERSON]),
    }


def balance_change_columns() -> dict[str, Column]:
    last, first = F.col(f"{SA}_Balance_LastDate"), F.col(f"{SA}_Balance_FirstDate")
    return {
        f"{SA}_Balance_last_minus_first_date": last - first,
        # A plain ratio of last to first, in percent (100 means no change).
        f"{SA}_Balance_last_minus_first_date_porc": pct(last, first),
    }


def day_ratio_columns() -> dict[str, Column]:
    """Transactions per active day. The first one divides credit transactions by
    days of use, as the source defines it."""
    return {
        f"{SA}_Transactions_Transactions_DAYS_prom": safe_ratio(f"{SA}_Credits_Transactions", f"{SA}_Days_with_use"),
        f"{SA}_Credits_Transactions_DAYS_prom": safe_ratio(f"{SA}_Credits_Transactions", f"{SA}_Days_with_Credits"),
        f"{SA}_Debits_Transactions_DAYS_prom": safe_ratio(f"{SA}_Debits_Transactions", f"{SA}_Days_with_Debits"),
    }


def _side(kind: str) -> tuple[str, str]:
    return ("CR", "Credits") if kind in SA_CREDIT_KINDS else ("DE", "Debits")


def savings_share_columns() -> dict[str, Column]:
    tx_all = f"{SA}_Transactions_Transactions"
    out: dict[str, Column] = {
        f"{SA}_Days_with_Debits_porc": pct(f"{SA}_Days_with_Debits", f"{SA}_Days_with_use"),
        f"{SA}_Days_with_Credits_porc": pct(f"{SA}_Days_with_Credits", f"{SA}_Days_with_use"),
        f"{SA}_Credits_Transactions_porc": pct(f"{SA}_Credits_Transactions", tx_all),
        f"{SA}_Debits_Transactions_porc": pct(f"{SA}_Debits_Transactions", tx_all),
    }
    return out


def savings_kind_share_columns() -> dict[str, Column]:
    tx_all, amount_all = f"{SA}_Transactions_Transactions", f"{SA}_Total_Amount"
    out: dict[str, Column] = {}
    for kind in SA_KINDS:
        out[f"{SA}_{kind}_Transactions_porc"] = pct(f"{SA}_{kind}_Transactions", tx_all)
    for kind in SA_KINDS:
        tag, side = _side(kind)
        out[f"{SA}_{kind}_Transactions_{tag}_porc"] = pct(f"{SA}_{kind}_Transactions", f"{SA}_{side}_Transactions")
    out[f"{SA}_Credits_Amounts_porc"] = pct(f"{SA}_Credits_Amounts", amount_all)
    out[f"{SA}_Debits_Amounts_porc"] = pct(f"{SA}_Debits_Amounts", amount_all)
    for kind in SA_KINDS:
        out[f"{SA}_{kind}_Amount_porc"] = pct(f"{SA}_{kind}_Amount", amount_all)
    for kind in SA_KINDS:
        tag, side = _side(kind)
        out[f"{SA}_{kind}_Amount_{tag}_porc"] = pct(f"{SA}_{kind}_Amount", f"{SA}_{side}_Amounts")
    return out


def _channel_shares(prefix: str, channels: list[str], digital: list[str]) -> dict[str, Column]:
    total, dig, pers = f"{prefix}_total", f"{prefix}_digitales", f"{prefix}_in_person"
    out: dict[str, Column] = {f"{dig}_porc": pct(dig, total), f"{pers}_porc": pct(pers, total)}
    for c in channels:
        out[f"{prefix}_{c}_porc"] = pct(f"{prefix}_{c}", total)
    for c in channels:
        tag, group = ("D", dig) if c in digital else ("P", pers)
        out[f"{prefix}_{c}_{tag}_porc"] = pct(f"{prefix}_{c}", group)
    return out


def operation_share_columns() -> dict[str, Column]:
    """Needs the channel totals as columns."""
    return _channel_shares(OPS, OPERATION_CHANNELS, OPERATION_DIGITAL)


def card_payment_share_columns() -> dict[str, Column]:
    return _channel_shares(CCP, CARD_PAYMENT_CHANNELS, CARD_PAYMENT_DIGITAL)


def card_money_share_columns() -> dict[str, Column]:
    out: dict[str, Column] = {}
    for m in CARD_LIMIT_SHARES:
        out[f"CreditCard_{m}_limit_porc"] = pct(f"CreditCard_{m}", "CreditCard_Total_Limit")
    for m in CARD_SPENDING_SHARES:
        out[f"CreditCard_{m}_SP_porc"] = pct(f"CreditCard_{m}", "CreditCard_Total_Spending")
    return out


def product_count_columns(spec: PanelSpec = DEFAULT_SPEC, encoded: bool = False) -> dict[str, Column]:
    """Counts of active products; flags are encoded here unless already encoded."""
    def flag(c: str) -> Column:
        return F.col(c) if encoded else encode_flag(c)
    products = [c for c in spec.flags if c not in NON_PRODUCT_FLAGS]
    return {
        "Quantity_Active_Products": sum_or_null([flag(c) for c in products]).cast("int"),
        "Quantity_Common_Active_Product": sum_or_null([flag(c) for c in COMMON_PRODUCTS]).cast("int"),
        "Cantidad_Productos_Mas_Comunes_Activos": sum_or_null([flag(c) for c in MOST_COMMON_PRODUCTS]).cast("int"),
    }


def share_feature_columns() -> dict[str, Column]:
    """The 80 percentage features, in feature order; they need the channel totals."""
    out: dict[str, Column] = {}
    out[f"{SA}_Balance_last_minus_first_date_porc"] = balance_change_columns()[
        f"{SA}_Balance_last_minus_first_date_porc"]
    out.update(savings_share_columns())
    out.update(savings_kind_share_columns())
    out.update(operation_share_columns())
    out.update(card_payment_share_columns())
    out.update(card_money_share_columns())
    return out


def second_stage_columns(spec: PanelSpec = DEFAULT_SPEC, encoded: bool = False) -> dict[str, Column]:
    """The 87 features computed after the totals, in feature order."""
    out: dict[str, Column] = {}
    out.update(balance_change_columns())
    out.update(savings_share_columns())
    out.update(day_ratio_columns())
    out.update(savings_kind_share_columns())
    out.update(operation_share_columns())
    out.update(card_payment_share_columns())
    out.update(card_money_share_columns())
    out.update(product_count_columns(spec, encoded))
    return out


def with_channel_totals(rows: DataFrame) -> DataFrame:
    return rows.withColumns(channel_total_columns())


def with_monthly_features(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, encoded: bool = False) -> DataFrame:
    """All 93 monthly features appended to the rows, in feature order."""
    return rows.withColumns(channel_total_columns()).withColumns(second_stage_columns(spec, encoded))


def monthly_feature_names(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    return list(channel_total_columns()) + list(second_stage_columns(spec))
