"""Column roles of the monthly client panel.

The panel is one row per client and month. Every job in the package reads
column names from here rather than hard-coding them, so a panel with other
names only needs another ``PanelSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Savings-account transaction kinds: credit kinds first, then debit kinds,
# in the order the extract stores them.
SA_CREDIT_KINDS = ["Salary_Payment", "Transfer_In"]
SA_DEBIT_KINDS = ["ATM_Extraction", "Service_Payment", "CreditCard_Payment", "Transfer_Out", "DebitCard_Spend"]
SA_KINDS = SA_CREDIT_KINDS + SA_DEBIT_KINDS

# Operation channels in table order, and the digital / in-person groups.
OPERATION_CHANNELS = ["Bank", "Terminal", "HomeBanking", "Mobile", "Ivr", "Telemarketer", "ATM"]
OPERATION_DIGITAL = ["HomeBanking", "Mobile", "Ivr", "Telemarketer"]
OPERATION_IN_PERSON = ["Bank", "Terminal", "ATM"]

# Credit-card payment channels in table order, and their groups.
CARD_PAYMENT_CHANNELS = ["Aut_Debit", "External", "Cash", "Web", "ATM", "TAS"]
CARD_PAYMENT_DIGITAL = ["Aut_Debit", "Web"]
CARD_PAYMENT_IN_PERSON = ["External", "Cash", "ATM", "TAS"]

# Credit-card money columns (suffixes after "CreditCard_") in table order.
CARD_MONEY = [
    "Balance_ARG", "Balance_DOLLAR", "Total_Limit", "Total_Spending", "Revolving",
    "Spending_1_Installment", "Spending_Installments", "Spending_CrossBoarder", "Spending_Aut_Debits",
]
# Card measures expressed as a share of the limit, and as a share of total spending.
CARD_LIMIT_SHARES = [
    "Balance_ARG", "Balance_DOLLAR", "Total_Spending", "Spending_1_Installment",
    "Spending_Installments", "Spending_CrossBoarder", "Spending_Aut_Debits", "Revolving",
]
CARD_SPENDING_SHARES = [
    "Balance_ARG", "Balance_DOLLAR", "Spending_1_Installment", "Spending_Installments",
    "Spending_CrossBoarder", "Spending_Aut_Debits", "Revolving",
]

# The twenty Yes/No (and M/F) flag columns, in table order.
FLAG_COLUMNS = [
    "CreditCard_Premium", "CreditCard_Active", "CreditCard_CoBranding", "Loan_Active", "Mortgage_Active",
    "SavingAccount_Active_ARG_Salary", "SavingAccount_Active_ARG", "SavingAccount_Active_DOLLAR",
    "DebitCard_Active", "Investment_Active", "Package_Active", "Insurance_Life", "Insurance_Home",
    "Insurance_Accidents", "Insurance_Mobile", "Insurance_ATM", "Insurance_Unemployment", "Sex", "Mobile", "Email",
]
# Flag text and its code; anything else (other case, spaces, null) encodes to null.
FLAG_TRUE_VALUES = ["Yes", "M"]
FLAG_FALSE_VALUES = ["No", "F"]

# Flags that do not count as active products.
NON_PRODUCT_FLAGS = ["CreditCard_CoBranding", "Package_Active", "Sex", "Mobile", "Email"]
# The most common products, with and without the dollar account.
COMMON_PRODUCTS = ["CreditCard_Active", "SavingAccount_Active_ARG", "SavingAccount_Active_DOLLAR", "DebitCard_Active"]
MOST_COMMON_PRODUCTS = ["CreditCard_Active", "SavingAccount_Active_ARG", "DebitCard_Active"]

CATEGORY_COLUMNS = ["Client_Age_grp", "Region", "CreditCard_Product"]


def _panel_schema() -> list[tuple[str, str]]:
    cols: list[tuple[str, str]] = [
        ("client_id", "bigint"), ("Month", "string"), ("Target", "double"),
        ("First_product_dt", "string"), ("Last_product_dt", "string"),
        ("Client_Age_grp", "string"), ("Region", "string"),
    ]
    cols += [(c, "string") for c in FLAG_COLUMNS]
    cols += [("CreditCard_Product", "string")]
    cols += [(f"SavingAccount_Balance_{s}", "double") for s in ("FirstDate", "LastDate", "Average")]
    cols += [(f"SavingAccount_Days_with_{s}", "bigint") for s in ("use", "Credits", "Debits")]
    for kind in SA_KINDS:
        cols += [(f"SavingAccount_{kind}_Transactions", "bigint"), (f"SavingAccount_{kind}_Amount", "double")]
    cols += [(f"SavingAccount_{s}_Transactions", "bigint") for s in ("Transactions", "Credits", "Debits")]
    cols += [("SavingAccount_Total_Amount", "double"), ("SavingAccount_Credits_Amounts", "double"),
             ("SavingAccount_Debits_Amounts", "double")]
    cols += [(f"Operations_{c}", "bigint") for c in OPERATION_CHANNELS]
    cols += [(f"CreditCard_Payment_{c}", "bigint") for c in CARD_PAYMENT_CHANNELS]
    cols += [(f"CreditCard_{c}", "double") for c in CARD_MONEY]
    cols += [("Investment_Numbers", "bigint"), ("loaded_at", "timestamp")]
    return cols


@dataclass(frozen=True)
class PanelSpec:
    """Declared schema and column roles of a monthly entity panel."""

    id_col: str = "client_id"
    month_col: str = "Month"
    label_col: str = "Target"
    loaded_col: str = "loaded_at"
    first_date_col: str = "First_product_dt"
    last_date_col: str = "Last_product_dt"
    schema: tuple[tuple[str, str], ...] = field(default_factory=lambda: tuple(_panel_schema()))
    flags: tuple[str, ...] = tuple(FLAG_COLUMNS)
    categories: tuple[str, ...] = tuple(CATEGORY_COLUMNS)
    # Months of history a complete client has, and the window layout relative
    # to the latest month L: features L-8..L-3, cutoff L-3, gap L-2, labels L-1..L.
    history_months: int = 9
    feature_first_offset: int = 8
    cutoff_offset: int = 3
    label_offsets: tuple[int, ...] = (1, 0)
    # Eligibility at the cutoff: these flags must read exactly "No".
    eligibility_flags: tuple[str, ...] = ("Package_Active", "CreditCard_CoBranding")
    # The limit is a double but is not treated as money by the aggregates.
    non_monetary_doubles: tuple[str, ...] = ("CreditCard_Total_Limit",)

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.schema]

    def type_of(self, name: str) -> str:
        return dict(self.schema)[name]

    def columns_of_type(self, *types: str) -> list[str]:
        return [c for c, t in self.schema if t in types]

    @property
    def double_columns(self) -> list[str]:
        return self.columns_of_type("double")

    @property
    def measures(self) -> list[str]:
        """Numeric columns other than the id and the label, in table order."""
        return [c for c in self.columns_of_type("bigint", "double") if c not in (self.id_col, self.label_col)]

    @property
    def monetary_measures(self) -> list[str]:
        return [c for c in self.measures if self.type_of(c) == "double" and c not in self.non_monetary_doubles]


DEFAULT_SPEC = PanelSpec()

# Money measures of the analytical base table, in the order their statistics
# take in it (the raw money columns, the monthly balance change, the card money
# other than the limit). The order decides which correlated feature survives.
ABT_MONETARY = [
    "SavingAccount_Balance_FirstDate", "SavingAccount_Balance_LastDate", "SavingAccount_Balance_Average",
    "SavingAccount_Salary_Payment_Amount", "SavingAccount_Transfer_In_Amount", "SavingAccount_ATM_Extraction_Amount",
    "SavingAccount_Service_Payment_Amount", "SavingAccount_CreditCard_Payment_Amount",
    "SavingAccount_Transfer_Out_Amount", "SavingAccount_DebitCard_Spend_Amount", "SavingAccount_Total_Amount",
    "SavingAccount_Credits_Amounts", "SavingAccount_Debits_Amounts",
    "SavingAccount_Balance_last_minus_first_date",
    "CreditCard_Balance_ARG", "CreditCard_Balance_DOLLAR", "CreditCard_Total_Spending",
    "CreditCard_Spending_1_Installment", "CreditCard_Spending_Installments", "CreditCard_Spending_CrossBoarder",
    "CreditCard_Spending_Aut_Debits", "CreditCard_Revolving",
]

# Range rules of the raw panel: money that must not be negative, day counts
# that cannot exceed a month.
PANEL_RANGE_RULES = [
    ("SavingAccount_Balance_Average", "lt", 0.0),
    ("CreditCard_Balance_ARG", "lt", 0.0),
    ("CreditCard_Balance_DOLLAR", "lt", 0.0),
    ("CreditCard_Total_Spending", "lt", 0.0),
    ("CreditCard_Spending_1_Installment", "lt", 0.0),
    ("CreditCard_Spending_Aut_Debits", "lt", 0.0),
    ("CreditCard_Revolving", "lt", 0.0),
    ("SavingAccount_Days_with_use", "gt", 31.0),
    ("SavingAccount_Days_with_Debits", "gt", 31.0),
]
