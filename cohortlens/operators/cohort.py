"""Time windows, cohort selection and labels.

L is the latest month of the panel. Features come from L-8..L-3, the cutoff
is L-3, L-2 is a gap and the label is read from L-1 and L. The cohort is the
set of clients with a complete history (exactly nine rows in the whole
table, repeats included) that hold neither a package nor a co-branded card
at the cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strict_date
from ..spec import DEFAULT_SPEC, PanelSpec


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + k
    return dt.date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class Windows:
    """Month windows as ``yyyy-MM-dd`` text, matching how the panel stores Month."""

    latest: str
    feature_months: tuple[str, ...]
    cutoff: str
    gap: str
    label_months: tuple[str, ...]

    @property
    def first_label(self) -> str:
        return self.label_months[0]

    @property
    def after_cutoff(self) -> str:
        return _add_months(dt.date.fromisoformat(self.cutoff), 1).isoformat()

    def recent(self, months: int) -> tuple[str, ...]:
        """The latest months, this one last."""
        return tuple(_add_months(dt.date.fromisoformat(self.latest), -k).isoformat() for k in range(months - 1, -1, -1))

    @classmethod
    def from_latest(cls, latest: dt.date, spec: PanelSpec = DEFAULT_SPEC) -> "Windows":
        latest = dt.date(latest.year, latest.month, 1)

        def iso(k: int) -> str:
            return _add_months(latest, -k).isoformat()

        feats = tuple(iso(k) for k in range(spec.feature_first_offset, spec.cutoff_offset - 1, -1))
        gap = tuple(iso(k) for k in range(spec.cutoff_offset - 1, max(spec.label_offsets), -1))
        return cls(latest.isoformat(), feats, iso(spec.cutoff_offset), gap[0] if gap else "",
                   tuple(iso(k) for k in spec.label_offsets))


def latest_month(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> dt.date:
    """The one scalar the windows need, collected to the driver."""
    row = panel.agg(F.max(strict_date(spec.month_col)).alias("L")).first()
    if row is None or row["L"] is None:
        raise ValueError("the panel has no row with a valid Month")
    return row["L"]


def windows_for(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> Windows:
    return Windows.from_latest(latest_month(panel, spec), spec)


def period_windows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per month from L-8 to L with its role, computed from the panel on Spark."""
    last = panel.agg(F.max(strict_date(spec.month_col)).alias("L"))
    first_offset, cut = spec.feature_first_offset, spec.cutoff_offset
    months = last.select(F.explode(F.sequence(F.add_months("L", -first_offset), F.col("L"),
                                              F.expr("interval 1 month"))).alias("month"), "L")
    back = F.round(F.months_between("L", "month")).cast("int")
    label_max = max(spec.label_offsets)
    role = (F.when(back >= cut, F.lit("feature"))
            .when(back > label_max, F.lit("gap"))
            .otherwise(F.lit("label")))
    return months.select("month", role.alias("role"), (back == cut).alias("is_cutoff"))


def complete_history(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clients with exactly ``history_months`` rows in the whole table (repeats count)."""
    return (panel.groupBy(spec.id_col).count()
            .filter(F.col("count") == spec.history_months).select(spec.id_col))


def _eligible_row(w: Windows, spec: PanelSpec):
    cond = F.col(spec.month_col) == F.lit(w.cutoff)
    for flag in spec.eligibility_flags:
        cond = cond & (F.col(flag) == F.lit("No"))
    return cond


def eligible_at_cutoff(panel: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clients with a cutoff row whose eligibility flags are exactly "No"."""
    return panel.filter(_eligible_row(w, spec)).select(spec.id_col).distinct()


def distinct_labels(panel: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return (panel.filter(F.col(spec.month_col).isin(*w.label_months))
            .select(spec.id_col, spec.label_col).distinct())


def client_summary(panel: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client, from one aggregation over the panel: its rows, whether it is eligible
    at the cutoff, its label, and an array of its rows in each feature month.

    The label is 1 if any label-month row says 1, else 0 if any says 0, else null,
    so a client whose two label months disagree is kept once, as positive.
    The aggregation is partial before the shuffle, so a key holding a large
    share of the rows costs one combined row per map task.
    """
    m, y = F.col(spec.month_col), F.col(spec.label_col)
    in_label = m.isin(*w.label_months)
    per_client = panel.groupBy(spec.id_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(_eligible_row(w, spec)), F.lit(False)).alias("eligible"),
        F.max(F.when(in_label & (y == 1), F.lit(1))).alias("_pos"),
        F.max(F.when(in_label & (y == 0), F.lit(1))).alias("_neg"),
        *[F.count_if(m == month).alias(f"_rows_{i}") for i, month in enumerate(w.feature_months)])
    label = F.when(F.col("_pos") == 1, F.lit(1.0)).when(F.col("_neg") == 1, F.lit(0.0)).cast("double")
    return per_client.select(spec.id_col, "rows", "eligible", label.alias(spec.label_col),
                             F.array(*[f"_rows_{i}" for i in range(len(w.feature_months))]).alias("feature_rows"))


def is_member(spec: PanelSpec = DEFAULT_SPEC):
    """Whether a client of the summary belongs to the cohort."""
    return (F.col("rows") == spec.history_months) & F.col("eligible")


def cohort_with_labels(panel: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(id, Target) per cohort client."""
    return client_summary(panel, w, spec).filter(is_member(spec)).select(spec.id_col, spec.label_col)


def crowded_ids(panel: DataFrame, most_rows: int, spec: PanelSpec = DEFAULT_SPEC) -> list[int]:
    """Ids with more than ``most_rows`` rows, such as an account for unmatched records.

    There are at most 1 / ``most_rows`` as many as rows. None of them has a complete history."""
    counts = panel.filter(F.col(spec.id_col).isNotNull()).groupBy(spec.id_col).count()
    return [r[0] for r in counts.filter(F.col("count") > max(most_rows, spec.history_months)).collect()]


def _rows_of_members(rows: DataFrame, cohort: DataFrame, partitions: int | None, spec: PanelSpec) -> DataFrame:
    """With ``partitions``, an inner join with distinct ids: Spark moves a semi join below the exchange of its
    rows, and may then merge the partitions asked for into a few large ones."""
    members = cohort.select(spec.id_col)
    if not partitions:
        return rows.join(members, spec.id_col, "left_semi")
    dealt, members = (table.repartition(partitions, spec.id_col) for table in (rows, members.distinct()))
    return dealt.join(members, spec.id_col).select(*rows.columns)


def restrict_to_cohort(panel: DataFrame, cohort: DataFrame, w: Windows,
                       spec: PanelSpec = DEFAULT_SPEC, partitions: int | None = None) -> DataFrame:
    """Feature-month rows of cohort clients, all columns, repeats kept.

    The month filter is a literal IN list, so it reaches the Parquet scan. With
    ``partitions``, the rows are dealt out by client into so many, and later
    steps per client need no other exchange.
    """
    return _rows_of_members(panel.filter(F.col(spec.month_col).isin(*w.feature_months)), cohort, partitions, spec)


def cutoff_rows(panel: DataFrame, cohort: DataFrame, w: Windows, spec: PanelSpec = DEFAULT_SPEC,
                partitions: int | None = None) -> DataFrame:
    """Cutoff-month rows of cohort clients, repeats kept."""
    return _rows_of_members(panel.filter(F.col(spec.month_col) == F.lit(w.cutoff)), cohort, partitions, spec)


def cohort_changes(old: DataFrame, new: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per client of two cohorts (id, label): whether it entered, left or changed its label, with both labels."""
    y, in_old, in_new = spec.label_col, F.col("_old"), F.col("_new")
    both = old.select(spec.id_col, F.col(y).alias("old_target"), F.lit(True).alias("_old")).join(
        new.select(spec.id_col, F.col(y).alias("new_target"), F.lit(True).alias("_new")), spec.id_col, "full")
    change = (F.when(in_old.isNull(), "entered").when(in_new.isNull(), "left")
              .when(~F.col("old_target").eqNullSafe(F.col("new_target")), "relabelled").otherwise("unchanged"))
    return both.select(spec.id_col, change.alias("change"), "old_target", "new_target")
