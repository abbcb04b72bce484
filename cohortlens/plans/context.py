"""Shared inputs of the panel jobs, built lazily once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, cohort
from ..session import table_path
from ..sources.panel import read_panel, panel_rows, read_table
from ..spec import DEFAULT_SPEC, PanelSpec


#: Panel rows whose statistics one task works out; a client's measures take far more memory than its rows.
ROWS_OF_A_TASK = 50_000
#: A client with more panel rows than this is left out before rows are dealt out by client, as all of them would meet in one task.
ROWS_OF_A_CLIENT = 10_000


class PanelContext:
    """The panel of one input folder and what every cohort job derives from it.

    Only ``windows``, ``panel_size`` and ``settled_panel`` run a job when first used
    (they collect a scalar or a few ids); everything else is a lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT_SPEC):
        self.spark = spark
        self.base_dir = base_dir
        self.spec = spec

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.base_dir, name), table=name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_panel(self.spark, table_path(self.base_dir, "client_months"), self.spec)

    @cached_property
    def panel(self) -> DataFrame:
        return panel_rows(self.raw, self.spec)

    @cached_property
    def client_partitions(self) -> int:
        """Partitions for work on whole clients: their number grows with the panel, so that what one task holds does not."""
        return max(self.spark.sparkContext.defaultParallelism, 1 + self.panel_size // ROWS_OF_A_TASK)

    @cached_property
    def panel_size(self) -> int:
        return self.raw.count()

    @cached_property
    def settled_panel(self) -> DataFrame:
        """The panel without clients that have far too many rows to be in the cohort."""
        crowded = cohort.crowded_ids(self.panel, ROWS_OF_A_CLIENT, self.spec) if self.panel_size > ROWS_OF_A_CLIENT else []
        return self.panel.filter(~F.col(self.spec.id_col).isin(crowded)) if crowded else self.panel

    @cached_property
    def windows(self) -> cohort.Windows:
        return cohort.windows_for(self.panel, self.spec)

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.cohort_with_labels(self.panel, self.windows, self.spec)

    @cached_property
    def feature_rows(self) -> DataFrame:
        return cohort.restrict_to_cohort(self.settled_panel, self.cohort, self.windows, self.spec, self.client_partitions)

    @cached_property
    def cutoff_rows(self) -> DataFrame:
        return cohort.cutoff_rows(self.settled_panel, self.cohort, self.windows, self.spec, self.client_partitions)

    def with_region(self, rows: DataFrame) -> DataFrame:
        return clean.region_from_month(rows, self.panel, self.windows.first_label, self.spec)

    def card_fill(self, rows: DataFrame) -> clean.CardProductFill:
        """Card product rules; the commonest product is taken over the cohort feature rows."""
        month = self.windows.first_label
        if rows is not self.feature_rows and "commonest_product" not in self.__dict__:
            self.commonest_product = clean.card_product_fill(self.feature_rows, self.panel, month, self.spec).commonest
        commonest = None if rows is self.feature_rows else self.commonest_product
        fill = clean.card_product_fill(rows, self.panel, month, self.spec, commonest)
        self.commonest_product = fill.commonest
        return fill
