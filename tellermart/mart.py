"""The reporting mart: seven tables, at one of four stages of preparation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from enum import IntEnum
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellermart.cleaning import corrections
from tellermart.cleaning.layout import MONTH_COLUMN
from tellermart.functions.dates import month_label
from tellermart.operators.dedup import all_first_loads, first_loads
from tellermart.operators.joins import lookup, prefilter
from tellermart.sources import schemas
from tellermart.sources.files import Folder
from tellermart.sources.parquet import get_parquet_name, read_table
from tellermart.sources.schemas import Table
from tellermart.sources.scratch import materialize
from tellermart.sources.store import TableStore


class Stage(IntEnum):
    """The preparation stage of a mart's tables. Each stage includes the ones before it."""

    LOADED = 0
    DEDUPLICATED = 1
    CORRECTED = 2
    CLEANED = 3


@dataclass(frozen=True, eq=False)
class Mart:
    """The mart's tables as DataFrames. Each table is read and prepared lazily on first access.

    Steps already applied to the stored tables, up to ``stored_stage``, are skipped. The same query
    therefore runs on raw loaded tables and, without any deduplication, on a stored clean mart.
    Each report advances the mart to the stage it needs.
    """

    spark: SparkSession
    readers: Mapping[Table, Callable[[], DataFrame]]
    stored_stage: Stage = Stage.LOADED
    stage: Stage = Stage.LOADED
    run_time: datetime | None = None
    _prepared: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Mart:
        """Open the mart in a folder of ``<table>.parquet`` entries, or in a job's output folder."""
        store = TableStore(spark, location)
        folder = Folder(spark, location)
        readers = {}
        for table in schemas.MART_TABLES:
            if table.name in store.tables:
                readers[table] = cache(partial(store.read, table.name))
            elif folder.has(get_parquet_name(table)):
                readers[table] = cache(partial(read_table, spark, location, table))
        if not readers:
            raise FileNotFoundError(f"no mart tables in {location}")
        stage = Stage[store.marks.get("stage", Stage.LOADED.name)]
        return cls(spark, readers, stage, stage)

    @classmethod
    def of(
        cls, dataframes: Mapping[Table, DataFrame], stage: Stage = Stage.LOADED
    ) -> Mart:
        """Create a mart from DataFrames of any source, such as catalog tables."""
        spark = next(iter(dataframes.values())).sparkSession
        return cls(
            spark,
            {table: partial(dataframes.get, table) for table in dataframes},
            stage,
            stage,
        )

    def as_stored(self) -> Mart:
        """Return the mart at its stored stage, with no further preparation."""
        return replace(self, stage=self.stored_stage)

    def deduplicated(self) -> Mart:
        """Return the mart deduplicated to the first load of each record."""
        return replace(self, stage=max(self.stage, Stage.DEDUPLICATED))

    def corrected(self) -> Mart:
        """Return the deduplicated mart with row-level corrections applied.

        This is a cheaper equivalent of :meth:`cleaned` for queries that don't read credit
        score, income or interest rate.
        """
        return replace(self, stage=max(self.stage, Stage.CORRECTED))

    def cleaned(self, run_time: datetime | None = None) -> Mart:
        """Return the corrected mart with missing values imputed.

        Changed records are stamped with ``run_time``.
        """
        return replace(self, stage=Stage.CLEANED, run_time=run_time)

    def select(
        self,
        table: Table,
        *columns: str,
        where: Column | None = None,
        **derived: Column,
    ) -> DataFrame:
        """Select columns and derived expressions from the records that match ``where``.

        This is equivalent to filtering and projecting ``mart[table]``, but the expressions are
        evaluated before deduplication, so their results are shuffled instead of their inputs.
        """
        projection = {name: F.col(name) for name in columns} | derived
        where = F.lit(True) if where is None else where
        steps = self._pending_steps(table)
        if Stage.DEDUPLICATED not in steps or Stage.CLEANED in steps:
            return self[table].where(where).withColumns(derived).select(*projection)

        df = self.readers[table]()
        if Stage.CORRECTED in steps:
            df = steps[Stage.CORRECTED](df)
        projected = df.select(
            table.key,
            F.col("created_at").alias("_loaded_at"),
            where.alias("_wanted"),
            *(
                F.when(where, projection[name]).alias(name)
                for name in projection
                if name != table.key
            ),
        )
        return (
            first_loads(projected, table.key, "_loaded_at")
            .where("_wanted")
            .select(*projection)
        )

    def whole(self, table: Table) -> DataFrame:
        """Return the rows of ``mart[table]``, optimized for jobs that write the full table.

        Ids are counted eagerly, so that records loaded only once can skip the shuffle.
        """
        steps = self._pending_steps(table)
        if Stage.DEDUPLICATED in steps:
            steps[Stage.DEDUPLICATED] = partial(all_first_loads, key=table.key)
        df = self.readers[table]()
        for step in steps.values():
            df = step(df)
        return df

    def find(self, table: Table, condition: Column) -> DataFrame:
        """Filter by a highly selective condition on columns that preparation doesn't change.

        Only records that match in at least one load are deduplicated.
        """
        df = self[table]
        if Stage.DEDUPLICATED in self._pending_steps(table):
            df = prefilter(df, self.readers[table]().where(condition), table.key)
        return df.where(condition)

    def transactions_of(self, customers: DataFrame) -> DataFrame:
        """Return the transactions for the distinct ``customer_id`` values in ``customers``.

        ``customers`` should be cheap to read. Only transactions that reference one of these
        customers in at least one load are deduplicated.
        """
        table = schemas.TRANSACTIONS
        join_key = "customer_id"
        if Stage.DEDUPLICATED in self._pending_steps(table):
            candidate_ids = prefilter(
                self.readers[table](), customers, join_key
            ).select(table.key)
            candidates = prefilter(self[table], materialize(candidate_ids), table.key)
        else:
            candidates = prefilter(self[table], customers, join_key)
        return lookup(candidates, customers, join_key, how="left_semi").select(
            *candidates.columns
        )

    @property
    def is_stored_by_month(self) -> bool:
        """Whether the stored transactions have the clean mart's month partition column."""
        return MONTH_COLUMN in self.readers[schemas.TRANSACTIONS]().columns

    def dated(
        self, start_date: Column | date, end_date: Column | date | None = None
    ) -> Column:
        """Build an inclusive transaction date filter that allows partition pruning by month."""
        day = F.col("transaction_date")
        month = F.col(MONTH_COLUMN)
        date_filter = day >= start_date
        partition_filter = month >= month_label(F.lit(start_date))
        if end_date is not None:
            date_filter &= day <= end_date
            partition_filter &= month <= month_label(F.lit(end_date))
        return (
            date_filter & partition_filter if self.is_stored_by_month else date_filter
        )

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for table in self.readers:
            self[table].createOrReplaceTempView(table.name)

    def __contains__(self, table: Table) -> bool:
        return table in self.readers

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._prepared:
            df = self.readers[table]()
            for step in self._pending_steps(table).values():
                df = step(df)
            self._prepared[table] = df
        return self._prepared[table]

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def branches(self) -> DataFrame:
        return self[schemas.BRANCHES]

    @property
    def transactions(self) -> DataFrame:
        return self[schemas.TRANSACTIONS]

    @property
    def loans(self) -> DataFrame:
        return self[schemas.LOANS]

    @property
    def cards(self) -> DataFrame:
        return self[schemas.CARDS]

    @property
    def performance(self) -> DataFrame:
        return self[schemas.PERFORMANCE]

    @property
    def flags(self) -> DataFrame:
        return self[schemas.FLAGS]

    def _pending_steps(
        self, table: Table
    ) -> dict[Stage, Callable[[DataFrame], DataFrame]]:
        """Return the ordered transformations from a table's stored stage to the mart's stage."""
        steps = {}
        if table in schemas.RELOADED_TABLES:
            steps[Stage.DEDUPLICATED] = partial(first_loads, key=table.key)
            steps[Stage.CORRECTED] = partial(
                corrections.correct, table, run_time=self.run_time
            )
        if table in corrections.IMPUTED_TABLES:
            steps[Stage.CLEANED] = partial(
                corrections.fill_gaps, table, run_time=self.run_time
            )
        return {
            stage: steps[stage]
            for stage in steps
            if self.stored_stage < stage <= self.stage
        }
