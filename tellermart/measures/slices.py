"""Aggregate a table's totals, applying slicers through the star schema's relationships."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.cleaning.layout import MONTH_COLUMN
from tellermart.mart import Mart
from tellermart.measures import calendar
from tellermart.measures.calendar import CALENDAR, Period, DateRange
from tellermart.measures.model import (
    ATTRIBUTES,
    CALENDAR_DATE_ATTRIBUTES,
    FOREIGN_KEYS,
    Attribute,
    Slicers,
    passes_slicers,
)
from tellermart.measures.totals import IMPUTED_TOTALS, Total
from tellermart.operators.joins import lookup, sparse_lookup
from tellermart.sources.schemas import FLAGS, TRANSACTIONS, Table


@dataclass(frozen=True)
class Slice:
    """A view of a mart defined by slicers and grouping attributes.

    ``ready`` holds precomputed DataFrames that override the mart's tables.
    """

    mart: Mart
    by: Sequence[str]
    slicers: Slicers
    calendar_span: DateRange | None = None
    dates_on_calendar: bool = False
    ready: Mapping[Table, DataFrame] = field(default_factory=dict)

    def totals_of(self, table: Table, totals: Sequence[Total]) -> DataFrame:
        """Aggregate a table's totals by the grouping attributes related to it.

        Rows are pre-aggregated by customer or branch before those dimensions are joined.
        """
        keys = FOREIGN_KEYS.get(table, {})
        shifted = any(total.period is not Period.CURRENT for total in totals)
        required_dims = [
            dim for dim in keys if self._uses(dim) or (shifted and dim is CALENDAR)
        ]
        dimensions = [dim for dim in required_dims if dim is not CALENDAR]
        total_cols = [total.name for total in totals]

        df = self._contributions(
            table, totals, {dim: keys[dim] for dim in required_dims}
        )
        if CALENDAR in required_dims and not shifted:
            date_key = _join_key(CALENDAR)
            calendar_df = self._small(self._members(CALENDAR))
            df = df.join(calendar_df, date_key, self._join_type(CALENDAR)).drop(
                date_key
            )
        agg_df = sum_by(
            df, [name for name in df.columns if name not in total_cols], total_cols
        )
        for dimension in dimensions:
            # A customer may appear at every branch, so totals grouped by both can still be skewed.
            join = partial(lookup, agg_df) if len(dimensions) > 1 else agg_df.join
            dim_df = self._members(dimension)
            agg_df = join(dim_df, _join_key(dimension), how=self._join_type(dimension))

        if shifted:
            return self._over_periods(
                self._regroup(agg_df, total_cols, _join_key(CALENDAR)), totals
            )
        return self._regroup(agg_df, total_cols)

    def values_of(self, table: Table) -> DataFrame:
        """Return distinct combinations of the table's ``by`` attributes that match its slicers."""
        return self._select(table, {}).distinct()

    def belonging_to(self, table: Table, names: Iterable[str]) -> list[str]:
        """Return the attribute names that belong to ``table``."""
        return [name for name in names if self.attributes[name].table is table]

    @cached_property
    def attributes(self) -> Mapping[str, Attribute]:
        """Attribute definitions for this slice, keyed by name."""
        return (
            ATTRIBUTES | CALENDAR_DATE_ATTRIBUTES
            if self.dates_on_calendar
            else ATTRIBUTES
        )

    @cached_property
    def _spans(self) -> list[DateRange]:
        if self.calendar_span:
            return [self.calendar_span]
        txns_df = self.mart.as_stored().transactions
        if not self.mart.is_stored_by_month:
            return calendar.get_year_ranges(txns_df.select(F.year("transaction_date")))
        # Derive the years from partition values to avoid reading any data columns.
        months_df = txns_df.select(MONTH_COLUMN).distinct()
        return calendar.get_year_ranges(
            months_df.select(F.year(F.to_date(MONTH_COLUMN)))
        )

    def _small(self, days: DataFrame) -> DataFrame:
        day_count = sum((end - start).days + 1 for start, end in self._spans)
        return F.broadcast(days) if day_count <= calendar.MAX_BROADCAST_DAYS else days

    def _within_reach(self, totals: Sequence[Total]) -> Column:
        """Build a date filter for partition pruning from the slicers and the totals' periods."""
        date_view = replace(self, by=(), dates_on_calendar=True)
        if self.calendar_span or not (
            date_view._uses(CALENDAR) and self.mart.is_stored_by_month
        ):
            return F.lit(True)
        date_key = _join_key(CALENDAR)
        calendar_df = (self if self.dates_on_calendar else date_view)._members(CALENDAR)
        days = calendar.expand_period_days(
            calendar_df, date_key, {Period.CURRENT, *(x.period for x in totals)}
        )
        start, end = days.agg(F.min(date_key), F.max(date_key)).first()
        return self.mart.dated(start, end) if start else F.lit(False)

    def _contributions(
        self, table: Table, totals: Sequence[Total], foreign_keys: Mapping[Table, str]
    ) -> DataFrame:
        """Select attributes, join keys and values to sum for rows matching the table's slicers."""
        table_cols = {total.name: total.contribution() for total in totals}
        txn_cols = {}
        for dim, column in foreign_keys.items():
            (table_cols if column in table.columns else txn_cols)[_join_key(dim)] = (
                F.col(column)
            )
        if table is TRANSACTIONS:
            return self._select(table, table_cols, where=self._within_reach(totals))
        if table is not FLAGS or not (txn_cols or self._uses(TRANSACTIONS)):
            return self._select(
                table, table_cols, filled=not IMPUTED_TOTALS.isdisjoint(totals)
            )

        key = TRANSACTIONS.key
        flags_df = self._select(FLAGS, {key: F.col(key)} | table_cols)
        date_filter = self._within_reach(totals)
        txns_df = self._select(
            TRANSACTIONS, {key: F.col(key)} | txn_cols, where=date_filter
        )
        return sparse_lookup(
            flags_df, txns_df, key, self._join_type(TRANSACTIONS)
        ).drop(key)

    def _over_periods(self, daily_df: DataFrame, totals: Sequence[Total]) -> DataFrame:
        """Aggregate daily totals over each total's period, relative to each group's dates."""
        date_key = _join_key(CALENDAR)
        periods = {Period.CURRENT, *(total.period for total in totals)}
        days = calendar.expand_period_days(self._members(CALENDAR), date_key, periods)
        if self.calendar_span:
            days = days.where(F.col(date_key).between(*self.calendar_span))
        period = F.coalesce("period", F.lit(Period.CURRENT.name))

        def build_agg(total: Total) -> Column:
            value = F.when(period == total.period.name, F.col(total.name))
            return (F.count(value) if total.counts_days else F.sum(value)).alias(
                total.name
            )

        df = daily_df.join(self._small(days), date_key, self._join_type(CALENDAR))
        group_cols = [name for name in self.by if name in df.columns]
        return (
            df.fillna(policy.BLANK, group_cols)
            .groupBy(*group_cols)
            .agg(*map(build_agg, totals))
        )

    def _regroup(
        self, df: DataFrame, total_cols: Sequence[str], *extra_keys: str
    ) -> DataFrame:
        group_cols = [name for name in self.by if name in df.columns]
        return sum_by(
            df.fillna(policy.BLANK, group_cols), [*group_cols, *extra_keys], total_cols
        )

    def _members(self, dimension: Table) -> DataFrame:
        """Return the join key and grouping attributes of dimension rows matching the slicers."""
        key = F.col(dimension.key)
        dim_df = self._select(dimension, {dimension.key: key})
        attributes = self.belonging_to(dimension, self.by)
        return dim_df.select(key.alias(_join_key(dimension)), *attributes)

    def _select(
        self,
        table: Table,
        columns: dict[str, Column],
        filled: bool = False,
        where: Column | None = None,
    ) -> DataFrame:
        """Select ``columns`` and the table's ``by`` attributes from rows matching its slicers."""
        predicate = passes_slicers(table, self.slicers, self.attributes)
        predicate = predicate if where is None else predicate & where
        group_cols = self.belonging_to(table, self.by)
        projection = columns | {
            name: self.attributes[name].column() for name in group_cols
        }
        df = self.ready.get(table)
        if table is CALENDAR:
            df = calendar.build_calendar(self.mart.spark, self._spans)
        if df is not None:
            return df.where(predicate).withColumns(projection).select(*projection)
        mart = self.mart.cleaned() if filled else self.mart.corrected()
        return mart.select(table, where=predicate, **projection)

    def _uses(self, table: Table) -> bool:
        return bool(self.belonging_to(table, [*self.by, *self.slicers]))

    def _join_type(self, dimension: Table) -> str:
        return "inner" if self.belonging_to(dimension, self.slicers) else "left"


def sum_by(
    df: DataFrame, group_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Sum ``total_cols`` per group. A sum with no non-null values stays null."""
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in total_cols)
    )


def _join_key(dimension: Table) -> str:
    return f"_{dimension.key}"
