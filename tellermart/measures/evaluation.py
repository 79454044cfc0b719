"""Evaluate measures for every group in a slice, with one scan per table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.mart import Mart
from tellermart.measures.calendar import Period, DateRange
from tellermart.measures.definitions import MEASURES, Measure
from tellermart.measures.model import ATTRIBUTES, Slicers
from tellermart.measures.slices import Slice, sum_by
from tellermart.measures.totals import Total
from tellermart.operators.joins import lookup
from tellermart.operators.reshape import union_by_name
from tellermart.sources.schemas import Table

# Maximum row count for the smaller side of a cross join.
MAX_CROSS_JOIN_ROWS = 100_000


def evaluate(
    mart: Mart,
    measures: Sequence[str] | Mapping[str, str | Measure],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    calendar_span: DateRange | None = None,
) -> DataFrame:
    """Evaluate measures on the cleaned mart, with one row per combination of ``by`` attributes.

    ``measures`` lists measure names, or maps output columns to measure names or custom measures.
    ``slicers`` maps attributes to the values to keep; entries set to None are ignored.

    An attribute groups and filters only its related tables. For example, loans are not related to
    the calendar, so their measures repeat for every month. Slicers apply in addition to a measure's
    own conditions and never override them. Facts with an unknown customer, branch or date are
    grouped under ``(Blank)``, or under null for non-string attributes. The calendar covers the
    transaction years unless ``calendar_span`` specifies its start and end dates.
    """
    specs = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    filters = {
        name: value for name, value in (slicers or {}).items() if value is not None
    }
    _validate_names(
        [value for value in specs.values() if isinstance(value, str)], MEASURES
    )
    _validate_names([*by, *filters], ATTRIBUTES)
    resolved = {name: MEASURES.get(value, value) for name, value in specs.items()}

    totals = group_totals_by_table(resolved.values())
    periods = {
        total.period for measure in resolved.values() for total in measure.totals
    }
    view = Slice(
        mart, by, filters, calendar_span, dates_on_calendar=periods != {Period.CURRENT}
    )
    df = _combine_totals(
        [view.totals_of(table, aggs) for table, aggs in totals.items()], view
    )
    return df.select(
        *by, *(measure.column().alias(name) for name, measure in resolved.items())
    )


def group_totals_by_table(measures: Iterable[Measure]) -> dict[Table, list[Total]]:
    """Return the distinct totals required by the measures, grouped by source table."""
    totals: dict[Table, list[Total]] = {}
    for total in dict.fromkeys(
        total for measure in measures for total in measure.totals
    ):
        totals.setdefault(total.table, []).append(total)
    return totals


def _combine_totals(dfs: Sequence[DataFrame], view: Slice) -> DataFrame:
    """Combine per-table totals. Those at the requested grain determine the output rows."""
    by = view.by
    full_grain_dfs = [df for df in dfs if set(by) <= set(df.columns)]
    coarser_dfs = [df for df in dfs if not set(by) <= set(df.columns)]
    result = (
        union_by_name(full_grain_dfs)
        if full_grain_dfs
        else _cells_from_members(coarser_dfs, view)
    )
    if len(full_grain_dfs) > 1:
        result = sum_by(result, by, [name for name in result.columns if name not in by])
    for df in coarser_dfs:
        result = _join_coarser_totals(
            result, df, [name for name in by if name in df.columns]
        )
    return result


def _cells_from_members(dfs: Sequence[DataFrame], view: Slice) -> DataFrame:
    """Cross join the finest-grained totals' keys with all values of the missing attributes."""
    related_cols = max(
        ([name for name in view.by if name in df.columns] for df in dfs), key=len
    )
    unrelated_tables = [
        view.attributes[name].table for name in view.by if name not in related_cols
    ]
    key_dfs = [view.values_of(table) for table in dict.fromkeys(unrelated_tables)]
    if related_cols:
        finest_dfs = [
            df.select(*related_cols) for df in dfs if {*related_cols} <= {*df.columns}
        ]
        key_dfs.insert(0, union_by_name(finest_dfs).distinct())
    return reduce(_bounded_cross_join, key_dfs)


def _bounded_cross_join(rows: DataFrame, others: DataFrame) -> DataFrame:
    for base_df, small_df in (rows, others), (others, rows):
        if small_df.count() <= MAX_CROSS_JOIN_ROWS:
            values = small_df.agg(F.collect_list(F.struct(*small_df.columns))).scalar()
            return base_df.withColumn("_all", values).select(
                *base_df.columns, F.inline("_all")
            )
    raise ValueError(
        f"{rows.columns} and {others.columns} are unrelated and have too many values"
    )


def _join_coarser_totals(
    df: DataFrame, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join coarser-grained totals on ``keys``, or add them to every row if there are none."""
    if not keys:
        grand_totals = totals_df.select(F.struct(*totals_df.columns)).scalar()
        return df.withColumn("_totals", grand_totals).select(*df.columns, "_totals.*")
    # Struct fields are compared null-safely, so unknown dimension members also match.
    join_key = F.struct(*keys)
    keyed_df = totals_df.withColumn("_cell", join_key).drop(*keys)
    return lookup(df.withColumn("_cell", join_key), keyed_df, "_cell", how="left").drop(
        "_cell"
    )


def _validate_names(names: Iterable[str], registry: Mapping[str, object]) -> None:
    unknown = [name for name in names if name not in registry]
    if unknown:
        raise ValueError(
            f"unknown: {', '.join(unknown)}; choose from {', '.join(registry)}"
        )
