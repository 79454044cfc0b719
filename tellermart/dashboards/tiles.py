"""Evaluate all tiles on a page together, scanning each table once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.cleaning.masking import NAME_COLUMNS
from tellermart.mart import Mart, Stage
from tellermart.measures.definitions import MEASURES
from tellermart.measures.evaluation import group_totals_by_table
from tellermart.measures.model import Slicers, matches_selection
from tellermart.measures.slices import Slice, sum_by
from tellermart.measures.totals import IMPUTED_TOTALS, Total
from tellermart.operators.reshape import union_by_name
from tellermart.sources.schemas import CUSTOMERS, Table
from tellermart.sources.scratch import materialize


@dataclass(frozen=True)
class Tile:
    """A dashboard tile: measures from one table, keyed by series name and grouped on ``by``.

    ``where`` adds tile-level filters on top of the page's slicers.
    """

    name: str
    series: Mapping[str, str]
    by: Sequence[str] = ()
    where: Slicers = field(default_factory=dict)
    shows_zeros: bool = True

    @property
    def totals(self) -> tuple[Table, list[Total]]:
        """The tile's source table and the totals its measures require."""
        [totals] = group_totals_by_table(
            MEASURES[name] for name in self.series.values()
        ).items()
        return totals


def evaluate_page(mart: Mart, tiles: Sequence[Tile], slicers: Slicers) -> DataFrame:
    """Return data points with ``tile``, ``labels`` (``by`` values), ``series`` and ``value``."""
    active_slicers = {
        name: value for name, value in slicers.items() if value is not None
    }
    page = _with_prepared_customers(
        Slice(mart, _get_tile_attributes(tiles), active_slicers), tiles
    )
    by_table: dict[Table, list[Tile]] = {}
    for tile in tiles:
        by_table.setdefault(tile.totals[0], []).append(tile)
    return union_by_name(
        _evaluate_tiles(page, table, group) for table, group in by_table.items()
    )


def _with_prepared_customers(page: Slice, tiles: Sequence[Tile]) -> Slice:
    """Materialize the customer dimension once if it is needed for joins with the fact tables."""
    needs_join = page.belonging_to(CUSTOMERS, page.slicers) or any(
        page.belonging_to(CUSTOMERS, _get_tile_attributes([tile]))
        for tile in tiles
        if tile.totals[0] is not CUSTOMERS
    )
    if not needs_join or page.mart.stored_stage is Stage.CLEANED:
        return page
    needs_imputation = any(
        IMPUTED_TOTALS.intersection(tile.totals[1]) for tile in tiles
    )
    customers = (
        page.mart.cleaned() if needs_imputation else page.mart.corrected()
    ).customers
    return replace(page, ready={CUSTOMERS: materialize(customers.drop(*NAME_COLUMNS))})


def _evaluate_tiles(page: Slice, table: Table, tiles: Sequence[Tile]) -> DataFrame:
    """Pre-aggregate the table by all tile attributes, then roll up with a grouping set per tile."""
    totals = list(dict.fromkeys(total for tile in tiles for total in tile.totals[1]))
    names = [total.name for total in totals]
    base_totals = replace(page, by=_get_tile_attributes(tiles)).totals_of(table, totals)

    def cell_key(index: int) -> Column:
        labels = F.array(*(F.col(name).cast("string") for name in tiles[index].by))
        return F.struct(
            F.lit(index).alias("number"), labels.cast("array<string>").alias("labels")
        )

    def filtered_cell_key(index: int) -> Column:
        key = cell_key(index)
        for name, selection in tiles[index].where.items():
            key = F.when(matches_selection(selection, F.col(name)), key)
        return key

    def data_point(index: int, series: str) -> Column:
        tile = tiles[index]
        value = MEASURES[tile.series[series]].column().cast("double").alias("value")
        is_visible = (F.col("number") == index) & (
            F.lit(tile.shows_zeros) | (value != 0)
        )
        point = F.struct(
            F.lit(tile.name).alias("tile"), F.lit(series).alias("series"), value
        )
        return F.when(is_visible, point)

    cells = [
        base_totals.select(
            _explode_non_null_structs(*map(filtered_cell_key, range(len(tiles)))),
            *names,
        )
    ]
    # Cards (ungrouped tiles) need a cell even when no fact rows match.
    if cards := [cell_key(i) for i, tile in enumerate(tiles) if not tile.by]:
        cells.append(
            page.mart.spark.range(1, numPartitions=1).select(
                _explode_non_null_structs(*cards)
            )
        )
    points = [
        data_point(i, series) for i, tile in enumerate(tiles) for series in tile.series
    ]
    return sum_by(union_by_name(cells), ["number", "labels"], names).select(
        "labels", _explode_non_null_structs(*points)
    )


def _get_tile_attributes(tiles: Sequence[Tile]) -> list[str]:
    return list(
        dict.fromkeys(name for tile in tiles for name in [*tile.by, *tile.where])
    )


def _explode_non_null_structs(*structs: Column) -> Column:
    """Explode the structs into one row each, skipping nulls."""
    return F.inline(F.array_compact(F.array(*structs)))
