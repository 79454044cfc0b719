"""Row numbers, ranks and quantiles computed across range partitions match a global sort."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tellermart.operators import ordering
from tests.support.comparison import assert_same_rows


@pytest.fixture
def scores(spark, configure):
    """Return one large group with half its scores tied, plus groups of one to five rows."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    small_group = F.floor((F.sqrt(8 * F.col("id") + 1) + 1) / 2)
    return spark.range(1_002, numPartitions=5).select(
        "id",
        F.when(F.col("id") < 15, small_group).otherwise(0).alias("group"),
        F.when(F.col("id") % 2 == 0, 50)
        .otherwise(F.pmod(F.hash("id"), F.lit(97)))
        .alias("score"),
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_rankings_match_window_functions(scores, within):
    rank_window = Window.partitionBy(*within).orderBy(F.desc("score"))
    tiebreak_window = Window.partitionBy(*within).orderBy(F.desc("score"), "id")
    expected_df = scores.select(
        "id",
        F.row_number().over(tiebreak_window) - 1,
        F.rank().over(rank_window),
        F.percent_rank().over(rank_window),
        F.ntile(4).over(tiebreak_window),
    )
    actual_df = ordering.with_rank(scores, "score", ["id"], within).select(
        "id", "rows_before", ordering.rank(), ordering.percent_rank(), ordering.ntile(4)
    )
    assert_same_rows(actual_df.toDF(*expected_df.columns), expected_df)


@pytest.mark.parametrize("fraction", ["0", "0.5", "0.97", "1"])
def test_quantiles_use_linear_interpolation(scores, fraction):
    distribution_df = ordering.value_distribution(scores, "score", ["group"])
    quantiles_df = distribution_df.groupBy("group").agg(
        ordering.quantile("score", Decimal(fraction))
    )
    groups = dict(scores.groupBy("group").agg(F.collect_list("score")).collect())
    expected = {
        group: np.quantile(values, float(fraction)) for group, values in groups.items()
    }
    assert {
        group: float(value) for group, value in quantiles_df.collect()
    } == pytest.approx(expected)
