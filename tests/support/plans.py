"""Helpers for inspecting Spark physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. For an executed query, return only the final AQE plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def has_broadcast_join_before_shuffle(df: DataFrame, scan_text: str) -> bool:
    """Return whether the scan matching ``scan_text`` feeds a broadcast join before any exchange.

    Exactly one file scan must match.
    """
    nodes = get_physical_plan(df).splitlines()
    [scan_index] = [
        i for i, node in enumerate(nodes) if "FileScan" in node and scan_text in node
    ]
    joins_and_exchanges = [
        node
        for node in nodes[:scan_index]
        if "Exchange" in node or "BroadcastHashJoin" in node
    ]
    return "BroadcastHashJoin" in joins_and_exchanges[-1]


def shuffles_only_semi_joined_rows(plan: str, key: str) -> bool:
    """Return whether the plan shuffles by ``key``, each time after a semi join filters the scan."""
    shuffle_inputs = re.findall(
        rf"Exchange hashpartitioning\({key}#(.*?)FileScan", plan, re.DOTALL
    )
    return bool(shuffle_inputs) and all(
        "LeftSemi" in subplan for subplan in shuffle_inputs
    )
