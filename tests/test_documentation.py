"""Tests that the documentation covers every query, measure and attribute."""

import re
from pathlib import Path

from tellermart.catalog import discover_all_queries
from tellermart.measures.definitions import MEASURES
from tellermart.measures.model import ATTRIBUTES


def test_every_query_measure_and_attribute_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert {*discover_all_queries(), *MEASURES, *ATTRIBUTES} <= set(
        re.findall(r"`(\w+)`", docs_text)
    )
