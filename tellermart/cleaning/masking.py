"""PII masking of customer names before export from the production mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ("first_name", "last_name")


def mask_names(customers: DataFrame) -> DataFrame:
    """Replace every non-null name with a placeholder.

    The placeholder is derived from the customer ID, not the name. Unlike a hash of the name, it
    is not open to a dictionary attack and doesn't reveal which customers share a name.
    """
    return customers.withColumns({column: _mask(column) for column in NAME_COLUMNS})


def _mask(column: str) -> Column:
    token = F.hex(F.xxhash64(F.lit(column), "customer_id"))
    placeholder = F.concat(F.lit("masked-"), token)
    original = F.col(column)
    return F.when(original != placeholder, placeholder).when(
        original == placeholder, token
    )
