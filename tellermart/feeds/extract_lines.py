"""Parse the lines of the daily transaction files into typed rows.

Spark's CSV reader repairs bad quoting and coerces bad values. Neither is acceptable for a ledger,
so lines are validated with column expressions, and an invalid line never fails the job.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.quality.values import CHECKS
from tellermart.sources.schemas import AUDIT_COLUMNS, TRANSACTIONS
from tellermart.sources.scratch import materialize
from tellermart.sources.store import TableStore

ACCEPTED_TABLE = "accepted_transactions"
QUARANTINE_TABLE = "quarantined_lines"

HEADER = "header"
ACCEPTED = "accepted"

FIELDS = tuple(name for name in TRANSACTIONS.columns if name not in AUDIT_COLUMNS)

# Possessive quantifiers keep matching linear in the line length and avoid stack overflows.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_FORMAT_PATTERNS = {
    "transaction_date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "amount": r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z",
    "is_fraud_flag": r"\A[01]\z",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the ten typed fields, which are null unless the line is accepted.

    The verdict is the first that applies: header, malformed, missing, bad_type, check, accepted.
    """
    line = F.col("raw_line")
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    parsed = lines.withColumn(
        "pieces", F.when(line.rlike(_LINE_PATTERN), tokens)
    ).withColumns(
        {
            name: _parse_field_text(F.get("pieces", i), name)
            for i, name in enumerate(FIELDS)
        }
    )
    typed = {name: F.col(name).try_cast(TRANSACTIONS.columns[name]) for name in FIELDS}
    accepted = F.col("verdict") == ACCEPTED
    return parsed.withColumn("verdict", _classify_line(typed)).select(
        *lines.columns,
        "verdict",
        *(F.when(accepted, typed[name]).alias(name) for name in FIELDS),
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected data lines with their source metadata, raw text and verdict."""
    return validated.where(~F.col("verdict").isin(HEADER, ACCEPTED)).drop(*FIELDS)


def load_extract(store: TableStore, lines: DataFrame) -> DataFrame:
    """Write the accepted and quarantine tables, and return every data line with its verdict."""
    validated = materialize(validate_lines(lines))
    accepted = validated.where(F.col("verdict") == ACCEPTED).drop("raw_line")
    with store.commit() as commit:
        loaded, quarantined = commit.replace_all(
            {
                ACCEPTED_TABLE: accepted,
                QUARANTINE_TABLE: get_quarantined_lines(validated),
            }
        ).values()
    all_lines = loaded.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select("file_name", "line_no", "verdict", *FIELDS)


def _parse_field_text(token: Column, name: str) -> Column:
    """Unquote a CSV field, replacing an empty value with the column's default or null."""
    unquoted = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    default = TRANSACTIONS.defaults.get(name)
    return (
        F.when(token.isin("", '""'), None if default is None else str(default))
        .when(token.startswith('"'), unquoted)
        .otherwise(token)
    )


def _classify_line(typed: dict[str, Column]) -> Column:
    missing = (
        F.col(name).isNull() for name in FIELDS if name not in TRANSACTIONS.optional
    )
    type_checks = (
        F.col(name).rlike(pattern) & typed[name].isNotNull()
        for name, pattern in _FORMAT_PATTERNS.items()
    )
    value_checks = (check(typed[name]) for name, check in CHECKS[TRANSACTIONS].items())
    return (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("pieces").isNull(), "malformed")
        .when(reduce(or_, missing), "missing")
        .when(~reduce(and_, type_checks), "bad_type")
        .when(~reduce(and_, value_checks), "check")
        .otherwise(ACCEPTED)
    )
