"""Rule-based quality filtering backed by a ledger of rule failures.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules.
A policy is a mask over these bits, so applying a different policy or running rule ablations never
rescans the texts. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.expressions import let, strip_whitespace, split_on_whitespace
from tellermart.llm.tables import select_texts
from tellermart.sources.store import TableStore

LEDGER_TABLE = "quality_ledger"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_START_BITS = 30


def _exceeds_percent(numerator_col: str, percent: int, denominator_col: str) -> Column:
    return 100 * F.col(numerator_col) > percent * F.col(denominator_col)


# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so new
# rules must be appended at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 10,
    "repeated_phrases": lambda: _exceeds_percent("n_repeat_words", 20, "n_words"),
    "many_symbols": lambda: _exceeds_percent("n_symbols", 25, "n_words"),
    "repeated_lines": lambda: _exceeds_percent("n_dup_lines", 50, "n_lines"),
    "shouting": lambda: _exceeds_percent("n_capital_words", 50, "n_words"),
    "short_words": lambda: _exceeds_percent("n_words", 50, "word_chars"),
    "long_words": lambda: _exceeds_percent("word_chars", 2000, "n_words"),
    "few_letters": lambda: _exceeds_percent("n_letterless_words", 40, "n_words"),
}


def mask_of(*rules: str) -> int:
    """Return the bitmask for the given rule names."""
    unknown = set(rules) - RULES.keys()
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return mask_of(*self.rules)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
MARKUP_POLICY = Policy(
    2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines", "shouting")
)
PROSE_POLICY = Policy(
    3, (*MARKUP_POLICY.rules, "short_words", "long_words", "few_letters")
)
POLICIES = (BASE_POLICY, MARKUP_POLICY, PROSE_POLICY)


def evaluate_rules(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ledger rows with ``doc_id``, ``extra_cols``, the text metrics and ``failed_rules``.

    Words are split on ASCII whitespace, and blank lines are not counted. ``n_repeat_words`` is the
    number of words covered by 5-grams that occur more than once.

    A null or empty text has all-zero metrics and fails ``too_few_words``. Texts are never
    truncated. Duplicate rows and rows with a null ID are evaluated like any other. Other columns
    are ignored, and empty input produces an empty ledger.
    """
    # A generator stops the optimizer from inlining the metrics into every rule that uses them.
    metrics = F.inline(F.array(_compute_text_metrics(F.col("text"))))
    doc_metrics = select_texts(documents, *extra_cols).select("*", metrics).drop("text")
    failure_bits = [
        F.when(predicate(), mask_of(name)).otherwise(0)
        for name, predicate in RULES.items()
    ]
    return doc_metrics.withColumn("failed_rules", sum(failure_bits).cast("long"))


def append_to_ledger(documents: DataFrame, store: TableStore) -> DataFrame:
    """Append the documents' rule results to the ledger in ``store`` and return the written rows."""
    with store.commit() as commit:
        return commit.append(LEDGER_TABLE, evaluate_rules(documents))


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag for whether each row passes the policy."""
    return ledger.withColumns(
        {"policy_version": F.lit(policy.version), "kept": policy.keeps()}
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count what each rule of each policy rejects and what removing the rule would recover.

    ``implied_rules`` is the bitmask of the policy's other rules that fail whenever this one does;
    any of them makes this rule redundant. An empty ledger produces an empty result.
    """
    failure_patterns = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(mask_of(rule)).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    rule_bit = F.col("bit")
    failed_mask = F.col("failed_rules").bitwiseAND(F.col("mask"))
    fails_rule = failed_mask.bitwiseAND(rule_bit) != 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        failure_patterns.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", failed_mask == 0).alias("kept_documents"),
            sum_if("documents", fails_rule).alias("failing_documents"),
            sum_if("documents", failed_mask == rule_bit).alias("regained_documents"),
            sum_if("words", failed_mask == rule_bit).alias("regained_words"),
            F.bit_and(F.when(fails_rule, failed_mask.bitwiseXOR(rule_bit))).alias(
                "implied_rules"
            ),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        without_symbols = reduce(
            lambda acc, symbol: F.replace(acc, F.lit(symbol)), SYMBOLS, text
        )
        upper_or_letterless = F.filter(
            words, lambda word: ~word.rlike(r"[\p{Ll}\p{Lo}\p{Lm}]")
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }

        def add_case_metrics(candidates: Column) -> Column:
            n_uppercase = F.size(
                F.filter(candidates, lambda word: word.rlike(r"\p{L}"))
            )
            case_metrics = {
                "n_capital_words": n_uppercase,
                "n_letterless_words": F.size(candidates) - n_uppercase,
            }
            return F.struct(
                *(
                    n.cast("long").alias(name)
                    for name, n in (metrics | case_metrics).items()
                )
            )

        return let(upper_or_letterless, add_case_metrics)

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: strip_whitespace(line) != ""
    )
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda x: build_metrics(words, x)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are sorted by hash, and only those with matching hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + shift] for shift in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_to_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, _START_BITS)
    )
    duplicates = _filter_to_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    n_covered = let(F.sort_array(duplicates["start"]), _count_covered_words)
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements with a duplicate ``key``, which must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the given start positions, which must be ascending."""
    gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
    return F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
    )
