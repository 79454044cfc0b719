"""Convert messages that quote each other, as in email and forums, into clean conversations.

Quoted passages are normalised, hashed and joined to the message they first appeared in. This
identifies each message's parent, so the quotes can be removed and replaced by reply order.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tellermart.llm.arrays import slice_text_batches
from tellermart.operators.dedup import first_per_key
from tellermart.operators.joins import lookup
from tellermart.operators.ordering import with_position
from tellermart.sources.scratch import materialize

MESSAGES_PER_PART = 256
CHAT_TEMPLATE = "<|%s|>\n%s\n"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_SUFFIXES = (
    "wrote:",
    "writes:",
    "said:",
    "schrieb:",
    "a écrit :",
    "escribió:",
)
_MAX_TURN = 2**63 - 1
_QUOTE_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "length": pa.int32()}
)
_PARSED_SCHEMA = pa.schema(
    {
        "body": pa.string(),
        "written": pa.list_(pa.int64()),
        "quotes": pa.list_(_QUOTE_TYPE),
    }
)
_MESSAGE_KEYS = ["conversation", "place"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotes from messages (``conv_id``, ``turn``, ``role``, ``text``) and assign reply order.

    A message's parent is the earlier message in its conversation that originated its least nested
    quote; ties go to the longer passage, then to the later message. A message with no parent
    starts a thread. ``position`` orders a conversation by thread, then by ``depth`` and turn.
    The output also includes ``reply_to`` (the parent's turn), ``is_reply`` and ``quote_levels``.

    Null text is treated as empty, and text is never truncated. Messages with a null ``conv_id``
    form one conversation, and those with a null ``turn`` sort last. Identical rows are
    deduplicated, and distinct messages with the same turn are ordered by hash. Extra columns are
    ignored, and empty input returns no rows.
    """
    parsed = materialize(_parse_messages(messages))
    parents = materialize(_find_parents(parsed))
    threaded = (
        parsed.select(*_MESSAGE_KEYS)
        .distinct()
        .join(parents.join(_find_roots(parents), _MESSAGE_KEYS), _MESSAGE_KEYS, "left")
        .withColumns(
            {"root": F.coalesce("root", "place"), "depth": F.zeroifnull("depth")}
        )
    )
    positions = with_position(threaded, ["root", "depth", "place"], ["conversation"])
    bodies = parsed.withColumn(
        "quote_levels", F.zeroifnull(F.array_max("quotes.level"))
    )
    ordered = first_per_key(bodies, _MESSAGE_KEYS, ["turn"]).join(
        positions, _MESSAGE_KEYS
    )
    return ordered.select(
        "conv_id",
        F.col("rows_before").alias("position"),
        "turn",
        "role",
        F.col("body").alias("text"),
        F.isnotnull("parent").alias("is_reply"),
        F.nullif("parent.turn", F.lit(_MAX_TURN)).alias("reply_to"),
        "depth",
        "quote_levels",
    )


def build_conversations(
    linked: DataFrame,
    messages_per_part: int = MESSAGES_PER_PART,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Aggregate linked messages into ``messages`` and ``chat`` columns, in parts of bounded size.

    ``template`` is formatted with each message's role (``unknown`` if null) and text.
    """
    message = F.struct("position", "turn", "role", "reply_to", "depth", "text")
    turns = F.transform(
        "messages",
        lambda msg: F.format_string(
            template, F.ifnull(msg["role"], F.lit("unknown")), msg["text"]
        ),
    )
    return (
        linked.groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_reply").alias("n_replies"),
            F.sort_array(F.collect_list(message)).alias("messages"),
        )
        .withColumn("chat", F.concat_ws("", turns))
    )


def parse_quotes(text: str) -> dict:
    """Parse a message into its unquoted ``body``, body passage hashes (``written``) and ``quotes``.

    A line's quote level is its number of leading ``>``. Both lines and paragraphs count as passages,
    so re-wrapped paragraphs still match. Attribution lines ("... wrote:") are removed with the quote.
    """
    lines = []
    for line in text.split("\n"):
        prefix = _QUOTE_MARKS.match(line)[0]
        lines.append((prefix.count(">"), line[len(prefix) :]))
    lines = [
        (level, line)
        for (level, line), (next_level, _) in pairwise([*lines, (0, "")])
        if not (next_level > level and line.rstrip().endswith(_ATTRIBUTION_SUFFIXES))
    ]
    passages = set()
    normalised = ((level, " ".join(line.casefold().split())) for level, line in lines)
    for (level, has_words), paragraph in groupby(
        normalised, lambda x: (x[0], bool(x[1]))
    ):
        if has_words:
            parts = [line for _, line in paragraph]
            passages.update((level, passage) for passage in [*parts, " ".join(parts)])
    hashed = sorted(
        (xxhash.xxh3_64_intdigest(x) - 2**63, level, len(x)) for level, x in passages
    )
    return {
        "body": "\n".join(line for level, line in lines if not level).strip("\r\n"),
        "written": [passage for passage, level, _ in hashed if not level],
        "quotes": [quote for quote in hashed if quote[1]],
    }


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = [parse_quotes(text) for text in batch["text"].to_pylist()]
            metadata = batch.drop_columns(["text"])
            parsed = pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
            yield pa.record_batch(
                metadata.columns + parsed.columns,
                metadata.schema.names + _PARSED_SCHEMA.names,
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    keyed = messages.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
        F.struct(turn.alias("turn"), F.xxhash64("role", text).alias("hash")).alias(
            "place"
        ),
        "conv_id",
        "turn",
        "role",
        text.alias("text"),
    )
    schema = StructType(
        keyed.drop("text").schema.fields + from_arrow_schema(_PARSED_SCHEMA).fields
    )
    return keyed.mapInArrow(parse_batches, schema)


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's ``parent``. A repeated passage is attributed to its earliest message."""
    origins = (
        parsed.select(*_MESSAGE_KEYS, F.explode("written").alias("passage"))
        .groupBy("conversation", "passage")
        .agg(F.min("place").alias("origin"))
    )
    priority = F.struct(-F.col("level"), "length", "origin")
    return (
        lookup(
            parsed.select(*_MESSAGE_KEYS, F.inline("quotes")),
            origins,
            "conversation",
            "passage",
        )
        .where(F.col("origin") < F.col("place"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max_by("origin", priority).alias("parent"))
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, doubling the stride each pass."""
    pointers = parents.select(
        *_MESSAGE_KEYS,
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth")
    )
    stride = 1
    while not pointers.where(F.col("depth") == stride).isEmpty():
        ancestors = pointers.toDF("conversation", "root", "further", "more")
        updated = lookup(
            pointers.where(F.col("depth") == stride),
            ancestors,
            "conversation",
            "root",
            how="left",
        ).select(
            *_MESSAGE_KEYS,
            F.coalesce("further", "root"),
            F.col("depth") + F.zeroifnull("more")
        )
        pointers = materialize(pointers.where(F.col("depth") < stride).union(updated))
        stride *= 2
    return pointers
