"""The post topic: parsing messages under the fixed wire schema and setting bad ones aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendweave.schemas import WIRE_POST

_CORRUPT = "_corrupt"
_PARSE_SCHEMA = T.StructType([*WIRE_POST.fields, T.StructField(_CORRUPT, T.StringType())])

PARSED_COLUMNS = ["message_id", "batch_id", "arrived_at", "timestamp", "title", "karma",
                  "subreddit", "text", "comments", "link"]

MALFORMED = "malformed"
MISSING_TIMESTAMP = "missing_timestamp"


def is_json_object(value: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing else.

    The parser stops at the end of the first value, so text after it would pass.
    In a list, a second entry that is known only from the whole ``value`` must
    therefore follow the object directly.
    """
    mark = F.xxhash64(value)
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce(value.rlike(r"^\s*\{") & (F.try_variant_get(listed, "$[1]", "bigint") == mark), F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``value`` into the wire fields and tag each message with a reject reason.

    A value that is NULL, empty or anything but one JSON object gives NULL in every
    parsed field and the reason ``malformed``.  A field of the wrong type is NULL
    and leaves the others as they are; a parsed message without a timestamp gets ``missing_timestamp``; every other message has a NULL reason
    and is a valid post.  Unknown fields are ignored and ``\\u`` escapes decode to
    the same text as raw characters.  The raw ``value`` is kept for the
    quarantine table.
    """
    data = F.from_json(F.col("value"), _PARSE_SCHEMA,
                       {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    # The parsed struct comes out of a one-element generator: filters on the
    # reject reason then read the parsed fields instead of being rewritten into
    # fresh from_json calls, so each message is parsed exactly once.
    parsed = messages.select("message_id", "batch_id", "arrived_at", "value",
                             F.explode(F.array(F.struct(is_json_object(F.col("value")).alias("ok"), data.alias("d")))).alias("_p")) \
        .select("message_id", "batch_id", "arrived_at", "value", F.col("_p.ok").alias("_ok"), F.col("_p.d").alias("_d"))
    malformed = ~F.col("_ok")
    fields = [F.when(~malformed, F.col(f"_d.{f.name}")).alias(f.name) for f in WIRE_POST.fields]
    reason = (F.when(malformed, F.lit(MALFORMED))
              .when(F.col("_d.timestamp").isNull(), F.lit(MISSING_TIMESTAMP)))
    return parsed.select("message_id", "batch_id", "arrived_at", "value", *fields,
                         reason.alias("reason"))


def parse_post_messages(messages: DataFrame) -> DataFrame:
    """One flat row per message: the ids and arrival time copied, the wire fields parsed."""
    return parse_messages(messages).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Messages that cannot become mentions, with their reason and raw value."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("message_id", "batch_id", "reason", "value"))


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Messages that parse and carry a timestamp: the input of every later step."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
