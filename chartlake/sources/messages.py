"""Parse queued player messages into typed events, tagging invalid payloads with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from chartlake import schemas
from chartlake.functions.dates import format_iso_instant, parse_iso_instant
from chartlake.operators.ranking import with_global_row_number
from chartlake.operators.staging import prevent_recomputation
from chartlake.sources.json_limits import enforce_parser_limits

# Parse fields as variants to preserve their JSON types, so the number 5 differs from the string "5".
_PAYLOAD_SCHEMA = schemas.to_struct_type(
    dict.fromkeys(schemas.PLAYER_EVENT, VariantType())
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SANITIZED_PAYLOAD_SQL = enforce_parser_limits("payload")

# Spark stops parsing after the first JSON value. To detect trailing text, wrap the payload in an
# array followed by a sentinel. The sentinel holds the payload's hash, which the payload cannot contain.
_PAYLOAD_WITH_SENTINEL_SQL = f"""concat('[', {_SANITIZED_PAYLOAD_SQL}, ',{{"event_id":', xxhash64(payload), '}}]')"""
_COMPLETE_PAYLOAD_SQL = """CASE
    WHEN size(elements) = 2 AND try_cast(get(elements, 1).event_id AS BIGINT) = xxhash64(payload)
    THEN get(elements, 0)
END"""

_REJECT_REASON_SQL = """CASE
    WHEN members IS NULL THEN 'not a JSON object'
    WHEN coalesce(event_id, '') = '' THEN 'no event_id'
    WHEN coalesce(track_id, '') = '' THEN 'no track_id'
    WHEN event_timestamp IS NULL THEN 'bad event_timestamp'
END"""


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse batch or streaming messages, adding the ten event columns and a reject reason.

    ``problem`` is null if the payload is a single complete JSON object with an event ID, a track ID
    and a valid UTC timestamp. Other fields are optional and become null if missing or mistyped.
    Only rejected messages retain their payload, to keep the result small.
    """
    elements = F.from_json(
        F.expr(_PAYLOAD_WITH_SENTINEL_SQL),
        ArrayType(_PAYLOAD_SCHEMA),
        _STRICT_JSON_OPTIONS,
    )
    columns = {
        name: F.expr(_extract_field_sql(name, "STRING"))
        for name in schemas.PLAYER_EVENT
    }
    columns["event_timestamp"] = parse_iso_instant(columns["event_timestamp"])
    columns["stream_duration_sec"] = F.expr(
        _extract_field_sql("stream_duration_sec", "BIGINT")
    ).try_cast("int")
    columns["completed"] = F.coalesce(
        F.expr(_extract_field_sql("completed", "BOOLEAN")),
        F.expr(
            f"CASE {_extract_field_sql('completed', 'BIGINT')} WHEN 1 THEN true WHEN 0 THEN false END"
        ),
    )
    return (
        messages_df.withColumn("elements", elements)
        .withColumn("members", prevent_recomputation(F.expr(_COMPLETE_PAYLOAD_SQL)))
        .withColumns(columns)
        .withColumn("problem", F.expr(_REJECT_REASON_SQL))
        .withColumn("payload", F.expr("if(problem IS NULL, NULL, payload)"))
        .drop("elements", "members")
    )


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the events that passed validation, each with its ``message_id``."""
    return parsed.filter("problem IS NULL").select(*schemas.INGESTED_EVENT)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their reject reasons."""
    return parsed.filter("problem IS NOT NULL").select(*schemas.REJECTED_MESSAGE)


def to_messages(events_df: DataFrame) -> DataFrame:
    """Serialize each event as a player message, using the event time as ``received_at``.

    Message IDs are assigned from 1 in timestamp order, so the output is deterministic.
    """
    payload = F.to_json(F.struct(*schemas.PLAYER_EVENT), {"ignoreNullFields": "false"})
    messages_df = (
        events_df.withColumn("received_at", F.col("event_timestamp"))
        .withColumn("event_timestamp", format_iso_instant("received_at"))
        .select(
            "received_at",
            payload.alias("payload"),
            F.spark_partition_id().alias("origin"),
        )
    )
    # Duplicates are interchangeable, so salt the sort key with the source partition ID to avoid skew.
    return with_global_row_number(
        messages_df, messages_df.columns, "message_id"
    ).select(*schemas.MESSAGE)


def _extract_field_sql(name: str, json_type: str) -> str:
    """Build SQL that returns a payload field if it has the given type, or null otherwise."""
    return (
        f"if(schema_of_variant(members.{name}) = '{json_type}', "
        f"try_cast(members.{name} AS {json_type}), NULL)"
    )
