"""Read messages from a broker or a message archive, and decode their JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.errors import ConfigError
from layerflow.sources.json_records import CORRUPT_RECORD, decode_objects
from layerflow.sources.source import Source

MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, enqueued_at timestamp_ntz, "
    "msg_key string, msg_value string"
)
MESSAGE_KEY = ["topic", "partition_no", "offset_no"]

# Domain and port of the Kafka-compatible Event Hubs endpoint.
_EVENT_HUBS_DOMAIN = "servicebus.windows.net"
_EVENT_HUBS_PORT = "9093"


def build_kafka_options(source: Source) -> dict[str, str]:
    """Build Spark's Kafka options for a broker flow. Reader options override source details."""
    options = {
        name: value for name, value in source.details.items() if value is not None
    }
    if source.format.lower() == "eventhub":
        host = options.get("eventhub.namespace")
        hub = options.get("eventhub.name")
        if not host or not hub:
            raise ConfigError(
                "an eventhub source needs eventhub.namespace and eventhub.name"
            )
        host = host if "." in host else f"{host}.{_EVENT_HUBS_DOMAIN}"
        endpoint_options = {
            "kafka.bootstrap.servers": f"{host}:{options.get('eventhub.port', _EVENT_HUBS_PORT)}",
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "subscribe": hub,
        }
        options = endpoint_options | options
    return options | dict(source.options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "offset AS offset_no",
        "CAST(timestamp AS timestamp_ntz) AS enqueued_at",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
    )


def read_broker_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream messages from a broker. Requires Spark's Kafka connector on the cluster."""
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return from_kafka(reader.options(**build_kafka_options(source)).load())


def filter_subscribed_topics(messages: DataFrame, source: Source) -> DataFrame:
    """Filter archived messages to the topics in the source's ``subscribe`` detail, if it is set."""
    topics = source.details.get("subscribe")
    return (
        messages.filter(F.col("topic").isin(topics.split(","))) if topics else messages
    )


def decode_payloads(messages: DataFrame, source: Source) -> DataFrame:
    """Decode payloads into the source schema's columns, or leave them as is if it has no schema.

    ``payload_state`` is 'decoded', 'tombstone' (null payload) or 'corrupt' (not a JSON object,
    preserved in ``_corrupt_record``).
    """
    if source.schema is None:
        return messages
    envelope_cols = [*MESSAGE_KEY, "enqueued_at", "msg_key"]
    keep = [
        *envelope_cols,
        "if(msg_value IS NULL, 'tombstone', 'decoded') AS payload_state",
    ]
    decode_args = source.time_formats, keep, source.rescued_column, source.parse_mode
    decoded_df = decode_objects(messages, "msg_value", source.schema, *decode_args)
    state_expr = f"if({CORRUPT_RECORD} IS NULL, payload_state, 'corrupt')"
    return decoded_df.withColumn("payload_state", F.expr(state_expr))
