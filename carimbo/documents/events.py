"""Parse document events, which arrive as separate XML files and are rejected by the flatten step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, min_by, posexplode, struct
from pyspark.sql.pandas.types import from_arrow_type

from carimbo.documents.xml_reader import EVENTS_TYPE, read_events
from carimbo.functions.files import is_xml_name
from carimbo.functions.keys import is_access_key

CANCELLATION_EVENT_TYPE = "110111"


def events(files: DataFrame) -> DataFrame:
    """Parse XML files into one row per event, with ``event_no``, ``event_type``, ``access_key`` and ``reason``.

    Malformed files produce no rows. Receipts are ignored, even though they repeat their event's key and type.
    """
    # Prefilter to skip parsing invoices (most files). Only a declared entity could hide the tag from a text search.
    xml_text = col("xml_text")
    candidates = files.where(
        is_xml_name("file_path")
        & (xml_text.contains("<infEvento") | xml_text.contains("<!ENTITY"))
    )
    parsed_events = arrow_udf(read_events, from_arrow_type(EVENTS_TYPE))(
        xml_text.cast("binary")
    )
    return (
        candidates.select("*", posexplode(parsed_events).alias("event_no", "event"))
        .select("*", "event.*")
        .drop("event")
    )


def extract_cancellations(files: DataFrame) -> DataFrame:
    """Return ``event_count`` and the earliest event's path, arrival time and reason per cancelled ``access_key``."""
    earliest_event = min_by(
        struct(
            col("file_path").alias("event_path"),
            col("landed_at").alias("event_landed_at"),
            "reason",
        ),
        struct("landed_at", "file_path", "xml_text", "event_no"),
    )
    return (
        events(files)
        .where(
            (col("event_type") == CANCELLATION_EVENT_TYPE) & is_access_key("access_key")
        )
        .groupBy("access_key")
        .agg(count("*").alias("event_count"), earliest_event.alias("first"))
        .select("access_key", "event_count", "first.*")
    )
