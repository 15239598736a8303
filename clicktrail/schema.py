"""The event record: 28 flat fields, in record order.

Names and types follow the collector's record schema.  The first six fields
marked required may never be null; the others default to null, except
``eventType``, which defaults to ``"unknown"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# (field name, Spark SQL type, required) in record order.
EVENT_FIELDS: list[tuple[str, str, bool]] = [
    ("detectedDuplicate", "boolean", True),
    ("detectedCorruption", "boolean", True),
    ("firstInSession", "boolean", True),
    ("timestamp", "bigint", True),
    ("remoteHost", "string", True),
    ("referer", "string", False),
    ("location", "string", False),
    ("viewportPixelWidth", "int", False),
    ("viewportPixelHeight", "int", False),
    ("screenPixelWidth", "int", False),
    ("screenPixelHeight", "int", False),
    ("partyId", "string", False),
    ("sessionId", "string", False),
    ("pageViewId", "string", False),
    ("eventType", "string", True),
    ("userAgentString", "string", False),
    ("userAgentName", "string", False),
    ("userAgentFamily", "string", False),
    ("userAgentVendor", "string", False),
    ("userAgentType", "string", False),
    ("userAgentVersion", "string", False),
    ("userAgentDeviceCategory", "string", False),
    ("userAgentOsFamily", "string", False),
    ("userAgentOsVersion", "string", False),
    ("userAgentOsVendor", "string", False),
    ("pageType", "string", False),
    ("javaPackage", "string", False),
    ("javaType", "string", False),
]

EVENT_COLUMNS: list[str] = [name for name, _, _ in EVENT_FIELDS]

# Default of eventType when a hit carries none.
DEFAULT_EVENT_TYPE = "unknown"

_SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
}


def event_struct(nullable_required: bool = True) -> T.StructType:
    """Spark schema of the event record.

    Columns read from files are always nullable in Spark, so by default the
    required fields are declared nullable too; pass ``False`` to get the
    record's own nullability (used when writing Avro with required fields).
    """
    return T.StructType(
        [
            T.StructField(name, _SPARK_TYPES[kind], nullable_required or not required)
            for name, kind, required in EVENT_FIELDS
        ]
    )


def conform_events(df: DataFrame) -> DataFrame:
    """Select the 28 event columns in record order with their record types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind, _ in EVENT_FIELDS])
