"""Duplicate-matching keys: file-name stem, capture date and local wall-clock second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Offsets such as UTC+2, GMT-5, +05:30 or -0800: an optional UTC/GMT label, a sign,
# hours, and optional minutes.  Positive means east of Greenwich.
OFFSET_PATTERN = r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$"


def stem(name) -> Column:
    """Drop a final ``.`` followed by one or more non-dot characters (``a.tar.gz`` -> ``a.tar``)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, r"\.[^.]+$", "")


def region_zone_table(spark: SparkSession) -> DataFrame:
    """The region and fixed zone ids the JVM accepts, as a one-column table.

    Its size is fixed by the Java runtime (a few hundred names), so joining it by
    broadcast is safe at any data size.
    """
    jvm = spark.sparkContext._jvm
    ids = sorted(str(z) for z in jvm.java.time.ZoneId.getAvailableZoneIds())
    ids += ["UTC", "GMT", "Z"]
    schema = T.StructType([T.StructField("zone_name", T.StringType(), False)])
    return spark.createDataFrame([(z,) for z in sorted(set(ids))], schema)


def offset_zone(zone) -> Column:
    """Rewrite an offset zone to ``+HH:MM``; NULL when the text is not an offset or is out of range."""
    z = F.col(zone) if isinstance(zone, str) else zone
    sign = F.regexp_extract(z, OFFSET_PATTERN, 1)
    hours = F.regexp_extract(z, OFFSET_PATTERN, 2)
    minutes = F.regexp_extract(z, OFFSET_PATTERN, 3)
    ok = z.rlike(OFFSET_PATTERN)
    h = F.when(ok, hours.cast("int"))
    m = F.when(ok & (minutes != ""), minutes.cast("int")).otherwise(F.lit(0))
    valid = ok & (h * 60 + m <= 18 * 60) & (m < 60)
    return F.when(valid, F.format_string("%s%02d:%02d", sign, h, m))


def with_zone_resolved(df: DataFrame, zone_col: str, out_col: str = "zone_id") -> DataFrame:
    """Add ``out_col``: the zone to convert into, ``UTC`` for NULL, NULL for an unknown zone."""
    zones = F.broadcast(region_zone_table(df.sparkSession).withColumnRenamed("zone_name", "__zone"))
    joined = df.join(zones, F.col(zone_col) == F.col("__zone"), "left")
    resolved = (
        F.when(F.col(zone_col).isNull(), F.lit("UTC"))
        .when(F.col("__zone").isNotNull(), F.col("__zone"))
        .otherwise(offset_zone(F.col(zone_col)))
    )
    return joined.withColumn(out_col, resolved).drop("__zone")


def local_second(ts, zone_id) -> Column:
    """The instant shown in ``zone_id``, truncated to the second, as a zone-less timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    z = F.col(zone_id) if isinstance(zone_id, str) else zone_id
    shifted = F.from_utc_timestamp(t, z)
    out = F.date_trunc("second", shifted).cast("timestamp_ntz")
    return F.when(t.isNotNull() & z.isNotNull(), out)


def capture_date(ts) -> Column:
    """The UTC calendar date of an instant (sessions run in UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(t)
