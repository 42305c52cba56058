"""Monetary value of conversions, revenue-weighted credit and click-id export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.keys import session_key
from waypoint.functions.params import event_param
from waypoint.operators.temporal import session_at_rank
from waypoint.plans.attribution import Journeys
from waypoint.plans.session_credit import channel_credit, session_credit
from waypoint.plans.staging import utc_offset_date


def conversion_values(raw: DataFrame) -> DataFrame:
    """Largest non-NULL lead value per (session key, microsecond) of form_submit rows.

    Repeated rows share the key, so they add nothing.
    """
    forms = raw.filter(F.col("event_name") == "form_submit").select(
        session_key(F.col("user_pseudo_id"),
                    event_param("event_params", "ga_session_id", "int_value")).alias("session_uid"),
        F.timestamp_micros("event_timestamp").alias("conversion_at"), "event_value_in_usd")
    return forms.groupBy("session_uid", "conversion_at").agg(
        F.max("event_value_in_usd").alias("conversion_value"))


def _value_of(credit: DataFrame, j: Journeys, values: DataFrame) -> DataFrame:
    own = j.conversions.select("conversion_id", F.col("conv_session_uid").alias("_sid"))
    v = values.select(F.col("session_uid").alias("_vsid"), F.col("conversion_at").alias("_vts"),
                      "conversion_value")
    rows = credit.join(own, "conversion_id")
    return rows.join(v, rows["_sid"].eqNullSafe(v["_vsid"]) & (rows["conversion_at"] == v["_vts"]),
                     "left").drop("_sid", "_vsid", "_vts")


def revenue_weighted_credit(j: Journeys, values: DataFrame) -> DataFrame:
    """Per model and touch channel: credit weight times conversion value (0 when unknown)."""
    worth = F.coalesce("conversion_value", F.lit(0.0))
    channels = channel_credit(session_credit(j, _value_of(j.credited(), j, values).withColumn("worth", worth)))
    tables = {"last_touch": "last_touch", "linear_attribution": "linear"}
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(m).alias("value_credit"),
                                F.col(f"{m}_count").alias("conversions")) for name, m in tables.items()])
    return (channels.select("source", "medium", F.inline(models)).filter(F.col("conversions") > 0)
            .select("model", "source", "medium", "value_credit", "conversions"))


def gclid_conversions(j: Journeys, values: DataFrame) -> DataFrame:
    """Last-touch conversions whose touch session carried a click id, with their value."""
    rows = session_at_rank(j.credited(), j.sessions, "n_before").filter(F.col("touch_gclid").isNotNull())
    picked = rows.select("conversion_id", F.col("touch_gclid").alias("gclid"), "customer",
                         "conversion_at")
    valued = _value_of(picked, j, values)
    return valued.select("conversion_id", "gclid", "customer", "conversion_at", "conversion_value")


def export_by_date(df: DataFrame, path: str) -> None:
    """Write one delimited file set per conversion date (UTC), replacing earlier exports."""
    (df.withColumn("conversion_date", utc_offset_date("conversion_at"))
     .repartition("conversion_date")
     .write.mode("overwrite").option("header", "true").partitionBy("conversion_date").csv(path))
