"""Declared schemas of the raw export and of every published relation.

Reading with a declared schema (instead of inferring one) keeps a shard
with a drifted layout from silently changing column types downstream.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("event_value_in_usd", T.DoubleType()),
    T.StructField("session_traffic_source_last_click", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ])),
    T.StructField("collected_traffic_source", T.StructType([
        T.StructField("manual_source", T.StringType()),
        T.StructField("manual_medium", T.StringType()),
        T.StructField("manual_campaign_name", T.StringType()),
        T.StructField("gclid", T.StringType()),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("source", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
])

LEAD_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("form_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

CRM_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("email_domain", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("employee_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])


_SIMPLE = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
           "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
           "timestamp": T.TimestampType()}


def _fields(spec: str) -> T.StructType:
    """Flat schema from ``"name type, name type, ..."`` (simple types only)."""
    pairs = [item.split() for item in spec.split(",")]
    return T.StructType([T.StructField(name, _SIMPLE[kind]) for name, kind in pairs])


CLEAN_EVENTS = _fields(
    "event_date date, event_timestamp timestamp, event_name string, user_pseudo_id string, "
    "ga_session_id bigint, page_location string, page_referrer string, form_id string, "
    "source string, medium string, campaign string, gclid string, device_category string, "
    "country string, session_uid string")

ACTIVITY = _fields(
    "activity_id string, ts timestamp, customer string, activity string, "
    "anonymous_customer_id string, revenue_impact double, link string, feature_json string, "
    "activity_occurrence bigint, activity_repeated_at timestamp")

VISITORS = _fields(
    "anon_id string, user_pseudo_id string, first_seen_at timestamp, last_seen_at timestamp")

PEOPLE = _fields("person_id string, anon_id string, email string, matched_at timestamp")

ACCOUNTS = _fields("account_id string, person_id string, account_name string, matched_at timestamp")

CREDIT = _fields(
    "conversion_id string, session_uid string, customer string, source string, medium string, "
    "campaign string, activity_at timestamp, conversion_at timestamp, credit_weight double")

USER_SUMMARY = _fields(
    "anon_id string, first_seen_at timestamp, last_seen_at timestamp, num_sessions bigint, "
    "total_conversions bigint, first_touch_source string, first_touch_medium string, "
    "last_touch_source string, last_touch_medium string, first_touch_conversion_source string, "
    "first_touch_conversion_medium string, last_touch_conversion_source string, "
    "last_touch_conversion_medium string")

CHANNEL_SUMMARY = _fields(
    "source string, medium string, total_sessions bigint, total_conversions bigint, "
    "total_unique_converters bigint, first_touch_conversions double, "
    "first_touch_unique_converters bigint, last_touch_conversions double, "
    "last_touch_unique_converters bigint, linear_conversions double, "
    "linear_unique_converters bigint, position_based_conversions double, "
    "position_based_unique_converters bigint")
