"""Keys built from columns: the session key, the activity id and the digest of a whole row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_SESSION = "no-session"
NULL_MARK = "<null>"


def session_key(user: Column | str = "user_pseudo_id",
                session_id: Column | str = "ga_session_id") -> Column:
    """``user-sessionid``, or ``user-no-session``; NULL when the user is NULL.

    ``concat`` (not ``concat_ws``) so a NULL user gives a NULL key.
    """
    user = F.col(user) if isinstance(user, str) else user
    session_id = F.col(session_id) if isinstance(session_id, str) else session_id
    return F.concat(user, F.lit("-"),
                    F.coalesce(session_id.cast("string"), F.lit(NO_SESSION)))


def activity_key(session_uid: Column | str = "session_uid",
                 ts: Column | str = "ts") -> Column:
    """Opaque activity id: equal exactly when (session key, microsecond) are equal.

    Built from epoch microseconds, so it does not depend on time zone or
    timestamp formatting; a NULL session key is one value of its own.
    """
    session_uid = F.col(session_uid) if isinstance(session_uid, str) else session_uid
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.md5(F.concat(F.coalesce(session_uid, F.lit(NULL_MARK)), F.lit("-"),
                          F.unix_micros(ts).cast("string")))


def _comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` such that its JSON is equal exactly when Spark calls the values equal."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return value + F.lit(0.0)  # -0.0 equals 0.0
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value)  # JSON would cut the microseconds
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _comparable(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[
            _comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return value


def row_digest(schema: T.StructType) -> Column:
    """SHA-256 of all columns of ``schema``: equal exactly when two rows are, nested values and NULLs included.

    Rows can be matched by these 32 bytes, however wide they are.
    """
    row = F.to_json(F.struct(*[_comparable(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]),
                    {"ignoreNullFields": "false"})
    # JSON shows all malformed text alike; the hash sees its bytes.
    return F.unhex(F.sha2(F.concat(row, F.xxhash64(*schema.names).cast("string")), 256))
