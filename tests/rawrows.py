"""Builders of raw export rows for hand-written cases (all values made up for the tests)."""

from waypoint.schemas import RAW_EVENTS

SECOND = 1_000_000
BASE = 1_710_000_000  # an arbitrary epoch second in March 2024


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def event(user, second, name, session=None, source=None, medium=None, campaign=None, form=None,
          page=None, params=None, last_click=True, collected=None, gclid=None, value=None,
          user_id=None, date=None):
    """One raw row; ``second`` is relative to BASE, channel goes into the last-click struct."""
    ts = (BASE + second) * SECOND
    if params is None:
        params = []
        if session is not None:
            params.append(param("ga_session_id", integer=session))
        if page is not None:
            params.append(param("page_location", string=page))
        if form is not None:
            params.append(param("form_id", string=form))
        if gclid is not None:
            params.append(param("gclid", string=gclid))
    lc = {"source": source, "medium": medium, "campaign": campaign} if last_click else None
    import datetime
    day = date or (datetime.datetime.fromtimestamp(BASE + second, datetime.UTC)
                   - datetime.timedelta(hours=5)).strftime("%Y%m%d")
    return {
        "event_date": day, "event_timestamp": ts, "event_name": name, "user_pseudo_id": user,
        "user_id": user_id, "event_params": params, "event_value_in_usd": value,
        "session_traffic_source_last_click": lc, "collected_traffic_source": collected,
        "traffic_source": None, "device": {"category": "desktop", "operating_system": "Linux"},
        "geo": {"country": "Germany", "city": "Testburg"},
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def ts(second):
    import datetime
    return datetime.datetime.fromtimestamp(BASE + second, datetime.UTC).replace(tzinfo=None)
