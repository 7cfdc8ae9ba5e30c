"""Builders for small made-up raw feeds (every column text, export layout)."""

from fleetpulse.sources.feeds import FEED_COLUMNS, text_schema


def raw(spark, feed, records):
    cols = FEED_COLUMNS[feed] + (["source_month"] if feed == "trip_feed" else [])
    data = [tuple(r.get(c) for c in cols) for r in records]
    return spark.createDataFrame(data, text_schema(cols))


def trip(**kw):
    base = {"business_unit": "OrgA", "office": "HQ", "product_type": "CAB", "trip_date": "January 10, 2024",
            "shift_type": "08:30", "trip_direction": "LOGIN", "vendor_id": "Acme", "actual_cab_registration": "KA01",
            "actualemployee_cnt": "2", "source_month": "january"}
    base.update(kw)
    return base


def epoch(ts: str) -> str:
    """Epoch seconds text of a UTC 'YYYY-MM-DD HH:MM:SS' time."""
    import datetime as dt
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return str(int(t.timestamp()))


def empty_rules(spark):
    return {
        "signal_rules": spark.createDataFrame([], "id bigint, org_id string, signal_type string, params string, "
                                                  "gate_mode string, notification_cadence string"),
        "gate_settings": spark.createDataFrame([], "org_id string, recurrence_window_hours int"),
        "metric_targets": spark.createDataFrame([], "id bigint, org_id string, metric_name string, "
                                                    "target_value decimal(10,3), threshold_value decimal(10,3), "
                                                    "effective_from date"),
    }


def feeds(spark, trips=(), riders=(), bills=(), alerts=(), ratings=(), **tables):
    out = {"trip_feed": raw(spark, "trip_feed", list(trips)), "rider_feed": raw(spark, "rider_feed", list(riders)),
           "bill_feed": raw(spark, "bill_feed", list(bills)), "alert_feed": raw(spark, "alert_feed", list(alerts)),
           "rating_feed": raw(spark, "rating_feed", list(ratings))}
    out.update(empty_rules(spark))
    out.update(tables)
    return out

