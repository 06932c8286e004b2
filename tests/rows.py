"""Builders for small event, property and recording tables used by the unit tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("website_id", T.StringType()), ("session_id", T.StringType()), ("visit_id", T.StringType()),
        ("event_id", T.StringType()), ("created_at", T.TimestampType()), ("event_type", T.IntegerType()),
        ("event_name", T.StringType()), ("tag", T.StringType()), ("distinct_id", T.StringType()),
        ("hostname", T.StringType()), ("browser", T.StringType()), ("os", T.StringType()), ("device", T.StringType()),
        ("screen", T.StringType()), ("language", T.StringType()), ("country", T.StringType()),
        ("region", T.StringType()), ("city", T.StringType()), ("url_path", T.StringType()),
        ("url_query", T.StringType()), ("page_title", T.StringType()), ("referrer_path", T.StringType()),
        ("referrer_query", T.StringType()), ("referrer_domain", T.StringType()), ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()), ("utm_campaign", T.StringType()), ("utm_content", T.StringType()),
        ("utm_term", T.StringType()), ("gclid", T.StringType()), ("fbclid", T.StringType()),
        ("msclkid", T.StringType()), ("ttclid", T.StringType()), ("li_fat_id", T.StringType()),
        ("twclid", T.StringType()), ("lcp", T.DecimalType(10, 1)), ("inp", T.DecimalType(10, 1)),
        ("cls", T.DecimalType(10, 4)), ("fcp", T.DecimalType(10, 1)), ("ttfb", T.DecimalType(10, 1))]
])

WEBSITE_SCHEMA = "website_id string, name string, domain string, kind string, recorder_enabled boolean, " \
                 "reset_at timestamp, created_at timestamp, deleted_at timestamp"

PROPERTY_SCHEMA = "website_id string, session_id string, event_id string, url_path string, event_name string, " \
                  "data_key string, data_type int, string_value string, number_value decimal(22,4), " \
                  "date_value timestamp, created_at timestamp"

T0 = datetime(2026, 9, 1, 10, 0, 0)
SITE = "site-1"


def event(session="v1", visit="a", eid=None, minute=0.0, etype=1, path="/", name=None, **kw):
    row = {f.name: None for f in EVENT_SCHEMA.fields}
    row.update(website_id=SITE, session_id=session, visit_id=visit, event_id=eid or f"{session}-{visit}-{minute}-{path}-{name}",
               created_at=T0 + timedelta(minutes=minute), event_type=etype, url_path=path, event_name=name,
               hostname="example.test")
    row.update(kw)
    return row


def events_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in EVENT_SCHEMA.fields) for r in rows], EVENT_SCHEMA)


def websites_df(spark, reset_at=None):
    return spark.createDataFrame([(SITE, "Example", "example.test", "website", True, reset_at, T0, None)], WEBSITE_SCHEMA)
