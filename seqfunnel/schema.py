"""Declared schemas of the export tables.

The export is always read with these schemas, never inferred: ``user_pseudo_id`` looks
numeric but must stay text, and the shard name ``event_date`` would otherwise be read
back from a partitioned folder as an integer.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SHOP_EVENTS_DDL = (
    "event_date string, "
    "event_timestamp bigint, "
    "event_name string, "
    "event_params array<struct<key:string,value:struct<string_value:string,int_value:bigint,"
    "float_value:double,double_value:double>>>, "
    "event_bundle_sequence_id bigint, "
    "user_pseudo_id string, "
    "user_first_touch_timestamp bigint, "
    "device struct<category:string,operating_system:string,language:string>, "
    "geo struct<country:string,city:string>, "
    "ecommerce struct<transaction_id:string,purchase_revenue:double,total_item_quantity:bigint,"
    "unique_items:bigint>, "
    "items array<struct<item_id:string,item_name:string,item_brand:string,item_category:string,"
    "price:double,quantity:bigint>>"
)

ITEM_CATALOG_DDL = (
    "item_id string, item_name string, item_brand string, item_category string, "
    "price double, listed_at timestamp, updated_at timestamp"
)

COUNTRY_ZONES_DDL = "country string, time_zone string, region_group string"



def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

SHOP_EVENTS_SCHEMA = _struct(
    ("event_date", S),
    ("event_timestamp", L),
    ("event_name", S),
    ("event_params", ArrayType(_struct(
        ("key", S),
        ("value", _struct(("string_value", S), ("int_value", L), ("float_value", D),
                          ("double_value", D)))))),
    ("event_bundle_sequence_id", L),
    ("user_pseudo_id", S),
    ("user_first_touch_timestamp", L),
    ("device", _struct(("category", S), ("operating_system", S), ("language", S))),
    ("geo", _struct(("country", S), ("city", S))),
    ("ecommerce", _struct(("transaction_id", S), ("purchase_revenue", D),
                          ("total_item_quantity", L), ("unique_items", L))),
    ("items", ArrayType(_struct(("item_id", S), ("item_name", S), ("item_brand", S),
                                ("item_category", S), ("price", D), ("quantity", L)))),
)

ITEM_CATALOG_SCHEMA = _struct(
    ("item_id", S), ("item_name", S), ("item_brand", S), ("item_category", S),
    ("price", D), ("listed_at", TimestampType()), ("updated_at", TimestampType()),
)

COUNTRY_ZONES_SCHEMA = _struct(("country", S), ("time_zone", S), ("region_group", S))

EVENT_COLUMNS = [f.name for f in SHOP_EVENTS_SCHEMA.fields]
