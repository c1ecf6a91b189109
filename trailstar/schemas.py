"""Declared schemas of the raw operational tables.

Raw tables are always read with these schemas; a stored file whose columns or types differ
is rejected instead of being silently coerced.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BinaryType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(("code", _S), ("code3", _S), ("name", _S)),
    "cities": _schema(
        ("city_id", _B), ("city_name", _S), ("latitude", _D), ("longitude", _D),
        ("postal_code", _S), ("country_code", _S),
    ),
    "hunters": _schema(
        ("id", _B), ("first_name", _S), ("last_name", _S), ("number", _S), ("street", _S),
        ("city_city_id", _B), ("extract_date", _DATE),
    ),
    "treasures": _schema(
        ("id", _B), ("difficulty", _I), ("terrain", _I), ("owner_id", _B), ("city_city_id", _B),
    ),
    "stages": _schema(
        ("id", _B), ("container_size", _I), ("description", _S), ("latitude", _D),
        ("longitude", _D), ("sequence_number", _I), ("type", _I), ("visibility", _I),
    ),
    "treasure_stages": _schema(("treasure_id", _B), ("stages_id", _B)),
    "treasure_log": _schema(
        ("id", _B), ("hunter_id", _B), ("treasure_id", _B), ("log_type", _I),
        ("log_time", _TS), ("session_start", _TS),
    ),
    "weather_responses": _schema(
        ("request_id", _L), ("city_name", _S), ("latitude", _D), ("longitude", _D),
        ("start_date", _DATE), ("end_date", _DATE), ("status", _I), ("body", _S),
        ("fetched_at", _TS),
    ),
    "geo_xml_files": _schema(("file_name", _S), ("content", _S)),
    "sales_reps": _schema(
        ("sales_rep_id", _L), ("name", _S), ("office", _S), ("extract_date", _DATE),
    ),
    "rep_orders": _schema(
        ("order_id", _L), ("order_date", _DATE), ("customer_name", _S), ("sales_rep_id", _L),
        ("amount", T.DecimalType(18, 2)),
    ),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
        ("props", _S),
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
}

# Hourly weather response body; only the parts the weather table uses are declared.
WEATHER_BODY_SCHEMA = T.StructType([
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
    T.StructField("timezone", _S),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(_S)),
        T.StructField("temperature_2m", T.ArrayType(_D)),
        T.StructField("precipitation", T.ArrayType(_D)),
        T.StructField("weathercode", T.ArrayType(_I)),
    ])),
])

# Geography export: <CountryList><country co_name sc lc><city ci_name city_id post><geo>...
XML_CITY_SCHEMA = T.StructType([
    T.StructField("_ci_name", _S),
    T.StructField("_city_id", _S),
    T.StructField("_post", _S),
    T.StructField("geo", T.StructType([T.StructField("lat", _D), T.StructField("long", _D)])),
])
XML_COUNTRY_SCHEMA = T.StructType([
    T.StructField("_co_name", _S),
    T.StructField("_sc", _S),
    T.StructField("_lc", _S),
    T.StructField("city", T.ArrayType(XML_CITY_SCHEMA)),
])
XML_DOCUMENT_SCHEMA = T.StructType([T.StructField("country", T.ArrayType(XML_COUNTRY_SCHEMA))])
