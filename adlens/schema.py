"""Column layout of the ad log.

The log is a flat record of 85 positional fields. Raw lines carry them as
comma-separated text in this order; the typed table stores them as named
columns. Field 22 (0-based) was stored as ``long`` by earlier writers and is
called ``longitude`` here.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = "string", "int", "double"

# The 85 log fields in line order, with their stored types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", S), ("advertisersid", I), ("adorderid", I), ("adcreativeid", I),
    ("adplatformproviderid", I), ("sdkversion", S), ("adplatformkey", S),
    ("putinmodeltype", I), ("requestmode", I), ("adprice", D), ("adppprice", D),
    ("requestdate", S), ("ip", S), ("appid", S), ("appname", S), ("uuid", S),
    ("device", S), ("client", I), ("osversion", S), ("density", S), ("pw", I),
    ("ph", I), ("longitude", S), ("lat", S), ("provincename", S), ("cityname", S),
    ("ispid", I), ("ispname", S), ("networkmannerid", I), ("networkmannername", S),
    ("iseffective", I), ("isbilling", I), ("adspacetype", I), ("adspacetypename", S),
    ("devicetype", I), ("processnode", I), ("apptype", I), ("district", S),
    ("paymode", I), ("isbid", I), ("bidprice", D), ("winprice", D), ("iswin", I),
    ("cur", S), ("rate", D), ("cnywinprice", D), ("imei", S), ("mac", S), ("idfa", S),
    ("openudid", S), ("androidid", S), ("rtbprovince", S), ("rtbcity", S),
    ("rtbdistrict", S), ("rtbstreet", S), ("storeurl", S), ("realip", S),
    ("isqualityapp", I), ("bidfloor", D), ("aw", I), ("ah", I), ("imeimd5", S),
    ("macmd5", S), ("idfamd5", S), ("openudidmd5", S), ("androididmd5", S),
    ("imeisha1", S), ("macsha1", S), ("idfasha1", S), ("openudidsha1", S),
    ("androididsha1", S), ("uuidunknow", S), ("userid", S), ("iptype", I),
    ("initbidprice", D), ("adpayment", D), ("agentrate", D), ("lomarkrate", D),
    ("adxrate", D), ("title", S), ("keywords", S), ("tagid", S), ("callbackdate", S),
    ("channelid", S), ("mediatype", I),
]

N_FIELDS = len(LOG_FIELDS)
LONGITUDE_INDEX = 22
LEGACY_LONGITUDE = "long"

_SPARK_TYPES = {S: T.StringType(), I: T.IntegerType(), D: T.DoubleType()}


def log_schema(longitude_name: str = "longitude") -> T.StructType:
    """The typed log schema; ``longitude_name`` names field 22."""
    fields = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if i == LONGITUDE_INDEX:
            name = longitude_name
        fields.append(T.StructField(name, _SPARK_TYPES[kind], True))
    return T.StructType(fields)


LOG_SCHEMA = log_schema()
INT_FIELDS = [n for n, k in LOG_FIELDS if k == I]
DOUBLE_FIELDS = [n for n, k in LOG_FIELDS if k == D]

# Raw lines as they land: one text line per row plus where and when it arrived.
LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

DEVICE_ID_COLUMNS = ["imei", "mac", "idfa", "openudid", "androidid"]
GEO = ["provincename", "cityname"]
