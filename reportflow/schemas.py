"""Field lists and Spark types of the report records.

The summary (MASTER) and measurement layouts are fixed lists of nullable string
fields plus one overflow map. The lists are the parameter; the Spark types and
the Avro schemas are derived from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 fixed summary fields of a MASTER record, in schema order.
SUMMARY_FIELDS = [
    "BCR_IP", "DATE", "INSP_EQUIP_DATA_SEQ", "JIG", "LOG_FILE_CRE_DT", "LOG_FILE_NM",
    "LOG_FILE_TRANS_DT", "MODEL", "PROGRAM", "RESULT", "TESTCODE", "TEST_TIME", "TIME",
    "LOGVERSION", "RDM_LOT", "CHIP_ID_OCTA", "CHIP_ID_OCTA_2nd", "ERROR_CODE", "FAILITEM",
    "INIFILE", "INSP_DT", "INSTRUMENT", "LINE_CODE", "LOG_EQUIP_CODE", "OCTA_CELL_ID",
    "OCTA_CELL_ID_2nd", "P_N", "RDMADDFILE", "SMART_RETEST", "S_W", "TESTLOT", "topcode",
]

# Name of the overflow map that holds summary keys outside the fixed fields.
OVERFLOW_FIELD = "ADDITIONAL_INFO"

# Field added by the second version of the summary schema, before the overflow map.
FIXTURE_FIELD = "FIXTURE_SN"

# The nine comma-separated measurement columns, by position in a body line.
CSV_FIELDS = [
    "Test_Conditions", "Measured_Value", "Lower_Limit", "Upper_Limit", "P_F", "Sec",
    "Code_Value", "Code_Lower_Limit", "Code_Upper_Limit",
]

# All measurement fields of a DETAIL entry, in schema order.
MEASUREMENT_FIELDS = CSV_FIELDS + ["INSP_DTL_SEQ", "IS_FINAL", "RF_INFO"]

# Keys of RF_INFO, in the order the parts appear in a radio test name.
RF_PARTS = ["tech", "band", "direction", "channel", "sigpath", "item"]

# Columns that identify one record of the message log.
RECORD_ID = ["topic", "partition", "offset"]

# Columns of a message-log record, as the Kafka source and the landed tables carry them.
RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STRING_MAP = T.MapType(T.StringType(), T.StringType())


def _nullable(avro_type) -> list:
    return ["null", avro_type]


def summary_avro_schema(fields: list[str] = SUMMARY_FIELDS, name: str = "MASTER",
                        extra: list[str] = ()) -> dict:
    """Avro record schema of a summary: every union lists null first, default null."""
    return {
        "name": name,
        "type": "record",
        "fields": [{"name": f, "type": _nullable("string"), "default": None}
                   for f in list(fields) + list(extra)]
        + [{"name": OVERFLOW_FIELD, "type": _nullable({"type": "map", "values": "string"}),
            "default": None}],
    }


def full_avro_schema(fields: list[str] = SUMMARY_FIELDS) -> dict:
    """Avro schema of a full message: MASTER (record CORE_DATA) and DETAIL array."""
    detail = {
        "name": "MEASUREMENT_DATA",
        "type": "record",
        "fields": [{"name": f, "type": _nullable("string"), "default": None}
                   for f in CSV_FIELDS + ["INSP_DTL_SEQ", "IS_FINAL"]]
        + [{"name": "RF_INFO", "type": _nullable({"type": "map", "values": "string"}),
            "default": None}],
    }
    return {
        "name": "FULL_MESSAGE",
        "type": "record",
        "fields": [
            {"name": "MASTER", "type": summary_avro_schema(fields, name="CORE_DATA")},
            {"name": "DETAIL", "type": {"type": "array", "items": detail}},
        ],
    }


def avro_to_spark(avro_type) -> T.DataType:
    """Spark type of an Avro schema made of records, arrays, maps, strings and null unions."""
    if isinstance(avro_type, str):
        simple = {"string": T.StringType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
                  "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
                  "bytes": T.BinaryType()}
        if avro_type not in simple:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
        return simple[avro_type]
    if isinstance(avro_type, list):
        branches = [b for b in avro_type if b != "null"]
        if len(branches) != 1:
            raise ValueError("only unions of null and one type are supported")
        return avro_to_spark(branches[0])
    kind = avro_type["type"]
    if kind == "record":
        return T.StructType([T.StructField(f["name"], avro_to_spark(f["type"]),
                                           nullable=_is_nullable(f["type"]))
                             for f in avro_type["fields"]])
    if kind == "array":
        return T.ArrayType(avro_to_spark(avro_type["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), avro_to_spark(avro_type["values"]))
    return avro_to_spark(kind)


def _is_nullable(avro_type) -> bool:
    return isinstance(avro_type, list) and "null" in avro_type
