"""Declared schemas of every input feed.

Jobs read with these schemas instead of inferring them, so a changed upstream
file fails loudly rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
TS = TimestampType()
QTY = DecimalType(13, 3)
MONEY = DecimalType(15, 2)

STOCK_CHANGES = _schema(
    ("MANDT", S), ("MATNR", S), ("WERKS", S), ("LGORT", S),
    ("LABST", QTY), ("INSME", QTY), ("EINME", QTY), ("MEINH", S),
    ("_cdc_op", S), ("_cdc_ts", TS), ("_ingest_ts", TS),
)

EXPIRY_CHANGES = _schema(
    ("MANDT", S), ("LGNUM", S), ("LGTYP", S), ("LGPLA", S), ("MATNR", S), ("WERKS", S),
    ("VFDAT", S), ("ANZME", QTY), ("MEINH", S),
    ("_cdc_op", S), ("_cdc_ts", TS), ("_ingest_ts", TS),
)

PRICE_CONDITIONS = _schema(
    ("KNUMV", S), ("KPOSN", S), ("STUNR", S), ("ZAEHK", S), ("KSCHL", S),
    ("KBETR", MONEY), ("WAERS", S), ("KMEIN", S), ("DATAB", S), ("DATBI", S),
    ("MATNR", S), ("WERKS", S), ("VKORG", S), ("VTWEG", S),
    ("_ingest_ts", TS), ("_batch_date", S),
)

UPLOAD_ROWS = _schema(
    ("file_name", S), ("store_id", S), ("received_at", TS), ("line_no", IntegerType()),
    ("item_id", S), ("name_fr", S), ("name_nl", S), ("current_price", S),
    ("stock", S), ("expiry_date", S), ("sales_velocity_7d", S),
)

# Columns of an upload file, bound by header name.
UPLOAD_FILE_COLUMNS = (
    "item_id", "name_fr", "name_nl", "current_price", "stock", "expiry_date", "sales_velocity_7d",
)

ITEM_NAMES = _schema(("item_id", S), ("name_fr", S), ("name_nl", S))

ITEM_FEATURES = _schema(
    ("item_id", S), ("name_fr", S), ("name_nl", S),
    ("current_price", DecimalType(10, 2)), ("stock", IntegerType()),
    ("shelf_life_hours", IntegerType()), ("sales_velocity_7d", DecimalType(10, 4)),
    ("inventory_age_days", IntegerType()), ("stock_pressure", DecimalType(5, 4)),
    ("hour_of_day", IntegerType()), ("weather_signal", DecimalType(5, 2)),
    ("price_history_7d", ArrayType(DoubleType())),
    ("expiry_risk", DecimalType(5, 4)), ("discount_pct", DecimalType(5, 4)),
)

DECISIONS = _schema(
    ("decision_id", LongType()), ("ts", TS), ("action", S), ("item_id", S), ("store_id", S),
    ("discount_pct", DecimalType(5, 4)), ("manager_override", BooleanType()), ("reason_code", S),
)

MESSAGE = _schema(("TYPE", S), ("ID", S), ("NUMBER", S), ("MESSAGE", S))

REPLIES = _schema(("decision_id", LongType()), ("COND_REC_NO", S), ("messages", ArrayType(MESSAGE)))

POS_LINES = _schema(
    ("receipt_id", S), ("line_no", IntegerType()), ("sold_at", TS), ("store_id", S),
    ("item_id", S), ("quantity", QTY), ("unit_price", MONEY), ("uom", S),
)

GOODS_RECEIPTS = _schema(
    ("MBLNR", S), ("MJAHR", S), ("ZEILE", S), ("BWART", S), ("MATNR", S), ("WERKS", S),
    ("LGORT", S), ("MENGE", QTY), ("MEINS", S), ("BUDAT", S), ("_ingest_ts", TS),
)

WEATHER_OBS = _schema(
    ("station_id", S), ("store_id", S), ("observed_at", TS),
    ("temperature_c", DoubleType()), ("source", S),
)

FEEDS = {
    "stock_changes": STOCK_CHANGES,
    "expiry_changes": EXPIRY_CHANGES,
    "price_conditions": PRICE_CONDITIONS,
    "upload_rows": UPLOAD_ROWS,
    "item_names": ITEM_NAMES,
    "item_features": ITEM_FEATURES,
    "decisions": DECISIONS,
    "replies": REPLIES,
    "pos_lines": POS_LINES,
    "goods_receipts": GOODS_RECEIPTS,
    "weather_obs": WEATHER_OBS,
}
