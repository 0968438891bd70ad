"""Declared schemas of the raw files the streams read; streams never infer schemas."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rxlake.functions.columns import RECORD_LIST


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


RAW_VISITS = _s(("reg_no", StringType()), ("reg_state", StringType()), ("visited_at", StringType()),
                ("effective", StringType()), ("visit_id", LongType()), ("prof_id", LongType()),
                ("recorded_on", StringType()), ("visit_type", StringType()), ("tenant", StringType()))

RAW_PRESCRIPTIONS = _s(("prescribed_at", StringType()), ("physician_id", StringType()),
                       ("product_class", StringType()), ("volume", DoubleType()))

TASK_RUNS = _s(("dag_id", StringType()), ("task_id", StringType()), ("run_at", TimestampNTZType()),
               ("state", StringType()), ("try_number", IntegerType()),
               ("started_at", TimestampNTZType()), ("ended_at", TimestampNTZType()))

ITEM_DOCUMENTS = _s(("doc_id", StringType()), ("item_id", LongType()), ("name", StringType()),
                    ("base_experience", IntegerType()), ("height", IntegerType()),
                    ("weight", IntegerType()), ("types", ArrayType(StringType())),
                    ("forms", RECORD_LIST),
                    ("stats", _s(("hp", IntegerType()), ("attack", IntegerType()),
                                 ("defense", IntegerType()), ("speed", IntegerType()))),
                    ("updated_at", TimestampNTZType()))
