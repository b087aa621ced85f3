"""Readers for the claims tables.

Every reader checks the stored schema against the declared one before any
row is read: a required column that is absent, or present with another type,
fails fast instead of silently producing nulls. Column names are matched
ignoring case (``insurancename`` and ``insuranceName`` are one column), and the
result always carries the declared spelling and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("facilityId", T.StringType()),
        T.StructField("patientControlNumber", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("facilityState", T.StringType()),
        T.StructField("insuranceName", T.StringType()),
        T.StructField("initialclaimStatus", T.StringType()),
        T.StructField("initialcarccode", T.StringType()),
        T.StructField("documentType", T.StringType()),
        T.StructField("totalCharges", T.DoubleType()),
        T.StructField("appealOutcome", T.StringType()),
    ]
)

# Claims still waiting for an outcome: the claims columns without the label.
OPEN_CLAIMS_SCHEMA = T.StructType([f for f in CLAIMS_SCHEMA.fields if f.name != "appealOutcome"])

# Raw clearinghouse records: every claims column arrives as text.
INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("claim_id", T.LongType()),
    ]
    + [T.StructField(f.name, T.StringType()) for f in CLAIMS_SCHEMA.fields if f.name != "claim_id"]
)

TREE_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("class_index", T.IntegerType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

LINEAR_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("class_index", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    # Timestamps with and without a zone hold the same instants for our use.
    if isinstance(declared, T.TimestampType) and isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return True
    return stored == declared


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns, in declared order and spelling.

    Names match ignoring case. Extra stored columns are dropped; a missing
    column or a type mismatch raises :class:`SchemaMismatch`.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        if not _same_type(found.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, expected {field.dataType.simpleString()}"
            )
            continue
        col = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    """Location of a parquet table named ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema, table)


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Every stored claims row, as stored (repeats, untrimmed text and NaN kept)."""
    return read_table(spark, path, CLAIMS_SCHEMA, "claims")


def claims_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    """The claims table registered in the catalog under ``table_name``."""
    return conform(spark.table(table_name), CLAIMS_SCHEMA, table_name)


def read_open_claims(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, OPEN_CLAIMS_SCHEMA, "open_claims")


def read_intake(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INTAKE_SCHEMA, "claim_intake")


def read_tree_models(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TREE_MODEL_SCHEMA, "tree_models")


def read_linear_models(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LINEAR_MODEL_SCHEMA, "linear_models")


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorthand: the claims table of a data folder."""
    return read_claims(spark, table_path(data_dir, "claims"))


def open_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_open_claims(spark, table_path(data_dir, "open_claims"))


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_intake(spark, table_path(data_dir, "claim_intake"))


def tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tree_models(spark, table_path(data_dir, "tree_models"))


def linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_linear_models(spark, table_path(data_dir, "linear_models"))
