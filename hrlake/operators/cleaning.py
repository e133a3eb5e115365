"""Cleaning and conforming recruitment and HR rows before they are published or stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.functions.text import MAX_TEXT_LENGTH, MISSING_MARKERS, UNKNOWN_VALUE, iso_date, null_if_marker, too_long


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_unknown(df: DataFrame) -> DataFrame:
    """NULL text becomes 'unknown value'; other types keep their NULLs."""
    return df.na.fill(UNKNOWN_VALUE, subset=_string_columns(df))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows in which none of the (``subset``) columns is NULL."""
    return df.na.drop(how="any", subset=subset)


def fill_zero(df: DataFrame) -> DataFrame:
    """NULL numbers become 0 and NULL text becomes '0'; date columns are left alone."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.na.fill(0, subset=numeric).na.fill("0", subset=_string_columns(df))


def staging_types(df: DataFrame) -> DataFrame:
    """Integer columns keep their type; every other column becomes text (dates as ISO text)."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return df.select([F.col(f.name) if isinstance(f.dataType, integral) else F.col(f.name).cast("string").alias(f.name)
                      for f in df.schema.fields])


def _type_failure(value: Column, source: T.DataType, target: T.DataType) -> tuple[Column, Column | None]:
    """(converted value, condition meaning the conversion failed)."""
    if source == target:
        return value, None
    converted = value.try_cast(target)
    return converted, value.isNotNull() & converted.isNull()


def conform(df: DataFrame, schema: T.StructType, max_text: int | None = MAX_TEXT_LENGTH,
            markers: tuple[str, ...] | None = None, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Apply declared column types and text rules, adding ``_reason`` (NULL for a good row).

    A row is rejected when a value cannot take its declared type, when text is longer than
    ``max_text`` code points (no limit when ``max_text`` is None), or when a ``date_columns``
    text is not a real 'YYYY-MM-DD' day; the reason names each failing column. With ``markers``, text equal to a
    missing-value marker is read as NULL first.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    values, failures = [], []
    for field in schema.fields:
        value = F.col(field.name)
        src = source_types[field.name]
        if markers is not None and isinstance(src, T.StringType):
            value = null_if_marker(value, markers)
        if field.name in date_columns:
            converted = iso_date(value)
            failures.append(F.when(value.isNotNull() & converted.isNull(),
                                   F.lit(f"{field.name}: not a valid YYYY-MM-DD date")))
        else:
            converted, failed = _type_failure(value, src, field.dataType)
            if failed is not None:
                failures.append(F.when(failed, F.lit(f"{field.name}: not a valid {field.dataType.simpleString()}")))
        if isinstance(src, T.StringType) and max_text is not None:
            failures.append(F.when(too_long(value, max_text), F.lit(f"{field.name}: longer than {max_text} characters")))
        values.append(converted.alias(field.name))
    reason = F.concat_ws("; ", *failures) if failures else F.lit("")
    out = df.select(*values, reason.alias("_reason"))
    return out.withColumn("_reason", F.when(F.col("_reason") != "", F.col("_reason")))


def split_conformed(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``_reason``, rejected rows with ``reason``)."""
    good = checked.filter(F.col("_reason").isNull()).drop("_reason")
    bad = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


CANDIDATE_DATE_COLUMNS = ("applicationdate", "interviewdate")


def conform_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates typed for the warehouse (markers to NULL, ISO text dates to DATE), with ``_reason``."""
    schema = T.StructType([
        T.StructField(f.name, T.DateType() if f.name in CANDIDATE_DATE_COLUMNS else f.dataType)
        for f in candidates.schema.fields])
    return conform(candidates, schema, markers=MISSING_MARKERS, date_columns=CANDIDATE_DATE_COLUMNS)


def store_conformed(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one pass, split by the partition column ``accepted``.

    Returns (accepted rows, rejected rows with ``reason``) read back from ``path``; each is
    a partition-pruned scan, so the checks run once.
    """
    (checked.withColumn("accepted", F.col("_reason").isNull())
     .write.mode("overwrite").partitionBy("accepted").parquet(path))
    return read_conformed(checked.sparkSession, path, checked.drop("_reason").schema)


def read_conformed(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``reason``) of a table written by ``store_conformed``; either may be empty."""
    full = T.StructType([*schema.fields, T.StructField("_reason", T.StringType()), T.StructField("accepted", T.BooleanType())])
    stored = spark.read.schema(full).parquet(path)
    return (stored.filter(F.col("accepted")).drop("accepted", "_reason"),
            stored.filter(~F.col("accepted")).drop("accepted").withColumnRenamed("_reason", "reason"))
