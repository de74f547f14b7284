"""Validation and parsing of raw CSV uploads from depots, which may contain malformed lines.

The input has one row per text line, with ``file_name`` and ``line_text``. Each line holds unquoted fields for the
entity, the time and every sensor. Spaces around a field are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import quote
from wearcast.functions.text import is_gap, to_integer, to_number
from wearcast.sources.tables import small_table
from wearcast.spec import FLEET, SeriesSpec

LINE_STATUSES = ("skipped", "bad_width", "bad_key", "bad_value", "accepted")
FIELD_KINDS = ("missing", "integer", "decimal", "text")


def validate_lines(lines: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Add a ``verdict`` column with the first matching status in ``LINE_STATUSES``.

    Blank and header lines are skipped. A valid key has an integer entity and a numeric time. A valid sensor value is
    numeric, empty or 'NaN'.
    """
    skipped, bad_width, bad_key, bad_value, accepted = LINE_STATUSES
    fields = F.col("fields")
    sensors = F.slice(fields, 3, len(spec.sensors))
    status = (
        F.when((F.trim("line_text") == "") | _is_header(spec), skipped)
        .when(F.size(fields) != len(_expected_columns(spec)), bad_width)
        .when(to_integer(fields[0]).isNull() | to_number(fields[1]).isNull(), bad_key)
        .when(
            F.exists(sensors, lambda field: to_number(field).isNull() & ~is_gap(field)),
            bad_value,
        )
        .otherwise(accepted)
    )
    return (
        lines.withColumn("fields", _fields())
        .withColumn("verdict", status)
        .drop("fields")
    )


def parse_lines(validated_df: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Parse the lines accepted by ``validate_lines`` into typed readouts, with the source metadata columns first."""
    metadata_cols = [
        quote(name)
        for name in validated_df.columns
        if name not in ("line_text", "verdict")
    ]
    entity, *numeric_cols = map(quote, _expected_columns(spec))
    cast_exprs = (
        f"nanvl(double(nullif(fields[{i}], '')), NULL) AS {name}"
        for i, name in enumerate(numeric_cols, 1)
    )
    accepted_df = validated_df.where("verdict = 'accepted'").withColumn(
        "fields", _fields()
    )
    return accepted_df.selectExpr(
        *metadata_cols, f"try_cast(fields[0] AS BIGINT) AS {entity}", *cast_exprs
    )


def count_statuses_per_file(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by validation status."""
    counts = (
        F.count_if(F.col("verdict") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    )
    return validated_df.groupBy("file_name").agg(F.count("*").alias("n_lines"), *counts)


def infer_types(lines: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Infer the narrowest type that fits all values of each CSV column, and count its fields by kind."""
    column_names = _expected_columns(spec)
    missing, integer, decimal, text = FIELD_KINDS
    field = F.col("field")
    kind = (
        F.when(is_gap(field), missing)
        .when(to_integer(field).isNotNull(), integer)
        .when(to_number(field).isNotNull(), decimal)
        .otherwise(text)
    )
    counts = (
        lines.where(~_is_header(spec) & (F.size(_raw_fields()) == len(column_names)))
        .select(F.posexplode(_raw_fields()).alias("position", "field"))
        .withColumn("field", F.trim(field))
        .select((F.col("position") + 1).alias("column_no"), kind.alias("kind"))
        .groupBy("column_no")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in FIELD_KINDS
            )
        )
    )
    column_type = (
        F.when(F.expr("n_text > 0 OR n_integer + n_decimal = 0"), "string")
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return (
        small_table(
            lines.sparkSession,
            enumerate(column_names, 1),
            "column_no int, column_name string",
        )
        .join(counts, "column_no", "left")
        .fillna(0)
        .select(
            "column_no",
            "column_name",
            column_type.alias("column_type"),
            *(f"n_{name}" for name in FIELD_KINDS),
        )
    )


def _expected_columns(spec: SeriesSpec) -> list[str]:
    return [spec.entity, spec.time, *spec.sensors]


def _raw_fields() -> Column:
    return F.split("line_text", ",")


def _fields() -> Column:
    return F.transform(_raw_fields(), lambda field: F.trim(field))


def _is_header(spec: SeriesSpec) -> Column:
    return F.col("line_text").startswith(f"{spec.entity},")
