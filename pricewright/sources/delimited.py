r"""Read and write tables in the tab-delimited format used by database bulk exports.

Each table is a ``<table>.tsv`` directory of UTF-8 files, plus a ``_columns`` file listing the column
names. Each record is a single line of tab-separated fields, so large files are splittable.
``\N`` is null, and an empty field is an empty string. Within a value, ``\t``, ``\n``, ``\r`` and ``\\``
encode a tab, line feed, carriage return and backslash. Quotes and spaces are treated literally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from pricewright.schema import Table
from pricewright.sources.book import SchemaMismatch
from pricewright.sources.files import Files

_NULL_MARKER = "\\N"
_COLUMNS = "_columns"
# Escape the byte order mark because readers strip it from the start of a file.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\ufeff": "\\\ufeff"}


def write_delimited(df: DataFrame, base_dir: str, table: Table) -> None:
    """Write ``df`` as delimited text to the directory for ``table``, which must not already exist."""
    path = _path(base_dir, table)
    fields = [
        F.coalesce(_escape_field(F.col(name).cast("string")), F.lit(_NULL_MARKER))
        for name in df.columns
    ]
    df.select(F.concat_ws("\t", *fields)).write.text(path)
    Files(df.sparkSession, path).create_once(
        f"{path}/{_COLUMNS}", "\t".join(df.columns) + "\n"
    )


def read_delimited(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Parse every record into the declared columns, plus the raw ``record`` and a ``problem`` column.

    ``problem`` is set if a record has the wrong field count, a null key column, or a value that cannot
    be cast losslessly. Such values are read as null rather than trimmed or rounded. Undeclared fields
    are ignored, and a missing column raises ``SchemaMismatch``.
    """
    path = _path(base_dir, table)
    file_columns = Files(spark, path).read_text(f"{path}/{_COLUMNS}").split()
    if missing_columns := [name for name in table.columns if name not in file_columns]:
        raise SchemaMismatch(f"{table.name}: {', '.join(missing_columns)} missing")

    parsed_columns, field_errors = [], []
    for field in table.schema:
        raw_value = F.nullif(
            F.get("fields", file_columns.index(field.name)), F.lit(_NULL_MARKER)
        )
        parsed_columns.append(_parse_field(raw_value, field.dataType).alias(field.name))
        is_required = raw_value.isNotNull() | F.lit(field.name in table.key)
        field_errors.append(
            F.when(F.isnull(field.name) & is_required, f"unreadable {field.name}")
        )
    field_count_error = F.when(
        F.size("fields") != len(file_columns), "wrong number of fields"
    )
    record_error = F.coalesce(
        field_count_error, F.nullif(F.concat_ws(", ", *field_errors), F.lit(""))
    )

    raw_df = spark.read.text(path).toDF("record")
    parsed_df = raw_df.withColumn("fields", F.split("record", "\t")).select(
        "*", *parsed_columns
    )
    record_error = F.when(F.is_valid_utf8("record"), record_error).otherwise(
        "not UTF-8"
    )
    return parsed_df.select(*table.columns, "record", record_error.alias("problem"))


def _path(base_dir: str, table: Table) -> str:
    return f"{str(base_dir).rstrip('/')}/{table.name}.tsv"


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return _unescape_field(text)
    if isinstance(data_type, DateType):
        pattern = r"\d{4}-\d\d-\d\d"
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?(?=\.?\d)\d*(\.\d{{0,{data_type.scale}}}0*)?"
    else:
        pattern = r"[+-]?\d+"
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def _escape_field(text: Column) -> Column:
    for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape_field(text: Column) -> Column:
    """Decode escape sequences. Placeholders start with a line feed, which raw fields never contain."""
    replacements = {
        "\\\\": "\nb",
        **{escape: character for character, escape in _ESCAPES.items()},
        "\\n": "\nn",
    }
    for old, new in {**replacements, "\nb": "\\", "\nn": "\n"}.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
