"""Header CSV files with declared schemas: the format the loader's exports arrive in.

Quoting is standard (a quote inside a value is doubled), values keep their
leading and trailing spaces, NULL is an empty unquoted field, and a header
that differs from the schema is refused by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_malformed"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MalformedCsv(ValueError):
    """Lines that do not fit the declared schema."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files under ``path``."""
    df.write.mode("overwrite").options(**_COMMON).option("nullValue", "").option("emptyValue", '""').csv(path)


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether some row may not be just one line.

    A value with a line break leaves a line with an odd number of quotes. A lone
    carriage return may end a line or not, and blank lines may be a value.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    unclear = F.col("value").rlike(r"\r[\s\S]|^[\x00-\x20]+$")
    return not spark.read.option("lineSep", "\n").text(path).where((quotes % 2 == 1) | unclear).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with ``schema``; no inference.

    Headers must name the schema's columns in order (checked by Spark on every
    file). Lines that do not parse are counted and refused. Large files are read
    in parts, unless a value holds a line break.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.options(**_COMMON)
        .option("enforceSchema", "false")
        .option("multiLine", str(needs_whole_files(spark, path)).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(path)
    )
    # Spark converts only the columns that a query uses, so the count uses all of them.
    used = [F.count(F.col(f"`{name}`")) for name in schema.names]
    bad = df.agg(F.count_if(F.col(CORRUPT).isNotNull()).alias("bad"), *used).first()["bad"]
    if bad:
        raise MalformedCsv(f"{bad} malformed lines in {path}")
    return df.drop(CORRUPT)
