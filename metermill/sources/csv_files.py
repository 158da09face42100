"""Read and write RFC 4180 CSV files (UTF-8, with a header row), preserving text exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from metermill.domain import NULL_TOKENS, WEATHER_MEASURES
from metermill.functions.parsing import null_if_missing, parse_number
from metermill.session import MATERIALIZATION_CONF, temporary_defaults
from metermill.sources import schemas
from metermill.sources.storage import SUCCESS_MARKER_OPTIONS, HadoopLocation

_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def read_options(*, one_line_records: bool = False) -> dict[str, str | bool]:
    """Return strict CSV reader options that fail fast on a malformed record and report it.

    Quoted fields may contain line breaks, so by default each file is read by a single task. Set
    ``one_line_records`` if no record spans multiple lines, so files can be split across tasks.
    """
    return {
        **_DIALECT_OPTIONS,
        "multiLine": not one_line_records,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # With column pruning enabled, extra or missing fields would go undetected.
        "columnPruning": False,
        # An unquoted empty field is always read as null. Using a sentinel that never occurs in the
        # data stops Spark from also reading a quoted empty string as null.
        "nullValue": "\uffff",
    }


def read_csv(
    source: HadoopLocation,
    schema: StructType | str | None = None,
    *,
    one_line_records: bool = False
) -> DataFrame:
    """Read a CSV file or directory using ``read_options``.

    Columns are matched to ``schema`` by position, so headers may be in any language. If no schema
    is given, Spark infers one, which requires an extra pass over the data.
    """
    reader = source.spark.read.options(
        **read_options(one_line_records=one_line_records)
    )
    return reader.csv(source.path, schema=schema, inferSchema=schema is None)


def write_csv(
    rows: DataFrame, target: HadoopLocation, *, gzip: bool = False
) -> DataFrame:
    """Overwrite the ``target`` directory with ``rows`` as CSV and return the data read back."""
    writer = rows.write.options(
        **_DIALECT_OPTIONS, **SUCCESS_MARKER_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    )
    with temporary_defaults(rows.sparkSession, MATERIALIZATION_CONF):
        writer.csv(target.path, mode="overwrite")
    return read_csv(target, rows.schema)


def nullify_missing_markers(
    df: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in a DataFrame of string columns."""
    return df.select(
        *(null_if_missing(df[name], null_tokens).alias(name) for name in df.columns)
    )


def load_weather_csv(
    source: HadoopLocation, *, one_line_records: bool = False
) -> DataFrame:
    """Load weather observations with numeric measures, without validating, filling or filtering."""
    raw_df = read_csv(
        source, schemas.WEATHER_OBSERVATIONS_SCHEMA, one_line_records=one_line_records
    )
    return nullify_missing_markers(raw_df).select(
        "town",
        col("ts").alias("ts_text"),
        *(parse_number(col(name)).alias(name) for name in WEATHER_MEASURES),
    )
