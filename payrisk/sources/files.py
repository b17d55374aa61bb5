"""CSV transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.schema import FEED_SCHEMA


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may go on in the next line: a line with an odd number of quotes ends inside one."""
    lines = spark.read.text(path)
    return not lines.filter(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()


def read_transaction_csv(spark: SparkSession, path: str, max_rows: int | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed transaction CSV under the fixed schema (never inferred).

    Fields may hold line breaks, so one task reads each file. For files without any, `line_breaks=False` lets many
    tasks share a large file.

    Empty fields read as NULL, text is kept as written (quoted commas and line
    breaks included), 'NaN' stays NaN and times are ISO-8601 read as UTC. With
    `max_rows`, the first rows in file order are kept: each row is tagged with its file and byte position, which is an
    order-preserving key however the file is split across tasks.
    """
    raw = (
        spark.read.schema(FEED_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timeZone", "UTC")
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .csv(path)
    )
    # Empty text, quoted or not, reads as NULL.
    df = raw.select(
        *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
          for f in FEED_SCHEMA.fields]
    )
    if max_rows is None:
        return df
    ordered = df.select(
        "*", F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return ordered.orderBy("_file", "_block", "_pos").limit(int(max_rows)).drop("_file", "_block", "_pos")
