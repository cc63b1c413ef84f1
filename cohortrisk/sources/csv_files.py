"""CSV scans and sinks that round-trip text exactly.

Spark's CSV writer trims leading and trailing white space by default, which
would turn ``' TRUE'`` into ``'TRUE'`` and change its code. These helpers pin
every option that matters for a lossless round trip: no trimming, RFC 4180
quoting with doubled quotes, NULL as an empty field, multi-line values, and
timestamps written with microseconds and their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    mode: str = "error",
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as CSV part files with a header line each; ``path`` must be new unless ``mode`` says otherwise.

    No index column is written; the columns are exactly those of ``df`` in
    order. ``max_records_per_file`` bounds the size of each part file.
    """
    writer = df.write.mode(mode).options(**_COMMON)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    multi_line: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV files with a header and a declared schema (no inference).

    ``FAILFAST`` makes a line that does not fit the schema fail the scan
    instead of silently turning into NULLs. ``multi_line`` allows quoted line
    breaks inside values; turn it off for purely numeric files so that large
    files split into several tasks.
    """
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", mode)
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header and types inferred from the data.

    Inference costs an extra pass over the files and its result depends on the
    data: a flag column that holds only ``TRUE``/``False`` becomes boolean,
    while a single ``None`` token keeps it a string. The encoders cast to
    string before matching, so either outcome encodes the same.
    """
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "true")
        .csv(path)
    )


def with_file_positions(df: DataFrame, file_col: str = "_row_file", index_col: str = "_row_index") -> DataFrame:
    """Attach (file name, position in file) to rows of an unsplit file scan.

    CSV has no row-index metadata column, but a scan with ``multiLine`` reads
    each file whole and in order inside one task, so counting rows per file
    within a partition gives each row its physical position. The pair is a
    stable row key for files that carry none; it needs no shuffle.
    """
    import pyarrow as pa

    scanned = df.select("*", F.col("_metadata.file_name").alias(file_col))
    schema = T.StructType(scanned.schema.fields + [T.StructField(index_col, T.LongType(), False)])

    def number(batches):
        seen: dict[str, int] = {}
        for batch in batches:
            names = batch.column(file_col).to_pandas()
            within = names.groupby(names, sort=False).cumcount().to_numpy()
            base = names.map(seen).fillna(0).to_numpy().astype("int64")
            for name, count in names.value_counts(sort=False).items():
                seen[name] = seen.get(name, 0) + int(count)
            yield batch.append_column(index_col, pa.array(base + within, pa.int64()))

    return scanned.mapInArrow(number, schema)
