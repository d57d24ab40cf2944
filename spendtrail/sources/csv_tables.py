"""Read and write tables as directories of CSV files, with options that let values round-trip."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from spendtrail.sources.folders import Folder

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is a literal character.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header. Nulls and empty strings are both written as empty fields.

    Overwrites a previous export, but raises ``FileExistsError`` if the directory contains anything else.
    """
    if not all(
        _SPARK_OUTPUT_PATTERN.fullmatch(name)
        for name in Folder(df.sparkSession, path).names()
    ):
        raise FileExistsError(
            f"{path} holds files that are not from an earlier export."
        )
    df.write.options(
        **_CSV_OPTIONS,
        # Any other line separator would also replace newlines embedded in values.
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files with identical headers. Types are inferred if no ``schema`` is given.

    Multiline values are supported, and empty fields are read as null. A malformed record or a header that does not
    match the schema fails the read; to handle such files, see :mod:`spendtrail.sources.deliveries`.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)
