"""A slow, pure-Python reference reader for raw CSV files, used to validate the Spark reader."""

import math
import re
from pathlib import Path

import pyarrow.parquet as pq

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split(line):
    """Parse a CSV line into fields one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def read_id(text):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def read_amount(text):
    return (
        float(text)
        if re.fullmatch(DECIMAL_PATTERN, text) and math.isfinite(float(text))
        else None
    )


def read_bundled_files(source):
    """Yield the file ID, feed name, header fields and record lines of each non-blank file."""
    for file in pq.read_table(Path(source) / "csv_files.parquet").to_pylist():
        if lines := [line for line in re.split("\r?\n", file["body"]) if line]:
            yield str(file["file_id"]), file["feed"], split(lines[0]), lines[1:]


def load(source, feed):
    """Return a feed's valid records as typed tuples and its rejected records as (file ID, line) pairs."""
    parsers = [
        {"bigint": read_id, "double": read_amount, "string": str}[dtype]
        for dtype in feed.columns.values()
    ]
    valid_rows, rejected_rows = [], []
    for file_id, feed_name, header, lines in read_bundled_files(source):
        for line in lines if feed_name == feed.name else []:
            fields = split(line)
            if header and fields and len(fields) == len(header):
                raw_values = [
                    fields[header.index(name)] if name in header else ""
                    for name in feed.columns
                ]
                values = tuple(
                    parse(text) if text else None
                    for parse, text in zip(parsers, raw_values)
                )
                if values.count(None) == raw_values.count(""):
                    valid_rows.append(values)
                    continue
            rejected_rows.append((file_id, line))
    return valid_rows, rejected_rows
