"""Raw CSV extracts: parse stored text lines into typed rows or a quarantine.

Lines are stored one per row (file name, line number, text).  Parsing uses
only native Spark string functions: a quote-aware split on commas, removal
of enclosing quotes with ``""`` unescaped to ``"``, missing-value tokens
turned into null, and pattern checks before typed casts.  Each data line
ends up in exactly one of the typed output and the quarantine.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing values (the usual CSV-reader defaults).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "null", "#N/A", "None", "n/a", "<NA>",
               "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]

# Columns of a demographic extract, in file order, with their types.
DEMOGRAPHIC_COLUMNS: list[tuple[str, T.DataType]] = [
    ("nit_enmascarado", T.LongType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("ingestion_day", T.IntegerType()), ("edad_cli", T.DoubleType()),
    ("cod_tipo_doc", T.StringType()), ("tipo_cli", T.StringType()), ("ctrl_terc", T.StringType()),
    ("subsegm", T.StringType()), ("region_of", T.StringType()),
    ("nivel_academico", T.StringType()), ("segm", T.StringType()), ("nicho", T.StringType()),
]

# A comma with an even number of double quotes after it lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOM = "﻿"

FIELD_COUNT, BAD_NUMBER = "field_count", "bad_number"


def _strip_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def clean_fields(fields: Column) -> Column:
    """Unquote each field of a split line and turn missing-value tokens into null."""
    def one(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)
    return F.transform(fields, one)


def classify_lines(lines: DataFrame, columns: list[tuple[str, T.DataType]] = DEMOGRAPHIC_COLUMNS,
                   integer_cols: int = 4, decimal_col: str = "edad_cli") -> DataFrame:
    """Parse extract lines.

    Input columns: ``line_id``, ``file_name``, ``line_no``, ``line``.  The
    first line of each file is its header; header copies and empty lines are
    dropped.  Output: the input columns, ``reason`` (null for a valid line,
    else ``field_count`` or ``bad_number``) and the typed columns (null for
    rejected lines).
    """
    text = lines.withColumn("_text", _strip_line(F.col("line")))
    headers = (text.groupBy("file_name")
               .agg(F.min_by("_text", "line_no").alias("_header"), F.min("line_no").alias("_first"))
               .withColumn("_header", F.regexp_replace("_header", "^" + BOM, "")))
    data = (text.join(headers, "file_name")
            .filter((F.col("line_no") != F.col("_first")) & (F.col("_text") != "")
                    & (F.regexp_replace("_text", "^" + BOM, "") != F.col("_header"))))
    # The quote-aware split looks ahead at every comma; lines without quotes do without.
    fields = clean_fields(F.when(F.contains("_text", F.lit('"')), F.split("_text", _SPLIT_OUTSIDE_QUOTES, -1))
                          .otherwise(F.split("_text", ",", -1)))
    parsed = data.select("line_id", "file_name", "line_no", "line", fields.alias("_fields"))
    parsed = parsed.select("*", F.size("_fields").alias("_n"), *[
        F.get(F.col("_fields"), i).alias(f"_v_{name}") for i, (name, _) in enumerate(columns)])

    ok_numbers = F.lit(True)
    typed = {}
    for i, (name, dtype) in enumerate(columns):
        v = F.col(f"_v_{name}")
        if i < integer_cols:
            cast = F.when(v.rlike(_INTEGER), v.try_cast(dtype))
            ok_numbers = ok_numbers & cast.isNotNull()
        elif name == decimal_col:
            cast = F.when(v.rlike(_DECIMAL), v.try_cast(dtype))
            ok_numbers = ok_numbers & (v.isNull() | cast.isNotNull())
        else:
            cast = v
        typed[name] = cast
    reason = (F.when(F.col("_n") != len(columns), F.lit(FIELD_COUNT))
              .when(~ok_numbers, F.lit(BAD_NUMBER)))
    out = parsed.withColumn("reason", reason)
    return out.select("line_id", "file_name", "line_no", "line", "reason",
                      *[F.when(F.col("reason").isNull(), typed[n]).alias(n) for n, _ in columns])


def typed_rows(classified: DataFrame, columns=DEMOGRAPHIC_COLUMNS) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "line_id", "file_name", "line_no", *[n for n, _ in columns])


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason")


class UnreadableCsv(ValueError):
    """A CSV source lacks a declared column or holds values of the wrong type."""


def csv_records(spark, path: str) -> tuple[str, DataFrame]:
    """The header of delimited text files, and their other records, one ``record`` each.

    A large file is read by many tasks.  A line break ends a record only outside
    quotes, that is after an even number of quotes in the file.  So lines with
    an odd number of quotes are counted for each part of a file first; with the
    counts of the parts before it, every line is known to be whole or a piece of a
    longer record.  Only if there are pieces are lines shuffled.
    """
    value, quote = F.col("value"), F.lit('"')
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.when(value.contains("\r"), F.regexp_replace(value, "\r$", "")).otherwise(value).alias("text"),
        F.when(value.contains(quote), (F.length(value) - F.length(F.replace(value, quote, F.lit("")))) % 2).otherwise(0).alias("odd"))
    # One row for each part of a file.  Spark would sort all lines to keep a text for each group,
    # unless a collected set is among the results.
    parts = lines.groupBy("file", "start").agg(
        F.min("line").alias("first"), F.min_by("text", "line").alias("header"), F.sum("odd").alias("odd_lines"),
        F.collect_set("odd").alias("kinds")).drop("kinds").checkpoint()
    headers = parts.where(F.col("start") == 0).groupBy(F.ltrim("header", F.lit(BOM)).alias("header")).count().limit(2).collect()
    if len(headers) != 1:
        raise UnreadableCsv(f"{path}: " + ("files have different headers" if headers else "no header"))
    titles = parts.where(F.col("start") == 0).select(F.col("first").alias("line"))
    body = lines.join(F.broadcast(titles), "line", "left_anti")
    if not parts.agg(F.sum("odd_lines")).first()[0]:
        return headers[0].header, body.select(F.col("text").alias("record"))

    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.select("file", "start", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("earlier"))
    above = Window.partitionBy("file", "start").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = body.withColumn("above", F.coalesce(F.sum("odd").over(above), F.lit(0))).join(counts, ["file", "start"])
    before = F.col("earlier") + F.col("above")
    piece = (F.col("odd") == 1) | (before % 2 == 1)
    # The first and last line of a longer record are the odd ones, so they come in pairs.
    longer = (placed.where(piece).groupBy("file", F.floor(before / 2).alias("pair"))
              .agg(F.array_sort(F.collect_list(F.struct("start", "line", "text"))).alias("pieces"))
              .select(F.array_join(F.col("pieces.text"), "\n").alias("record")))
    return headers[0].header, placed.where(~piece).select(F.col("text").alias("record")).unionByName(longer)


def split_record(record: Column, width: int, sep: str) -> Column:
    """The fields of a record as an array; only records with quotes need the CSV parser."""
    options = {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv(record, ", ".join(f"_{i} string" for i in range(width)), options)
    # Within the function the parsed record is a value, so it is parsed once for all fields.
    unquoted = F.get(F.transform(F.array(parsed), lambda row: F.array(*[row[f"_{i}"] for i in range(width)])), F.lit(0))
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, re.escape(sep), -1))


def csv_columns(spark, path: str, schema: T.StructType, sep: str = ",") -> tuple[DataFrame, dict[str, Column]]:
    """Declared columns of delimited files, and per typed column the texts that do not convert."""
    header, records = csv_records(spark, path)
    names = next(csv.reader([header], delimiter=sep))
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise UnreadableCsv(f"{path}: missing column {', '.join(missing)}")
    values = records.where(F.col("record") != "").select(split_record(F.col("record"), len(names), sep).alias("all fields"))
    texts = {f.name: F.get("all fields", F.lit(names.index(f.name))) for f in schema.fields}
    return (values.select("*", *[typed(texts[f.name], f.dataType).alias(f.name) for f in schema.fields]),
            {f.name: F.when(F.col(f.name).isNull() & ~texts[f.name].isin(NULL_TOKENS), texts[f.name])
             for f in schema.fields if f.dataType != T.StringType()})


def typed(text: Column, dtype: T.DataType) -> Column:
    """A field's value, null for missing-value tokens and for text that does not convert."""
    if dtype == T.StringType():
        return F.when((F.octet_length(text) > max(map(len, NULL_TOKENS))) | ~text.isin(NULL_TOKENS), text)
    value = text.try_cast(dtype)
    # Of the tokens, only the spellings of NaN convert to a number.
    return F.nanvl(value, F.when(~text.isin(NULL_TOKENS), F.lit(float("nan")))) if dtype == T.DoubleType() else value


def faults(wrong: dict[str, Column]) -> list[Column]:
    """Aggregates: how many values of each column do not convert, and the first of them."""
    return [x for name, value in wrong.items()
            for x in (F.count(value).alias(f"n_{name}"), F.min(value).alias(f"first_{name}"))]


def raise_faults(path: str, wrong: dict[str, Column], found: dict) -> None:
    problems = [f"{found[f'n_{name}']} in {name}, such as {found[f'first_{name}']!r}"
                for name in wrong if found[f"n_{name}"]]
    if problems:
        raise UnreadableCsv(f"{path}: values of the wrong type: {'; '.join(problems)}")


def read_csv(spark, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited files with a header into a declared schema.

    Columns are found by name, so their order and further columns do not
    matter; a missing one is an error.  Quoted fields may hold separators,
    line breaks and doubled quotes; a field with a quote in it must be quoted.
    Missing-value tokens become null.  Values that do not convert
    to their column's type are counted and reported by ``UnreadableCsv``, with
    the first example of each column.
    """
    values, wrong = csv_columns(spark, path, schema, sep)
    if wrong:
        raise_faults(path, wrong, values.agg(*faults(wrong)).first().asDict())
    return values.select(*schema.names)


def convert_csv(spark, path: str, schema: T.StructType, target: str, sep: str = ",") -> None:
    """Write delimited files as a Parquet table, checking the values on the way, so they are parsed once.

    Reads like ``read_csv`` and raises the same error, after the write.
    """
    values, wrong = csv_columns(spark, path, schema, sep)
    any_wrong = F.coalesce(*wrong.values(), F.lit(None)).isNotNull()
    checked = Observation()
    # While writing, rows with a fault are only counted; what is wrong with them is looked up if there are any.
    (values.select(*schema.names, any_wrong.alias("any wrong")).observe(checked, F.count_if("any wrong").alias("rows"))
     .select(*schema.names).write.parquet(target))
    if checked.get["rows"]:
        raise_faults(path, wrong, values.agg(*faults(wrong)).first().asDict())
