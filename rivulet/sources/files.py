"""File readers: CSV by position, CSV under a declared schema, CSV by header name, JSON."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Options for CSV as landed by the scrapers: one header line, RFC 4180
# quoting ("" inside quotes), fields that may span lines, short and long
# rows tolerated, values kept with their spaces.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str],
                        with_path: str | None = "file_path", **options: str) -> DataFrame:
    """CSV fields by position as text under ``names``; short rows padded with NULL, long rows cut.

    ``with_path`` adds each row's source object path from the file metadata.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options}).schema(text_schema(names))
    df = reader.csv(path)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias(with_path), *names)
    return df


def read_csv_declared(spark: SparkSession, path: str | Sequence[str], schema: StructType | str,
                      header: bool = True, **options: str) -> DataFrame:
    """CSV under a declared schema; values beyond the declared columns are ignored."""
    opts = {**CSV_READ_OPTIONS, "header": str(header).lower(), **options}
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.options(**opts).schema(schema).csv(paths)


def _headers(spark: SparkSession, path: str, options: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header line; Spark reads no further than that line."""
    files = [r[0] for r in spark.read.format("binaryFile").load(path).select("path").collect()]

    def header(file: str) -> tuple[str, ...]:
        return tuple(c.strip().lower() for c in spark.read.options(**options).csv(file).columns)

    with ThreadPoolExecutor(max_workers=8) as pool:
        found: dict[tuple[str, ...], list[str]] = {}
        for file, names in zip(files, pool.map(header, files)):
            found.setdefault(names, []).append(file)
    return found


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """A folder of CSV files whose column order differs per file, aligned by header name.

    Names are compared without case, and undeclared columns may stand
    anywhere.  The header lines are read first; files with the same header
    are then read together, each record once.  A file whose header lacks a
    declared column, or has it twice, raises an error that names the file,
    and so does a cell that can't be read as its declared type when the rows
    are used (:func:`split_unreadable` keeps such records apart instead).
    Files without any line, or with a header alone, add no rows.
    """
    opts = {**CSV_READ_OPTIONS, **options}
    out = spark.createDataFrame([], schema)
    for header, files in _headers(spark, path, opts).items():
        if not header:
            continue
        wrong = [f.name for f in schema.fields if header.count(f.name.lower()) != 1]
        if wrong:
            raise ValueError(f"{files[0]}: the header must have each of these columns once: {', '.join(wrong)}")
        cells = spark.read.options(**opts).schema(text_schema([f"_c{i}" for i in range(len(header))])).csv(files)
        out = out.unionByName(cells.select(*[F.col(f"_c{header.index(f.name.lower())}").cast(f.dataType).alias(f.name)
                                             for f in schema.fields]))
    return out


def split_unreadable(records: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Text records as (typed records, records with unreadable cells).

    A cell is unreadable when it is not empty and isn't a value of its
    column's declared type.  Records with such a cell stay whole and as
    text, with ``unreadable`` naming each one: an array of (column_name in
    lower case, cell_text).
    """
    def cell(f: StructField) -> Column:
        bad = (F.col(f.name) != "") & F.col(f.name).try_cast(f.dataType).isNull()
        return F.when(bad, F.struct(F.lit(f.name.lower()).alias("column_name"), F.col(f.name).alias("cell_text")))

    marked = records.withColumn("unreadable", F.array_compact(F.array(*[cell(f) for f in schema.fields])))
    good = marked.where(F.size("unreadable") == 0).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return good, marked.where(F.size("unreadable") > 0)


def read_json_documents(spark: SparkSession, path: str, multi_line: bool = False,
                        recursive: bool = False) -> DataFrame:
    """JSON files with the schema inferred by a distributed pass over every record.

    ``multi_line`` reads one document per file; ``recursive`` descends into
    sub-folders (partition folders are then not turned into columns).
    """
    return (spark.read.option("multiLine", str(multi_line).lower()).option("samplingRatio", "1.0")
            .option("recursiveFileLookup", str(recursive).lower()).json(path))


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The top-level columns of a DataFrame as rows: name, Spark type text, nullability."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean")
