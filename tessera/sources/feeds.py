"""Tables as comma-separated text, without loss in either direction.

A feed is UTF-8 text with a header line. Fields that hold commas, quotes or line
breaks are quoted, with inner quotes doubled. A null is an empty field, an empty
text is a pair of quotes.

A quoted field may span lines, so one task reads a whole file. ``write_feed``
therefore cuts a table into many files; suppliers of large feeds should do the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import parse_timestamp
from tessera.sources.tables import SchemaMismatch

TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
QUOTING = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# With this mark for nulls, Spark tells an empty field from a pair of quotes. No text feed holds NUL characters.
NULL = "\0"


def write_feed(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table as a feed of files with up to ``rows_per_file`` rows each."""
    (df.write.options(**QUOTING, quoteAll=False, timestampFormat=TIMESTAMP, timestampNTZFormat=TIMESTAMP,
                      maxRecordsPerFile=rows_per_file).csv(path))


def typed(name: str, kind: T.DataType) -> Column:
    """A text column as another type; null where the text does not fit."""
    if isinstance(kind, T.StringType):
        return F.col(name)
    if isinstance(kind, T.TimestampNTZType):
        return F.coalesce(parse_timestamp(name, TIMESTAMP), parse_timestamp(name))
    return F.col(name).try_cast(kind)


def import_feed(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Read a feed with declared column types and store it below ``out``; returns the table and the damaged records.

    Columns may come in any order, and undeclared ones are left out; a declared
    column that the header lacks is an error, and so are files with different headers. A
    record goes to the damaged ones if it has too few or too many fields or if a
    text does not fit its column's type. They come with ``damage`` (the columns
    at fault, or ``fields``), ``record`` (the whole text, where the number of fields is
    wrong) and ``texts`` (the fields by column name).
    """
    reader = spark.read.options(**QUOTING, multiLine=True, nullValue=NULL, emptyValue="", maxCharsPerColumn=-1, enforceSchema=False)
    header = reader.csv(path).columns
    if missing := [f.name for f in schema if f.name not in header]:
        raise SchemaMismatch(f"{path}: declared columns are missing: {', '.join(missing)}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_record"]])
    raw = reader.schema(texts).option("columnNameOfCorruptRecord", "_record").csv(path)

    misfits = F.filter(F.array(*[F.when(F.col(f.name).isNotNull() & typed(f.name, f.dataType).isNull(), F.lit(f.name)) for f in schema]),
                       lambda c: c.isNotNull())
    damage = F.when(F.col("_record").isNotNull(), "fields").when(F.size(misfits) > 0, F.array_join(misfits, ","))
    fields = F.map_from_arrays(F.array(*map(F.lit, header)), F.array(*[F.col(f"`{c}`") for c in header]))
    read = raw.withColumn("_damage", damage).select(
        *[typed(f.name, f.dataType).alias(f.name) for f in schema], F.col("_damage"), F.col("_record"),
        F.when(F.col("_damage").isNotNull(), fields).alias("_texts"), F.col("_damage").isNull().alias("_fits"))
    # One pass over the text: both kinds of records are written at once, each to its own folder.
    read.write.partitionBy("_fits").parquet(out)
    stored = spark.read.schema(read.schema).parquet(out)
    return (stored.filter("_fits").select(*schema.names),
            stored.filter("not _fits").select(F.col("_damage").alias("damage"), F.col("_record").alias("record"), F.col("_texts").alias("texts")))


def column_figures(df: DataFrame, table: str) -> DataFrame:
    """Per column: n_rows, n_null, n_distinct (non-null values) and text_length (code points of a text column, else null).

    Values are first counted, so that a frequent one reaches the second step as one row.
    """
    text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    plain = [(F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string").alias(f.name) for f in df.schema]
    counts = df.select(*plain).unpivot([], df.columns, "column_name", "value").groupBy("column_name", "value").count()
    figures = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"), F.coalesce(F.sum(F.length("value") * F.col("count")), F.lit(0)).alias("length"))
    return figures.select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct",
                          F.when(F.col("column_name").isin(*text), F.col("length")).alias("text_length"))
