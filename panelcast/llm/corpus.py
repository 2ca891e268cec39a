"""Corpus table schemas, and row and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "labels": "doc_id bigint, quality int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, casting known columns to their declared types and leaving others unchanged."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    known_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name in df.columns
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in known_fields}
    )


def is_held_out() -> Column:
    """Return true for the third of documents held out from all training, and false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add each struct field as a column. If a Python UDF produces the struct, Spark evaluates it only once."""
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema).names}
    )


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``version`` (a content hash) for each ``id``.

    Rows with a null id are unrelated to each other, so one is kept per version.
    """
    value_cols = [name for name in df.columns if name != "id"]
    min_version_row = F.min_by(F.struct(*value_cols), "version").alias("chosen")
    return (
        df.groupBy("id", F.when(F.isnull("id"), F.col("version")))
        .agg(min_version_row)
        .select("id", "chosen.*")
    )
