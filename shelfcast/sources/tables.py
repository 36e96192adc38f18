"""Readers for the raw retail tables.

Every table is read with its declared schema.  Because several rules keep
"the first row that arrived" for a key, each reader can attach an arrival
order column ``_ord`` that is stable whatever the file splitting or the
number of tasks: the row's index inside its Parquet file (plus the file path
when a table spans several files, whose names sort in arrival order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfcast.session import bounded_tasks
from shelfcast.sources.schemas import RETAIL_TABLES, SCHEMAS

ORDER_COL = "_ord"

# Other file names under which a table may be delivered.
ALIASES = {"events_calendar": ["ws_events_calendar"]}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _arrival_order(df: DataFrame, fmt: str) -> Column:
    if fmt == "parquet":
        if len(df.inputFiles()) <= 1:
            return F.col("_metadata.row_index")
        return F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    # Text formats have no row index: a block's rows are read in order, so
    # (file, block start, id within the task) orders rows as they arrived.
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _canonical(name: str) -> str:
    for canonical, others in ALIASES.items():
        if name in others:
            return canonical
    return name


def _parse_text(col: Column, data_type) -> Column:
    """Text to a declared type; integers also accept integral decimals such as ``5.0``."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        as_double = col.try_cast("double")
        integral = F.when(as_double == F.floor(as_double), as_double.cast(data_type))
        return F.coalesce(col.try_cast(data_type), integral)
    return col.try_cast(data_type)


def input_version(spark: SparkSession, root: str, names: Sequence[str] = RETAIL_TABLES) -> str:
    """A short text that changes whenever a file of these tables in ``root`` is added, removed or replaced.

    Files are told apart by path, size and modification time; contents are not
    read, and the listing is folded into one number where it is made.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{root.rstrip('/')}/{{{','.join(names)}}}.parquet")
    )
    count, folded = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{(folded or 0) & (1 << 64) - 1:x}"


def empty_table(spark: SparkSession, name: str, with_order: bool = False) -> DataFrame:
    """A typed, empty table: a missing source still yields its columns."""
    df = spark.createDataFrame([], SCHEMAS[name])
    if with_order:
        df = df.withColumn(ORDER_COL, F.lit(None).cast("long"))
    return df


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    with_order: bool = False,
    fmt: str = "parquet",
    missing_ok: bool = True,
) -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read by header and then cast
    by column name, since an explicit CSV schema binds by position.  A
    missing table gives a typed empty frame when ``missing_ok``.  Jobs over
    these tables run in tasks of bounded size (see ``session.bounded_tasks``).
    """
    bounded_tasks(spark)
    schema = SCHEMAS[_canonical(name)]
    path = table_path(root, name, fmt)
    try:
        if fmt == "parquet":
            df = spark.read.schema(schema).parquet(path)
        elif fmt == "csv":
            raw = spark.read.option("header", True).csv(path)
            df = raw.select(
                *[
                    (
                        _parse_text(F.col(f.name), f.dataType)
                        if f.name in raw.columns
                        else F.lit(None).cast(f.dataType)
                    ).alias(f.name)
                    for f in schema.fields
                ],
                F.col("_metadata"),
            )
        else:
            raise ValueError(f"unsupported format {fmt!r}")
        if with_order:
            order = _arrival_order(df, fmt)
            df = df.select(*[F.col(f.name) for f in schema.fields], order.alias(ORDER_COL))
        elif fmt != "parquet":
            df = df.select(*[f.name for f in schema.fields])
        return df
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return empty_table(spark, _canonical(name), with_order)
        raise


def load_catalog(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    with_order: bool = True,
    names: list[str] | None = None,
) -> dict[str, DataFrame | None]:
    """The retail tables of a run, keyed by name.

    A table whose file is absent maps to ``None``; the panel then applies
    that table's documented default instead of joining it.
    """
    out: dict[str, DataFrame | None] = {}
    for name in names or RETAIL_TABLES:
        out[name] = None
        for stored_as in [name] + ALIASES.get(name, []):
            try:
                df = read_table(spark, root, stored_as, with_order=with_order, fmt=fmt, missing_ok=False)
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                continue
            out[name] = df
            break
    return out
