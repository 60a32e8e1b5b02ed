"""Read input tables from Parquet, a catalog or a database and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.sources.filesystem import FileSystem
from weighbridge.sources.footers import FooterSummary, TableFooters
from weighbridge.sources.schemas import (
    SCHEMAS,
    SchemaMismatch,
    check_schema,
    date_column,
    ddl,
)

_DESCRIBE_TABLE_SQL = "DESCRIBE TABLE EXTENDED IDENTIFIER(?)"
# Column metadata key for the default value that the catalog applies to files missing the column.
_DEFAULT_VALUE_KEY = "EXISTS_DEFAULT"


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session's catalog."""

    name: str


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. For large tables, set Spark's `partitionColumn` options to read in parallel."""

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


# A Parquet path, a catalog or JDBC table, or a caller-provided DataFrame.
Location = str | CatalogTable | DatabaseTable | DataFrame

# A directory containing each table as NAME.parquet, or a mapping from table name to location.
Sources = str | Mapping[str, Location]


@dataclass(frozen=True)
class ParquetFiles:
    """A table backed by Parquet files, whose `rows` have not been validated yet.

    Like an explicit read schema, a catalog does not validate files. It only supplies partition columns and defaults.
    """

    table: str
    rows: DataFrame
    location: str
    supplied: frozenset[str] = frozenset()

    def footers(self, paths: Iterable[str] | None = None) -> TableFooters:
        """Return the Parquet footers for the given file URLs, or for all files by default."""
        paths = self.rows.inputFiles() if paths is None else paths
        return TableFooters(
            self.rows.sparkSession, self.table, self.location, paths, self.supplied
        )

    def check(self, paths: Iterable[str] | None = None) -> FooterSummary:
        """Validate the footers and return their summary. Raises `SchemaMismatch` naming the first invalid file."""
        footers = self.footers(paths)
        summary = footers.findings()
        if summary.n_faulty:
            count_text = f"{summary.n_faulty} of {len(footers.paths)}"
            raise SchemaMismatch(
                f"{self.table}: {count_text} files are faulty; {summary.first_fault}"
            )
        return summary


def locate(sources: Sources, table: str) -> Location:
    """Resolve a table's location from `sources`."""
    if not isinstance(sources, Mapping):
        return f"{str(sources).rstrip('/')}/{table}.parquet"
    if table not in sources:
        raise KeyError(f"the sources give no location for the table {table}")
    return sources[table]


def resolve_parquet_files(
    spark: SparkSession, sources: Sources, table: str, **options: bool
) -> ParquetFiles | None:
    """Return the Parquet files behind a path or catalog table, read with `options`, or None for any other source."""
    match locate(sources, table):
        case str(path):
            df = spark.read.schema(ddl(table)).options(**options).parquet(path)
            return ParquetFiles(table, _select_declared_columns(df, table), path)
        case CatalogTable(name):
            details = {
                row.col_name: row.data_type
                for row in spark.sql(_DESCRIBE_TABLE_SQL, [name]).collect()
            }
            if details.get("Provider", "").lower() == "parquet":
                df = spark.read.options(**options).table(name)
                catalog_cols = {
                    column.name.lower()
                    for column in spark.catalog.listColumns(name)
                    if column.isPartition
                }
                catalog_cols |= {
                    column.name.lower()
                    for column in df.schema
                    if _DEFAULT_VALUE_KEY in column.metadata
                }
                return ParquetFiles(
                    table,
                    _select_declared_columns(df, table),
                    details["Location"],
                    frozenset(catalog_cols),
                )
    return None


def read_table(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    """Read the table's declared columns. Raises `SchemaMismatch` if any is missing or mistyped, even in one file."""
    return _read_and_validate(spark, sources, table)[0]


def read_table_with_date_range(
    spark: SparkSession, sources: Sources, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `read_table` result and a one-row DataFrame of its `earliest` and `latest` dates (null if none).

    For Parquet, the range comes from the footer statistics read during validation. The date column is scanned only
    for other sources, or if a file has no statistics.
    """
    df, summary = _read_and_validate(spark, sources, table)
    if summary and summary.knows_dates:
        bounds = [day and day.isoformat() for day in (summary.earliest, summary.latest)]
        return df, spark.sql(
            "VALUES (CAST(? AS DATE), CAST(? AS DATE)) AS extremes (earliest, latest)",
            bounds,
        )
    return df, df.agg(
        F.min(date_column(table)).alias("earliest"),
        F.max(date_column(table)).alias("latest"),
    )


def stream_table(
    spark: SparkSession, sources: Sources, table: str, files_per_batch: int
) -> DataFrame:
    """Read the table as a stream, from either a Parquet path or a caller-provided streaming DataFrame."""
    match locate(sources, table):
        case str(path):
            resolve_parquet_files(spark, sources, table).check()
            reader = spark.readStream.schema(ddl(table)).option(
                "maxFilesPerTrigger", files_per_batch
            )
            df = reader.parquet(
                _to_glob_pattern(path)
                if FileSystem(spark, path).is_file(path)
                else path
            )
        case DataFrame() as source_df if source_df.isStreaming:
            df = source_df
        case unsupported:
            raise TypeError(f"cannot stream {table} from {unsupported!r}")
    return _select_declared_columns(df, table)


def make_new_file_validator(
    spark: SparkSession, sources: Sources, *tables: str
) -> Callable[[], None]:
    """Return a callback for a running stream that validates the schema of files added since its previous call."""
    validated_by_table = {
        table: set() for table in tables if isinstance(locate(sources, table), str)
    }

    def validate_new_files() -> None:
        for table, validated_paths in validated_by_table.items():
            files = resolve_parquet_files(spark, sources, table)
            current_paths = set(files.rows.inputFiles())
            files.check(current_paths - validated_paths)
            validated_by_table[table] = current_paths

    return validate_new_files


def write_table(df: DataFrame, location: str | CatalogTable | DatabaseTable) -> None:
    """Write `df` as a new table for downstream tools, failing if it exists. Use a `Store` for replaceable tables."""
    match location:
        case CatalogTable(name):
            df.write.saveAsTable(name)
        case DatabaseTable(url, name, options):
            df.write.format("jdbc").save(url=url, dbtable=name, **options)
        case path:
            df.write.parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
    )


def _select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    check_schema(table, df.schema)
    declared_cols = list(SCHEMAS[table])
    return df if df.columns == declared_cols else df.select(*declared_cols)


def _to_glob_pattern(file_path: str) -> str:
    """Convert a file path to a glob, since streaming file sources accept a directory or glob but not a single file."""
    return f"{file_path[:-1]}[{file_path[-1]}]"


def _read_and_validate(
    spark: SparkSession, sources: Sources, table: str
) -> tuple[DataFrame, FooterSummary | None]:
    if files := resolve_parquet_files(spark, sources, table):
        return files.rows, files.check()
    match locate(sources, table):
        case CatalogTable(name):
            df = spark.table(name)
        case DatabaseTable(url, name, options):
            df = spark.read.format("jdbc").load(
                url=url, dbtable=name, preferTimestampNTZ=True, **options
            )
        case DataFrame() as source_df:
            df = source_df
        case unsupported:
            raise TypeError(f"cannot read {table} from {unsupported!r}")
    return _select_declared_columns(df, table), None
