"""Read and import the archive's stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlog.schemas import RAW_TABLES, TABLE_SCHEMAS
from playlog.storage.files import Folder
from playlog.storage.warehouse import Batch, Warehouse


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. ``data_dir`` is a warehouse or contains ``<table>.parquet``."""
    warehouse = Warehouse(spark, data_dir)
    if table in warehouse.tables():
        return warehouse.read(table).to(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five catalogue tables, keyed by resource."""
    return {
        resource: read_table(spark, data_dir, table)
        for resource, table in RAW_TABLES.items()
    }


def import_tables(warehouse: Warehouse, data_dir: str, *tables: str) -> None:
    """Initialize warehouse tables from those in ``data_dir``.

    Plain Parquet is referenced in place, without copying. Later loads never write to it.
    """
    data_dir = Folder(warehouse.spark, data_dir).full_address()
    managed_tables = Warehouse(warehouse.spark, data_dir).tables()
    with warehouse.transaction() as transaction:
        for table in tables:
            if table in managed_tables:
                transaction.replace(table, read_table(warehouse.spark, data_dir, table))
            else:
                schema = StructType.fromDDL(TABLE_SCHEMAS[table])
                transaction.replace(table, Batch(_table_path(data_dir, table), schema))


def create_working_copy(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a scratch warehouse seeded with ``tables``, so a load can run without modifying ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    import_tables(warehouse, data_dir, *tables)
    return warehouse
