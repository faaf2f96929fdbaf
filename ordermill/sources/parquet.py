"""Read the exports as Parquet tables."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.reshape import conform_columns
from ordermill.sources.schemas import COLUMNS, to_ddl

Tables = Mapping[str, DataFrame]


class ParquetTables(Tables):
    """A mapping from table name to ``<folder>/<name>.parquet``, read with its declared schema.

    Each table is loaded on first access, which fails if a column is missing. ``keep_extra`` keeps undeclared columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str] = tuple(COLUMNS),
        keep_extra: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._keep_extra = keep_extra
        self._opened: dict[str, DataFrame | None] = dict.fromkeys(names)

    def __getitem__(self, name: str) -> DataFrame:
        if self._opened[name] is None:
            self._opened[name] = self._open(
                f"{self._folder}/{name}.parquet", COLUMNS[name]
            )
        return self._opened[name]

    def _open(self, path: str, schema: Mapping[str, str]) -> DataFrame:
        df = self._spark.read.schema(to_ddl(schema)).parquet(path)
        if _columns_of_first_file(df) == set(schema):
            return df
        inferred_df = self._spark.read.parquet(path)
        extra = {
            name: data_type
            for name, data_type in inferred_df.dtypes
            if name not in schema and self._keep_extra
        }
        columns = conform_columns(inferred_df, [*schema, *extra], path).columns
        return conform_columns(
            self._spark.read.schema(to_ddl({**schema, **extra})).parquet(path),
            columns,
            path,
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._opened)

    def __len__(self) -> int:
        return len(self._opened)


def _columns_of_first_file(df: DataFrame) -> set[str]:
    """Read the column names from the first file's footer, avoiding the Spark job that schema inference would run."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set(df.columns)
    class_names = (
        "org.apache.parquet.hadoop.ParquetFileReader",
        "org.apache.hadoop.fs.Path",
        "java.net.URI",
    )
    reader_cls, path_cls, uri_cls = (getattr(spark._jvm, name) for name in class_names)
    footer = reader_cls.readFooter(
        spark._jsc.hadoopConfiguration(), path_cls(uri_cls(files[0]))
    )
    return {
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    }


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    return next(iter(tables.values())).sparkSession
