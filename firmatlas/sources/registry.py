"""Access the stored registry: a folder with one Parquet table (file or directory) per kind."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.text import strip
from firmatlas.session import run_concurrently
from firmatlas.sources.schemas import (
    LOOKUP_TABLES,
    COLUMNS,
    KINDS,
    table_schema,
    string_schema,
)
from firmatlas.workspace import StoredFile, exists, list_files, qualify_path

# Accepted names for the city lookup table's code, name and state columns, most common first.
CITY_COLUMN_ALIASES = {
    "codigo": (
        "codigo",
        "cod_municipio",
        "codigo_municipio",
        "id_municipio",
        "municipio",
    ),
    "descricao": (
        "descricao",
        "nome",
        "municipio_nome",
        "nome_municipio",
        "descricao_municipio",
    ),
    "uf": ("uf", "sigla_uf", "estado", "sg_uf"),
}


class UnreadableTableError(RuntimeError):
    """A table is missing, corrupt or lacks required columns. Jobs fail rather than report zeros."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table under ``folder``."""
    return f"{folder}/{name}.parquet"


@dataclass(frozen=True)
class Registry:
    """Lazy access to the tables under ``folder``, with their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, using its declared schema to avoid a schema inference job."""
        try:
            df = self.spark.read.schema(table_schema(name)).parquet(self.path(name))
        except PySparkException as error:
            raise UnreadableTableError(
                f"Cannot read {name} at {self.path(name)}: {error}"
            ) from error
        # Partition discovery can add columns or change the column order.
        has_expected_columns = name not in COLUMNS or tuple(df.columns) == COLUMNS[name]
        return df if has_expected_columns else df.select(*COLUMNS[name])

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    @property
    def companies(self) -> DataFrame:
        return self.table("empresas")

    @property
    def establishments(self) -> DataFrame:
        return self.table("estabelecimentos")

    @property
    def partners(self) -> DataFrame:
        return self.table("socios")

    @property
    def tax_regimes(self) -> DataFrame:
        return self.table("simples")

    @property
    def activities(self) -> DataFrame:
        return self.table("cnaes")

    @property
    def saved_forms(self) -> DataFrame:
        return self.table("saved_filters")

    @property
    def cities(self) -> DataFrame:
        """The city lookup table, with columns normalized to codigo, descricao and, if present, uf.

        Column names vary because the table is often replaced by a richer third-party one.
        """
        raw_cities = self._as_stored("municipios")
        source_columns = {column.lower(): column for column in raw_cities.columns}
        resolved = {}
        for canonical_name, aliases in CITY_COLUMN_ALIASES.items():
            matches = [
                source_columns[alias] for alias in aliases if alias in source_columns
            ]
            if matches:
                resolved[canonical_name] = (
                    F.col(matches[0]).cast("string").alias(canonical_name)
                )
        if not {"codigo", "descricao"} <= resolved.keys():
            raise UnreadableTableError(
                f"municipios has no code or no name among {raw_cities.columns}"
            )
        return raw_cities.select(*resolved.values())

    @property
    def city_names(self) -> DataFrame:
        """The city lookup table, with whitespace trimmed from the names."""
        return self.cities.select("codigo", strip("descricao").alias("descricao"))

    def data_files(self, name: str) -> list[StoredFile]:
        """List a table's data files without opening them, excluding marker and temporary files."""
        root = qualify_path(self.spark, self.path(name))
        files = list_files(self.spark, root)
        return sorted(
            file for file in files if not re.search("/[._]", file.path[len(root) :])
        )

    def row_count(self, name: str) -> int:
        with self._reading(name):
            return self.table(name).count()

    def stored_files(
        self, kinds: Sequence[str] = KINDS, per: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``kind``, ``records`` and ``size_mb`` for each non-empty file in the given tables.

        Uses a single scan for all tables and reads no data columns, except any string columns
        listed in ``per`` to group the counts by.
        """
        stats_schema = (
            string_schema(*per, "kind").add("records", "long").add("size_mb", "double")
        )
        paths = [self.path(kind) for kind in kinds if self.has(kind)]
        if not paths:
            return self.spark.createDataFrame([], stats_schema)
        df = self.spark.read.schema(string_schema(*per)).parquet(
            *paths, recursiveFileLookup=True
        )
        file_stats = df.groupBy(
            *per, "_metadata.file_path", "_metadata.file_size"
        ).count()
        kind = F.regexp_extract(
            "file_path", rf".*/({'|'.join(kinds)})\.parquet(/|$)", 1
        )
        size_mb = F.col("file_size") / (1 << 20)
        return file_stats.select(*per, kind, "count", size_mb).toDF(*stats_schema.names)

    def verify(self, *names: str) -> None:
        """Eagerly validate the named registry tables and raise one error listing all failures."""
        results = run_concurrently(
            self.spark, *(lambda n=name: self._fault(n) for name in names)
        )
        errors = [error for error in results if error]
        if errors:
            raise UnreadableTableError("\n".join(errors))

    def create_views(self) -> list[str]:
        """Register the existing registry tables as temp views, caching the lookup tables."""
        names = [name for name in KINDS if self.has(name)]
        for name in names:
            df = self.table(name)
            (df.cache() if name in LOOKUP_TABLES else df).createOrReplaceTempView(name)
        return names

    def _as_stored(self, name: str) -> DataFrame:
        with self._reading(name):
            return self.spark.read.parquet(self.path(name))

    @contextmanager
    def _reading(self, name: str) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            reason = str(getattr(error, "java_exception", error)).splitlines()[0]
            raise UnreadableTableError(
                f"Cannot read {name} at {self.path(name)}: {reason}"
            ) from error

    def _fault(self, name: str) -> str | None:
        try:
            actual_columns = self._as_stored(name).columns
        except UnreadableTableError as error:
            return str(error)
        missing = [column for column in COLUMNS[name] if column not in actual_columns]
        return (
            f"Table {name} lacks the columns {', '.join(missing)}" if missing else None
        )
