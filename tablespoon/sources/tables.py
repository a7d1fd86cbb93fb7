"""Reading the raw tables with their declared schemas, as one bundle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablespoon.schema import ALL_TABLES, spec


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a snapshot folder (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The schema is given, not inferred: a column missing from the file reads as NULL
    and a column stored with another type fails the job when the scan runs.
    """
    return spark.read.schema(spec(name).schema).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], spec(name).schema)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(folder, name)).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise
    return True


class Tables(Mapping[str, DataFrame]):
    """An immutable bundle of named DataFrames, loaded lazily from a folder.

    Operators take a bundle and return new DataFrames; write jobs return a new
    bundle built with :meth:`replace`, never changing their input.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        folder: str | None = None,
        clean: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._exists: dict[str, bool] = {}
        # Tables known to hold no exact copies (a conformed snapshot, say): the
        # operators then skip their de-duplication shuffle for them.
        self.clean: frozenset[str] = frozenset(clean)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        return cls(spark, folder=folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    def __iter__(self):
        names = set(self._frames)
        if self.folder is not None:
            names |= set(ALL_TABLES)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def has(self, name: str) -> bool:
        """Whether the table is in the bundle (given, or present in the folder)."""
        if name in self._frames:
            return True
        if self.folder is None:
            return False
        if name not in self._exists:
            self._exists[name] = table_exists(self.spark, self.folder, name)
        return self._exists[name]

    def replace(self, **frames: DataFrame) -> Tables:
        merged = {**self._frames, **frames}
        out = Tables(self.spark, merged, self.folder, self.clean - set(frames))
        out._exists = dict(self._exists)
        return out

    def mark_clean(self, *names: str) -> Tables:
        """The same bundle, with ``names`` declared free of exact copies."""
        out = Tables(self.spark, self._frames, self.folder, self.clean | set(names))
        out._exists = dict(self._exists)
        return out

    def is_clean(self, name: str) -> bool:
        return name in self.clean

    def only(self, names: Iterable[str]) -> Tables:
        return Tables(self.spark, {n: self[n] for n in names}, clean=self.clean & set(names))
