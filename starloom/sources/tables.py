"""Stored input tables: one Parquet table per raw feed under a common folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class InputTables:
    """The six raw feeds stored as Parquet tables in one folder.

    ``song_files`` and ``listen_log`` carry ``source_file`` (and the catalog
    ``line_no``), the file and record position each row was delivered in.
    """

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def song_files(self) -> DataFrame:
        return self._read("song_files")

    @property
    def listen_log(self) -> DataFrame:
        return self._read("listen_log")

    @property
    def listen_csv(self) -> DataFrame:
        return self._read("listen_csv")

    @property
    def city_payments(self) -> DataFrame:
        return self._read("city_payments")

    @property
    def benefit_breakdown(self) -> DataFrame:
        return self._read("benefit_breakdown")

    @property
    def city_pledges(self) -> DataFrame:
        return self._read("city_pledges")
