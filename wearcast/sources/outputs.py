"""Write and read a job's named outputs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearcast.sources.storage import Location, get_checkpoint_dir

# Standard CSV quoting. Spark would otherwise escape with backslashes and trim the values it writes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """A job's output directory, with one subdirectory per output.

    Each output is staged and renamed into place once complete, so a failed run leaves the last
    successful output or none at all. Replaced outputs are archived under ``_replaced``.
    """

    folder: Location

    @classmethod
    def of(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Outputs":
        """Return outputs rooted at ``output_dir``, defaulting to a new shared directory named after the job."""
        return cls(
            Location(spark, output_dir)
            if output_dir
            else get_checkpoint_dir(spark).new_folder(job_name)
        )

    def publish(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Call ``write_fn`` on a staging directory, then publish that directory as output ``name``."""
        target = self.folder / name
        staging = self.folder.new_folder(f"_pending-{name}")
        write_fn(staging)
        if target.exists():
            target.move_to((self.folder / "_replaced").new_folder(name))
        staging.move_to(target)
        return target

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        target = self.publish(
            name,
            lambda staging: df.write.partitionBy(*partition_by).parquet(staging.path),
        )
        return df.sparkSession.read.schema(df.schema).parquet(target.path)

    def csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Location:
        """Write ``df`` as CSV files with a header."""
        writer = df.write.partitionBy(*partition_by).options(**_CSV_OPTIONS)
        return self.publish(name, lambda staging: writer.csv(staging.path))


def read_csv(folder: Location, schema: StructType | str) -> DataFrame:
    """Read files written by :meth:`Outputs.csv`. Empty strings and nulls are both read as null."""
    return (
        folder.spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder.path)
    )
