"""Shared infrastructure for streaming jobs: checkpointing, the file source, and historical replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesfolio.operators.sizing import PARTITIONS_SETTING, estimate_partitions
from salesfolio.session import clone_session
from salesfolio.sources.files import FileSystem
from salesfolio.sources.merging import KeyedTable, bucket_of
from salesfolio.sources.schemas import get_schema_ddl
from salesfolio.sources.scratch import resolve_output_folder, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

# Maximum bytes of input files per micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.salesfolio.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3
# The file source reads whole files, so a single-file history is split into this many parts before replay.
_SINGLE_FILE_SPLITS = 3


def read_feed(
    spark: SparkSession, table: str, folder: str, only: str = "*"
) -> DataFrame:
    """Stream the Parquet files under ``folder``, recursively and regardless of age, with the schema of ``table``."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": only,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
    }
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that stream the ``feeds`` tables and write their results and checkpoint to ``output``."""

    feeds: tuple[str, ...] = ("fact_sales",)
    output_mode = "append"
    settings: Mapping[str, str | int] = {}

    def __init__(self, warehouse: Warehouse, output: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.output = output

    @abstractmethod
    def transform(self, warehouse: Warehouse) -> DataFrame:
        """Build the streaming DataFrame from a warehouse whose ``feeds`` tables are streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. After a failure, Spark retries with the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results of all micro-batches written so far."""

    def partitions(self) -> int:
        """Return the shuffle partition count, which is fixed at first start. Each adds a state file per micro-batch."""
        return estimate_partitions(self.warehouse.table("fact_sales"))

    @cached_property
    def session(self) -> SparkSession:
        """The session for reading feeds: a clone of the warehouse session with this job's settings and partitions."""
        return clone_session(
            self.spark, {**self.settings, PARTITIONS_SETTING: self.partitions()}
        )

    def by_account(self, name: str, *key_cols: str) -> KeyedTable:
        """Return a result table under ``output``, keyed by ``key_cols`` and bucketed by the first key column."""
        return KeyedTable(
            self.spark,
            f"{self.output}/{name}",
            key_cols,
            bucket_of(key_cols[0], self.partitions()),
        )

    def start(self, streams: Mapping[str, DataFrame], **trigger) -> StreamingQuery:
        """Start or resume the streaming query, given one stream per feed.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the query processes available data and stops.
        """
        if set(streams) != set(self.feeds):
            raise ValueError(
                f"{type(self).__name__} takes the streams {', '.join(self.feeds)}"
            )
        return (
            self.transform(self.warehouse.replacing(**streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(staging_scope()(self.store))
            .start()
        )

    def catch_up(self, landing: str) -> None:
        """Resume from the checkpoint, process new files in ``<landing>/<feed>``, and stop."""
        streams = {
            table: read_feed(self.session, table, f"{landing}/{table}")
            for table in self.feeds
        }
        self.start(streams).awaitTermination()

    def replay(self) -> None:
        """Replay the warehouse's historical data through the job.

        The query stops after each increment and resumes from its checkpoint for the next, so an interrupted or
        repeated replay continues where it left off.
        """
        streams = {}
        for increments in zip_longest(*map(self._deliveries, self.feeds)):
            streams |= {
                table: stream
                for table, stream in zip(self.feeds, increments)
                if stream is not None
            }
            self.start(streams).awaitTermination()

    def _deliveries(self, table: str) -> Iterator[DataFrame]:
        """Yield streams covering progressively more of a feed's history. Multi-file tables are read in place.

        A new job processes a single file first, so that write or checkpoint recovery errors surface early.
        """
        fs = FileSystem(self.spark, self.output)
        history = PlainTable(
            self.spark, f"{self.output}/history/{table}", partition_by=["delivery"]
        )
        folder = self.warehouse.location(table)
        file_names = {
            path.rpartition("/")[2] for path in self.warehouse.table(table).inputFiles()
        }
        if folder and len(file_names) > 1 and not history.exists():
            if not fs.exists(f"{self.output}/checkpoint"):
                yield read_feed(self.session, table, folder, only=min(file_names))
            yield read_feed(self.session, table, folder)
            return
        landing = f"{self.output}/landing/{table}"
        if not history.exists():
            history.replace(self._cut_by_arrival(self.warehouse.table(table)))
        partitions = history.partitions()
        if not partitions and not fs.names_in(landing):
            self.warehouse.table(table).write.parquet(f"{landing}/empty")
        if fs.names_in(landing):
            yield read_feed(self.session, table, landing)
        for partition in partitions:
            fs.rename(
                f"{history.path}/{partition}",
                f"{landing}/{partition.rpartition('=')[2]}",
            )
            yield read_feed(self.session, table, landing)

    @staticmethod
    def _cut_by_arrival(df: DataFrame) -> DataFrame:
        """Add a ``delivery`` column that buckets rows into equal-width intervals of load time."""
        load_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)"
        earliest, latest = df.selectExpr(
            f"min({load_seconds})", f"max({load_seconds})"
        ).first()
        bucket_expr = f"monotonically_increasing_id() % {_SINGLE_FILE_SPLITS}"
        if earliest != latest:
            bucket_expr = f"width_bucket({load_seconds}, {earliest}, {latest + 1}, {_SINGLE_FILE_SPLITS})"
        return df.selectExpr("*", f"{bucket_expr} AS delivery")

    @classmethod
    def run(
        cls, spark: SparkSession, source: str, output: str | None, landing: str | None
    ) -> DataFrame:
        """Process new files in ``landing``, or replay the history if it is None, and return the result."""
        job = cls(Warehouse(spark, source), resolve_output_folder(spark, output))
        if landing is None:
            job.replay()
        else:
            job.catch_up(landing)
        return job.result()
