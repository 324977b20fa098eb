"""Streaming jobs. Each reuses the batch operators and updates an output table after every micro-batch.

Spark replays an interrupted batch from the checkpoint with the same batch ID and :class:`IncrementalTable` commits
each ID once, so writes are exactly-once across restarts. There are no watermarks, because late data must never be
dropped. Deduplication keeps only the keys in state, using RocksDB to hold them on disk rather than on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators import cleaning, estimates, metrics, pages
from postlens.operators.crawls import LINK_KEY
from postlens.operators.domains import InlineDomain
from postlens.operators.estimates import ANSWER_COLUMNS, Scorer
from postlens.operators.pages import FETCH_ORDER_COLUMNS
from postlens.operators.places import Gazetteer
from postlens.operators.relational import newest
from postlens.schemas import POSTINGS, TABLES
from postlens.sources.files import join_path
from postlens.sources.incremental import IncrementalTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A stream's distinct ownership values are not known in advance, so only these are recovered from other columns.
COMMON_OWNERS = ("Public", "Private")
CRAWLED_FIELDS = (
    "job_title",
    "seniority_level",
    "role",
    "status",
    "company",
    "location",
    "post_date",
    "headquarter",
    "salary",
)
DAILY_KEY = ("run_name", "score_day")
DAILY_METRICS = ("n_cases", "mae", "rmse", "mape", "mean_residual", "within_10")


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the declared schema of a standard table."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate the stream by ``keys``, keeping the first row to arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a hot key would overload one task. To limit this
    skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` while a query starts, without overriding values already set on the session.

    Each shuffle partition opens a state store per batch, so local mode uses one partition per core instead of 200.
    """
    sc = spark.sparkContext
    settings = dict(STATE_SETTINGS)
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with callbacks to write each micro-batch and to read the output table."""

    stream: DataFrame
    output: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._process
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.output, "checkpoint")
        )
        with _use_state_store_settings(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch once and write it. Spark must update its state even for an already committed batch."""
        batch.persist().count()
        try:
            self.store(batch, batch_id)
        finally:
            batch.unpersist()


def answer_requests(requests: DataFrame, output: str, model: Scorer) -> StreamingJob:
    """Build a job that appends one estimate per request to ``answers``, even for duplicate or late requests."""
    answers = IncrementalTable(requests.sparkSession, join_path(output, "answers"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("requested_at").alias("request_day")
        answers.add(
            estimates.score_requests(batch, model).select(
                "request_id", day, *ANSWER_COLUMNS
            ),
            batch_id,
        )

    return StreamingJob(
        deduplicate_stream(requests, ["request_id"]), output, write_batch, answers.read
    )


def _merge_links(links: DataFrame) -> DataFrame:
    return links.groupBy("url").agg(
        F.sum("n_pages").alias("n_pages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def track_links(listing_pages: DataFrame, output: str) -> StreamingJob:
    """Build a job that maintains ``job_links``: the listing page count and first and last seen dates per URL."""
    links = IncrementalTable(
        listing_pages.sparkSession, join_path(output, "job_links"), _merge_links
    )
    fetches = pages.with_links(listing_pages.where("http_status = 200"))
    deduped = deduplicate_stream(
        fetches.select("page_id", "links", F.to_date("fetched_at").alias("day")),
        ["page_id"],
    )
    occurrences = deduped.selectExpr(
        "explode(links) AS url",
        "1L AS n_pages",
        "day AS first_seen",
        "day AS last_seen",
    )
    return StreamingJob(occurrences, output, links.add, links.read)


def extract_postings(job_pages: DataFrame, output: str) -> StreamingJob:
    """Build a job that upserts the latest usable version of each posting per crawl into ``crawled_postings``.

    Unusable pages go to ``quarantine``. Both merges are idempotent, so the job needs no streaming state.
    """
    spark = job_pages.sparkSession
    keep_latest = partial(newest, keys=LINK_KEY, order=FETCH_ORDER_COLUMNS)
    postings = IncrementalTable(
        spark, join_path(output, "crawled_postings"), keep_latest
    )
    quarantine = quarantined_pages(spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        postings.add(batch.where("usable").drop("usable"), batch_id)
        quarantine.add(
            batch.where("NOT usable").select(*LINK_KEY, *FETCH_ORDER_COLUMNS), batch_id
        )

    fetches = pages.parse_job_pages(job_pages).select(
        *LINK_KEY, *FETCH_ORDER_COLUMNS, *CRAWLED_FIELDS, "usable"
    )
    return StreamingJob(
        fetches, output, write_batch, lambda: postings.read().drop("fetched_at")
    )


def quarantined_pages(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the deduplicated table of unusable fetches written by :func:`extract_postings`."""
    return IncrementalTable(
        spark, join_path(output, "quarantine"), lambda df: df.distinct()
    )


def clean_postings(
    raw: DataFrame,
    output: str,
    gazetteer: Gazetteer,
    owners: Sequence[str] = COMMON_OWNERS,
) -> StreamingJob:
    """Build a job that cleans the recent postings in each batch and appends them to ``cleaned_postings``."""
    cleaned = IncrementalTable(raw.sparkSession, join_path(output, "cleaned_postings"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned.add(
            cleaning.clean(batch, gazetteer, InlineDomain(owners)).select(
                *POSTINGS.names
            ),
            batch_id,
        )

    return StreamingJob(cleaning.filter_recent(raw), output, write_batch, cleaned.read)


def monitor_errors(prediction_log: DataFrame, output: str) -> StreamingJob:
    """Build a job that maintains ``daily_metrics``. Each batch upserts only the runs and days with new cases."""
    keep_latest = partial(newest, keys=DAILY_KEY, order=["batch_no"])
    metrics_table = IncrementalTable(
        prediction_log.sparkSession, join_path(output, "daily_metrics"), keep_latest
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        metrics_table.add(
            batch.withColumn("batch_no", F.lit(batch_id).cast("bigint")), batch_id
        )

    cases = (
        metrics.with_predicted_euros(prediction_log)
        .where("is_case")
        .withColumn("score_day", F.to_date("scored_at"))
    )
    new_cases = deduplicate_stream(
        cases.select(*DAILY_KEY, "case_id", "actual", "predicted"),
        ["run_name", "case_id"],
    )
    daily_metrics = metrics.measure(
        metrics.with_errors(new_cases), DAILY_KEY, DAILY_METRICS
    )
    return StreamingJob(
        daily_metrics,
        output,
        write_batch,
        lambda: metrics_table.read().drop("batch_no"),
    )
