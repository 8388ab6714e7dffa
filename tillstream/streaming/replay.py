"""Run a landed topic through a streaming job, as when it catches up after a stop.

The topic's messages are put into a source folder in stretches of ``seq``.  After each the job runs until
it has read everything, stops, and later resumes from its checkpoint.  Source, state and output lie
in the shared folder, and Spark writes them all in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import run_dir, use_utc
from tillstream.sources.topics import TOPIC_COLUMNS, read_topic
from tillstream.streaming.batches import BatchTables

TOPIC_SCHEMA = "seq bigint, partition int, arrival timestamp, msg_key string, value string"

#: Row groups of the source files.  A task reads whole ones, and most of a stretch may lie in a few files.
ROW_GROUP_BYTES = 4 << 20

Handler = Callable[[DataFrame, int, BatchTables], None]


def stretches(spark: SparkSession, data_dir: str, topic: str, parts: int) -> list[DataFrame]:
    """A landed topic cut into ``parts`` stretches of ``seq``, in order."""
    use_utc(spark)
    messages = read_topic(spark, data_dir, topic).select(*TOPIC_COLUMNS)
    low, high = messages.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return [messages]
    width = (high - low) // parts + 1
    return [messages.where(F.col("seq").between(start, start + width - 1)) for start in range(low, high + 1, width)]


def follow(spark: SparkSession, sources: dict[str, str], handler: Handler, work: str) -> BatchTables:
    """Run ``handler`` on all new files of some topic folders as micro-batches, then stop; ``work`` keeps state and checkpoint.

    Messages bear the name of their topic as ``log``.
    """
    tables = BatchTables(spark, f"{work}/state")
    topics = [spark.readStream.schema(TOPIC_SCHEMA).parquet(path).withColumn("log", F.lit(name)) for name, path in sources.items()]
    query = (reduce(DataFrame.unionByName, topics).writeStream.option("checkpointLocation", f"{work}/checkpoint")
             .foreachBatch(lambda batch, batch_id: handler(batch, batch_id, tables)).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def replayed(spark: SparkSession, data_dir: str, topics: str | tuple[str, ...], handler: Handler, parts: int = 4) -> BatchTables:
    """The tables of a job that has read whole landed topics side by side, stopping after each of their ``parts``."""
    topics = (topics,) if isinstance(topics, str) else topics
    work = run_dir(spark, f"streams/{topics[0]}")
    sources = {topic: f"{work}/source/{topic}" for topic in topics}
    for landed in zip_longest(*(stretches(spark, data_dir, topic, parts) for topic in topics)):
        for path, stretch in zip(sources.values(), landed):
            if stretch is not None:
                stretch.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        tables = follow(spark, sources, handler, work)
    return tables
