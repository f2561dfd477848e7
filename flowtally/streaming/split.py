"""Streaming jobs that split a text topic into two output topics and monitor the split for message loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.delivery import total
from flowtally.functions.times import window_start
from flowtally.model import MONITORING_TOPIC
from flowtally.operators import metering, records, routing
from flowtally.sources.topics import FileTopics, Topics
from flowtally.streaming.delivery import CopyDeliveryJob
from flowtally.streaming.job import Batch, StreamingJob
from flowtally.streaming.regeneration import MonitorRegenerationJob


class Split(StreamingJob):
    """Routes each message in ``topic`` to ``first`` or ``second`` with equal probability, without state or a shuffle.

    ``output`` stores the two output topics and defaults to the job's ``topics`` directory.
    """

    def __init__(
        self,
        topics: Topics,
        topic: str,
        first: str,
        second: str,
        folder: str,
        output: Topics | None = None,
    ):
        if len({topic, first, second} - {""}) < 3:
            raise ValueError(
                f"a split needs three different topic names, not {[topic, first, second]}"
            )
        super().__init__(topics.spark, folder)
        self.topics = topics
        self.topic = topic
        self.branches = (first, second)
        self.output = output or FileTopics(self.spark, f"{folder}/topics")

    def source(self, batch_limit: int | None) -> DataFrame:
        return self.topics.stream(self.topic, batch_limit)

    def process(self, batch: Batch) -> None:
        self.output.append(
            routing.split_into_topics(batch.rows, *self.branches), batch.load
        )

    def written(self) -> DataFrame:
        return self.output.read(*self.branches)


class MonitoredSplit(Split):
    """A split job that reports its consumed and produced message counts to two downstream jobs.

    Each batch appends its own monitoring records, so a late message simply adds another record to its window. The
    ``monitor`` job regenerates the records under ``name``, and the ``delivery`` job aggregates the copies.
    ``monitoring`` stores the monitoring topic and defaults to the job's ``monitoring`` directory.
    """

    def __init__(
        self,
        *split,
        name: str = "split",
        monitoring: Topics | None = None,
        monitoring_topic: str = MONITORING_TOPIC,
    ):
        super().__init__(*split)
        self.name = name
        self.monitoring_topic = monitoring_topic
        self.monitoring = monitoring or FileTopics.create(
            self.spark, f"{self.folder}/monitoring"
        )
        copies = FileTopics.create(self.spark, f"{self.folder}/copies")
        split_monitor = metering.build_split_monitor(name, self.topic, self.branches)
        options = {"output": copies, "topic": monitoring_topic}
        self.monitor = MonitorRegenerationJob(
            self.monitoring, split_monitor, f"{self.folder}/monitor", **options
        )
        self.delivery = CopyDeliveryJob(
            copies, monitoring_topic, f"{self.folder}/totals", metering.METER_INTERVAL
        )

    @property
    def jobs(self) -> list[StreamingJob]:
        """The three jobs in pipeline order, each reading the output of the previous one."""
        return [self, self.monitor, self.delivery]

    def process(self, batch: Batch) -> None:
        super().process(batch)
        reports = metering.meter_job(
            batch.rows, routing.split_into_topics(batch.rows, *self.branches), self.name
        )
        # Files have no broker to assign partitions and offsets. The session ID distinguishes equal counts from resends.
        topic_index = F.array_position(
            F.lit([self.topic, *self.branches]), F.col("topic")
        )
        envelope_columns = {
            "partition_no": (
                3 * F.rank().over(Window.partitionBy("topic").orderBy("ts"))
                - topic_index
            ).cast("int"),
            "log_offset": F.lit(batch.number).cast("long"),
            "msg_key": F.lit(self.name).cast("binary"),
            "session_id": F.lit(f"{self.name}-{batch.number}"),
        }
        self.monitoring.append(
            records.encode(
                reports.withColumns(envelope_columns), self.monitoring_topic
            ),
            batch.load,
        )

    def report(self) -> DataFrame:
        """Return delivery metrics per window, with ``sent`` and ``metered`` message counts for each output topic."""
        window = window_start("ts", metering.METER_INTERVAL).alias("window_start")

        def sum_by_branch(df: DataFrame, prefix: str) -> DataFrame:
            sums = (
                total("msg_count", F.col("topic") == branch) for branch in self.branches
            )
            return (
                df.groupBy(window)
                .agg(*sums)
                .toDF("window_start", f"{prefix}_a", f"{prefix}_b")
            )

        reports = records.decode_unchecked(self.monitoring.read(self.monitoring_topic))
        sent = sum_by_branch(self.written().withColumn("msg_count", F.lit(1)), "sent")
        metered = sum_by_branch(
            reports.filter(F.col("client_id") == self.name), "metered"
        )
        delivery = self.delivery.table.read().drop("status")
        joined = delivery.join(sent, "window_start", "full").join(
            metered, "window_start", "full"
        )
        return joined.select(
            *delivery.columns, *sent.columns[1:], *metered.columns[1:]
        ).fillna(0)
