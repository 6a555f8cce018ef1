"""Default locations of a deployment's topics, tables, model and checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from hertzline.session import new_scratch_path
from hertzline.sources.folders import Folder
from hertzline.sources.topics import FolderTopic, KafkaTopic, MergedTopics, Topic


@dataclass(frozen=True)
class Site:
    """The storage layout under one root directory. Topics use Kafka if ``kafka_servers`` is set."""

    root: str
    kafka_servers: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Site":
        """Return an empty site in the cluster's shared directory, for a single run."""
        return cls(new_scratch_path(spark, purpose))

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any job has written tables under the root."""
        return (Folder(spark, self.root) / "tables").exists()

    def topic(self, name: str) -> Topic:
        """Return the topic with the given name."""
        if self.kafka_servers:
            return KafkaTopic(self.kafka_servers, name)
        return FolderTopic(f"{self.root}/topics/{name}", name)

    def topics(self, *names: str) -> MergedTopics:
        """Combine the named topics into a single streaming source."""
        return MergedTopics([self.topic(name) for name in names])

    def table(self, name: str) -> str:
        """Return the path to the named table."""
        return f"{self.root}/tables/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a job."""
        return f"{self.root}/checkpoints/{job_name}"

    @property
    def history(self) -> str:
        """Path to the archive."""
        return self.table("history")

    @property
    def alert_store(self) -> str:
        """Path to the alert store."""
        return self.table("alert_store")

    @property
    def offset_commits(self) -> str:
        """Path to the table of committed consumer offsets."""
        return self.table("offset_commits")

    @property
    def model(self) -> str:
        """Path to the anomaly classifier."""
        return f"{self.root}/models/anomaly"
