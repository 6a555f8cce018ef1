"""Indexer job that upserts alerts from a topic into the typed alert store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hertzline import names
from hertzline.operators.alerts import to_alert_documents
from hertzline.schemas import ALERT_DOCUMENT_SCHEMA, STRING, TIMESTAMP, build_schema
from hertzline.session import cached, run_concurrently
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.tables import AppendTable
from hertzline.sources.topics import Log
from hertzline.streaming.positions import ConsumerGroup
from hertzline.streaming.runner import StreamSettings, start_job

log = logging.getLogger(__name__)

_REJECT_SCHEMA = build_schema(doc_id=STRING, appended_at=TIMESTAMP, payload=STRING)


def start_indexer(
    spark: SparkSession,
    alerts: Log,
    store_path: str,
    rejects_path: str,
    stream: StreamSettings,
) -> StreamingQuery:
    """Start upserting alerts keyed by their log record ID, so replays are idempotent.

    Records that do not match the store's schema are written to a rejects table with their ID.
    """
    store, rejects_table = open_alert_store(store_path), AppendTable(
        rejects_path, _REJECT_SCHEMA
    )
    consumer_group, total_indexed = ConsumerGroup(stream, names.INDEXER_GROUP), 0

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        nonlocal total_indexed
        session = batch.sparkSession
        with cached(to_alert_documents(stream.spread(batch)), now=True) as documents:
            accepted = documents.filter("accepted").select(*ALERT_DOCUMENT_SCHEMA.names)
            accepted = accepted.dropDuplicates(["doc_id"])
            rejected = documents.filter(~F.col("accepted"))
            actions = [
                accepted.count,
                partial(consumer_group.positions_after, documents, commit_id),
                partial(store.upsert, accepted, commit_id),
                partial(rejects_table.append, rejected, commit_id),
            ]
            accepted_count, offsets, *_ = run_concurrently(session, actions)
        consumer_group.commit(session, offsets, commit_id)
        total_indexed += accepted_count
        log.info("%d documents indexed since the start", total_indexed)

    return start_job(stream.read(spark, alerts), write_batch, stream)
