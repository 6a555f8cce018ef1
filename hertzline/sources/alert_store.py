"""Storage for alert documents, keyed by document ID."""

from hertzline.schemas import ALERT_DOCUMENT_SCHEMA
from hertzline.sources.tables import KeyedTable


def open_alert_store(path: str) -> KeyedTable:
    """Open the alert store at ``path``. Until written, it reads as empty with its declared schema."""
    return KeyedTable(path, ALERT_DOCUMENT_SCHEMA, ["doc_id"])
