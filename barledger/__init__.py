"""Price bar history on Spark: ingest, merge, audit and serve vendor extracts."""

from barledger.sources.landing import Landing
from barledger.storage.store import Store

__all__ = ["Landing", "Store"]
