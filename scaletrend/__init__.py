"""Smart-scale feed ingestion and weight-competition analytics on Apache Spark."""

from scaletrend.clock import Clock
from scaletrend.session import session_builder
from scaletrend.sources.store import Store

__all__ = ["Clock", "Store", "session_builder"]
