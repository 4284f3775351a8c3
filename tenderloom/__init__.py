"""Public-procurement analytics on Spark: from landed feed pages to niches and tender alerts."""

from tenderloom.session import start_session
from tenderloom.settings import Rules, Run
from tenderloom.sources.store import Store

__all__ = ["Rules", "Run", "Store", "start_session"]
