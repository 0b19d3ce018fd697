"""Hospital cost and quality analytics on Spark, for data that arrives as periodic snapshots."""

import logging

from wardlens.jobs.end_to_end import run_end_to_end
from wardlens.plans.warehouse import Warehouse
from wardlens.session import build_session

__all__ = ["Warehouse", "build_session", "run_end_to_end"]
__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
