"""Short-term rental investment analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from rentyield.assumptions import Assumptions, Band
from rentyield.session import build_session

__all__ = ["Assumptions", "Band", "build_session"]

# Pickle by value the few Python helpers that run inside tasks, so the package
# does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
