"""panelcast: Spark jobs to curate, profile and forecast many time series."""

import sys

from pyspark import cloudpickle

# Functions run inside Python tasks are shipped by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
