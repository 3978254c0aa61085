"""geoenrich: enrich GPS capture tables with WGS84 positions and report device-group usage.

The library is a set of ``DataFrame -> DataFrame`` building blocks plus a few jobs that run
actions and write files:

* ``geoenrich.sources``   typed table readers, schema evolution and the CSV report sink
* ``geoenrich.functions`` column-level helpers: grid reprojection, boxes, distances, time parts
* ``geoenrich.operators`` converters, the keyed position update, the box join, ordering
* ``geoenrich.plans``     enrichment, usage reports, audits and upload-feed jobs
* ``geoenrich.streaming`` the upload feed as Structured Streaming queries
* ``geoenrich.jobs``      one function per named job, taking ``(spark, tables_folder)``
"""

import sys

from pyspark import cloudpickle

# Tasks carry the package's own functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
