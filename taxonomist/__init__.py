"""taxonomist: build and curate a skills-and-capabilities taxonomy with Spark.

The library ingests a versioned vendor catalog, an ontology of JSON documents and
hand-curated tables, gives catalog records identifiers that survive renames, merges
the sources by priority into dimension and bridge tables, reports what changed
between catalog versions, finds capabilities to publish, retire or merge, and checks
the published tables against data-quality rules.

Every operator is a function from DataFrames to a lazy DataFrame; only the import and
publish jobs write files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python task code (grouped pandas steps, streaming state functions) is shipped with
# each job by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
