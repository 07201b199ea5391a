"""shopscope: Spark jobs for customer-behaviour analytics.

Reviews are flagged by keyword, XML activity logs are parsed into fields,
purchase lines are typed and quarantined, paged API responses are pruned and
flattened, zipped CSV deliveries are landed, and all of it feeds a star schema
of spend and review scores by customer, device, location, OS and browser.
Every operator is a DataFrame function that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python stages (XML parsing, JSON pruning, zip reading, ranking offsets) ship
# their functions to executors by value, so executors need no install of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
