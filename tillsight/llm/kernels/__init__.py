"""Kernels that run inside Spark tasks, each on a bounded chunk of the corpus.

They are pickled by value and sent with the task, so the package does not need to be installed on
the executors. This requires that they import nothing from the package outside this folder.
"""

import importlib
import pkgutil

from pyspark import cloudpickle

for _module in pkgutil.iter_modules(__path__, f"{__name__}."):
    cloudpickle.register_pickle_by_value(importlib.import_module(_module.name))
