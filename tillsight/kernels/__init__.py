"""Small NumPy routines that run inside Spark tasks, each on a bounded chunk of data.

They are pickled by value and shipped with the task, so the package need not be installed on the
executors. For this to work, they must not import project code from outside this subpackage.
"""

import importlib
import pkgutil

from pyspark import cloudpickle

for _module in pkgutil.iter_modules(__path__, f"{__name__}."):
    cloudpickle.register_pickle_by_value(importlib.import_module(_module.name))
