"""Ship Python code to executors that do not have this package installed."""

from types import ModuleType

from pyspark import cloudpickle


def register_pickle_by_value(module: ModuleType) -> None:
    """Pickle a module's functions by value so that they are sent with each task.

    Any modules it imports from this package must also be registered.
    """
    cloudpickle.register_pickle_by_value(module)
