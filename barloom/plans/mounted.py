"""Spark reader and writer options that reduce small-file overhead on mounted disks.

Without its native library, which PySpark does not bundle, Hadoop spawns a ``chmod`` process for
every file and directory it creates. This takes several times as long as writing a series' bars and
cannot be disabled, so ``file:`` paths use a subclass that sets the same permissions in-process.
"""

import tempfile
import threading
from importlib.resources import files
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_registered_contexts: WeakSet[SparkContext] = WeakSet()
_registered_contexts_lock = threading.Lock()


def mounted_options(spark: SparkSession) -> dict[str, str]:
    """Return the options for a single read or write. Only ``file:`` paths are affected.

    Checksum sidecar files are not written, as they would double a store's file count. Readers
    verify Parquet's page checksums instead.
    """
    with _registered_contexts_lock:
        if spark.sparkContext not in _registered_contexts:
            _register_file_system(spark.sparkContext)
            _registered_contexts.add(spark.sparkContext)
    return {
        "fs.file.impl": "barloom.MountedFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _register_file_system(sc: SparkContext) -> None:
    """Compile the class with Spark's bundled Janino and register it on the driver and executors."""
    jvm = sc._jvm
    hadoop_conf = sc._jsc.hadoopConfiguration()
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.setParentClassLoader(hadoop_conf.getClassLoader())
    compiler.cook(
        files(__package__).joinpath("MountedFileSystem.java").read_text("utf-8")
    )
    jar = tempfile.NamedTemporaryFile(
        prefix="barloom-",
        suffix=".jar",
        dir=SparkFiles.getRootDirectory(),
        delete=False,
    )
    with jar, ZipFile(jar, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))

    sc._jsc.addJar(jar.name)
    urls = sc._gateway.new_array(jvm.java.net.URL, 1)
    urls[0] = jvm.java.io.File(jar.name).toURI().toURL()
    hadoop_conf.setClassLoader(
        jvm.java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )
