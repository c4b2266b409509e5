"""Build Spark sessions with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

from lakemover import storage
from lakemover.tables.table import has_persistent_catalog

# Outside UTC, timestamps must be sent over JDBC as strings, which is slower and prevents predicate pushdown.
_UTC_JVM_OPTION = "-Duser.timezone=UTC"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.defaultJavaOptions": _UTC_JVM_OPTION,
    "spark.executor.defaultJavaOptions": _UTC_JVM_OPTION,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task sorts its rows only once it has this many files open, so a table and its quarantine need no sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lakemover").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def persistent_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if its catalog is persistent, otherwise a second session with an embedded Hive metastore.

    The embedded metastore needs no server. It is stored in the shared folder, which must be locally mounted.
    """
    if has_persistent_catalog(spark):
        return spark
    folder = storage.reserve_scratch_folder(spark, "metastore")
    if not folder.startswith("file:"):
        raise RuntimeError(
            "An embedded metastore needs a mounted folder; set spark.sql.catalogImplementation=hive"
        )
    storage.make_folder(spark, folder)
    path = folder.removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    settings = {
        "spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir"),
        "javax.jdo.option.ConnectionURL": f"jdbc:derby:{path}/catalog;create=true",
    }
    # Use the JVM builder because the Python builder would just return the active session.
    jvm_session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    builder = jvm_session_class.builder().enableHiveSupport()
    for key, value in settings.items():
        builder = builder.config(key, value)
    hive_session = SparkSession(spark.sparkContext, builder.create())
    jvm_session_class.setActiveSession(spark._jsparkSession)
    return hive_session
