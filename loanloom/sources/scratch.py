"""A scratch database and catalog namespace for running jobs without touching production tables."""

import uuid
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from loanloom.session import is_local_mode
from loanloom.sources import workspace
from loanloom.sources.database import Database

_CONFIG_PREFIX = "spark.loanloom.scratchDatabase"
# Derby's default sizes are tuned for small transactions.
_BULK_LOAD_SIZES = {
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.checkpointInterval": str(2**27),
    "derby.storage.pageCacheSize": "4000",
}


@cache
def _embedded_url(spark: SparkSession) -> str:
    work_dir_uri = urlparse(workspace.create_work_dir(spark, "database"))
    if work_dir_uri.scheme not in ("", "file"):
        return "jdbc:derby:memory:loanloom;create=true"
    properties = spark._jvm.java.lang.System.getProperties()
    for name, value in {
        "derby.stream.error.file": f"{work_dir_uri.path}/derby.log",
        **_BULK_LOAD_SIZES,
    }.items():
        properties.putIfAbsent(name, value)
    return f"jdbc:derby:{work_dir_uri.path}/derby;create=true"


def get_scratch_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.loanloom.scratchDatabase.url``, ``.user`` and ``.password``.

    Without a URL, a local session falls back to an empty schema in the embedded Derby that ships with Spark. It
    runs in the driver JVM and opens no port, so cluster executors cannot reach it.
    """
    url, user, password = (
        spark.conf.get(f"{_CONFIG_PREFIX}.{key}", None)
        for key in ("url", "user", "password")
    )
    if url:
        return Database(url, user, password)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_CONFIG_PREFIX}.url to a database that all executors can reach"
        )
    # Derby's default schema is the user name. Derby cannot compare CLOB values, so disable predicate pushdown.
    schema = f"run_{uuid.uuid4().hex}"
    database = Database(
        _embedded_url(spark),
        schema,
        connections=2,
        options={"pushDownPredicate": "false"},
    )
    with database.connect(spark) as connection:
        connection.createStatement().execute(f"CREATE SCHEMA {schema}")
    return database


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a catalog database located in shared working storage and return its name."""
    name = f"loanloom_{uuid.uuid4().hex}"
    location = (
        workspace.create_work_dir(spark, "catalog")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
