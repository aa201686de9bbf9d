"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

METHOD_LIMIT_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never JIT-compiles larger methods, so Spark should split the code for 28 columns instead of fusing it.
    METHOD_LIMIT_CONF_KEY: "8000",
    # A refresh generates more than the default 100 classes, and an evicted class has to warm up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The streams keep every message id in state indefinitely, which requires a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session id, config key) to the original value, followed by the active overrides.
_conf_overrides: dict[tuple[int, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results never depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("panelmend").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Contexts may overlap, for example across threads."""
    key = (id(spark), name)
    with _conf_overrides_lock:
        values = _conf_overrides.setdefault(key, [spark.conf.get(name, None)])
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[key]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep generated methods small enough for JIT compilation, even in an externally created session."""
    return setting(
        spark, METHOD_LIMIT_CONF_KEY, DEFAULT_SETTINGS[METHOD_LIMIT_CONF_KEY]
    )
