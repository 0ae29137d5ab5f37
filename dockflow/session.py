"""SparkSession defaults and temporary configuration overrides."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Adaptive query execution sizes shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loops and micro-batches rerun the same plans, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Keep batches small: a Python worker retains several times its largest batch size until it exits.
ARROW_BATCH_BYTES = 2 << 20

_lock = Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Jobs also run on any other session and preserve its config."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("dockflow").config(map=options).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Temporarily override a Spark setting. Concurrent jobs see it, so it must not affect results.

    Overlapping overrides are reference-counted: the first sets the value and the last restores it.
    """
    key = spark, name
    with _lock:
        if not _override_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, str(value))
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                if (original_value := _original_conf_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size for actions that send whole files or pages to Python."""
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
