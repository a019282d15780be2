"""SparkSession setup. The jobs work in any session; these settings only improve performance."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Many jobs share stages such as cleaning. These two settings let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `cores` local threads, or on the `spark-submit` master if `cores` is None."""
    builder = SparkSession.builder.appName("paymart").config(map=_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            map={
                "spark.sql.shuffle.partitions": str(cores),
                # Allow files of a few megabytes to be split across threads.
                "spark.sql.files.openCostInBytes": "512k",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
