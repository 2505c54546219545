"""wattline: household electricity metering and survey analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), composed
jobs that read a folder of tables (``plans``) and incremental jobs over a
stream of readings (``streaming``). Nothing runs at import time.
"""

from wattline.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
