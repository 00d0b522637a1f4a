"""Entry points of the continuous imports, each taking a session and the folder of the tables.

The incoming tables are read as file streams (``<name>.parquet`` in ``data_dir``); the
stored ledger tables are the starting state. Each call runs the stream until everything
present is processed, with its state and progress in a fresh folder under
``spark.checkpoint.dir``, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effort_ledger.session import new_run_dir
from effort_ledger.sources.tables import Inputs
