"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``<table>.parquet`` datasets.  Jobs that
write (archive batches, snapshot versions, stream checkpoints) do so in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name.

    Each ``<job>.sql`` file beside the job modules reads the stored tables as
    views named after them and is used to cross-check the Spark job.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
