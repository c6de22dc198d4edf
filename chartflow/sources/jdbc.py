"""Writing summaries to an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# How the load's ``if_exists`` choices map onto Spark save modes.
IF_EXISTS_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_jdbc(df: DataFrame, url: str, table: str, if_exists: str = "replace",
               batchsize: int = 1000, properties: dict | None = None) -> None:
    """Insert ``df`` into ``table`` in batches of ``batchsize`` rows per round trip.

    ``if_exists``: ``append`` adds rows, ``replace`` drops and recreates the
    table, ``fail`` refuses an existing table. Each partition writes over its
    own connection; ``numPartitions`` in ``properties`` caps the connections.
    """
    try:
        mode = IF_EXISTS_MODES[if_exists]
    except KeyError:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS_MODES)}, not {if_exists!r}") from None
    options = {"batchsize": str(batchsize)}
    options.update({k: str(v) for k, v in (properties or {}).items()})
    df.write.mode(mode).jdbc(url, table, properties=options)
