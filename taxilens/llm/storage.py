"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

import gc
import weakref

from pyspark.sql import DataFrame

from taxilens.session import fresh_dir

_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back, with earlier shuffle files released.

    Spark deletes the shuffle files of a finished step only when the Spark driver happens
    to collect its garbage. In a job of many steps these files would pile up on the workers' disks.
    """
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    table = rows.sparkSession.read.parquet(path)
    _FOLDERS[table] = path
    gc.collect()
    rows.sparkSession.sparkContext._jvm.System.gc()
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run and that nothing reads any more; others stay."""
    for table in tables:
        folder = _FOLDERS.pop(table, None)
        if folder:
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
