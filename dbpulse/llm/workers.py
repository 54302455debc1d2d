"""The package on the executors' Python path."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import dbpulse


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Their Python workers import it by name. Sessions started without
    ``--py-files`` or an installed package then work as well.
    """
    context = spark.sparkContext
    if not any(file.endswith("dbpulse.zip") for file in context.listFiles):
        package = os.path.dirname(os.path.abspath(dbpulse.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="dbpulse-package-"), "dbpulse")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), "dbpulse"))
