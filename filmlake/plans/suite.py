"""Run all twenty reports over one catalogue and write each result to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans import reports as R
from filmlake.plans.catalog import Catalog
from filmlake.sources.catalog_store import CatalogStore


def run_report_suite(spark: SparkSession, c: Catalog, out_root: str, as_of_year: int,
                     director: str) -> DataFrame:
    """Write each report to a folder of its own and return report_name and row_count, counted from what was written.

    All reports of a run replace the earlier ones together: ``CatalogStore(spark, out_root).read(name)`` gives the latest.
    A report whose input table is missing fails with an error that names the input, and the earlier reports stay.
    """
    store, results, folders, schemas = CatalogStore(spark, out_root), [], {}, {}
    for name, report in R.REPORTS.items():
        if name == "longest_running_series":
            df = report(c, as_of_year)
        elif name == "loyal_actors":
            df = report(c, director)
        else:
            df = report(c)
        path = folders[name] = store.new_folder(name)
        df.write.parquet(path)
        schemas[name] = df.schema
        results.append((name, spark.read.parquet(path).count()))
    store.commit(folders, schemas=schemas)
    return spark.createDataFrame(results, "report_name string, row_count bigint")
