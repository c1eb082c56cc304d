"""The whole run: clean the raw tables once, then make every report, segment, prediction and mart from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import customers, funnel, marts, preparation, products, repurchase, rfm, sales
from shoplens.sources.sinks import output_path, publish

RESULTS = [
    sales.sales_overview_report, customers.customer_analysis_report, products.product_analysis_report,
    funnel.funnel_analysis_report, rfm.rfm_segmentation, repurchase.repurchase_prediction, marts.mart_monthly_kpi,
    marts.mart_category, marts.mart_customer_rfm, marts.mart_daily_sales, marts.mart_payment, marts.mart_device,
]


def refresh_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all results under ``results`` and return the rows stored for each.

    The raw tables may be Parquet or CSV (``shoplens.raw.format``). Later steps
    read the curated tables that the first one writes.
    """
    preparation.curate_retail_tables(spark, data_dir)
    before = spark.conf.get("shoplens.inputs", None)
    spark.conf.set("shoplens.inputs", "curated")
    try:
        rows = [(job.__name__, publish(job(spark, data_dir), output_path(spark, "results", job.__name__)).count())
                for job in RESULTS]
    finally:
        if before is None:
            spark.conf.unset("shoplens.inputs")
        else:
            spark.conf.set("shoplens.inputs", before)
    return spark.createDataFrame(rows, "result string, rows bigint")
