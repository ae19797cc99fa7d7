"""Customer segmentation by RFM (recency, frequency, monetary value) clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.customers.profiles import compute_rfm
from waybill.models.runs import (
    ModelRun,
    repartition_deterministically,
    report_model_run,
)
from waybill.sources.tables import write_table

RFM_COLUMNS = ("recency_days", "order_count", "revenue")
SCALED_RFM_COLUMNS = tuple(f"scaled_{name}" for name in RFM_COLUMNS)


def run_segmentation(
    silver: DataFrame, output_path: str, segments: int = 5, seed: int = 1
) -> ModelRun:
    """Segment customers using k-means on log-transformed, standardized RFM features.

    Segments are numbered from 0 by ascending revenue. Writes ``customers``, ``segments`` (centroids
    and sizes) and ``quality.json`` (within-cluster variance as a fraction of total variance).
    """
    rfm_df = compute_rfm(silver)
    features_df, customer_count = _standardize_features(rfm_df)
    clustered_df = _assign_clusters(features_df, customer_count, segments, seed)
    customers_df = write_table(
        clustered_df.select(*features_df.columns, "segment_no"),
        f"{output_path}/customers",
    )

    centroids_df = customers_df.groupBy("segment_no").agg(
        F.count("*").alias("customers"),
        *(F.avg(name).alias(name) for name in (*SCALED_RFM_COLUMNS, *RFM_COLUMNS)),
        sum(F.var_pop(name) for name in SCALED_RFM_COLUMNS).alias("variance"),
    )
    centroids_df = write_table(centroids_df, f"{output_path}/segments")
    within_ss = F.sum(F.col("customers") * F.col("variance"))
    between_ss = F.sum(
        F.col("customers") * sum(F.col(name) ** 2 for name in SCALED_RFM_COLUMNS)
    )
    quality_df = centroids_df.agg(
        F.try_divide(within_ss, within_ss + between_ss).alias("unexplained_variance")
    )
    return report_model_run(
        customers_df.drop(*SCALED_RFM_COLUMNS), quality_df.first().asDict(), output_path
    )


def _standardize_features(rfm_df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``SCALED_RFM_COLUMNS`` and return the result along with the customer count.

    Means and standard deviations are rounded so that floating-point summation order cannot affect the features.
    """
    log_cols = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in RFM_COLUMNS]
    customer_count, *moments = rfm_df.agg(
        F.count("*"),
        *(
            F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_cols
        ),
    ).first()

    def standardize(col: Column, mean: float, stddev: float) -> Column:
        return (col - mean) / stddev if stddev else F.lit(0.0)

    scaled_cols = {
        name: standardize(col, *stats)
        for name, col, stats in zip(SCALED_RFM_COLUMNS, log_cols, moments)
    }
    return rfm_df.withColumns(scaled_cols), customer_count


def _assign_clusters(
    df: DataFrame, row_count: int, num_clusters: int, seed: int
) -> DataFrame:
    if row_count == 0:
        return df.withColumn("segment_no", F.lit(0))
    df = df.withColumn("features", array_to_vector(F.array(*SCALED_RFM_COLUMNS)))
    training_df = repartition_deterministically(
        df.select("customer_id", "features"), row_count, ["customer_id"]
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=1e-2).fit(training_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(df).withColumn(
        "segment_no", F.get(segment_by_cluster, "prediction")
    )
