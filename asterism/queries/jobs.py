"""End-to-end jobs and experiments that read the input tables and write to a new directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.plans import experiments, models, sweeps
from asterism.plans import silhouette_report as report
from asterism.plans.merge_clusters import run_merge_clusters
from asterism.plans.top_products import run_top_products
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.archive import restore_text_files
from asterism.sources.folders import work_folder
from asterism.sources.tables import read_table

_SWEEP = {"max_iter": 20, "budget": 3000}


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten products from the raw review files."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "review_lines")
    output = work_folder(spark, "top-products")
    return run_top_products(
        spark, input_dir, output, n=10, num_partitions=_get_num_partitions(spark)
    )


TOP_PRODUCTS_JOB_SQL = f"WITH {sql.REVIEW_LINES}, {sql.NORMALIZED} {sql.TOP_TEN}"


def silhouette_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silhouettes for the clustered point files, sampling about 500 points per cluster."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "clustered_lines")
    output = work_folder(spark, "silhouette-report")
    return report.run_silhouette_report(
        spark,
        input_dir,
        output,
        inputs.PICKUP_CLUSTERS,
        t=500,
        num_partitions=_get_num_partitions(spark),
    )


def silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silhouettes for the coarse pickup clusters using a reproducible sample."""
    pickups = inputs.coarse_pickups(spark, data_dir)
    return report.silhouette_report(pickups, 500, work_folder(spark, "sample"))


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 5 to 7 on the point files and report estimated silhouettes and timings."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "point_lines")
    output = work_folder(spark, "sweep")
    return sweeps.run_kmeans_sweep(
        spark,
        input_dir,
        output,
        k_start=5,
        n_values=3,
        num_partitions=_get_num_partitions(spark),
        **_SWEEP,
    )


def choose_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 2 to 8 on the point files and return the best model's centres."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "point_lines")
    output = work_folder(spark, "choice")
    return sweeps.run_choose_k(
        spark,
        input_dir,
        output,
        k_start=2,
        n_values=7,
        num_partitions=_get_num_partitions(spark),
        **_SWEEP,
    )


def fit_and_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 6 on uncompressed point files, label the gzipped ones and compare cluster stats."""
    lines = read_table(spark, data_dir, "point_lines")
    is_new = F.col("file_name").endswith(".gz")
    train_dir, new_dir = (
        restore_text_files(lines.filter(cond)) for cond in (~is_new, is_new)
    )
    model_dir = work_folder(spark, "model")
    output = work_folder(spark, "labelled")
    model = models.run_fit_model(spark, train_dir, model_dir, k=6, max_iter=20)
    summary = models.run_label_files(
        spark, new_dir, output, model_dir, _get_num_partitions(spark)
    )
    n_new = summary.agg(F.sum("cluster_size")).first()[0] or 0
    new_stats = summary.toDF("cluster_id", "new_size", "new_cost")
    return model.join(new_stats, "cluster_id", "left").selectExpr(
        "cluster_id",
        "center",
        "cluster_size AS train_size",
        "nvl(new_size, 0) AS new_size",
        "cost AS train_cost",
        "nvl(new_cost, 0) AS new_cost",
        "n_points AS n_train",
        f"{n_new}L AS n_new",
    )


def merge_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the high-dimensional clusters down to two, report each step and flag the best."""
    return run_merge_clusters(
        inputs.wide_clustering(spark, data_dir), work_folder(spark, "merged")
    )


def silhouette_accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and exact silhouettes for both pickup clusterings by sample size."""
    clusterings = {
        inputs.PICKUP_CLUSTERS: inputs.pickups(spark, data_dir),
        inputs.COARSE_CLUSTERS: inputs.coarse_pickups(spark, data_dir),
    }
    output = work_folder(spark, "accuracy")
    return experiments.run_accuracy_experiment(
        spark, clusterings, [20, 100, 500, 2500], output
    )


def sweep_scalability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark a k = 5 to 7 sweep in this session with two partition counts and two budgets."""
    return experiments.run_scalability_experiment(
        spark,
        inputs.prepare_text_files(spark, data_dir, "point_lines"),
        work_folder(spark, "scalability"),
        k_start=5,
        n_values=3,
        partition_counts=[_get_num_partitions(spark), 2 * _get_num_partitions(spark)],
        budgets=[1000, 10_000],
    )


def _get_num_partitions(spark: SparkSession) -> int:
    """Return a partition count of one per cluster core, since gzip files are not splittable."""
    return spark.sparkContext.defaultParallelism
