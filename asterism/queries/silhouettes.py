"""Queries that evaluate existing clusterings with silhouette scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.operators import diagnostics, moments, silhouette, stability
from asterism.queries import definitions as sql
from asterism.queries import inputs

_MEAN_PER_DENOMINATOR = """
SELECT denominator, count(silhouette) AS n_scored, avg(silhouette) AS silhouette
FROM (VALUES ('expected'), ('realized')) d(denominator) LEFT JOIN estimates USING (denominator)
GROUP BY ALL"""

_ESTIMATE = """
(SELECT count(*) FROM drawn) AS n_sampled, avg(silhouette) AS silhouette
FROM estimates WHERE denominator = 'expected'"""


def point_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup's silhouette against a sample of about 100 points per cluster."""
    pickups = inputs.pickups(spark, data_dir)
    scored = silhouette.point_silhouettes(
        pickups, moments.sample_and_summarize(pickups, t=100)
    )
    return scored.select("point_id", "cluster_id", "a", "b", "silhouette")


POINT_SILHOUETTES_SQL = f"""
WITH {sql.PICKUPS}, {sql.sampled_scores(100)}
SELECT * EXCLUDE (denominator) FROM estimates WHERE denominator = 'expected'"""


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each high-dimensional point's exact silhouette and nearest other cluster."""
    scored = silhouette.exact_silhouettes(inputs.wide_clustering(spark, data_dir))
    return scored.select("point_id", "cluster_id", "a", "b", "nearest_id", "silhouette")


SILHOUETTE_SCORE_SQL = f"""
WITH {sql.WIDE_CLUSTERING}, {sql.exact_scores()} SELECT * EXCLUDE (grp) FROM exact"""


def mean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of the three coarse pickup clusters."""
    scored = silhouette.exact_silhouettes(inputs.coarse_pickups(spark, data_dir))
    return silhouette.mean_silhouette(scored)


MEAN_SILHOUETTE_SQL = f"""
WITH {sql.COARSE_PICKUPS}, {sql.exact_scores()}
SELECT count(*) AS n_points, avg(silhouette) AS silhouette FROM exact"""


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the high-dimensional clustering's silhouette from about 20 points per cluster."""
    return silhouette.approx_silhouette(inputs.wide_clustering(spark, data_dir), t=20)


APPROX_SILHOUETTE_SQL = f"""
WITH {sql.WIDE_CLUSTERING}, {sql.sampled_scores(20)} {_MEAN_PER_DENOMINATOR}"""


def sample_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette within a sample of about 500 pickups per cluster."""
    return silhouette.sample_silhouette(inputs.pickups(spark, data_dir), t=500)


SAMPLE_SILHOUETTE_SQL = f"""
WITH {sql.PICKUPS}, {sql.sampled_scores(500, scored="drawn")} {_MEAN_PER_DENOMINATOR}"""


def silhouette_seed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pickups' silhouette with ten seeds to measure sampling variability."""
    pickups = inputs.pickups(spark, data_dir)
    return stability.silhouette_seed_spread(pickups, t=100, seeds=range(1, 11))


_PER_SEED = " UNION ALL ".join(
    f"(WITH {sql.sampled_scores(100, seed)} SELECT {seed} AS seed, {_ESTIMATE})"
    for seed in range(1, 11)
)
SILHOUETTE_SEED_SPREAD_SQL = f"""
WITH {sql.PICKUPS}
SELECT *, avg(silhouette) OVER () AS mean_silhouette,
       stddev_samp(silhouette) OVER () AS sd_silhouette
FROM ({_PER_SEED})"""


def adaptive_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pickups' silhouette, doubling the sample size until the estimate converges."""
    pickups = inputs.pickups(spark, data_dir)
    return stability.adaptive_silhouette(pickups, first_t=25, tolerance=0.005)


def euclidean_approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup cluster's silhouette using Euclidean (not squared) distance."""
    return silhouette.euclidean_silhouette(inputs.pickups(spark, data_dir), t=20)


EUCLIDEAN_APPROX_SILHOUETTE_SQL = f"""
WITH {sql.PICKUPS}, {sql.sampled_scores(20, power=1)}
SELECT cluster_id, cluster_size, n_sampled, avg(silhouette) AS silhouette
FROM estimates JOIN clusters USING (cluster_id) WHERE denominator = 'expected' GROUP BY ALL"""


def embedding_label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate and exact silhouette of the embeddings for each label."""
    embeddings = inputs.labelled_embeddings(spark, data_dir)
    by_label = diagnostics.compare_sampled_and_exact_by_cluster(embeddings, t=20)
    return by_label.withColumnsRenamed(
        {"cluster_id": "label", "cluster_size": "n_points"}
    )


EMBEDDING_LABEL_SILHOUETTE_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id AS point_id, label AS cluster_id, embedding::DOUBLE[] AS features,
           count(*) OVER (PARTITION BY label) AS cluster_size
    FROM embeddings WHERE label IS NOT NULL AND {sql.sound("embedding", 64)}),
{sql.sampled_scores(20)}, {sql.exact_scores()}
SELECT cluster_id AS label, cluster_size AS n_points, n_sampled,
       avg(estimates.silhouette) AS approx_silhouette, avg(exact.silhouette) AS full_silhouette
FROM estimates JOIN exact USING (point_id, cluster_id) JOIN clusters USING (cluster_id)
WHERE denominator = 'expected' GROUP BY ALL"""


def full_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-dimensional clustering's exact silhouette and its textbook variant."""
    return silhouette.full_silhouette(inputs.wide_clustering(spark, data_dir))


FULL_SILHOUETTE_SQL = f"""
WITH {sql.WIDE_CLUSTERING}, {sql.exact_scores()},
others AS (
    SELECT *, a * cluster_size / nullif(cluster_size - 1, 0) AS to_others
    FROM exact JOIN points USING (point_id, cluster_id))
SELECT count(*) AS n_points, count(DISTINCT cluster_id)::INT AS n_clusters,
       avg(silhouette) AS silhouette,
       avg(if(cluster_size = 1, 0 * b, {sql.score("to_others")})) AS textbook_silhouette
FROM others"""


def cluster_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exact point silhouettes of each pickup cluster."""
    return diagnostics.cluster_profile(inputs.pickups(spark, data_dir))


CLUSTER_SILHOUETTE_PROFILE_SQL = f"""
WITH {sql.PICKUPS}, {sql.exact_scores()}
SELECT cluster_id, count(*) AS cluster_size, avg(silhouette) AS mean_silhouette,
       min(silhouette) AS min_silhouette, max(silhouette) AS max_silhouette,
       count(*) FILTER (silhouette < 0) AS n_negative
FROM exact GROUP BY ALL"""


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup with a negative silhouette, along with its nearest other cluster."""
    misassigned = diagnostics.misplaced_points(inputs.pickups(spark, data_dir))
    return misassigned.select(
        "point_id", "cluster_id", "better_cluster_id", "silhouette"
    )


MISPLACED_POINTS_SQL = f"""
WITH {sql.PICKUPS}, {sql.exact_scores()}
SELECT point_id, cluster_id, nearest_id AS better_cluster_id, silhouette FROM exact WHERE b < a"""


def cluster_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pickups' silhouettes by cluster and nearest neighbouring cluster."""
    return diagnostics.cluster_neighbours(inputs.pickups(spark, data_dir))


CLUSTER_NEIGHBOURS_SQL = f"""
WITH {sql.PICKUPS}, {sql.exact_scores()}
SELECT cluster_id, nearest_id AS neighbour_id, count(*) AS n_points,
       avg(silhouette) AS mean_silhouette, count(*) FILTER (silhouette < 0) AS n_negative
FROM exact GROUP BY ALL"""


def silhouette_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate silhouette quantiles for each high-dimensional cluster."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return diagnostics.silhouette_quantiles(
        inputs.wide_clustering(spark, data_dir), quantiles
    )


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fine and coarse clusterings on the pickups that have both labels."""
    has_coarse_label = F.col("coarse_id").between(0, inputs.COARSE_CLUSTERS - 1)
    label_cols = {
        inputs.COARSE_CLUSTERS: "coarse_id",
        inputs.PICKUP_CLUSTERS: "cluster_id",
    }
    pickups = inputs.pickups(spark, data_dir).filter(has_coarse_label)
    return diagnostics.compare_clusterings(pickups, label_cols)


COMPARE_CLUSTERINGS_SQL = f"""
WITH {sql.PICKUPS},
labelled AS (
    SELECT unnest([10, 3]) AS k, unnest([cluster_id, coarse_id]) AS cluster_id, point_id, features
    FROM points WHERE coarse_id BETWEEN 0 AND 2),
{sql.exact_scores("labelled", "k")}
SELECT k, count(this.grp) AS n_points, avg(this.silhouette) AS silhouette,
       count(*) FILTER (this.silhouette > that.silhouette) AS n_better,
       row_number() OVER (ORDER BY avg(this.silhouette) DESC NULLS LAST, k) = 1 AS is_best
FROM (VALUES (3), (10)) ks(k) LEFT JOIN exact this ON this.grp = k
LEFT JOIN exact that ON that.point_id = this.point_id AND that.grp <> k GROUP BY k"""


def silhouette_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickups' exact silhouette per delivery and cumulatively."""
    return diagnostics.silhouette_by_delivery(inputs.pickups(spark, data_dir))


SILHOUETTE_BY_DELIVERY_SQL = f"""
WITH {sql.PICKUPS},
received AS (
    SELECT points.*, as_of FROM points JOIN (SELECT DISTINCT batch_no AS as_of FROM points)
    ON batch_no <= as_of),
alone AS (
    WITH {sql.exact_scores("points", "batch_no")}
    SELECT grp AS batch_no, count(*) AS n_points, avg(silhouette) AS silhouette
    FROM exact GROUP BY ALL),
so_far AS (
    WITH {sql.exact_scores("received", "as_of")}
    SELECT grp AS batch_no, count(*) AS n_points_so_far, avg(silhouette) AS silhouette_so_far
    FROM exact GROUP BY ALL)
SELECT * FROM alone JOIN so_far USING (batch_no)"""
