"""Shared DuckDB common table expressions (CTEs) for the ``*_SQL`` reference queries.

They are deliberately naive. For example, silhouettes are computed from pairwise distances, so
matching results validate the optimized implementation based on cluster moments.
"""

DECIMAL_PATTERN = r"'[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'"
INTEGER_PATTERN = r"'[ \t]*[+-]?[0-9]+[ \t]*'"
VALID_REVIEW_PREDICATE = (
    "product_id IS NOT NULL AND user_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)"
)
ORDER_BY_SCORE = "ORDER BY round(max_norm_rating, 9) DESC, product_id"

VALID_REVIEWS = f"counted AS (SELECT * FROM reviews WHERE {VALID_REVIEW_PREDICATE})"

NORMALIZED = """
normalized AS (
    SELECT *, count(*) OVER person AS rating_count, avg(rating) OVER person AS avg_rating,
           rating - avg(rating) OVER person AS norm_rating
    FROM counted WINDOW person AS (PARTITION BY user_id)),
scores AS (SELECT product_id, max(norm_rating) AS max_norm_rating FROM normalized GROUP BY ALL)"""

USER_STATS = """
SELECT user_id, sum(rating) AS rating_sum, count(*) AS rating_count, avg(rating) AS avg_rating
FROM counted GROUP BY ALL"""

TOP_TEN = f"""
SELECT (row_number() OVER ({ORDER_BY_SCORE}))::INT AS position, product_id, max_norm_rating
FROM scores QUALIFY position <= 10"""


def number(text: str, pattern: str = DECIMAL_PATTERN, sql_type: str = "DOUBLE") -> str:
    """Return SQL that casts ``text`` to ``sql_type`` if it matches the pattern, else null."""
    trimmed = f"trim({text}, ' ' || chr(9))"
    return f"if(regexp_full_match({text}, {pattern}), try_cast({trimmed} AS {sql_type}), NULL)"


def all_finite(vector: str) -> str:
    """Return a SQL predicate checking that every element of a vector is finite."""
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def sound(vector: str, dimension: int) -> str:
    """Return a SQL predicate checking that a vector has ``dimension`` elements, all finite."""
    return f"len({vector}) = {dimension} AND {all_finite(vector)}"


def squared_euclidean(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two vectors."""
    return f"pow(list_distance({left}, {right}), 2)"


def draw(seed: str = "42") -> str:
    """Return SQL that hashes the seed and ``point_id`` to a uniform value in [0, 1)."""
    return f"('0x' || md5({seed} || ':' || point_id)[:8])::BIGINT / 4294967296::DOUBLE"


def score(a: str = "a") -> str:
    """Return SQL for a point's silhouette coefficient."""
    return f"if({a} = 0 AND b = 0, 0, (b - {a}) / greatest({a}, b))"


REVIEW_LINES = f"""
fields AS (SELECT *, string_split(raw_line, ',') AS field FROM review_lines),
parsed AS (
    SELECT *, field[1] AS product_id, field[2] AS user_id, {number("field[3]")} AS rating,
           {number("field[4]", INTEGER_PATTERN, "BIGINT")} AS ts,
           CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN len(field) < 3 THEN 'too_few_fields'
                WHEN field[1] = '' OR field[2] = '' THEN 'empty_id'
                WHEN rating IN (1, 2, 3, 4, 5) THEN 'ok' ELSE 'bad_rating' END AS status
    FROM fields),
counted AS (SELECT product_id, user_id, rating, ts FROM parsed WHERE status = 'ok')"""

CLUSTERED_LINES = f"""
fields AS (SELECT *, string_split(raw_line, ',') AS field FROM clustered_lines),
typed AS (
    SELECT *, list_transform(field[:len(field) - 1], lambda f: {number("f")}) AS features,
           {number("field[-1]", INTEGER_PATTERN, "INT")} AS cluster_id
    FROM fields),
parsed AS (
    SELECT *, CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
                   WHEN len(field) < 2 THEN 'too_few_fields'
                   WHEN cluster_id IS NULL OR cluster_id NOT BETWEEN 0 AND 9 THEN 'bad_cluster_id'
                   WHEN {all_finite("features")} THEN 'ok' ELSE 'bad_number' END AS status
    FROM typed),
readable AS (SELECT * FROM parsed WHERE status = 'ok')"""

POINT_LINES = rf"""
typed AS (
    SELECT *, list_transform(regexp_extract_all(raw_line, '[^ \t]+'), lambda f: {number("f")})
              AS features
    FROM point_lines),
readable AS (SELECT * FROM typed WHERE len(features) > 0 AND {all_finite("features")})"""

MOST_COMMON_DIMENSION = """
(SELECT len(features) AS d FROM readable GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)"""

PICKUPS = f"""points AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM pickups
    WHERE cluster_id BETWEEN 0 AND 9 AND {sound("features", 2)})"""

COARSE_PICKUPS = f"""points AS MATERIALIZED (
    SELECT * REPLACE (coarse_id AS cluster_id),
           count(*) OVER (PARTITION BY coarse_id) AS cluster_size
    FROM pickups WHERE coarse_id BETWEEN 0 AND 2 AND {sound("features", 2)})"""

WIDE_CLUSTERING = f"""points AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM wide_points
    WHERE cluster_id IS NOT NULL AND {sound("features", 48)})"""

FEATURE_POINTS = f"""
points AS MATERIALIZED (SELECT * FROM feature_points WHERE {sound("features", 8)})"""

CENTERED = f"""
centroids AS (
    SELECT cluster_id, list(mean ORDER BY axis) AS centroid FROM (
        SELECT cluster_id, axis, favg(x) AS mean FROM (
            SELECT cluster_id, unnest(features) AS x, generate_subscripts(features, 1) AS axis
            FROM points) GROUP BY ALL) GROUP BY ALL),
centered AS (
    SELECT *, {squared_euclidean("features", "centroid")} AS sq_distance
    FROM points JOIN centroids USING (cluster_id))"""


def start_centers(condition: str) -> str:
    """Build the ``centers_0`` CTE of valid initial centres whose ``k`` matches ``condition``."""
    return f"""centers_0 AS MATERIALIZED (
    SELECT * FROM start_centers WHERE {condition} AND {sound("center", 8)})"""


def sampled_scores(
    t: int, seed: int = 42, scored: str = "points", power: int = 2
) -> str:
    """Build the CTEs that estimate silhouettes from a sample of about ``t`` points per cluster.

    These include ``drawn`` (the sample), ``clusters``, ``sums`` and ``estimates``, which covers
    both the expected and the realized sample size as the denominator.
    """
    return f"""
drawn AS MATERIALIZED (SELECT * FROM points WHERE {draw(str(seed))} < {t} / cluster_size),
clusters AS (
    SELECT cluster_id, cluster_size,
           count(*) FILTER (point_id IN (SELECT point_id FROM drawn)) AS n_sampled
    FROM points GROUP BY cluster_id, cluster_size),
pair_sums AS (
    SELECT p.point_id, q.cluster_id, sum(pow(list_distance(p.features, q.features), {power})) AS d
    FROM {scored} p, drawn q GROUP BY ALL),
sums AS (
    SELECT p.point_id, c.cluster_id AS to_cluster_id, p.cluster_id, c.n_sampled,
           coalesce(s.d, 0) AS dist_sum, least(c.cluster_size, {t}) AS n_expected
    FROM {scored} p CROSS JOIN clusters c
    LEFT JOIN pair_sums s ON s.point_id = p.point_id AND s.cluster_id = c.cluster_id),
means AS (
    SELECT *, 'expected' AS denominator, dist_sum / n_expected AS d FROM sums
    UNION ALL SELECT *, 'realized', dist_sum / nullif(n_sampled, 0) FROM sums),
estimates AS (
    SELECT *, {score()} AS silhouette FROM (
        SELECT denominator, point_id, cluster_id, min(d) FILTER (to_cluster_id = cluster_id) AS a,
               min(d) FILTER (to_cluster_id <> cluster_id) AS b
        FROM means GROUP BY ALL))"""


def exact_scores(points: str = "points", group_key: str = "0") -> str:
    """Build the ``exact`` CTE of per-point silhouettes, computed separately per ``group_key``."""
    return f"""
grouped AS MATERIALIZED (SELECT {group_key} AS grp, point_id, cluster_id, features FROM {points}),
pair_means AS (
    SELECT grp, p.point_id, p.cluster_id, q.cluster_id AS other,
           avg({squared_euclidean("p.features", "q.features")}) AS d
    FROM grouped p JOIN grouped q USING (grp) GROUP BY ALL),
exact AS (
    SELECT *, {score()} AS silhouette FROM (
        SELECT grp, point_id, cluster_id, min(d) FILTER (other = cluster_id) AS a,
               min(d) FILTER (other <> cluster_id) AS b,
               first(other ORDER BY round(d, 11), other) FILTER (other <> cluster_id) AS nearest_id
        FROM pair_means GROUP BY ALL))"""


def lloyd(iterations: int) -> str:
    """Build CTEs for each Lloyd iteration: ``centers_i`` and their assignments, ``labels_i``."""
    ctes = []
    for i in range(iterations + 1):
        if i:
            ctes.append(
                f"""centers_{i} AS MATERIALIZED (
    SELECT k, cluster_id, coalesce(moved, center) AS center FROM centers_{i - 1} LEFT JOIN (
        SELECT k, cluster_id, list(mean ORDER BY axis) AS moved FROM (
            SELECT k, cluster_id, axis, avg(x) AS mean FROM (
                SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS axis
                FROM labels_{i - 1}) GROUP BY ALL) GROUP BY ALL) USING (k, cluster_id))"""
            )
        ctes.append(
            f"""labels_{i} AS MATERIALIZED (
    SELECT k, point_id, features, cluster_id, {squared_euclidean("features", "center")} AS sq_distance
    FROM points, centers_{i}
    QUALIFY row_number() OVER (PARTITION BY k, point_id ORDER BY sq_distance, cluster_id) = 1)"""
        )
    return ",\n".join(ctes)


def model_scores(iterations: int) -> str:
    """Build the ``models`` CTE: size, cost and exact silhouette per ``k`` after ``iterations``."""
    labels = f"labels_{iterations}"
    return f"""{lloyd(iterations)}, {exact_scores(labels, "k")},
models AS (
    SELECT k, count(*) AS n_points, count(DISTINCT l.cluster_id)::INT AS n_clusters,
           sum(sq_distance) AS cost, avg(silhouette) AS silhouette
    FROM {labels} l JOIN exact e ON e.grp = l.k AND e.point_id = l.point_id GROUP BY k)"""
