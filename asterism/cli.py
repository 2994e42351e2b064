"""CLI with one subcommand per job. Run ``python -m asterism --help`` to list them."""

import argparse
import logging
import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from asterism.frames import create_local_frame
from asterism.operators.kmeans import DEFAULT_MAX_ITER
from asterism.operators.points import filter_valid_clustering, filter_valid_points
from asterism.operators.sampling import DEFAULT_SEED
from asterism.plans import experiments, loading, maintenance, models, sweeps
from asterism.plans.merge_clusters import run_merge_clusters
from asterism.plans.silhouette_report import run_silhouette_report
from asterism.plans.top_products import run_top_products
from asterism.queries.catalog import all_queries
from asterism.session import create_session
from asterism.sources.formats import FILE_FORMATS
from asterism.sources.results import published_paths, superseded_paths, write_result
from asterism.sources.text import stream_lines
from asterism.streaming.reviews import ReviewIngest

MAX_ROWS_SHOWN = 100

_OPTION_SPECS = {
    "--top": {"dest": "n", "type": int, "default": 10, "help": "products to list"},
    "--k": {"type": int, "required": True, "help": "number of clusters"},
    "--t": {"type": int, "required": True, "help": "points to sample per cluster"},
    "--k-start": {
        "type": int,
        "required": True,
        "help": "first number of clusters to try",
    },
    "--n-values": {
        "type": int,
        "required": True,
        "help": "how many values of k to try",
    },
    "--max-iter": {
        "type": int,
        "default": DEFAULT_MAX_ITER,
        "help": "most Lloyd iterations",
    },
    "--budget": {
        "type": int,
        "default": 3000,
        "help": "points to sample for each silhouette",
    },
    "--budgets": {"type": int, "nargs": "+", "required": True},
    "--partition-counts": {"type": int, "nargs": "+", "required": True},
    "--partitions": {
        "dest": "num_partitions",
        "type": int,
        "help": "by default Spark chooses",
    },
    "--model": {"required": True, "help": "folder that the fit job published in"},
    "--starts": {"required": True, "help": "Parquet table of k, cluster_id and center"},
    "--dimension": {"type": int, "required": True, "help": "length of a usable vector"},
    "--minutes": {
        "type": float,
        "default": math.inf,
        "help": "start no further k after this",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--strict": {"action": "store_true", "help": "fail if any line is malformed"},
    "--interval": {
        "help": "keep running, looking for files this often, such as '1 minute'"
    },
}
_SWEEP_OPTIONS = (
    "--k-start",
    "--n-values",
    "--max-iter",
    "--budget",
    "--partitions",
    "--seed",
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that returns ``conf``, a ``job`` and that job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="asterism",
        description="Rating analytics and clustering evaluation on Apache Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Callable, summary: str, *options: str) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("path", help="input file, glob or folder")
        subparser.add_argument("output", help="folder to publish in")
        for option in options:
            subparser.add_argument(option, **_OPTION_SPECS[option])

    add_job(
        "top-products",
        _show_top_products,
        "rank products by reviews",
        "--top",
        "--partitions",
    )
    add_job(
        "silhouette-report",
        run_silhouette_report,
        "estimate the silhouette of a given clustering",
        *("--k", "--t", "--partitions", "--seed"),
    )
    add_job(
        "kmeans-sweep",
        sweeps.run_kmeans_sweep,
        "fit, score and time a range of k",
        *_SWEEP_OPTIONS,
    )
    add_job(
        "choose-k",
        sweeps.run_choose_k,
        "write the best clustering in a range of k",
        *_SWEEP_OPTIONS,
    )
    add_job(
        "resumable-sweep",
        _run_resumable_sweep,
        "fit Parquet points from stored centres, continuing an earlier run",
        *("--starts", "--dimension", "--max-iter", "--minutes"),
    )
    add_job(
        "scalability",
        experiments.run_scalability_experiment,
        "time a sweep under several settings, adding to the times of earlier submissions",
        *(
            "--k-start",
            "--n-values",
            "--partition-counts",
            "--budgets",
            "--max-iter",
            "--seed",
        ),
    )
    add_job(
        "fit",
        models.run_fit_model,
        "fit and save one k-means model",
        *("--k", "--max-iter", "--partitions", "--seed"),
    )
    add_job(
        "label",
        models.run_label_files,
        "label points by a saved model",
        "--model",
        "--partitions",
    )
    add_job(
        "merge-clusters",
        _run_merge_clusters,
        "reduce a Parquet clustering",
        "--dimension",
    )
    load_options = ("--partitions", "--strict")
    add_job(
        "load-reviews", loading.load_review_files, "load review files", *load_options
    )
    add_job(
        "load-clustering",
        loading.load_clustered_files,
        "load a clustering",
        "--k",
        *load_options,
    )
    add_job("load-points", loading.load_point_files, "load point files", *load_options)
    add_job(
        "merge-deliveries",
        maintenance.run_merge_deliveries,
        "apply new deliveries of reviews",
    )
    add_job(
        "watch-reviews",
        _watch_reviews,
        "ingest review files as they arrive",
        "--interval",
    )

    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made analysis of Parquet tables",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
        ),
    )
    query_parser.set_defaults(job=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("data_dir", help="folder of input tables")
    query_parser.add_argument("output", help="folder to publish in")
    query_parser.add_argument(
        "--format", dest="file_format", choices=FILE_FORMATS, default="parquet"
    )

    locate_parser = subparsers.add_parser(
        "locate", help="list the current files of a published result"
    )
    locate_parser.set_defaults(job=_print_output_paths)
    locate_parser.add_argument("folder")
    locate_parser.add_argument(
        "--superseded", action="store_true", help="list the old copies instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    conf_entries = (entry.partition("=") for entry in arguments.pop("conf"))
    spark_conf = {key: value for key, _, value in conf_entries}
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("asterism").setLevel(logging.INFO)
    try:
        result = job(create_session(settings=spark_conf), **arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if isinstance(result, loading.LoadResult):
        counts = [(result.n_loaded, result.n_rejected)]
        result = create_local_frame(
            result.table.sparkSession, counts, "loaded bigint, rejected bigint"
        )
    if isinstance(result, DataFrame):
        result.show(MAX_ROWS_SHOWN, truncate=60)


def _show_top_products(spark: SparkSession, **arguments: object) -> None:
    """Print every row of the product ranking without truncating ids."""
    top_products = run_top_products(spark, **arguments)
    print(*top_products.columns, sep="\t")
    for row in top_products.orderBy("position").toLocalIterator():
        print(*row, sep="\t")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str, file_format: str
) -> DataFrame:
    return write_result(all_queries()[name](spark, data_dir), output, file_format)


def _run_resumable_sweep(
    spark: SparkSession,
    path: str,
    output: str,
    starts: str,
    dimension: int,
    max_iter: int,
    minutes: float,
) -> DataFrame:
    deadline = time.monotonic() + 60 * minutes
    points = filter_valid_points(spark.read.parquet(path), dimension)
    centers = filter_valid_points(spark.read.parquet(starts), dimension, "center")
    return sweeps.run_resumable_sweep(
        points,
        centers,
        output,
        max_iter,
        should_stop=lambda _: time.monotonic() >= deadline,
    )


def _run_merge_clusters(
    spark: SparkSession, path: str, output: str, dimension: int
) -> DataFrame:
    return run_merge_clusters(
        filter_valid_clustering(spark.read.parquet(path), dimension), output
    )


def _watch_reviews(
    spark: SparkSession, path: str, output: str, interval: str | None
) -> None:
    ReviewIngest(spark, output).start(
        stream_lines(spark, path), interval
    ).awaitTermination()


def _print_output_paths(spark: SparkSession, folder: str, superseded: bool) -> None:
    for path in (superseded_paths if superseded else published_paths)(spark, folder):
        print(path)
