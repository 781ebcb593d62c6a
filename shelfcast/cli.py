"""Run the jobs from a terminal. They share one folder: each reads what the earlier ones stored there."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import SEED, VECTOR_SIZE
from shelfcast.models.settings import (
    BASELINE_RUN,
    BUILT_IN_RUNS,
    FINAL_RUN,
    RunSettings,
    SettingsError,
    load_runs,
)
from shelfcast.operators.cleaning import CleaningRules
from shelfcast.operators.embedding import Encoder, pretrained_encoder
from shelfcast.operators.frame_checks import SchemaError
from shelfcast.operators.model_frame import PRICE_FILLS
from shelfcast.plans.categories import (
    run_category_review,
    run_clustering,
    run_embedding,
    stored_levels,
    stored_vectors,
)
from shelfcast.plans.cleaning import products_table, run_cleaning
from shelfcast.plans.datasets import run_datasets
from shelfcast.plans.end_to_end import run_end_to_end
from shelfcast.plans.features import BrokenSeriesError, import_frame, run_features
from shelfcast.plans.forecasting import run_forecasting, run_testing
from shelfcast.plans.ingest import clean_sheets
from shelfcast.plans.training import SavedModel, run_rate_search, run_training
from shelfcast.plans.tuning import Study, run_tuning
from shelfcast.session import create_cluster_session, create_local_session
from shelfcast.sources.raw import RawInputs, read_path, read_vectors
from shelfcast.sources.sheets import read_sheet_files

_LIMIT_DEFAULTS = {
    setting.name: setting.default
    for setting in fields(CleaningRules)
    if setting.type is int
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine two overlapping yearly sheets into typed order lines, and clean those."""
    is_table = not args.sheets[0].endswith(".csv")
    records = (
        read_path(spark, "sheet_rows", args.sheets[0])
        if is_table
        else read_sheet_files(spark, args.sheets)
    )
    return clean_sheets(
        records, tuple(args.overlap), _load_cleaning_rules(spark, args), args.folder
    )


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn raw order lines into daily sales and the product list."""
    return run_cleaning(
        _build_raw_inputs(args).read_lines(spark),
        _load_cleaning_rules(spark, args),
        args.folder,
    )


def embed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode the product descriptions as vectors."""
    return run_embedding(spark, args.folder, args.folder, _load_encoder(args))


def cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the vectors into four levels of categories."""
    *vectors, size = _vectors(spark, args)
    return run_clustering(*vectors, args.folder, args.seed, size)


def review(spark: SparkSession, args: Namespace) -> DataFrame:
    """Map the products at each category level, with their descriptions and clusters."""
    *vectors, size = _vectors(spark, args)
    return run_category_review(
        products_table(spark, args.folder).read(),
        *vectors,
        args.folder,
        args.seed,
        size,
    )


def features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the modelling table."""
    labels = (
        read_path(spark, "product_catalog", args.catalog)
        if args.catalog
        else stored_levels(spark, args.folder)
    )
    return run_features(
        args.folder,
        labels,
        _build_raw_inputs(args).read_holidays(spark),
        args.folder,
        args.price_fill,
    )


def load_frame(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a modelling table that was made elsewhere, and store it for the model jobs."""
    return import_frame(
        spark.read.csv(args.file, header=True, escape='"', mode="FAILFAST"), args.folder
    )


def datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store training, validation and test windows for an outside learner."""
    return run_datasets(
        spark, args.folder, args.folder, _resolve_single_run(spark, args), args.disjoint
    )


def find_rate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sweep learning rates and suggest one."""
    curve = run_rate_search(
        spark, args.folder, args.folder, _resolve_single_run(spark, args, BASELINE_RUN)
    )
    return curve.orderBy(["is_suggested", "step"], ascending=[False, True])


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train every run that --run names, and rank them."""
    return run_training(
        spark,
        args.folder,
        _resolve_runs(spark, args),
        args.folder,
        keep_test_days=not args.all_days,
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search model size and dropout."""
    return run_tuning(
        spark,
        args.folder,
        args.folder,
        Study(_resolve_single_run(spark, args), args.trials),
    )


def test(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a saved model on the held-out last days."""
    return run_testing(
        spark,
        args.folder,
        SavedModel(spark, args.folder, _resolve_single_run(spark, args).name),
        args.folder,
    )


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast the days to come with a saved model."""
    saved = SavedModel(spark, args.folder, _resolve_single_run(spark, args).name)
    return run_forecasting(
        args.folder, saved, _build_raw_inputs(args).read_holidays(spark), args.folder
    )


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from raw lines to forecasts, skipping the stages that have finished."""
    return run_end_to_end(
        spark,
        _build_raw_inputs(args),
        args.folder,
        _resolve_single_run(spark, args),
        _load_encoder(args),
        **_limits(args),
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query, such as profiling.null_profile, on the tables in the folder."""
    return resolve_name(f"shelfcast.queries.{args.name}")(spark, args.folder)


def build_parser() -> ArgumentParser:
    common, rules, lines, cleaning, encoding, vectors, runs = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    common.add_argument(
        "folder", help="where the jobs store their tables, models and reports"
    )
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--csv", metavar="NEW_FOLDER", help="also export the result as CSV"
    )
    rules.add_argument(
        "--holiday-ranges", metavar="PATH", help="rows of holiday, start_date, end_date"
    )
    rules.add_argument(
        "--with-presets", action="store_true", help="add the lists of shelfcast.presets"
    )
    lines.add_argument(
        "--invoice-lines",
        metavar="PATH",
        required=True,
        help="Parquet, or a .csv export",
    )
    lines.add_argument(
        "--time-format",
        default=RawInputs.time_format,
        help="of a .csv; default: %(default)s",
    )
    cleaning.add_argument(
        "--exclusion-rules", metavar="PATH", help="rows of kind, term"
    )
    cleaning.add_argument(
        "--text-rules",
        metavar="PATH",
        help="rows of ord, kind, rule_pattern, replacement",
    )
    cleaning.add_argument(
        "--rule-file",
        dest="rule_files",
        nargs=2,
        action="append",
        default=[],
        metavar=("KIND", "JSON"),
    )
    for name, default in _LIMIT_DEFAULTS.items():
        cleaning.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=default,
            help="default: %(default)s",
        )
    encoding.add_argument(
        "--encoder",
        metavar="MODULE:FUNCTION",
        help="loads a model that maps texts to a matrix",
    )
    vectors.add_argument(
        "--vectors",
        nargs=2,
        metavar=("CATEGORY", "TEXT"),
        help="Parquet or wide .csv from outside",
    )
    vectors.add_argument(
        "--vector-size",
        type=int,
        default=VECTOR_SIZE,
        help="of --vectors; default: %(default)s",
    )
    vectors.add_argument("--seed", type=int, default=SEED)
    runs.add_argument(
        "--run",
        action="append",
        help=f"one of {', '.join(BUILT_IN_RUNS)}, or of the run file",
    )
    runs.add_argument(
        "--run-file", metavar="PATH", help="JSON or YAML with further runs"
    )

    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job, *options: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), parents=[common, *options], help=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    sheet_options = add(ingest, cleaning, rules)
    sheet_options.add_argument(
        "sheets",
        nargs="+",
        help="one .csv per sheet, or a table of row_id, sheet, csv_line",
    )
    sheet_options.add_argument(
        "--overlap",
        nargs=2,
        type=date.fromisoformat,
        required=True,
        metavar=("FIRST", "LAST"),
    )
    add(clean, lines, cleaning, rules)
    add(embed, encoding)
    add(cluster, vectors)
    add(review, vectors)
    feature_options = add(features, rules)
    feature_options.add_argument(
        "--catalog", metavar="PATH", help="hand-made levels in place of the clusters"
    )
    feature_options.add_argument(
        "--price-fill", choices=PRICE_FILLS, default=PRICE_FILLS[0]
    )
    add(load_frame).add_argument("file", help="CSV with a header")
    add(datasets, runs).add_argument(
        "--disjoint", action="store_true", help="don't train on validation days"
    )
    add(find_rate, runs)
    add(train, runs).add_argument(
        "--all-days", action="store_true", help="keep no days back for testing"
    )
    add(tune, runs).add_argument("--trials", type=int, default=Study.trials)
    add(test, runs)
    add(forecast, runs, rules)
    add(run_all, lines, cleaning, rules, encoding, runs)
    add(query).add_argument("name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    try:
        result = args.job(spark, args)
    except (SettingsError, SchemaError, BrokenSeriesError, FileNotFoundError) as error:
        parser.exit(2, f"shelfcast: {error}\n")
    if args.csv:
        result.write.csv(args.csv, header=True, escape='"')
    result.show(truncate=40)


def _build_raw_inputs(args: Namespace) -> RawInputs:
    given = [setting.name for setting in fields(RawInputs) if setting.name in args]
    return RawInputs(**{name: getattr(args, name) for name in given})


def _load_cleaning_rules(spark: SparkSession, args: Namespace) -> CleaningRules:
    inputs = _build_raw_inputs(args)
    return CleaningRules(
        inputs.read_exclusions(spark), inputs.read_text_rules(spark), **_limits(args)
    )


def _load_encoder(args: Namespace) -> Encoder | None:
    return pretrained_encoder(resolve_name(args.encoder)) if args.encoder else None


def _vectors(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame, int]:
    if not args.vectors:
        return stored_vectors(spark, args.folder)
    return (
        *(read_vectors(spark, path, args.vector_size) for path in args.vectors),
        args.vector_size,
    )


def _limits(args: Namespace) -> dict[str, int]:
    return {name: getattr(args, name) for name in _LIMIT_DEFAULTS}


def _resolve_runs(
    spark: SparkSession, args: Namespace, default: RunSettings = FINAL_RUN
) -> list[RunSettings]:
    known = BUILT_IN_RUNS | (load_runs(spark, args.run_file) if args.run_file else {})
    names = args.run or [default.name]
    if unknown := [name for name in names if name not in known]:
        raise SettingsError(f"no run is called {', '.join(unknown)}")
    return [known[name] for name in names]


def _resolve_single_run(
    spark: SparkSession, args: Namespace, default: RunSettings = FINAL_RUN
) -> RunSettings:
    run, *others = _resolve_runs(spark, args, default)
    if others:
        raise SettingsError("this command takes one run")
    return run
