"""Dataset job: split the modelling table into model-agnostic training, validation and test windows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.arrays import total
from shelfcast.models.packing import (
    FeatureEncoder,
    pack_frame,
    product_labels,
    trim_series,
)
from shelfcast.models.settings import FINAL_RUN, RunSettings, validate_runs
from shelfcast.operators.category_codes import (
    assign_codes,
    frame_value_counts,
    with_codes,
)
from shelfcast.operators.scaling import with_scale
from shelfcast.operators.series import join_products
from shelfcast.plans.features import last_time_idx, read_frame
from shelfcast.plans.parallel import run_concurrently
from shelfcast.sources.store import Table
from shelfcast.sources.workspace import checkpoint


def run_datasets(
    spark: SparkSession,
    frame_dir: str,
    out_dir: str,
    run: RunSettings = FINAL_RUN,
    disjoint: bool = False,
) -> DataFrame:
    """Write ``train``, ``validation``, ``test`` and ``category_codes``, and return a summary of each product's windows.

    The test window ends on the last day and the validation window one horizon earlier. Training uses every
    window up to and including the validation window or, if ``disjoint``, up to one horizon before it. Category
    codes, feature moments and target scales are fitted on the training period only.

    Each dataset has one row per product, covering all its windows. Use ``explode_windows`` for one row per window.
    """
    validate_runs([run])
    frame = read_frame(spark, frame_dir, run.features.names)
    features = run.features
    horizon = run.horizon_days
    last_idx = last_time_idx(frame)
    train_end_idx = last_idx - horizon * (2 if disjoint else 1)
    # Count static and daily categoricals separately so that each aggregates to few combinations before the shuffle.
    column_groups = filter(
        None, (features.static_categoricals, features.daily_categoricals)
    )
    counts = reduce(
        DataFrame.unionByName,
        (frame_value_counts(frame, cols, train_end_idx) for cols in column_groups),
    )
    encoder, products, codes = run_concurrently(
        spark,
        lambda: FeatureEncoder.fit(frame, features, train_end_idx),
        lambda: checkpoint(product_labels(frame, features.labels)),
        lambda: Table(spark, f"{out_dir}/category_codes").replace(assign_codes(counts)),
    )
    packed = pack_frame(frame, features, encoder)
    scaled = with_scale(
        packed, train_end_idx, run.normalizer_method, run.normalizer_transformation
    )
    static_codes = with_codes(products, codes, features.static_categoricals).drop(
        *features.labels
    )
    # Checkpointing loses partitioning information, so join first to shuffle only the static codes.
    series = checkpoint(join_products(scaled, static_codes))

    def write_split(name: str, first_origin: int, last_origin: int) -> DataFrame:
        dataset = Table(spark, f"{out_dir}/{name}").replace(
            _trim_to_origin_range(series, run, first_origin, last_origin)
        )
        return _summarize_dataset(dataset, name, horizon)

    splits = {
        "train": (0, train_end_idx - horizon),
        "validation": (last_idx - 2 * horizon, last_idx - 2 * horizon),
        "test": (last_idx - horizon, last_idx - horizon),
    }
    summaries = run_concurrently(
        spark, *(partial(write_split, name, *bounds) for name, bounds in splits.items())
    )
    return reduce(DataFrame.unionByName, summaries)


def explode_windows(dataset: DataFrame, run: RunSettings = FINAL_RUN) -> DataFrame:
    """Explode a stored dataset to one row per window, with every array aligned to ``relative_time``."""
    origins = dataset.selectExpr(
        "* EXCEPT (first_origin, last_origin)",
        "explode(sequence(first_origin, last_origin)) AS origin_idx",
    )
    return trim_series(
        origins,
        run.features,
        "origin_idx - history_length + 1",
        f"origin_idx + {run.horizon_days}",
    )


def _trim_to_origin_range(
    series: DataFrame, run: RunSettings, first_origin: int, last_origin: int
) -> DataFrame:
    history_days = run.history_days
    horizon = run.horizon_days
    with_windows = series.selectExpr(
        "*",
        f"greatest(start_idx + {history_days - 1}, {first_origin}) AS first_origin",
        f"{last_origin} AS last_origin",
        f"{history_days} AS history_length",
        f"transform(sequence({1 - history_days}, {horizon}), step -> step / {history_days}) AS relative_time",
    ).filter("first_origin <= last_origin")
    return trim_series(
        with_windows,
        run.features,
        f"first_origin - {history_days - 1}",
        last_origin + horizon,
    )


def _summarize_dataset(dataset: DataFrame, name: str, horizon: int) -> DataFrame:
    day = "(start_idx + i)"
    windows_per_day = f"greatest(least(last_origin, {day} - 1) - greatest(first_origin, {day} - {horizon}) + 1, 0)"
    return dataset.selectExpr(
        "stock_code",
        f"'{name}' AS dataset",
        "last_origin - first_origin + 1L AS windows",
        "first_origin",
        "last_origin",
        f"{total(f'transform(demand, (units, i) -> bigint(units) * {windows_per_day})')} AS target_total",
        "center",
        "scale",
    )
