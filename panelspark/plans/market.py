"""Feature and model-data jobs over the landed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import features as feat
from panelspark.operators import prepare as prep
from panelspark.plans import defaults as D
from panelspark.schemas import (
    FEATURES, HORIZONS, LABEL, PAIRS, absolute_column, average_column, relative_column, sum_column,
)
from panelspark.session import materialize, work_dir
from panelspark.sources import files
from panelspark.sources.quotes import price_panel as panel_of_quotes
from panelspark.sources.tables import read_table


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_of_quotes(read_table(spark, data_dir, "quotes"))


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price panel every price query starts from: each symbol's latest
    download batch, all-null days dropped, copies once."""
    return panel(spark, data_dir)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.log_returns(panel(spark, data_dir)).select("Date", "Symbol", LABEL)


def currency_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.currency_volume(panel(spark, data_dir)).select("Date", "Symbol", "Currency_Volume")


def _sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_sums(feat.currency_volume(panel(spark, data_dir)))


def rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sums(spark, data_dir).select("Date", "Symbol", *[sum_column(h) for h in HORIZONS])


def horizon_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.horizon_averages(_sums(spark, data_dir))
    return df.select("Date", "Symbol", *[average_column(h) for h in HORIZONS])


def absolute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.absolute_changes(_sums(spark, data_dir))
    return df.select("Date", "Symbol", *[absolute_column(s, l) for s, l in PAIRS])


def relative_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.relative_changes(_sums(spark, data_dir))
    return df.select("Date", "Symbol", *[relative_column(s, l) for s, l in PAIRS])


def index_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.index_symbols(panel(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_features(panel(spark, data_dir))


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.impute_group_mean(build_features(spark, data_dir))


def stored_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed feature table, computed once and stored under the checkpoint
    folder; scaling reads it twice (per-date bounds, then the rows)."""
    return materialize(impute_group_mean(spark, data_dir), "imputed")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.minmax_scale(stored_imputed(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = prep.time_split(minmax_scale(spark, data_dir), D.TRAIN_END, D.VALIDATION_END)
    return scaled.select("split", "Date", "Symbol")


def realised_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed feature table's label and keys, without computing any feature."""
    returns = feat.log_returns(panel(spark, data_dir)).select(LABEL, "Date", "Symbol")
    return prep.impute_group_mean(returns, [LABEL])


def market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.market_data(realised_returns(spark, data_dir), D.BACKTEST_START)


def write_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the market rows with their Index and return the stored table."""
    path = f"{work_dir(spark, 'market-data')}/market_data"
    files.write_market_data(prep.index_market_data(market_data(spark, data_dir)), path)
    return files.read_market_data(spark, path)


def imputed_features_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the imputed, unscaled features one folder per symbol; return the stored table."""
    path = f"{work_dir(spark, 'features')}/features"
    files.write_features(impute_group_mean(spark, data_dir), path, dealt=True)
    return files.read_features(spark, path)


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split files and the manifest of their columns beside them; return the manifest."""
    path = f"{work_dir(spark, 'splits')}/splits"
    _store_splits(spark, data_dir, path)
    names = files.read_manifest(spark, path)
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def _dataset_columns() -> list[str]:
    return ["split", LABEL, "Date", "Symbol", *FEATURES]


def _store_splits(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Scale and split the stored rows, and write the three splits and their manifest. The scaled rows, a
    subtraction and a division away from the stored ones, aren't stored a second time."""
    dataset = prep.time_split(minmax_scale(spark, data_dir), D.TRAIN_END, D.VALIDATION_END).select(*_dataset_columns())
    features = [c for c in dataset.columns if c not in ("split", LABEL, "Date", "Symbol")]
    files.write_splits(dataset, path, features)
    files.write_manifest(spark, path, [LABEL, *features])
    return dataset


def export_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three headerless splits and their manifest; return the split rows."""
    return _store_splits(spark, data_dir, f"{work_dir(spark, 'splits')}/splits")


def prepare_dataset(spark: SparkSession, prices_path: str, out_path: str, train_end=D.TRAIN_END,
                    validation_end=D.VALIDATION_END, backtest_start=D.BACKTEST_START) -> DataFrame:
    """The feature job: stored prices -> features -> symbol-mean imputation (stored
    per symbol) -> market data with Index (stored) -> per-date scaling -> time
    splits (stored headerless, with the manifest). Returns the split rows
    computed from the stored imputed table.

    Imputation means and symbol frequencies use all dates, the test period
    included, so a backtest on these rows is not tradable performance."""
    if train_end is None or validation_end is None:
        raise ValueError("both split dates are required")
    prices = files.read_prices(spark, prices_path)
    imputed = prep.impute_group_mean(feat.build_features(prices))
    files.write_features(imputed, f"{out_path}/features", dealt=True)
    stored = files.read_features(spark, f"{out_path}/features")
    market = prep.index_market_data(prep.market_data(stored, backtest_start))
    files.write_market_data(market, f"{out_path}/market_data")
    dataset = prep.time_split(prep.minmax_scale(stored), train_end, validation_end).select(*_dataset_columns())
    files.write_splits(dataset, f"{out_path}/splits")
    files.write_manifest(spark, f"{out_path}/splits")
    return dataset


def store_prices(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the price panel of every symbol, partitioned by Symbol."""
    files.write_prices(panel(spark, data_dir), path)


def feature_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "prepare")
    store_prices(spark, data_dir, f"{root}/prices")
    return prepare_dataset(spark, f"{root}/prices", root)
