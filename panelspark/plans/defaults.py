"""Default parameters of the jobs."""

TRAIN_END = "2016-01-01"          # train split: Date before this day
VALIDATION_END = "2019-01-01"     # validation split: from TRAIN_END up to this day
BACKTEST_START = "2019-01-01"     # backtest and market rows: from this day on
STOCKS_PER_LEG = 5
RANDOM_RUNS = 5
RANDOM_SEED = 42
UNIVERSE = "core100"
UNIVERSE_LIMIT = 750
HISTORY_START = "1990-01-01"
