"""Time grids, the fault episode rule and other settings shared across jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Nominal interval between a turbine's readings.
READING_INTERVAL = 10 * MINUTE


def _require_whole_seconds(**durations: timedelta) -> None:
    for name, duration in durations.items():
        if duration < SECOND or duration % SECOND:
            raise ValueError(
                f"{name} must be a positive whole number of seconds, not {duration}"
            )


@dataclass(frozen=True)
class Grid:
    """Resampling grid: reading times are rounded to `bucket` and upsampled to `step` intervals."""

    step: timedelta
    bucket: timedelta = READING_INTERVAL

    def __post_init__(self) -> None:
        _require_whole_seconds(step=self.step, bucket=self.bucket)
        if self.bucket % self.step:
            raise ValueError(
                f"a step of {self.step} does not divide a bucket of {self.bucket}"
            )


@dataclass(frozen=True)
class EpisodeRule:
    """Sessionization rule: round fault times to `tick` and split episodes at gaps over `gap`."""

    tick: timedelta = 10 * SECOND
    gap: timedelta = 6 * HOUR

    def __post_init__(self) -> None:
        _require_whole_seconds(tick=self.tick, gap=self.gap)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end at {self.end}"
            )


PREPARATION_GRID = Grid(step=5 * SECOND)
TRAINING_GRID = Grid(step=10 * SECOND)
EPISODE_RULE = EpisodeRule()
TRAINING_PERIOD = Period(datetime(2014, 5, 1), datetime(2015, 1, 1))

# Size of the analysis window on each side of a fault.
CONTEXT_MARGIN = HOUR

SCORING_INTERVAL = 5 * MINUTE
# Scoring start time for turbines that have no predictions yet.
SCORING_ORIGIN = datetime(2000, 1, 1)
ALERT_THRESHOLD = 0.5

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
