"""Key columns, units and configuration for the panel."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

STOCK_DAY = ["stock_id", "trade_date"]
BAR_KEY = [*STOCK_DAY, "ts"]
BAR_MEASURES = ["cum_ret", "cum_volume"]
DAILY_MEASURES = ["est_vol", "mdv_63"]

# Prediction time: the feature lookback window ends here and the target horizon starts here.
CUTOFF = dt.time(15, 30)

# Basis points per unit. Stored return lags, targets and leaf values are scaled by this factor.
BPS = 10_000.0


@dataclass(frozen=True)
class LagLayout:
    """Number of daily and intraday lags per row. Columns are ordered from oldest lag to newest."""

    daily: int = 20
    intraday: int = 26

    def __post_init__(self) -> None:
        if self.daily < 1 or self.intraday < 1:
            raise ValueError("a layout needs at least one daily and one intraday lag")

    @classmethod
    def of(cls, columns: Sequence[str]) -> LagLayout:
        """Infer the layout from a dataset's column names."""
        prefixes = [name.rpartition("_")[0] for name in columns]
        return cls(prefixes.count("ret_d"), prefixes.count("ret_t"))

    @property
    def blocks(self) -> dict[str, list[str]]:
        """Lag column names grouped by prefix."""
        counts = {
            "ret_d": self.daily,
            "ret_t": self.intraday,
            "volume_t": self.intraday,
        }
        return {prefix: lag_names(prefix, count) for prefix, count in counts.items()}

    @property
    def columns(self) -> list[str]:
        return [name for block in self.blocks.values() for name in block]

    @property
    def returns(self) -> list[str]:
        return self.blocks["ret_d"] + self.blocks["ret_t"]

    @property
    def features(self) -> list[str]:
        """All feature columns available to a tree model."""
        return [*self.columns, "market_regime"]


def lag_names(prefix: str, count: int) -> list[str]:
    """Return lag column names from ``{prefix}_{count}`` down to ``{prefix}_1``."""
    return [f"{prefix}_{lag}" for lag in range(count, 0, -1)]


LAGS = LagLayout()


@dataclass(frozen=True)
class TargetOptions:
    """Options for deriving the prediction target from the forward return."""

    scale_by_volatility: bool = True
    clip: bool = True
    quantiles: tuple[float, float] = (0.01, 0.99)

    def __post_init__(self) -> None:
        lower, upper = self.quantiles
        if not 0 <= lower <= upper <= 1:
            raise ValueError(f"quantiles must rise within [0, 1], got {self.quantiles}")


@dataclass(frozen=True)
class DatasetSettings:
    """Configuration for building the modelling dataset.

    By default, clip bounds, regimes and corrections use the full date range, including later files.
    Set ``point_in_time`` to avoid look-ahead bias in backtests. No feature then depends on a later
    file: late-arriving rows are excluded, and bounds and regimes are computed as of each day.
    """

    cutoff: dt.time = CUTOFF
    lags: LagLayout = LAGS
    target: TargetOptions = TargetOptions()
    in_bps: bool = True
    point_in_time: bool = False


DEFAULTS = DatasetSettings()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Omitting the start or end leaves that side unbounded."""

    start: dt.date = dt.date.min
    end: dt.date = dt.date.max

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> DateRange:
        """Parse a range from ``YYYY-MM-DD`` strings, rejecting any other format."""
        start_date = dt.date.min if start is None else _parse_day(start)
        end_date = dt.date.max if end is None else _parse_day(end)
        if start_date > end_date:
            raise ValueError(
                f"the range starts on {start_date}, after its end on {end_date}"
            )
        return cls(start_date, end_date)

    def __contains__(self, day: dt.date) -> bool:
        return self.start <= day <= self.end

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


def _parse_day(date_str: str) -> dt.date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str):
        raise ValueError(f"dates are written YYYY-MM-DD, got {date_str!r}")
    return dt.date.fromisoformat(date_str)
