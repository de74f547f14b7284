"""Column specifications for sensor time series and their derived features."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

SHAPES = ("mean_index", "entropy", "max_bin")
TRENDS = ("rolling_mean", "rolling_std", "delta")
HISTORY_STATS = ("readout_count", "mean_time_step")


@dataclass(frozen=True)
class SeriesSpec:
    """Column specification for a time series table with one row per entity readout.

    Attributes:
        entity: entity ID column.
        time: numeric or timestamp column that orders an entity's readouts.
        tiebreak: columns that break ties between readouts with the same time.
        counters: scalar sensor columns.
        histograms: number of bins per histogram family; bin ``i`` of family ``f`` is the column ``f_i``.
        window: rolling window size in readouts, including the current row.
    """

    entity: str
    time: str
    tiebreak: tuple[str, ...] = ()
    counters: tuple[str, ...] = ()
    histograms: Mapping[str, int] = field(default_factory=dict)
    window: int = 5

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("a rolling window needs at least two readouts")

    @property
    def order(self) -> list[str]:
        """Sort key for readouts within an entity."""
        return [self.time, *self.tiebreak]

    @property
    def keys(self) -> list[str]:
        return [*self.tiebreak, self.entity, self.time]

    def bins_of(self, family: str) -> list[str]:
        return [f"{family}_{index}" for index in range(self.histograms[family])]

    @property
    def bins(self) -> list[str]:
        return [column for family in self.histograms for column in self.bins_of(family)]

    @property
    def sensors(self) -> list[str]:
        return [*self.counters, *self.bins]

    @property
    def shapes(self) -> list[str]:
        return [f"{family}_{shape}" for family in self.histograms for shape in SHAPES]

    @property
    def trended(self) -> list[str]:
        """Source columns for trend features: the counters and each histogram's mean bin index."""
        return [*self.counters, *(f"{family}_mean_index" for family in self.histograms)]

    @property
    def derived(self) -> list[str]:
        """All columns added by feature engineering."""
        return [*HISTORY_STATS, *self.shapes, *trend_columns(self.trended)]

    @property
    def model_inputs(self) -> list[str]:
        """Feature columns allowed as model inputs."""
        return [*self.sensors, *self.shapes, *trend_columns(self.trended)]

    @property
    def length_proxies(self) -> list[str]:
        """Proxies for observation length, excluded to prevent target leakage: failures end observation early."""
        return [self.time, *HISTORY_STATS]


def trend_columns(columns) -> list[str]:
    """Return the rolling feature names for ``columns``."""
    return [f"{column}_{trend}" for column in columns for trend in TRENDS]


# The truck export has eight cumulative counters and six histogram families, listed with their bin counts.
FLEET = SeriesSpec(
    entity="vehicle_id",
    time="time_step",
    tiebreak=("readout_id",),
    counters=(
        "s171_0",
        "s666_0",
        "s427_0",
        "s837_0",
        "s309_0",
        "s835_0",
        "s370_0",
        "s100_0",
    ),
    histograms={"s167": 10, "s272": 10, "s291": 11, "s158": 10, "s459": 20, "s397": 36},
)

# The streaming feed has the same sensors, with one row per message.
FEED = replace(FLEET, tiebreak=("message_id",))

# Once corrections are applied, a vehicle has one readout per time step.
MERGED = replace(FLEET, tiebreak=())
