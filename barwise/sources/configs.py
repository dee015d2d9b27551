"""Strategy configurations: named signal gates.

A configuration is a parameter set, not data that grows: somebody wrote each
row by hand. The table is read once and applied as literal columns, so every
vote row is expanded in the projection without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASELINE_CONFIG = "c2_conf70_inv"


@dataclass(frozen=True)
class StrategyConfig:
    config_id: str
    min_consensus: int
    min_confidence: float
    inverse: bool
    feature_lag: int
    quorum: str = "stated"  # or "auto": few votes need fewer in agreement, see ``signals.required_level``

    @property
    def file_stem(self) -> str:
        """Ledger name carrying mode, quorum and gate, e.g. ``inverse_c2_conf70``."""
        mode = "inverse" if self.inverse else "follow"
        return f"{mode}_c{self.min_consensus}_conf{round(self.min_confidence * 100):d}_lag{self.feature_lag}"


def load_strategy_configs(df: DataFrame) -> list[StrategyConfig]:
    rows = df.select("config_id", "min_consensus", "min_confidence", "inverse", "feature_lag").collect()
    return [
        StrategyConfig(r.config_id, int(r.min_consensus), float(r.min_confidence), bool(r.inverse), int(r.feature_lag))
        for r in sorted(rows, key=lambda r: r.config_id)
    ]


def configs_array(configs: list[StrategyConfig]) -> Column:
    """All configurations as an array of structs, for ``inline`` in a projection."""
    return F.array(
        *[
            F.struct(
                F.lit(c.config_id).alias("config_id"),
                F.lit(c.min_consensus).alias("min_consensus"),
                F.lit(c.min_confidence).cast("double").alias("min_confidence"),
                F.lit(c.inverse).alias("inverse"),
                F.lit(c.feature_lag).alias("feature_lag"),
                F.lit(c.quorum).alias("quorum"),
            )
            for c in configs
        ]
    )
