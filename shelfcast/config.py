"""Business constants of the forecasting run, kept in one frozen object.

Every multiplier and threshold that the rules, inventory sizing, reason
labels and risk classes use lives here, so that a run can be re-tuned (or a
rule switched off by setting its multiplier to 1) without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RuleConfig:
    # Demand adjustment multipliers, applied in this order and compounding.
    stockout_uplift: float = 1.20
    event_low_uplift: float = 1.10
    event_medium_uplift: float = 1.20
    event_high_uplift: float = 1.35
    weekend_uplift: float = 1.10
    rain_dampener: float = 0.90
    signal_spike_threshold: float = 0.70
    signal_spike_uplift: float = 1.30

    # Inventory sizing.
    safety_stock_pct: float = 0.15
    high_volatility_extra: float = 0.05
    tariff_risk_buffer: float = 0.10

    # Reason labels.
    spike_multiplier: float = 1.5
    drop_multiplier: float = 0.5
    high_discount_pct: float = 20.0
    high_volatility_threshold: float = 0.5
    high_online_interest_carts: float = 300.0

    # Risk classes.
    overstock_multiplier: float = 2.0

    # Side-table derivations.
    tariff_risk_threshold: float = 0.7
    score_to_days_scale: float = 29.0
    discount_fraction_max: float = 1.5


@dataclass(frozen=True)
class ModelConfig:
    """Boosted-tree demand regressor settings."""

    max_iter: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset_strategy: str = "0.8"
    min_instances_per_node: int = 5
    seed: int = 42
    train_sample_rows: int = 200_000
    test_fraction: float = 0.2
    max_bins: int = 32
    label: str = "units_sold"


@dataclass(frozen=True)
class RunConfig:
    rules: RuleConfig = field(default_factory=RuleConfig)
    model: ModelConfig = field(default_factory=ModelConfig)


DEFAULT_RULES = RuleConfig()
DEFAULT_MODEL = ModelConfig()
