"""Execution context shared by all CLI commands."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chandlery.cli.config import Config
from chandlery.plans.window import LoadWindow
from chandlery.sources.landing import LandingZone
from chandlery.store import Store


@dataclass(frozen=True)
class Context:
    """Configuration, open store and load window for a single CLI invocation."""

    config: Config
    store: Store
    window: LoadWindow

    @property
    def now(self) -> datetime:
        return self.window.now

    @property
    def landing(self) -> LandingZone:
        if not self.config.landing:
            raise ValueError(
                "name the landing folder with --landing or in the configuration file"
            )
        return LandingZone(
            self.store.spark, self.config.landing, self.config.landing_format
        )

    @property
    def instruments(self) -> DataFrame:
        return self.store.instruments.read()

    @property
    def candle_feed(self) -> DataFrame:
        return self.landing.read("candle_feed")
