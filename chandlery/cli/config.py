"""CLI configuration, loaded from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date


@dataclass(frozen=True)
class Config:
    """Data locations and history load settings. See ``config.example.toml`` for details of each setting."""

    store: str
    database: str = "market"
    landing: str | None = None
    landing_format: str = "parquet"
    start_date: date | str | None = None
    limits: Mapping[str, int] = field(default_factory=dict)
    log_level: str = "info"

    @classmethod
    def load(cls, path: str | None, **overrides: str | None) -> "Config":
        """Load settings from ``path``, if given, and apply any ``overrides`` that are not None."""
        settings = {}
        if path:
            with open(path, "rb") as file:
                settings = tomllib.load(file)
        settings |= {
            name: value for name, value in overrides.items() if value is not None
        }
        if unknown_keys := settings.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        if "store" not in settings:
            raise ValueError(
                "name the store's folder with --store or in the configuration file"
            )
        return cls(**settings)
