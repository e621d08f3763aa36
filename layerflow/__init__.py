"""Configuration-driven PySpark ingestion into raw and integration layers."""

from layerflow.errors import ConfigError, DataError, FlowError, LayerflowError
from layerflow.operators.changes import ChangeSettings
from layerflow.operators.merge import forget_deletes
from layerflow.operators.quality import Rule
from layerflow.plans.flow import run_flow
from layerflow.plans.replay import replay
from layerflow.plans.runner import run
from layerflow.plans.spec import FlowSpec
from layerflow.plans.withdrawal import withdraw
from layerflow.session import build_session
from layerflow.sinks.folding import compact
from layerflow.sinks.layout import Table
from layerflow.sources.source import Source
from layerflow.streaming.ingest import start_flow

__all__ = [
    "ChangeSettings",
    "ConfigError",
    "DataError",
    "FlowError",
    "FlowSpec",
    "LayerflowError",
    "Rule",
    "Source",
    "Table",
    "build_session",
    "compact",
    "forget_deletes",
    "replay",
    "run",
    "run_flow",
    "start_flow",
    "withdraw",
]
