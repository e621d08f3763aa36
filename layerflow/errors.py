"""Exceptions raised by layerflow."""


class LayerflowError(Exception):
    """Base class for all layerflow exceptions."""


class ConfigError(LayerflowError):
    """A control file, spec, rule or setting is invalid."""


class DataError(LayerflowError):
    """The data violates a constraint that the load is configured to enforce."""


class FlowError(LayerflowError):
    """A flow failed and aborted the run. ``__cause__`` holds the original exception."""

    def __init__(self, flow_id: str, layer: str, cause: BaseException):
        super().__init__(f"flow {flow_id} failed in layer {layer}: {cause}")
        self.flow_id = flow_id
        self.layer = layer
