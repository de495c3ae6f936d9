"""Exceptions that abort a job before it publishes any output."""


class UnsettledTransfersError(RuntimeError):
    """The settlement outcome of some transfers could not be determined."""


class ControlTotalError(RuntimeError):
    """A job's output totals do not reconcile with its input totals."""


class ForeignCheckpointError(RuntimeError):
    """A stream's checkpoint does not match the one used to write its existing output."""


class RunIdRequiredError(ValueError):
    """A job that reads its own output needs a run ID to distinguish a retry from a new run."""


class UnreadableFilesError(RuntimeError):
    """A strict scan encountered files that could not be parsed."""
