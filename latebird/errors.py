"""Exception raised for invalid input."""


class RefusedInput(ValueError):
    """Raised when invalid arguments prevent a run from starting. ``reason`` is an error code such as ``empty_file``."""

    def __init__(self, reason: str, detail: object):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
