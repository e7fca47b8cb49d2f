"""Errors raised by the jobs, so callers can tell the failure kinds apart."""


class CorpusRootMissing(FileNotFoundError):
    """No listed object lies below the corpus root."""


class NoImagesFound(FileNotFoundError):
    """The corpus root exists but holds no image file."""


class FeatureSchemaError(ValueError):
    """A feature table lacks a column or has one of the wrong type."""


class PcaInputError(ValueError):
    """The PCA input cannot be fitted: too few rows, or more axes than dimensions."""


class UndecodableImage(ValueError):
    """A file that had to be decoded is not a complete PNG or JPEG."""


class StageFailed(RuntimeError):
    """A stage of a multi-stage job failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
        self.cause = cause


class UnsafeLocation(ValueError):
    """Input and output locations of a job overlap."""


class MissingDecoder(RuntimeError):
    """A worker lacks the library that decodes an image format."""
