"""Custom exceptions raised by jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class EmptyKeyListError(ValueError):
    """Raised when publishing is requested without any object keys."""


class NoModel(LookupError):
    """Raised when a required model has not been, or could not be, trained."""


def raise_on_rejects(
    rejected_df: DataFrame, message: str, detail_cols: Sequence[str]
) -> None:
    """Raise `RejectedInputError` for the first rejected row, if any, ordered by `detail_cols`."""
    string_cols = [col(name).cast("string") for name in detail_cols]
    first_row = rejected_df.orderBy(*detail_cols).select(*string_cols).first()
    if first_row is not None:
        details = ", ".join(
            f"{name}={value}" for name, value in zip(detail_cols, first_row)
        )
        raise RejectedInputError(f"{message}: {details}")
