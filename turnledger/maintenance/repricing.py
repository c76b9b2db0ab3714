"""Recompute a stored table's costs when pricing changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from turnledger.sources import schemas
from turnledger.sources.batch_tables import AppliedBatches


def reprice_if_changed(
    path: str, pricing: DataFrame, reprice: Callable[[str], None]
) -> None:
    """Call ``reprice`` with a new batch name if pricing has changed since the table at ``path`` was last written."""
    pricing_version = (
        f"edition{pricing.agg(bit_xor(xxhash64(*schemas.PRICING))).first()[0]}"
    )
    version_history = AppliedBatches(pricing.sparkSession, f"{path}/_prices")
    if version_history.names[-1:] == [pricing_version]:
        return
    if version_history.names:
        # An interruption leaves the table's prices unknown, so this marker forces a reprice for any version.
        version_history.note("changing")
        reprice(f"prices-{len(version_history.names)}")
    version_history.note(pricing_version)
