"""Reading the raw order feeds and flattening each source system to staged order rows."""

from starmart.sources.feeds import (
    SourceTables,
    flatten_catalogue_feed,
    flatten_external_feed,
    flatten_normalised_feed,
    flatten_wide_feed,
    source_row_sets,
)

__all__ = [
    "SourceTables",
    "flatten_catalogue_feed",
    "flatten_external_feed",
    "flatten_normalised_feed",
    "flatten_wide_feed",
    "source_row_sets",
]
