"""Reading the export, shard selection, batch stacking and report files."""

from seqfunnel.sources.export import (
    Period,
    read_country_zones,
    read_events,
    read_item_catalog,
    scan_shard_prefix,
    scan_shard_range,
    shuffle_rows,
    table_path,
    union_batches,
)
from seqfunnel.sources.report_io import read_report_tsv, write_report_tsv

__all__ = [
    "Period",
    "read_country_zones",
    "read_events",
    "read_item_catalog",
    "scan_shard_prefix",
    "shuffle_rows",
    "table_path",
    "union_batches",
    "read_report_tsv",
    "write_report_tsv",
]
