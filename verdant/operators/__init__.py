"""DataFrame operators for joins, skewed aggregation, rows, layout and upkeep."""

from verdant.operators.aggregates import salted_group_stats
from verdant.operators.groups import shared_key_groups
from verdant.operators.joins import (
    broadcast_join,
    bucketed_join,
    fits_broadcast,
    heavy_keys,
    salted_join,
    split_heavy_join,
    write_bucketed,
)
from verdant.operators.layout import cut_lineage, cut_lineage_columnar, partition_profile, persisted
from verdant.operators.quality import (
    classify_measurements,
    clean_label,
    first_failed_rule,
    merge_latest,
    read_latest,
)

__all__ = [
    "broadcast_join",
    "bucketed_join",
    "classify_measurements",
    "clean_label",
    "cut_lineage",
    "cut_lineage_columnar",
    "first_failed_rule",
    "fits_broadcast",
    "heavy_keys",
    "merge_latest",
    "persisted",
    "read_latest",
    "salted_group_stats",
    "salted_join",
    "shared_key_groups",
    "split_heavy_join",
    "write_bucketed",
]
