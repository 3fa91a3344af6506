"""Column builders: pure expressions that Spark evaluates inside whole-stage codegen."""

from touchline.functions.dates import (
    bimonth_period,
    bucket_end,
    bucket_start,
    expand_range,
    parse_crm_created,
    parse_dayfirst,
    parse_report_date,
)
from touchline.functions.labels import (
    attribute_source,
    bucket_os,
    extract_mobile,
    key_as_string,
    source_medium,
    transition_label,
)
from touchline.functions.ranks import CRM_STATUS_RANKS, MERGE_STATUS_RANKS, status_rank

__all__ = [
    "CRM_STATUS_RANKS", "MERGE_STATUS_RANKS", "attribute_source", "bimonth_period", "bucket_end",
    "bucket_os", "bucket_start", "expand_range", "extract_mobile", "key_as_string",
    "parse_crm_created", "parse_dayfirst", "parse_report_date", "source_medium", "status_rank",
    "transition_label",
]
