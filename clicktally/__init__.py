"""clicktally: click counting for web access logs on Apache Spark.

Access-log lines (from rotated log files or from a message topic) are parsed
into typed click records with Spark column expressions; malformed lines are set
aside with a reason.  Valid clicks on category pages feed three daily metrics
(per category, per referrer host, per visitor area) that are kept as one
counter table.  The same DataFrame operators serve batch backfills and
Structured Streaming jobs whose running totals survive restarts without double
counting and can be published to Redis hashes.
"""

from clicktally.operators.parse import (
    REJECT_REASONS,
    category_clicks,
    parse_click_log,
    rejected_lines,
)
from clicktally.operators.metrics import (
    daily_area_clicks,
    daily_category_clicks,
    daily_counters,
    daily_referrer_clicks,
)
from clicktally.operators.counters import merge_counters, to_hash_entries

__all__ = [
    "REJECT_REASONS",
    "category_clicks",
    "daily_area_clicks",
    "daily_category_clicks",
    "daily_counters",
    "daily_referrer_clicks",
    "merge_counters",
    "parse_click_log",
    "rejected_lines",
    "to_hash_entries",
]
