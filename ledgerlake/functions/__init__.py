"""Column expressions: identifiers, masking, labels, money, times and seeded draws.

Every function maps Column to Column with built-in Spark expressions, so it runs
inside whole-stage code generation; only round_money needs a vectorised Python helper.
"""

from ledgerlake.functions.draws import draw_category, draw_cents, draw_int, seeded_hash
from ledgerlake.functions.money import round_money, to_money
from ledgerlake.functions.temporal import (
    format_iso8601, offset_timestamp, parse_event_time, parse_iso_date,
)
from ledgerlake.functions.text import (
    MASK_PREFIX, is_masked, mask_card_number, normalize_tax_id, prefix_label,
)

__all__ = [
    "MASK_PREFIX", "draw_category", "draw_cents", "draw_int", "format_iso8601", "is_masked",
    "mask_card_number", "normalize_tax_id", "offset_timestamp", "parse_event_time",
    "parse_iso_date", "prefix_label", "round_money", "seeded_hash", "to_money",
]
