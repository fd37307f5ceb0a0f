"""Domain-free DataFrame operators; each returns a lazy DataFrame."""

from tillroll.operators.core import (
    add_share, before_after, dedupe, first_by_order, latest_at,
    percentiles, ranked_top, right_closed_bands, dense_month_series, flatten_hierarchy,
)
from tillroll.operators.baskets import item_triples, top_triple
from tillroll.operators.events import nearest_events, score
from tillroll.operators.funnel import session_flags, product_funnel
from tillroll.operators.sequence import sequence_within
from tillroll.operators.shape import (
    crosstab, decode, missing_periods, normalize_nulls, summarize, time_buckets,
)

__all__ = [
    "add_share", "before_after", "dedupe", "first_by_order", "latest_at", "sequence_within",
    "percentiles", "ranked_top", "right_closed_bands", "dense_month_series",
    "item_triples", "top_triple", "session_flags", "product_funnel",
    "crosstab", "decode", "missing_periods", "normalize_nulls", "time_buckets", "flatten_hierarchy",
    "nearest_events", "score", "summarize",
]
