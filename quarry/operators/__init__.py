"""DataFrame-in, DataFrame-out operators.

Each function takes column names or Column expressions and knows nothing about
particular tables, so it composes with ``DataFrame.transform``.
"""

from quarry.operators import aggregate, custom, intervals, joins, ordering, sampling, sets, summaries, tiles, transform, upsert, views

__all__ = ["aggregate", "custom", "intervals", "joins", "ordering", "sampling", "sets", "summaries", "tiles", "transform", "upsert", "views"]
