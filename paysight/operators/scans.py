"""Running totals over the ordered rows of a key, without ordering a whole key in one task.

Rows are cut into chunks along their order, for example stretches of time. Each
chunk is ordered on its own; then only one row for each chunk of a key is
ordered, to tell every chunk what came before it. So a key may hold any share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the total of earlier chunks and the running total of a chunk go together.
TOGETHER = {"sum": lambda before, own: F.coalesce(before, F.lit(0)) + own, "min": F.least, "max": F.greatest}


def time_chunk(instant: str, seconds: int = 600) -> Column:
    """The stretch of time that holds an instant; rows without an instant come before all others."""
    return F.coalesce(F.floor(F.unix_seconds(F.col(instant)) / seconds), F.lit(-(10**12)))


def running(rows: DataFrame, key: str, order: list[str], known: DataFrame | None = None, **totals) -> DataFrame:
    """``rows`` with running totals over their key's rows, up to and including each.

    ``rows`` has a column ``chunk`` that rises with ``order``; neither it nor the key is null, and ``order``
    is unique within a key. A total is given as ``name=("sum", column)``, or min or max. ``known`` may hold one row
    for each key to keep.
    """
    so_far = Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: getattr(F, kind)(column).over(so_far) for name, (kind, column) in totals.items()})
    # A chunk's last running totals are those of the chunk; taken from there, both uses share one shuffle.
    last = F.max_by(F.struct(*totals), F.struct(*order)).alias("last")
    chunks = rows.groupBy(key, "chunk").agg(last)
    if known is not None:
        chunks = chunks.join(known.select(key), key)
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = {name: getattr(F, kind)(F.col(f"last.{name}")).over(earlier) for name, (kind, _) in totals.items()}
    chunks = chunks.select(key, "chunk", *[column.alias(f"{name}_before") for name, column in before.items()])
    rows = rows.join(chunks, [key, "chunk"])
    merged = {name: TOGETHER[kind](F.col(f"{name}_before"), F.col(name)) for name, (kind, _) in totals.items()}
    return rows.withColumns(merged).drop(*[f"{name}_before" for name in totals])
