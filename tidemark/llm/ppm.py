"""Prediction by partial matching over the bytes of whole texts.

A byte is predicted from the ``ORDER`` bytes before it, whatever words they
belong to; before a text's first byte stand end marks.  A byte that its longest
context has not seen pays for an escape (as likely as the context has different
bytes) and is looked up in the next shorter context, without the bytes that the
longer one has seen.

A window is a byte with its context in one number, the byte last.  A byte's code
length depends on its window alone, so each different window is scored once.  The
trie is a table for each context length; a node has at most 256 longer ones, so
no join or group has a large key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import Workspace

ORDER = 5
#: The end of a text, a byte that no UTF-8 text has.
END = 0xFF
_SYMBOLS = 257


def windows(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The window of each byte and of each text's end; text ``i`` is ``data[at[i]:at[i + 1]]``."""
    sizes = np.diff(at)
    spaced = np.full(len(data) + (ORDER + 1) * len(sizes), END, dtype=np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    spaced[np.arange(len(data)) + (ORDER + 1) * text + ORDER] = data
    keys = spaced.copy()
    for back in range(1, ORDER + 1):
        keys[back:] |= spaced[:-back] << (8 * back)
    coded = np.ones(len(spaced), dtype=bool)
    first = at[:-1] + (ORDER + 1) * np.arange(len(sizes))
    coded[(first[:, None] + np.arange(ORDER)).reshape(-1)] = False
    return keys[coded]


def _shorter(order: int):
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1).cast("long"))


def window_scores(counted: DataFrame, space: Workspace) -> DataFrame:
    """``window, score`` for each row of ``counted (window, n)``: the log10 probability of its byte.

    ``n`` is how often training texts have the window; 0 asks for its score only.
    """
    levels = [space.store(counted.select(F.col("window").alias("node"), "n"), f"nodes-{ORDER}")]
    for order in range(ORDER - 1, -1, -1):
        levels.insert(0, space.store(levels[0].groupBy(_shorter(order).alias("node")).agg(
            F.sum("n").alias("n")), f"nodes-{order}"))
    context = Window.partitionBy(F.shiftright("node", 8))
    total, seen = F.sum("n").over(context), F.count_if(F.col("n") > 0).over(context)
    # ``fresh`` is a byte's score where its context is the longest one known, ``rest`` its score
    # in shorter contexts after an escape from this one.
    scored = levels[0].withColumns({"total": total, "seen": seen}).withColumn(
        "rest", -F.log10(F.greatest(_SYMBOLS - F.col("seen"), F.lit(1))))
    for order in range(ORDER + 1):
        if order:
            above = scored.select(*(F.col(c).alias(f"above_{c}") for c in scored.columns))
            scored = levels[order].withColumn("above_node", _shorter(order - 1)).join(
                above, "above_node").withColumns({
                    "total": total, "seen": seen, "known_above": F.sum(
                        F.when(F.col("n") > 0, F.col("above_n")).otherwise(0)).over(context)})
            new = F.col("above_seen") - F.col("seen")
            left = F.col("above_total") - F.col("known_above") + new
            scored = scored.withColumn("rest", F.when(new <= 0, F.col("above_rest")).when(
                F.col("above_n") > 0, F.log10(F.col("above_n") / left)).otherwise(
                F.log10(new / left) + F.col("above_rest")))
        unknown = F.col("above_fresh") if order else F.col("rest")
        spread = F.col("total") + F.col("seen")
        scored = scored.withColumn("fresh", F.when(F.col("total") == 0, unknown).when(
            F.col("n") > 0, F.log10(F.col("n") / spread)).otherwise(
            F.log10(F.col("seen") / spread) + F.col("rest"))).select(
            "node", "n", "total", "seen", "rest", "fresh")
        scored = space.store(scored, f"scored-{order}")
        space.drop(f"nodes-{order}", *([f"scored-{order - 1}"] if order else []))
    return scored.select(F.col("node").alias("window"), F.col("fresh").alias("score"))
