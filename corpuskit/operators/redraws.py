"""How sure is a difference between two classifiers?  Measure both on many redraws of the test rows.

A redraw takes each row a random number of times.  For large tables these numbers are
independent Poisson draws with mean 1, so no row needs to know of others, and all redraws are
counted in one pass (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012).
A row's draws follow from its id alone: every model is measured on the same redraws, and a
rerun gives the same intervals.

The area under the ROC curve needs the rows in the order of their scores.  Spark deals them
into sorted ranges; each task sums up its range, and the ranges are put together at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run this module's functions in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ["accuracy", "f1", "auc"]
# Chances that a Poisson draw with mean 1 is at most 0, 1, 2 and so on.
_CHANCES = np.cumsum(np.exp(-1) / np.cumprod(np.maximum(np.arange(16.0), 1)))
# Sums of a range: rows, right ones, rows called 1, right ones among them, rows with label 1, and area.
_SUMS = ["rows", "hits", "called", "found", "pos", "area"]


def draws(ids: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each row; column 0 takes every row once."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(redraws, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    taken = np.searchsorted(_CHANCES, (x >> np.uint64(11)) / 2.0**53, "right").astype(np.float64)
    return np.concatenate([np.ones((len(ids), 1)), taken], axis=1)


def _range_sums(batches: Iterator[pd.DataFrame], redraws: int) -> Iterator[pd.DataFrame]:
    """Sums over one range of rows in falling order of score.

    The area counts, for each row with label 0, the rows of the range with label 1 before it, and half
    of those with its score.
    """
    sums = {name: np.zeros(redraws + 1) for name in _SUMS}
    pending = np.zeros((2, redraws + 1))
    top = last = None
    for batch in (b.iloc[i: i + 1000] for b in batches for i in range(0, len(b), 1000)):
        taken = draws(batch["id"].to_numpy(), redraws)
        score, label, called = (batch[c].to_numpy() for c in ("score", "label", "prediction"))
        is_one, hit = (label == 1)[:, None], (label == called)[:, None]
        for name, rows in (("rows", True), ("hits", hit), ("called", called[:, None] == 1), ("found", hit & is_one)):
            sums[name] += (taken * rows).sum(axis=0)
        begin = np.flatnonzero(np.concatenate([[True], score[1:] != score[:-1]]))
        pos, neg = np.add.reduceat(taken * is_one, begin), np.add.reduceat(taken * ~is_one, begin)
        top = score[0] if top is None else top
        if last == score[0]:
            pos[0] += pending[0]
            neg[0] += pending[1]
        else:
            pos, neg = np.concatenate([pending[:1], pos]), np.concatenate([pending[1:], neg])
        before = sums["pos"] + np.cumsum(pos, axis=0) - pos
        sums["area"] += (neg * (before + pos / 2))[:-1].sum(axis=0)
        sums["pos"] += pos[:-1].sum(axis=0)
        pending, last = np.stack([pos[-1], neg[-1]]), score[-1]
    if top is not None:
        sums["area"] += pending[1] * (sums["pos"] + pending[0] / 2)
        sums["pos"] += pending[0]
        yield pd.DataFrame({"top": [top], **{name: [x] for name, x in sums.items()}})


def redrawn_metrics(scored: DataFrame, id_col: str = "tweet_id", redraws: int = 1000, ranges: int = 64) -> dict[str, np.ndarray]:
    """Accuracy, F1 of label 1 and area under the ROC curve: on all rows first, then on each redraw.

    ``scored`` has ``label``, ``probability`` and ``prediction``.  The caller's process gets one row of
    sums for each of at most ``ranges`` ranges.  Undefined values are NaN.
    """
    rows = scored.select(F.col(id_col).cast("long").alias("id"), F.col("label").cast("double").alias("label"),
                         F.col("probability").alias("score"), F.col("prediction").cast("double").alias("prediction"))
    rows = rows.repartitionByRange(ranges, F.desc("score")).sortWithinPartitions(F.desc("score"))
    found = rows.mapInPandas(lambda b: _range_sums(b, redraws), "top double, " + ", ".join(f"{x} array<double>" for x in _SUMS))
    total = {name: np.zeros(redraws + 1) for name in _SUMS}
    for r in sorted(found.collect(), key=lambda r: -r.top):
        own = {name: np.array(r[name]) for name in _SUMS}
        own["area"] += total["pos"] * (own["rows"] - own["pos"])
        for name in _SUMS:
            total[name] += own[name]
    with np.errstate(divide="ignore", invalid="ignore"):
        either = total["called"] + total["pos"]
        f1 = np.where(total["rows"] == 0, np.nan, np.where(either > 0, 2 * total["found"] / either, 0.0))
        return {"accuracy": total["hits"] / total["rows"], "f1": f1,
                "auc": total["area"] / (total["pos"] * (total["rows"] - total["pos"]))}


def compare_on_redraws(base: DataFrame, other: DataFrame, id_col: str = "tweet_id", redraws: int = 1000) -> list[tuple]:
    """``(metric, base, other, gain, low, high)``: the gain with its 95 % interval over all redraws.

    Both tables hold the same rows, scored by two models.  Redraws on which a metric is undefined are
    left out for it; a metric that is undefined on the rows themselves is null.
    """
    left, right = (redrawn_metrics(df, id_col, redraws) for df in (base, other))
    out = []
    for name in METRICS:
        gains = right[name] - left[name]
        drawn = gains[1:][np.isfinite(gains[1:])]
        low, high = np.percentile(drawn, [2.5, 97.5]) if len(drawn) else (np.nan, np.nan)
        values = (left[name][0], right[name][0], gains[0], low, high)
        out.append((name, *[float(x) if np.isfinite(x) and np.isfinite(gains[0]) else None for x in values]))
    return out
