"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of ``WINDOW`` bytes from both ends, gives every byte a probability
for each language, and pools them: a text's probability is the mean over all its bytes.  It is
trained in numpy by backpropagation through time, on a bounded sample of labelled texts
(``texts_per_language``, and ``windows_per_text`` windows spread evenly over each text).
Labelling covers every byte of every text and needs no shuffle.

Both directions have the same form.  With input table W (a column per byte value), recurrent
matrix U and state h:  u = U h;  z, r = sigmoid(W + u);  n = tanh(W_n + r u_n);
h' = n + z (h - n).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text_blocks import blocks

WINDOW = 64
PAD = 256
UNDETERMINED = "und"


@dataclass
class LanguageNetwork:
    """``weights``: W and U of the forward, then of the backward direction, then output matrix and bias."""

    languages: list[str]
    weights: list[np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows (a column each) that cover every text, the last one padded, and each text's first window."""
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.full(first[-1] * WINDOW, PAD, np.int16)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], np.diff(offsets))
    out[np.arange(len(data)) + shift] = data
    return np.ascontiguousarray(out.reshape(-1, WINDOW).T), first


def _run(x: np.ndarray, table: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte, for windows ``x`` (time by window); ``keep`` collects what training needs."""
    size = recurrent.shape[1]
    states = np.empty((len(x), size, x.shape[1]), np.float32)
    h = np.zeros((size, x.shape[1]), np.float32)
    rows = np.ascontiguousarray(table.T)
    for t, now in enumerate(x):
        a, u = rows[now].T, recurrent @ h
        gates = a[:2 * size] + u[:2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r = gates[:size], gates[size:]
        n = r * u[2 * size:]
        n += a[2 * size:]
        np.tanh(n, out=n)
        before, h = h, states[t]
        np.subtract(before, n, out=h)
        h *= z
        h += n
        if keep is not None:
            keep.append((before, u[2 * size:], z, r, n))
    return states


def _run_back(x: np.ndarray, recurrent: np.ndarray, kept: list, into: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of table and recurrent matrix, from those of the states."""
    size = recurrent.shape[1]
    inputs, g_recurrent = [], np.zeros_like(recurrent)
    dh = np.zeros_like(into[0])
    for t in range(len(x) - 1, -1, -1):
        before, u, z, r, n = kept[t]
        dh = dh + into[t]
        dn = dh * (1 - z) * (1 - n * n)
        dz = dh * (before - n) * z * (1 - z)
        dr = dn * u * r * (1 - r)
        du = np.concatenate([dz, dr, dn * r])
        inputs.append(np.concatenate([dz, dr, dn]))
        g_recurrent += du @ before.T
        dh = dh * z + recurrent.T @ du
    seen, flat = x[::-1].ravel(), np.concatenate(inputs, axis=1)
    g_table = np.stack([np.bincount(seen, row, PAD + 1) for row in flat])
    return g_table.astype(np.float32), g_recurrent


def _probabilities(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Language probabilities of every byte: time by language by window."""
    forward = _run(x, *weights[:2])
    backward = _run(x[::-1], *weights[2:4])[::-1]
    half = forward.shape[1]
    out = weights[4][:, :half] @ forward
    out += weights[4][:, half:] @ backward
    out += weights[5][:, None]
    np.exp(out, out=out)
    out /= out.sum(axis=1, keepdims=True)
    return out


def fit_network(texts: list[str], languages: list[str], hidden: int = 8, windows_per_text: int = 6,
                epochs: int = 6, batch: int = 256, rate: float = 0.02, seed: int = 1) -> LanguageNetwork:
    """Train on labelled texts with Adam; every byte of a window is taught its text's language."""
    names = sorted(set(languages))
    xs, ys = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.encode(), np.uint8)
        x, _ = _windows(data, np.array([0, len(data)]))
        pick = np.unique(np.linspace(0, x.shape[1] - 1, windows_per_text).astype(int)) if x.shape[1] else []
        xs.append(x[:, pick])
        ys += [names.index(language)] * len(pick)
    rng = np.random.default_rng(seed)
    shapes = [(3 * hidden, PAD + 1), (3 * hidden, hidden)] * 2 + [(len(names), 2 * hidden), (len(names),)]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    if not ys:
        return LanguageNetwork([], weights)
    x, y = np.concatenate(xs, axis=1), np.array(ys)
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for some in np.array_split(order, max(1, len(y) // batch)):
            now, kept, kept_back = x[:, some], [], []
            forward = _run(now, *weights[:2], kept)
            backward = _run(now[::-1], *weights[2:4], kept_back)
            states = np.concatenate([forward, backward[::-1]], axis=1)
            out = weights[4] @ states + weights[5][:, None]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            out /= out.sum(axis=1, keepdims=True)
            out[:, y[some], np.arange(len(some))] -= 1
            out *= (now != PAD)[:, None, :] / max(1, (now != PAD).sum())
            down = weights[4].T @ out
            gradients = [*_run_back(now, weights[1], kept, down[:, :hidden]),
                         *_run_back(now[::-1], weights[3], kept_back, down[::-1, hidden:]),
                         np.einsum("tlb,thb->lh", out, states, optimize=True), out.sum(axis=(0, 2))]
            step += 1
            size = np.sqrt(sum(float((g * g).sum()) for g in gradients))
            for w, g, m, v in zip(weights, gradients, mean, spread):
                g = g / max(1.0, size)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LanguageNetwork(names, weights)


def fit_language_network(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                         texts_per_language: int = 400, **options) -> LanguageNetwork:
    """Train on at most ``texts_per_language`` texts of each language, drawn by the hash of ``key``.

    Rows without text or language are left out.  ``key`` only draws the sample.
    """
    by_hash = Window.partitionBy("_language").orderBy("_draw", "_key")
    drawn = (docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
             .select(F.col(language).alias("_language"), F.xxhash64(key).alias("_draw"), F.col(key).alias("_key"))
             .withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= texts_per_language))
    keys = [r[0] for r in drawn.select("_key").distinct().collect()]
    sample = docs.where(F.col(key).isin(keys) & F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("t"), F.col(language).alias("l")).limit(2 * len(keys) + 1).collect()
    sample.sort()
    return fit_network([r.t for r in sample], [r.l for r in sample], **options)


def _label(batches: Iterator[pa.RecordBatch], network: LanguageNetwork, windows: int = 2048) -> Iterator[pa.RecordBatch]:
    names = np.array([*network.languages, UNDETERMINED])
    for batch in batches:
        pooled = np.zeros((batch.num_rows, len(names) - 1))
        for start, end, data, offsets in blocks(batch.column("_text")) if network.languages else ():
            x, first = _windows(data, offsets)
            sums = np.zeros((x.shape[1] + 1, len(names) - 1))
            for at in range(0, x.shape[1], windows):
                part = x[:, at: at + windows]
                given = _probabilities(part, network.weights)
                given *= (part != PAD)[:, None, :]
                sums[at: at + part.shape[1]] = given.sum(axis=0).T
            total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
            pooled[start:end] = (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(offsets))[:, None]
        known = np.array(batch.column("_lettered").to_numpy(zero_copy_only=False), bool) & bool(network.languages)
        best = np.where(known, pooled.argmax(axis=1) if network.languages else 0, len(names) - 1)
        score = np.where(known, pooled.max(axis=1, initial=0), 0.0).clip(0, 1)
        rest = [batch.column(i) for i, n in enumerate(batch.schema.names) if n not in ("_text", "_lettered")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
            names=[*(n for n in batch.schema.names if n not in ("_text", "_lettered")), "lang_pred", "score"])


def label_languages(docs: DataFrame, network: LanguageNetwork, text: Column | str = "text",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """The columns in ``keep``, then ``lang_pred`` and ``score``, for every row of ``docs``.

    ``score`` is the pooled probability of the chosen language.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when no labelled row was there to learn from.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(*[c.alias(n) for n, c in (keep or {}).items()], text.alias("_text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2]),
                        "lang_pred string", "score double"])
    return rows.mapInArrow(lambda batches: _label(batches, network), schema)
