"""Language identification by a small convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfold.llm.tables import stored
from crossfold.llm.words import blocks

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNKNOWN = "und"


@dataclass
class Network:
    """``filters[w]`` has a weight for each place, byte and filter of width w; ``output`` and
    ``bias`` turn the pooled responses into a score per label."""

    labels: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter in each window, and where it is."""
        values, places = [], []
        for width, weights in self.filters.items():
            span = windows.shape[1] - width + 1
            heard = weights[0].take(windows[:, :span], axis=0)
            for j in range(1, width):
                heard += weights[j].take(windows[:, j : j + span], axis=0)
            at = heard.argmax(1) if self.training else None
            values.append(heard.max(1))
            places.append(at)
        return np.concatenate(values, 1), places

    training = False

    def log_shares(self, windows: np.ndarray) -> np.ndarray:
        """The logarithm of each label's probability, per window."""
        scores = np.maximum(self.pooled(windows)[0], 0) @ self.output + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 7) -> Network:
    """A network fitted to labelled texts by Adam on random windows of 16 to ``WINDOW`` bytes.
    The same texts in the same order give the same network."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = Network(
        names,
        {w: rng.normal(0, 0.3 / np.sqrt(w), (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    net.training = True
    truth = np.array([names.index(x) for x in labels])
    raw = [np.frombuffer(x.encode(), np.uint8) for x in texts]
    weights = [*net.filters.values(), net.output, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(raw))
        for begin in range(0, len(order), 64):
            rows = order[begin : begin + 64]
            windows = np.zeros((len(rows), WINDOW), np.uint8)
            for i, r in enumerate(rows):
                size = min(len(raw[r]), int(2 ** rng.uniform(4, np.log2(WINDOW))))
                start = rng.integers(0, len(raw[r]) - size + 1)
                windows[i, :size] = raw[r][start : start + size]
            pooled, places = net.pooled(windows)
            active = np.maximum(pooled, 0)
            scores = active @ net.output + net.bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for k, width in enumerate(WIDTHS):
                slope = np.zeros_like(net.filters[width])
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(width):
                    seen = np.take_along_axis(windows, places[k] + j, 1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            step += 1
            for w, g, m, v in zip(weights, [*slopes, active.T @ error, error.sum(0)], first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    net.training = False
    return net


def excerpts(text: Column, key: str, count: int = 8) -> Column:
    """A text of up to ``count`` windows as it is; of a longer one, ``count`` windows at places spread by a hash
    over the whole text, one per line."""
    places = (F.pmod(F.xxhash64(F.lit(i), key), F.length(text) - WINDOW + 1).cast("int") + 1 for i in range(count))
    cut = F.concat_ws("\n", *(F.substring(text, at, F.lit(WINDOW)) for at in places))
    return F.when(F.length(text) > count * WINDOW, cut).otherwise(text)


def fit(labelled: DataFrame, key: str = "doc_id", most: int = 6000) -> Network | None:
    """A network for the values of ``lang``, from at most ``most`` rows of ``labelled``: the same number
    for every label, or all it has, chosen by a hash of ``key``. So a rare language is learned however large
    the table is. Of each text it sees ``excerpts``. Rows without text or label don't count; None if no
    row is left."""
    usable = labelled.where("lang is not null and length(text) > 0").select("lang", "text", F.col(key).alias("_key"))
    counts = stored(usable.groupBy("lang").count(), "label-counts")
    each = -(-most // max(1, counts.count()))
    # About twice as many rows as wanted are in these parts of the hashes, so tasks send few others.
    shares = counts.select("lang", F.ceil(F.lit(2 * each * (1 << 20)) / F.col("count")).alias("_part"))
    order = F.xxhash64(F.lit("fit"), "_key")
    chosen = (
        usable.join(F.broadcast(shares.limit(most)), "lang")
        .withColumn("_order", order)
        .where(F.pmod("_order", F.lit(1 << 20)) < F.col("_part"))
        .select("lang", excerpts(F.col("text"), "_key").alias("text"), "_order")
    )
    ranked = chosen.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_order", "text")))
    rows = ranked.where(F.col("_rank") <= each).orderBy("_rank", "lang").limit(most).collect()
    rows.sort(key=lambda r: (r["_order"], r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def classify(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of every label for each text, from all its windows: the geometric mean of
    what they say, weighted by their bytes."""
    found = []
    for _, _, data, starts in blocks(texts):
        sizes = np.diff(starts) - 1
        counts = np.maximum(1, -(-sizes // WINDOW))
        owner = np.repeat(np.arange(len(sizes)), counts)
        begin = starts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        length = np.clip(starts[owner + 1] - 1 - begin, 0, WINDOW)
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        shares = np.zeros((len(sizes), len(net.labels)))
        for a in range(0, len(owner), 64):
            part = slice(a, a + 64)
            windows = padded[begin[part, None] + np.arange(WINDOW)]
            windows[np.arange(WINDOW) >= length[part, None]] = 0
            np.add.at(shares, owner[part], net.log_shares(windows) * np.maximum(length[part, None], 1))
        shares = np.exp(shares / np.maximum(sizes, 1)[:, None])
        found.append(shares / shares.sum(1, keepdims=True))
    return np.concatenate(found) if found else np.zeros((0, len(net.labels)))


def identify(net: Network | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for whole texts. A text that is null or has no
    letter is ``und`` with score 0, as is every text if there is no network."""

    # Texts stay in Arrow's buffers: copies as Python strings would take several times their room.
    @F.arrow_udf("lang string, score double")
    def named(texts: pa.Array) -> pa.Array:
        shares = classify(net, texts)
        best = shares.argmax(1)
        names = pa.array(net.labels, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(shares[np.arange(len(best)), best])], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing
    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), named(text)).otherwise(nothing)
