"""Quality of documents from their own text and from the site they came from.

A logistic classifier judges each text by its surface. Hosts, and paths within
a host, get the mean of their documents' probabilities, drawn towards the level above: a site
with few documents says little, so it stays near its host, and a small host near
the mean of all. How far is estimated from the data (empirical Bayes), with
grouped sums over all documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.texts import cut_lineage, utf8

#: Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 20_000

#: Bytes of a text that are compressed at once.
BLOCK = 1 << 20

UPPER, LETTER, DIGIT, WHITE, BEYOND_ASCII = 0, 1, 2, 3, 4


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 5, np.uint8)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = UPPER, LETTER, DIGIT, BEYOND_ASCII
    kinds[[9, 10, 11, 12, 13, 32]] = WHITE
    return kinds


BYTE_KINDS = _byte_kinds()


def compressed_size(text: bytes) -> int:
    """Bytes that the whole text takes when compressed; the output is only counted, never held."""
    squeezer, view = zlib.compressobj(1), memoryview(text)
    return sum(len(squeezer.compress(view[at : at + BLOCK])) for at in range(0, len(text), BLOCK)) + len(squeezer.flush())


def surface(text: bytes) -> list[float]:
    """Numbers near 0 to 1: shares of byte kinds, length, word length, and how much words and lines repeat."""
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text, np.uint8)], minlength=6) / max(len(text), 1)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    common = Counter(words).most_common(1)[0][1] if words else 0
    endings = Counter(word[-1:] for word in words if not word[-1:].isalnum() and word[-1:] < b"\x80")
    return [
        *kinds.tolist(),
        math.log1p(len(words)) / 10,
        min(len(text) / max(len(words), 1), 50) / 10,
        len(set(words)) / max(len(words), 1),
        common / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        sum(endings.values()) / max(len(words), 1),
        min(text.count(b"|") / max(len(words), 1), 1),
        compressed_size(text) / max(len(text), 20),
    ]


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, the intercept first; squared weights cost a little."""
    x, weights = np.hstack([np.ones((len(features), 1)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
        weights += change * min(1.0, 10 / np.abs(change).max(initial=1e-9))
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(0.999)), F.lit(0.001))
    return F.ln(bounded / (1 - bounded))


def _shrunk(groups: DataFrame, prior: Column, variance: float) -> Column:
    """Posterior mean of each group (n, mean) whose prior mean is ``prior``.

    The groups' true spread is what their means vary beyond chance. The prior
    weighs as many documents as it takes for chance to equal that spread.
    """
    spread, chance = groups.agg(F.sum(F.col("n") * (F.col("mean") - prior) ** 2) / F.sum("n"), F.count("*") * F.lit(variance) / F.sum("n")).first()
    between = max((spread or 0.0) - (chance or 0.0), 1e-6)
    weight = max(variance, 1e-6) / between
    return (F.col("n") * F.col("mean") + weight * prior) / (F.col("n") + weight)


def rate_documents(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", keep_from: float = 0.5) -> DataFrame:
    """Rate every document (doc_id, text, and columns for its host and its path there) from 0 to 1.

    ``labels`` (doc_id, quality 0 or 1; others are left out) teach the text
    classifier, on at most ``FIT_ROWS`` rows chosen by a hash of doc_id; without labels all
    texts rate the same. Null hosts and paths are groups of their own.

    Returns doc_id, text_quality, site_quality, quality and keep (quality is at least ``keep_from``).
    """

    @F.arrow_udf("array<double>")
    def surfaces(texts: pa.Array) -> pa.Array:
        return pa.array([surface(t) for t in utf8(texts)], pa.list_(pa.float64()))

    measured = cut_lineage(documents.select("doc_id", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), surfaces.asNondeterministic()("text").alias("surface")))
    known = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    share = min(1.0, 0.95 * FIT_ROWS / max(known.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) < share * 1_000_000_007
    sample = known.where(chosen).select("surface", F.col("quality").cast("int").alias("quality")).limit(FIT_ROWS).collect()
    weights = [0.0]
    if sample:
        weights = _logistic(np.array([r["surface"] for r in sample]), np.array([r["quality"] for r in sample], float)).tolist()
    total = F.lit(weights[0])
    for at, weight in enumerate(weights[1:]):
        total += F.col("surface")[at] * weight
    rated = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-total))).alias("text_quality"))

    mean, variance = rated.agg(F.avg("text_quality"), F.var_pop("text_quality")).first()
    mean, variance = (0.5, 0.0) if mean is None else (mean, variance)
    paths = rated.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg("text_quality").alias("mean"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"))
    hosts = hosts.select(F.col("host").alias("own_host"), _shrunk(hosts, F.lit(mean), variance).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("own_host"))).drop("own_host")
    sites = paths.select(F.col("host").alias("own_host"), F.col("path").alias("own_path"), _shrunk(paths, F.col("host_quality"), variance).alias("site_quality"))

    placed = rated.join(sites, F.col("host").eqNullSafe(F.col("own_host")) & F.col("path").eqNullSafe(F.col("own_path")))
    combined = _logit(F.col("text_quality")) + _logit(F.col("site_quality")) - _logit(F.lit(float(mean)))
    quality = 1 / (1 + F.exp(-combined))
    return placed.select("doc_id", "text_quality", "site_quality", quality.alias("quality"), (quality >= keep_from).alias("keep"))
