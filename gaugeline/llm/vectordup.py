"""Near-duplicate embeddings by product quantisation with inverted lists.

Vectors are scaled to length one, so a cosine limit is a distance limit.  A
coarse quantiser deals them to lists; residuals are stored as subspace codes
together with the exact error of each code.  A vector probes the lists whose
boundary with its own list is within half the distance limit.  Of two partners
in different lists, the one closer to the boundary is never farther from it,
and finds the other.  Within a list, distances come from lookup tables; a pair
whose table distance exceeds the limit by more than the code's error cannot
link.  All others are compared by exact cosine, so the index loses no link.

Equal vectors are one class with a multiplicity.  Tasks return counts of links
and one connecting edge for each vector, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .store import grouped_by_row, stored


@dataclass(frozen=True)
class Settings:
    cosine: float = 0.95
    #: The quantisers are fitted on at most about this many vectors; all are indexed.
    sample: int = 40_000
    #: Lists hold about this many vectors, until there are ``most_lists``.
    list_size: int = 300
    most_lists: int = 4096
    subspaces: int = 8
    #: Lists are compared in blocks of this many vectors.
    block: int = 2000


def cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of a k-means clustering; fewer than ``k`` if there are fewer distinct points."""
    points = np.unique(x, axis=0)
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]].astype(np.float64)
    for _ in range(rounds):
        own = nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.stack([np.bincount(own, weights=c, minlength=len(centres)) for c in x.T], axis=1)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1), 0)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([squares(x[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(x), 4096)])


def unit_rows(arrays: pd.Series) -> np.ndarray:
    x = np.stack(arrays.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Index:
    centres: np.ndarray
    books: list[np.ndarray]
    cuts: list[slice]
    radius: float

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, subspace codes and code error of every vector."""
        own = nearest(x, self.centres)
        rest = x - self.centres[own]
        codes = np.stack([nearest(rest[:, c], b) for c, b in zip(self.cuts, self.books, strict=True)], axis=1)
        decoded = np.hstack([b[codes[:, i]] for i, b in enumerate(self.books)])
        return own, codes.astype(np.uint8), np.linalg.norm(rest - decoded, axis=1)

    def probes(self, x: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
        """Every list whose boundary with the own list is within half the radius, the own list included."""
        far = squares(x, self.centres)
        gap = np.sqrt(squares(self.centres[own], self.centres))
        beyond = (far - far[np.arange(len(x)), own][:, None]) / 2
        return [np.flatnonzero(row) for row in beyond <= (self.radius / 2 + 1e-6) * gap + 1e-9]

    def possible(self, queries: np.ndarray, at: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which pairs of queries and coded vectors of one list may be within the radius."""
        rest, total = queries - self.centres[at], np.zeros((len(queries), len(codes)))
        for i, (cut, book) in enumerate(zip(self.cuts, self.books, strict=True)):
            total += squares(rest[:, cut], book)[:, codes[:, i]]
        return np.sqrt(total) <= self.radius + errors + 1e-6


def fit_index(sample: np.ndarray, rows: int, settings: Settings) -> Index:
    """Fit both quantisers on ``sample``; ``rows`` is the number of vectors to index."""
    lists = int(np.clip(rows / settings.list_size, 1, min(settings.most_lists, max(1, len(sample) // 8))))
    centres = cluster(sample, lists)
    rest = sample - centres[nearest(sample, centres)]
    edges = np.linspace(0, sample.shape[1], min(settings.subspaces, sample.shape[1]) + 1).astype(int)
    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    books = [cluster(rest[:, c], 256) for c in cuts]
    return Index(centres, books, cuts, float(np.sqrt(2 - 2 * settings.cosine)))


def _joined(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each node reaches over the edges ``(a, b)``."""
    low = ids.copy()
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == low).all():
            return low
        low = new


def near_vectors(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``settings.cosine``; a component is named by its smallest ``vec_id``,
    which is the one kept.  Vectors that are null, empty, zero or hold null or
    non-finite values link with nothing.  Vectors of different lengths have no
    cosine, so each length is searched on its own.  Where a ``vec_id`` is null
    or repeated, each of its rows counts as a vector (:func:`grouped_by_row`).
    Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    return grouped_by_row(vectors.select("vec_id", "embedding"), "vec_id", "component_id", lambda rows: _links(rows, settings))


def _links(vectors: DataFrame, settings: Settings) -> DataFrame:
    sound = F.expr(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    prints = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(7), "embedding").alias("h2")]
    marked = rows.where("sound").select("vec_id", F.size("embedding").alias("length"), *prints)
    classes = marked.groupBy("length", "h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    members = marked.join(classes, ["length", "h1", "h2"]).select("vec_id", "id", "copies")
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    lengths = classes.groupBy("length").count().collect()
    if lengths:
        distinct = rows.join(classes.select(F.col("id").alias("vec_id"), "copies"), "vec_id")
        parts = [_search(distinct.where(F.size("embedding") == length), n, settings) for length, n in lengths]
        found = reduce(DataFrame.unionByName, parts)
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
        linked = members.join(counts, "id", "left").join(groups, "id", "left")
        linked = linked.select(
            "vec_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        alone = linked.unionByName(alone)
    return alone.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _search(distinct: DataFrame, n: int, settings: Settings) -> DataFrame:
    """Links among distinct vectors: ``(id, links, low)``.

    ``links`` are the linked vectors found in one block, copies counted;
    ``low`` is the smallest vector of the block that the vector is joined to.
    """
    share = min(1.0, settings.sample / n)
    draw = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
    sample = distinct.where(draw).select("embedding").toArrow()["embedding"]
    if not len(sample):
        sample = distinct.select("embedding").limit(1).toArrow()["embedding"]
    index = fit_index(unit_rows(pd.Series([x.values.to_numpy() for x in sample])), n, settings)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2048):
                part = batch.iloc[i : i + 2048]
                x = unit_rows(part["embedding"])
                own, codes, errors = index.encode(x)
                yield part.assign(own=own, code=[c.tobytes() for c in codes], error=errors, probes=index.probes(x, own))

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"id bigint, copies bigint, embedding {kind}, own int, code binary, error double, probes array<int>"
    coded = distinct.select(F.col("vec_id").alias("id"), "copies", "embedding")
    coded = stored(coded.mapInPandas(deal, schema), "coded")
    listed = coded.withColumn("list", F.col("own"))
    queries = coded.select("id", "embedding", "copies", "own", F.explode("probes").alias("list"))
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / settings.block).cast("int").alias(name))
    # one row for each list, so at most most_lists rows
    sizes = F.broadcast(stored(blocks(listed, "tb").join(blocks(queries, "qb"), "list"), "lists"))
    spot = lambda count: F.pmod(F.hash("id"), F.col(count))
    targets = listed.join(sizes, "list").select(
        "id", "embedding", "copies", "own", "list", "code", "error", "probes",
        spot("tb").alias("t"), F.explode(F.expr("sequence(0, qb - 1)")).alias("q"),
    )
    asked = queries.join(sizes, "list").select(
        "id", "embedding", "copies", "own", "list",
        F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("error"), F.lit(None).cast("array<int>").alias("probes"),
        F.explode(F.expr("sequence(0, tb - 1)")).alias("t"), spot("qb").alias("q"),
    )

    def compare(keys: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        target = batch["code"].notna().to_numpy()
        if target.all() or not target.any():
            return pd.DataFrame({"id": [], "links": [], "low": []}, dtype="int64")
        ids, copies, x = batch["id"].to_numpy(), batch["copies"].to_numpy(), unit_rows(batch["embedding"])
        goals, asks = np.flatnonzero(target), np.flatnonzero(~target)
        codes = np.frombuffer(b"".join(batch["code"][target]), np.uint8).reshape(len(goals), -1)
        errors, own = batch["error"].to_numpy()[goals], batch["own"].to_numpy()
        returned = np.zeros((len(goals), len(index.centres)), bool)
        for i, lists in enumerate(batch["probes"][target]):
            returned[i, lists] = True
        a, b = [], []
        for i in range(0, len(asks), 256):
            part = asks[i : i + 256]
            possible = index.possible(x[part], keys[0], codes, errors)
            for j in np.flatnonzero(possible.any(axis=1)):
                near = np.flatnonzero(possible[j])
                # a pair that probes each other's lists is met twice and counts for the smaller id
                near = near[(ids[goals[near]] > ids[part[j]]) | ~returned[near, own[part[j]]]]
                near = goals[near]
                near = near[x[near] @ x[part[j]] >= settings.cosine]
                a.append(np.full(len(near), part[j]))
                b.append(near)
        a, b = (np.concatenate(v) if v else np.zeros(0, int) for v in (a, b))
        # a vector can stand in a block both as a query and as a target
        names, node = np.unique(ids, return_inverse=True)
        low = _joined(node[a], node[b], names)
        links = np.bincount(np.concatenate((node[a], node[b])), weights=np.concatenate((copies[b], copies[a])), minlength=len(names))
        used = np.unique(np.concatenate((node[a], node[b])))
        return pd.DataFrame({"id": names[used], "links": links[used].astype(np.int64), "low": low[used]})

    both = targets.unionByName(asked)
    return stored(both.groupBy("list", "t", "q").applyInPandas(compare, "id bigint, links bigint, low bigint"), "near")
