"""Near-duplicate documents: circulant MinHash, banding, and exact checks on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.llm.components import connected_components
from freshprice.llm.tables import small_side
from freshprice.llm.text import mix32, mix64, shingles
from freshprice.session import materialize

# Signature coordinates in a band, and the share of links at the threshold that all bands may miss.
BAND_ROWS = 4
MISSED = 1e-5
# Bands of at most so many members have all of them compared; those of a crowd seldom fill up by chance.
COMPARED = 8
CROWD_COMPARED = 64
# Within a crowd, texts get up to so many bands, drawn from so many coordinates.
CROWD_BANDS = 600
CROWD_COORDINATES = 1024


def band_count(similarity: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that two sets of that similarity share at least one, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(similarity**rows)))


@lru_cache
def drawn_coordinates(rows: int) -> np.ndarray:
    """The coordinates of every band within a crowd, a row per band; always the same."""
    return np.random.default_rng(rows).random((CROWD_BANDS, CROWD_COORDINATES)).argsort(axis=1)[:, :rows]


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash of a set of shingle hashes.

    One permutation scatters the set over the positions 0 to 2**32 - 1.  Coordinate k is the least
    value that a second permutation, shifted circularly by k, gives to those positions.
    """
    positions = mix64(hashes).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(positions), 2048):
        least = np.minimum(least, mix32(positions[start : start + 2048] + shifts).min(axis=1))
    return least


def band_keys(bands: np.ndarray) -> np.ndarray:
    """A hash for every band, given the coordinates of each as a row."""
    keys = [xxhash.xxh3_64_intdigest(v.tobytes(), seed=i) for i, v in enumerate(bands)]
    return np.array(keys, np.uint64).astype(np.int64)


def sign(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set, and its ``bands`` as hashes."""
    bands = band_count(percent / 100)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                found = shingles(text, words)
                if len(found):
                    keys = band_keys(signature(found, bands * BAND_ROWS).reshape(bands, BAND_ROWS))
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys))
                else:
                    rows.append((doc_id, 0, None, None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, schema)


def shingle_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``node`` and its ``shingles`` for the documents named in ``ids.node``."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shingles(text, words).astype(np.int64) for text in part["text"]]
            yield pd.DataFrame({"node": part["node"], "shingles": found})

    named = documents.select(F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("string"))
    return named.join(small_side(ids), "node", "left_semi").mapInPandas(run, "node bigint, shingles array<bigint>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets reach the threshold."""
    size_a, size_b = F.size("left"), F.size("right")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        .where((100 + percent) * shared >= percent * (size_a + size_b))
        .select("a", "b")
    )


def own_shingles(open_bands: DataFrame, sets: DataFrame) -> DataFrame:
    """What sets the texts of a crowd apart: ``node``, ``component``, ``crowd_size``, ``n``, ``own``.

    Texts that hang together through ``open_bands`` (``node``, ``component``, ``band``) are a crowd.
    ``own`` holds the shingles of a text, ``n`` in all, that at most half of its crowd shares.
    """
    nodes = materialize(open_bands.select("node", "component").distinct())
    hubs = open_bands.groupBy("band").agg(F.min("node").alias("b"))
    crowds = connected_components(open_bands.join(hubs, "band").select(F.col("node").alias("a"), "b"))
    crowds = nodes.join(crowds.toDF("node", "crowd"), "node", "left").withColumn("crowd", F.coalesce("crowd", "node"))
    held = materialize(sets.join(crowds, "node"))
    sizes = held.groupBy("crowd").agg(F.count("*").alias("crowd_size"))
    counts = held.select("crowd", F.explode("shingles").alias("shingle")).groupBy("crowd", "shingle").count()
    usual = counts.join(sizes, "crowd").where(2 * F.col("count") > F.col("crowd_size"))
    usual = usual.groupBy("crowd").agg(F.collect_list("shingle").alias("usual"))
    own = F.array_except("shingles", F.coalesce("usual", F.array().cast("array<bigint>")))
    return held.join(sizes, "crowd").join(usual, "crowd", "left").select(
        "node", "component", "crowd_size", F.size("shingles").alias("n"), own.alias("own")
    )


def crowd_bands(apart: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component``, ``bands`` of the own shingles, and whether they are ``enough``.

    A linked text lacks at most ``100 - percent`` in a hundred of all shingles, which bounds how
    alike the own ones are, and so how many bands a text needs.  Larger crowds get longer bands.  Of
    two linked texts it is enough if one has all the bands that it needs.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys, enough = [], []
            for size, n, own in zip(part["crowd_size"], part["n"], part["own"]):
                rows = max(BAND_ROWS, math.ceil(math.log(size, 5)))
                alike = 1 - (1 - percent / 100) * n / len(own) if len(own) else 0
                needed = band_count(alike, rows) if alike > 0.1 else CROWD_BANDS + 1
                enough.append(needed <= CROWD_BANDS)
                chosen = drawn_coordinates(rows)[: needed if len(own) else 0]
                keys.append(band_keys(signature(own.astype(np.uint64), CROWD_COORDINATES)[chosen]))
            yield pd.DataFrame({"node": part["node"], "component": part["component"], "bands": keys, "enough": enough})

    return apart.mapInPandas(run, "node bigint, component bigint, bands array<bigint>, enough boolean")


def _shared(members: DataFrame) -> DataFrame:
    """The members of bands that hold more than one component, with the number of ``members``."""
    bands = members.groupBy("band").agg(
        F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    return members.join(bands.where("lo <> hi").select("band", "members"), "band")


def _all_pairs(shared: DataFrame) -> DataFrame:
    """All pairs across components within bands of few members."""
    bands = shared.groupBy("band").agg(F.sort_array(F.collect_list(F.struct("node", "component"))).alias("all"))
    first = bands.select("all", F.posexplode("all").alias("i", "x"))
    pairs = first.select("x", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("y"))
    return pairs.where("x.component <> y.component").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _stars(crowded: DataFrame) -> DataFrame:
    """Pairs of every member of a band with the member that meets most others over all its bands."""
    met = crowded.groupBy("node").agg(F.sum("members").alias("met"))
    centre = F.max(F.struct("met", "node", "component")).alias("centre")
    centres = crowded.join(met, "node").groupBy("band").agg(centre)
    pairs = crowded.join(centres, "band").where("component <> centre.component")
    return pairs.select(F.greatest("node", "centre.node").alias("b"), F.least("node", "centre.node").alias("a")).select("a", "b")


def _join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (``node``, ``component``) after the components that ``links`` connect became one."""
    group, links = found.toDF("a", "group_a"), materialize(links)
    ends = links.join(group, "a", "left").join(group.toDF("b", "group_b"), "b", "left")
    joined = connected_components(ends.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    moved = found.join(joined.toDF("component", "least"), "component", "left")
    return materialize(moved.select("node", F.coalesce("least", "component").alias("component")).union(joined))


def _label(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` with their ``component`` in ``found``; a node without one is its own."""
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _compare(
    shared: DataFrame, most: int, sets: DataFrame, found: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Components after comparing the members of bands, and the bands of over ``most`` members that
    they still divide."""
    crowded = shared.where(F.col("members") > most)
    pairs = _all_pairs(shared.where(F.col("members") <= most)).union(_stars(crowded)).distinct()
    found = _join_components(found, confirm(pairs, sets, percent))
    return found, materialize(_shared(_label(crowded.select("node", "band"), found)))


def _rest(open_nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs across the components of ``open_nodes`` (``node``, ``component``).

    Two sets that reach the threshold share one of their rarest shingles: each set is ordered from
    rare to common, and the first shared shingle must leave room for the overlap that the threshold
    asks for.  Within a component nothing is left to link, so the members of each shingle's largest
    component meet only those outside it.
    """
    held = sets.join(open_nodes, "node").select("node", "component", F.size("shingles").alias("n"), "shingles")
    each = held.select("node", "component", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(
        F.count("*").alias("docs"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    shared = each.join(counts.where("docs > 1"), "shingle")
    # Shingles of one document only come first in its order, so their number is all that counts.
    ordered = shared.groupBy("node", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("docs", "shingle", (F.col("lo") != F.col("hi")).alias("mixed")))).alias("order")
    )
    place = F.col("n") - F.size("order") + F.col("i")
    entries = (
        ordered.select("node", "component", "n", F.size("order").alias("m"), F.posexplode("order").alias("i", "x"))
        .withColumn("room", F.col("m") - F.col("i"))
        .where((100 * F.col("room") >= percent * F.col("n")) & F.col("x.mixed"))
        .select(F.col("x.shingle").alias("shingle"), "node", "component", "n", "room")
    )
    entries = materialize(entries)
    sizes = entries.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    outside = entries.join(largest, "shingle").where("component <> main")
    left, right = outside.alias("l"), entries.alias("r")
    fits = (100 + percent) * F.least("l.room", "r.room") >= percent * (F.col("l.n") + F.col("r.n"))
    once = (F.col("r.component") == F.col("l.main")) | (F.col("l.node") < F.col("r.node"))
    together = F.col("l.shingle") == F.col("r.shingle")
    pairs = left.join(right, together & (F.col("l.component") != F.col("r.component")) & fits & once)
    return pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    Two documents are linked if ``100 * shared >= percent * all`` holds for their distinct shingles
    of ``words`` words.  Returns a row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (true for that document).

    Exact copies become one node first.  Bands of the circulant MinHash signature propose links,
    which are checked on the full sets.  Members of a small band are all compared with each other,
    those of a crowded one only with its centre.  Where that leaves a crowded band in several
    components, as with letters made from one form, its members get new bands, from only those
    shingles that set them apart.  Texts with too few of these, and bands that still are crowded, are
    searched by rare shingles.  So neither a large group nor a common form yields all its pairs.

    A text without words, or a null text, is linked with nothing.  A row without ``doc_id`` is kept
    and has no component.  Rows that repeat a ``doc_id`` are one document.  Of other columns than
    ``doc_id`` and ``text`` none is read.
    """
    signed = materialize(sign(documents, words, percent))
    full = signed.where("digest is not null and doc_id is not null")
    classes = materialize(full.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first")))
    classes = classes.select("digest", F.col("first.doc_id").alias("node"), F.col("first.bands").alias("bands"))
    members = classes.select("node", F.col("node").alias("component"), F.explode("bands").alias("band"))
    shared = materialize(_shared(members))
    sets = materialize(shingle_sets(documents, materialize(shared.select("node").distinct()), words))
    found = documents.sparkSession.createDataFrame([], "node bigint, component bigint")
    found, crowded = _compare(shared, COMPARED, sets, found, percent)
    if not crowded.isEmpty():
        signed_apart = materialize(crowd_bands(own_shingles(crowded, sets), percent))
        members = signed_apart.select("node", "component", F.explode("bands").alias("band"))
        found, crowded = _compare(materialize(_shared(members)), CROWD_COMPARED, sets, found, percent)
        left = crowded.select("node").union(signed_apart.where("not enough").select("node")).distinct()
        found = _join_components(found, confirm(_rest(materialize(_label(left, found)), sets, percent), sets, percent))
    merged = classes.select("digest", "node").join(found, "node", "left")
    merged = merged.select("digest", F.coalesce("component", "node").alias("component"))
    linked = full.join(merged, "digest").select("doc_id", "n_shingles", "component")
    alone = signed.where("digest is null or doc_id is null").select("doc_id", "n_shingles", "doc_id")
    return linked.union(alone.toDF("doc_id", "n_shingles", "component")).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )
