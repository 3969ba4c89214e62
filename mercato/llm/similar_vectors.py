"""Near-duplicate embeddings: cells by spherical k-means, cosines within them.

K-means, fitted on a bounded sample, cuts the vectors of each label into cells.  A
vector is compared with all of its own cell, and visits every other cell that may hold
a partner: if two similar vectors lie in different cells, at least one of them is within
half the greatest distance of similar vectors from the border between the two.  So no
similar pair is missed.  Cosines are products of blocks, each of a bounded number of rows.

Groups of many copies are not compared pair by pair.  The core of a cell holds its vectors
within half the greatest angle from the centre, which all are similar to each other.  The
angles to the centre decide for most other vectors, too, whether they are similar to all of
a core or to none; only the rest is compared with it.  Equal vectors count as one with many copies.

Vectors without a label, or that are null, empty, zero or hold a null, NaN or infinite entry, have
no links.  Vectors of one label but of different length are never similar.  Every row is a vector,
so a repeated row links with its twin.  A null id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import NO_ID, bounded_batches, own_id, read_table, stored
from mercato.llm.near_duplicates import components

SIMILARITY = 0.93
#: Vectors that a cell should have.
CELL = 1024
#: Cells with a centre, over all labels; with more vectors, cells grow.
MOST_CELLS = 4096
#: Entries of all vectors that k-means is fitted on.
FIT_VALUES = 4_000_000
#: Rows on the two sides of a product of blocks.
HELD, PASSING = 2048, 16384
#: What angles and distances may err by; where they are closer, cosines decide.
MARGIN = 1e-6

JOB = "similar-vectors"
KEY = "_id long, _part long"


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.values.to_numpy()[column.offsets[0].as_py(): column.offsets[-1].as_py()].reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` or fewer unit centres of unit ``rows``.

    Far rows start as centres, and a centre follows the nearer half of its rows, so a dense
    group gets a centre in its middle.
    """
    rng = np.random.default_rng(k)
    centres, apart = [rows[0]], 1 - rows @ rows[0]
    while len(centres) < k and apart.max() > MARGIN:
        weights = np.maximum(apart, 0)
        centres.append(rows[rng.choice(len(rows), p=weights / weights.sum())])
        apart = np.minimum(apart, 1 - rows @ centres[-1])
    centres = np.array(centres)
    for _ in range(rounds):
        near = rows @ centres.T
        home = near.argmax(axis=1)
        order = np.lexsort((-near[np.arange(len(rows)), home], home))
        bounds = np.searchsorted(home[order], np.arange(len(centres) + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            middle = rows[order[bounds[c]: bounds[c] + (bounds[c + 1] - bounds[c] + 1) // 2]].sum(axis=0)
            if (size := np.linalg.norm(middle)) > MARGIN:
                centres[c] = middle / size
    return centres


def fitted_centres(vectors: DataFrame, cell: int) -> dict[tuple[int, int], np.ndarray]:
    """Centres by label and length, for the largest labels first."""
    kinds = vectors.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
    kinds = kinds.orderBy(F.desc("n"), "label", "size").limit(MOST_CELLS).collect()
    total = sum(r["n"] * r["size"] for r in kinds)
    parts = 2**20
    share = min(parts, int(parts * FIT_VALUES / max(total, 1)) + 1)
    sample = vectors.filter(F.pmod(F.xxhash64("_part", F.lit("fit")), F.lit(parts)) < share).select("label", "size", "vector").toArrow()
    labels, sizes = sample.column("label").to_numpy(), sample.column("size").to_numpy()
    centres, left = {}, MOST_CELLS
    for r in kinds:
        rows = np.flatnonzero((labels == r["label"]) & (sizes == r["size"]))
        k = min(max(1, r["n"] // cell), left, len(rows))
        if k:
            found = sample.column("vector").take(pa.array(rows)).combine_chunks()
            centres[r["label"], r["size"]] = spherical_kmeans(unit_rows(found), k)
            left -= k
    return centres


def placed(vectors: DataFrame, centres: Broadcast, similarity: float) -> DataFrame:
    """``vectors`` with their cell, the angle to its centre, whether they are in its core, and the cells they visit."""
    half_way, half_angle = np.sqrt(2 - 2 * similarity) / 2 + MARGIN, np.arccos(similarity) / 2 - MARGIN

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_numpy(), batch.column("size").to_numpy()
            for label, size in set(zip(labels.tolist(), sizes.tolist())):
                at = pa.array(np.flatnonzero((labels == label) & (sizes == size)))
                own = batch.take(at)
                home, angle, visits = np.zeros(len(at), np.int32), np.full(len(at), np.pi), [[]] * len(at)
                if (found := centres.value.get((label, size))) is not None:
                    near = unit_rows(own.column("vector")) @ found.T
                    home = near.argmax(axis=1).astype(np.int32)
                    nearest = near[np.arange(len(at)), home]
                    angle = np.arccos(np.clip(nearest, -1, 1))
                    between = np.sqrt(np.maximum(2 - 2 * found @ found.T, 0))[home]
                    close = nearest[:, None] - near <= half_way * between + MARGIN
                    close[np.arange(len(at)), home] = False
                    visits = [np.flatnonzero(c).astype(np.int32) for c in close]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(home), pa.array(angle), pa.array(angle <= half_angle), pa.array(visits, pa.list_(pa.int32()))],
                    [*own.schema.names, "home", "angle", "core", "visits"])

    schema = f"{KEY}, label long, size int, copies long, vector array<double>, home int, angle double, core boolean, visits array<int>"
    return stored(vectors.select("_id", "_part", "label", "size", "copies", "vector").mapInArrow(place, schema), JOB)


def met(places: DataFrame, centres: Broadcast, similarity: float) -> DataFrame:
    """What the angles to the centres of cores tell about each vector: ``sure`` are the cores all of whose
    members are similar to it, ``meets`` the cells (and whether their core) it must be compared with."""
    cores = {}
    for r in places.filter("core").groupBy("label", "size", "home").agg(F.max("angle").alias("reach")).collect():
        cores.setdefault((r["label"], r["size"]), []).append((r["home"], r["reach"]))
    most = np.arccos(similarity)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_numpy(), batch.column("size").to_numpy()
            for label, size in set(zip(labels.tolist(), sizes.tolist())):
                own = batch.take(pa.array(np.flatnonzero((labels == label) & (sizes == size))))
                home, core = own.column("home").to_numpy(), own.column("core").to_numpy(zero_copy_only=False)
                cells = [[] if c else [(h, False), *[(v, False) for v in vs]]
                         for h, c, vs in zip(home.tolist(), core, own.column("visits").to_pylist())]
                sure = [[] for _ in cells]
                if found := cores.get((label, size)):
                    cell, reach = np.array([c for c, _ in found]), np.array([r for _, r in found])
                    angle = np.arccos(np.clip(unit_rows(own.column("vector")) @ centres.value[label, size][cell].T, -1, 1))
                    every = (angle + reach <= most - MARGIN) | (core[:, None] & (home[:, None] == cell))
                    some = ~every & (angle - reach <= most + MARGIN)
                    for i, j in zip(*np.nonzero(every)):
                        sure[i].append(int(cell[j]))
                    for i, j in zip(*np.nonzero(some)):
                        cells[i].append((int(cell[j]), True))
                kind = pa.list_(pa.struct([("cell", pa.int32()), ("of_core", pa.bool_())]))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(sure, pa.list_(pa.int32())),
                     pa.array([[{"cell": c, "of_core": o} for c, o in row] for row in cells], kind)],
                    [*own.schema.names, "sure", "meets"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in places.schema)
    return stored(places.mapInArrow(meet, f"{fields}, sure array<int>, meets array<struct<cell:int,of_core:boolean>>"), JOB)


def joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a table of links, the least column that links lead to (or the number of columns)."""
    none = linked.shape[1]
    columns = np.arange(none)
    while True:
        rows = np.where(linked, columns, none).min(axis=1)
        less = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0, initial=none))
        if (less == columns).all():
            return rows, columns
        columns = less


def compared(meetings: DataFrame, similarity: float) -> DataFrame:
    """``links`` found in cells, in parts, and ``root``, another vector of the same component.

    The members of a cell are held in blocks, and those that meet them pass in parts.  Two vectors that visit each
    other's cell are counted in the cell of lower number.  Members of cores look for their links with cores
    themselves, so they alone are given what they find there.
    """
    names = ["label", "size", "cell", "of_core"]
    passing = meetings.select("*", F.explode("meets").alias("to")).select("*", "to.*").drop("meets", "to", "sure", "angle")
    held = meetings.select("*", F.col("home").alias("cell"), F.col("core").alias("of_core")).drop("meets", "sure", "angle")
    counts = passing.groupBy(names).agg(F.count(F.lit(1)).alias("n_passing")).join(
        held.groupBy(names).agg(F.count(F.lit(1)).alias("n_held")), names).filter("n_passing > 1 or n_held > 1")
    counts = stored(counts.select(*names, F.ceil(F.col("n_held") / HELD).alias("blocks"), F.ceil(F.col("n_passing") / PASSING).alias("parts")), JOB)
    draw = F.xxhash64("_part", "_id")
    itself = ~F.col("of_core") & (F.col("home") == F.col("cell")) & (F.pmod(draw, "blocks") == F.col("block"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    passing = passing.join(counts, names).withColumn("part", F.pmod(draw, "parts").cast("int")).withColumn("block", every("blocks")).withColumn("itself", itself)
    held = held.join(counts, names).withColumn("block", F.pmod(draw, "blocks").cast("int")).withColumn("part", every("parts"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        side = tile.column("held").to_numpy()
        fixed, moving = tile.filter(pa.array(side)), tile.filter(pa.array(~side))
        links = np.zeros(len(fixed), np.int64)
        ids = {c: (fixed.column(c).to_numpy(), moving.column(c).to_numpy()) for c in ("_id", "_part", "home", "copies")}
        out = {"_id": [], "_part": [], "links": [], "root_id": [], "root_part": []}

        def put(side: int, rows: np.ndarray, links: np.ndarray, roots: np.ndarray) -> None:
            for name, values in (("_id", ids["_id"][side][rows]), ("_part", ids["_part"][side][rows]), ("links", links),
                                 ("root_id", ids["_id"][0][roots]), ("root_part", ids["_part"][0][roots])):
                out[name].append(values)

        if len(fixed) and len(moving):
            rows, others = unit_rows(fixed.column("vector").chunk(0)), unit_rows(moving.column("vector").chunk(0))
            cell, of_core = tile.column("cell")[0].as_py(), tile.column("of_core")[0].as_py()
            visited = fixed.column("visits").chunk(0)
            goes = np.zeros((len(fixed), 1 + max(ids["home"][1].max(), visited.values.to_numpy().max(initial=0))), bool)
            if not of_core:
                goes[np.repeat(np.arange(len(fixed)), np.diff(visited.offsets.to_numpy())), visited.flatten().to_numpy()] = True
            core, itself = moving.column("core").to_numpy(), moving.column("itself").to_numpy()
            for i in range(0, len(moving), HELD):
                home, copies = ids["home"][1][i: i + HELD], ids["copies"][1][i: i + HELD]
                linked = others[i: i + HELD] @ rows.T >= similarity
                if not of_core:
                    linked &= ~(goes[:, home].T & (home < cell)[:, None])
                at = np.flatnonzero(linked.any(axis=1))
                near, columns = joined(linked[at])
                put(1, at + i, linked[at] @ ids["copies"][0] - (copies * itself[i: i + HELD])[at], near)
                gives = ~core[i: i + HELD] if of_core else home != cell
                links += (copies * gives) @ linked
                moved = np.flatnonzero(columns < np.arange(len(fixed)))
                put(0, moved, np.zeros(len(moved), np.int64), columns[moved])
            some = np.flatnonzero(links)
            put(0, some, links[some], some)
        return pa.table({name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in out.items()})

    columns = ["_id", "_part", "home", "core", "copies", "vector", "visits", *names, "block", "part"]
    both = held.select(*columns, F.lit(False).alias("itself"), F.lit(True).alias("held")).unionByName(
        passing.select(*columns, "itself", F.lit(False).alias("held")))
    return stored(both.groupBy(*names, "block", "part").applyInArrow(
        compare, f"{KEY}, links long, root_id long, root_part long"), JOB)


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, cell: int = CELL) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links`` (other vectors of its label with at
    least this cosine), ``component_id`` (the least id that links lead to, its own included) and ``kept`` (whether that is it)."""
    spark = vectors.sparkSession
    bounded_batches(spark)
    sound = F.size("vector") > 0
    sound &= F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("_id"), F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)))
    rows = rows.withColumn("_part", F.xxhash64("vector")).withColumn("_more", F.xxhash64(F.lit(1), "vector"))
    same = ["label", "_part", "_more"]
    firsts = stored(rows.filter("sound").groupBy(same).agg(F.min(F.struct("_id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
                    .select(*same, "first.*", "copies", F.size("first.vector").alias("size")), JOB)
    centres = spark.sparkContext.broadcast(fitted_centres(firsts, cell))
    meetings = met(placed(firsts, centres, similarity), centres, similarity)
    found = compared(meetings, similarity)

    # cores as a whole: their size for all that are similar to them, and what others outside cores add to their members
    kind = ["label", "size", "home"]
    sure = meetings.select("_id", "_part", "label", "size", "core", "copies", F.explode("sure").alias("home"),
                            F.when(F.col("core"), F.col("home")).alias("own"))
    cores = meetings.filter("core").groupBy(kind).agg(F.sum("copies").alias("size_of_core"), F.min(F.struct("_id", "_part")).alias("root"))
    others = F.col("size_of_core") - F.when(F.col("own") == F.col("home"), F.col("copies")).otherwise(0)
    whole = sure.join(F.broadcast(cores), kind).select("_id", "_part", others.alias("links"), "root._id", "root._part").toDF(*found.columns)
    given = sure.filter("not core").groupBy(kind).agg(F.sum("copies").alias("links"))
    given = meetings.filter("core").join(F.broadcast(given), kind).select(
        "_id", "_part", "links", F.col("_id").alias("root_id"), F.col("_part").alias("root_part"))
    found = stored(found.unionByName(whole).unionByName(given), JOB)

    links = found.groupBy("_id", "_part").agg(F.sum("links").alias("links"))
    edges = found.select(F.struct("_id", "_part").alias("node"), F.struct(F.col("root_id").alias("_id"), F.col("root_part").alias("_part")).alias("near"))
    roots = components(edges.filter("node != near").distinct()).select("node.*", F.col("root._id").alias("root"))
    by_vector = firsts.select(*same, "_id", "copies").join(links, ["_id", "_part"], "left").join(roots, ["_id", "_part"], "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "_id").alias("root"))
    linked = rows.filter("sound").select("_id", *same).join(by_vector, same).select("_id", "n_links", "root")
    alone = rows.filter("not sound").select("_id", F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("root"))
    return linked.unionByName(alone).select(own_id().alias("vec_id"), "n_links", own_id("root").alias("component_id"),
                                            (F.col("_id") == F.col("root")).alias("kept"))


def similar_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
