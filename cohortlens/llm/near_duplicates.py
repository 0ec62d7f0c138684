"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document is the set of its five-word shingles. One permutation places each
shingle on a circle, a second one orders the circle, and the second, shifted by
one place per coordinate, yields every coordinate of the signature: a shingle's
128 values are one contiguous slice of a table. Documents that agree on a whole
band of the signature become candidates.

Equal sets count once from then on. The first set of each bucket leads it, and
all sets of the buckets that one set leads form its family, so two sets that
share a bucket share a family. Each family compares its sets exactly: with the
leader first, and only those that the leader does not link with all others.
Copies of one text therefore cost one comparison each, no pair of documents
becomes a row, and a family of any size is spread over tasks in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import components, tables, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Of two documents at the threshold, 0.684 ** 32 or five in a million pairs share no band.
BANDS, BAND_ROWS = 32, 4
CIRCLE_BITS = 20
# Shingles that one task compares at once (8 bytes each).
PART_SHINGLES = 1 << 21

SKETCH = "row long, doc_id long, n_shingles long, shingle_set long, bands array<long>"
SETS = "shingle_set long, shingles binary"


def _circle() -> np.ndarray:
    """Every run of consecutive places of the shuffled circle, one per shift."""
    coordinates = BANDS * BAND_ROWS
    order = np.random.default_rng(7).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the least value of each shift over all shingles."""
    places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = circle[places[:512]].min(axis=0)
    for at in range(512, len(places), 512):
        np.minimum(least, circle[places[at : at + 512]].min(axis=0), out=least)
    return least


def set_key(shingles: np.ndarray) -> int:
    """64-bit key of a sorted set of shingles."""
    return int(words.mix(words.mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    circle = _circle()
    band_salts = words.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        sizes, keys, bands = [], [], []
        for _, shingles in words.hashed_windows(batch["text"], SHINGLE_WORDS, lower=True):
            shingles = np.unique(shingles)
            sizes.append(len(shingles))
            keys.append(set_key(shingles) if len(shingles) else None)
            if len(shingles):
                halves = signature(shingles, circle).view(np.uint64).reshape(BANDS, BAND_ROWS // 2)
                bands.append(words.mix(words.mix(halves[:, 0] + band_salts) + halves[:, 1]).view(np.int64))
            else:
                bands.append(np.zeros(0, dtype=np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in bands])]).astype(np.int32)
        values = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, values)],
            names=["row", "doc_id", "n_shingles", "shingle_set", "bands"],
        )


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [np.unique(x) for _, x in words.hashed_windows(part["text"], SHINGLE_WORDS, lower=True)]
            sets = [x for x in sets if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["shingle_set", "shingles"],
            )


def similar(one: np.ndarray, others: np.ndarray, starts: np.ndarray, sizes: np.ndarray, n_codes: int) -> np.ndarray:
    """Which of the sets laid end to end in ``others`` are similar enough to ``one``."""
    member = np.zeros(n_codes, dtype=bool)
    member[one] = True
    shared = np.add.reduceat(member[others], starts, dtype=np.int64)
    return 100 * shared >= SIMILARITY_PERCENT * (sizes + len(one) - shared)


def family_links(table: pa.Table) -> pa.Table:
    """Link the sets of one part of a family.

    ``probe`` rows are compared with every row: the leader in the first pass,
    sets that their leader does not link in the second. The rows left without a
    link to the leader are compared with all rows of the part as well. Returns
    each linked set a with the least set b that links within the part reach and,
    with b null, the sets that the leader does not link.
    """
    keys, first = np.unique(table["shingle_set"].to_numpy(), return_index=True)
    sets = [np.frombuffer(table["shingles"][int(k)].as_buffer(), dtype=np.uint64) for k in first]
    probes = set(table.filter(table["probe"])["shingle_set"].to_pylist())
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes, others = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(keys))
    unlinked = []
    leader = table["leader"][0].as_py()
    second_pass = table["second"][0].as_py()
    near = np.zeros(len(keys), dtype=bool)
    order = sorted(range(len(keys)), key=lambda k: keys[k] != leader)
    for k in order:
        alone = not near[k] and not second_pass
        if keys[k] not in probes and not alone:
            continue
        found = similar(others[starts[k] : starts[k] + sizes[k]], others, starts, sizes, len(codes))
        found[k] = False
        if keys[k] == leader:
            near = found.copy()
            near[k] = True
        elif alone:
            unlinked.append(k)
        found[k] = True
        joined = np.unique(group[found])
        group[np.isin(group, joined)] = joined[0]
    linked = np.flatnonzero(group != np.arange(len(keys)))
    a = np.concatenate([keys[linked], keys[unlinked]])
    b = pa.array(np.concatenate([keys[group[linked]], keys[unlinked]]), mask=np.arange(len(a)) >= len(linked))
    return pa.table({"leader": pa.array(np.full(len(a), leader)), "a": pa.array(a), "b": b})


def links(sketch: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between different shingle sets; connected as all similar pairs are."""
    placed = sketch.select("shingle_set", F.explode("bands").alias("bucket"))
    led = placed.groupBy("bucket").agg(F.min("shingle_set").alias("leader"), F.max("shingle_set").alias("last"))
    members = (
        placed.join(led.filter("leader < last").select("bucket", "leader"), "bucket")
        .filter("leader != shingle_set")
        .select("leader", "shingle_set")
        .distinct()
    )
    members = tables.stored(members, folder, "members")

    wanted = members.select("shingle_set").union(members.select("leader")).distinct()
    rows = sketch.join(wanted, "shingle_set").groupBy("shingle_set").agg(F.min("row").alias("row"), F.min("n_shingles").alias("n_shingles"))
    rows = tables.stored(rows, folder, "rows")
    wanted_texts = texts.join(tables.if_small(rows.select("row")), "row", "left_semi").select("text")
    sets = tables.stored(wanted_texts.mapInArrow(shingle_sets, SETS), folder, "sets")

    parts = (
        members.join(rows, "shingle_set")
        .groupBy("leader")
        .agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    )
    parts = tables.stored(parts, folder, "parts")
    part = F.pmod(F.xxhash64("shingle_set"), F.col("parts")).cast("int")
    spread = members.join(parts, "leader").select("leader", part.alias("part"), "shingle_set", F.lit(False).alias("probe"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    leaders = parts.select("leader", every, F.col("leader").alias("shingle_set"), F.lit(True).alias("probe"))
    schema = "leader long, a long, b long"
    compared = (
        spread.union(leaders).join(sets, "shingle_set").withColumn("second", F.lit(False))
        .groupBy("leader", "part").applyInArrow(family_links, schema)
    )
    compared = tables.stored(compared, folder, "links")

    # Sets that a leader of several parts does not link meet the other parts too.
    wide = parts.filter("parts > 1")
    alone = compared.filter("b is null").join(wide, "leader").select("leader", every, F.col("a").alias("shingle_set"), F.lit(True).alias("probe"))
    again = (
        spread.join(wide.select("leader"), "leader", "left_semi").union(alone)
        .join(sets, "shingle_set").withColumn("second", F.lit(True))
        .groupBy("leader", "part").applyInArrow(family_links, schema)
    )
    return compared.union(again).filter("b is not null").select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Component of near-duplicates of every row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of five-word shingles, of
    lower-cased words, have a Jaccard similarity of 0.75 or more. A text of
    fewer words is one shingle; an empty or null text has none and stays alone.
    Returns row, doc_id, n_shingles, component_id (the least doc_id that links
    reach), kept, true where the two are equal, and first, true for one row of
    each component. Repeated rows share a component; other columns are ignored;
    an empty table gives an empty result.
    """
    folder = tables.run_folder(documents.sparkSession, "near-duplicates")
    return row_components(tables.stored_rows(documents.select("doc_id", "text"), folder), folder)


def row_components(stored_rows: DataFrame, folder: str) -> DataFrame:
    """Component of every row of a table of stored rows, as ``near_duplicates`` returns it."""
    texts = stored_rows.select("row", "document.doc_id", "document.text")
    sketch = tables.stored(texts.mapInArrow(sketches, SKETCH), folder, "sketch")
    roots = components.connected(links(sketch, texts.select("row", "text"), folder), folder)
    rows = sketch.select("row", "doc_id", "n_shingles", "shingle_set")
    joined = rows.join(roots.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").withColumn(
        "root", F.coalesce("root", "shingle_set")
    )
    first = joined.filter("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row")
    )
    component = F.coalesce("component_id", "doc_id")
    return joined.join(first, "root", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        (F.col("row") == F.coalesce("first_row", "row")).alias("first"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """Rows of ``documents``, all columns, with one row of each component."""
    folder = tables.run_folder(documents.sparkSession, "near-copies")
    rows = tables.stored_rows(documents, folder)
    dropped = row_components(rows, folder).filter("not first").select("row")
    return tables.without(rows, tables.stored(dropped, folder, "dropped"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the table ``documents``."""
    return near_duplicates(tables.read(spark, data_dir, "documents")).drop("row", "first")
