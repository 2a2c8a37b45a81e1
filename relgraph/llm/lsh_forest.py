"""Near-duplicate documents by an LSH forest.

Each document gets a min-hash signature.  A tree of the forest is the list of
all signatures, sorted from its own starting place; documents with a long
common prefix stand next to each other.  Neighbours are candidates as deep as
their region is crowded: in a small region everybody is compared, in a large
one only those who share the longest prefixes.

That finds most links, and contracting them leaves few groups.  The links
between these groups are then searched exactly.  With word sequences in one
order for all documents, the rare ones first, two linked documents share one
among their first few (a prefix filter), so documents of different groups are
compared wherever they do.  Every link is confirmed on the full sets of word
sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import release_shuffles, running_totals, stored, table
from relgraph.operators.contraction import contract
from relgraph.session import shuffle_partitions

HASHES, TREES, DEPTH = 64, 16, 3  # hashes in a signature; sorted orders; shortest common prefix
NEIGHBOURS = 6  # rows after a row in a sorted order that it is compared with
COUNTERS = 1 << 22  # hashed counters that tell rare word sequences from common ones
LEAST_BITS, BITS = 128, 1024  # a sketch that bounds how far two sets differ has as many bits as the set members, within these
CELL = 4096  # documents with the same word sequence that one group compares with the others
MARGIN = 0.2  # four standard errors of a similarity estimated from 64 hashes
_BLOCK = 2048  # rows of a sorted order compared in one group
_PAIRS = 1 << 16  # pairs whose sketches are compared at once

_random = np.random.default_rng(20)
_LETTERS = _random.integers(1, 1 << 63, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FLIPS = _random.integers(0, 1 << 63, HASHES, np.uint64)
_FACTORS = _random.integers(0, 1 << 62, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z.  A
    shorter text with any word has one run, all of it.
    """
    raw = np.frombuffer(text.encode() + b" ", np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash is a difference of running sums, scaled to start at its first letter.
    powers = np.cumprod(np.full(len(raw), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[raw] * powers)])
    scale = np.cumprod(np.full(len(raw), _UNBASE))
    hashes = _mix((sums[ends] - sums[starts]) * scale[starts])
    run = min(words, len(hashes))
    found = np.zeros(len(hashes) - run + 1, np.uint64)
    for i in range(run):
        found = found * _BASE + hashes[i:len(hashes) - run + 1 + i]
    return np.unique(_mix(found))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over the set."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2048):
        part = found[at:at + 2048]
        for i in range(HASHES):
            out[i] = min(out[i], ((part ^ _FLIPS[i]) * _FACTORS[i]).min())
    return _mix(out)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How common word sequences are in all documents, by the top bits of their hashes; 65,535 stands for more."""
    width = 1 << 16

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                np.add.at(counts, _counter(shingles(text or "", words)), 1)
        if counts.any():
            yield pd.DataFrame({"part": range(COUNTERS // width), "counts": [c.tobytes() for c in np.minimum(counts, 65535).astype(np.uint16).reshape(-1, width)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint16).astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "counts": [np.minimum(total, 65535).astype(np.uint16).tobytes()]})

    found = np.zeros((COUNTERS // width, width), np.uint16)
    for row in docs.select("text").mapInPandas(count, "part int, counts binary").groupBy("part").applyInPandas(add, "part int, counts binary").collect():
        found[row["part"]] = np.frombuffer(row["counts"], np.uint16)
    return found.reshape(-1)


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def first_runs(found: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The rarest of the set's hashes, so many that any set which shares
    ``percent`` percent of the union has one of them among its own."""
    least = -(-len(found) * percent // 100)
    order = np.argsort(frequencies[_counter(found)], kind="stable")  # equally common ones stay in order of their hash
    return found[order[:len(found) - least + 1]]


def sketch(found: np.ndarray, most: int | None = None) -> bytes:
    """Whether each of many parts of the set is odd.  Two sketches differ in at
    most as many bits as the sets differ in members.

    There are as many bits as members, rounded up to a power of two, but not
    fewer than ``LEAST_BITS`` nor more than ``most``.
    """
    bits = max(LEAST_BITS, 1 << len(found).bit_length())
    bits = min(bits, most or bits)
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def apart(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, with the longer one folded to the other's length."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


class Sketches:
    """Many sketches of up to ``BITS`` bits, to compare pairs of them at once."""

    def __init__(self, sketches: pd.Series):
        self.words = np.array([len(x) // 8 for x in sketches], np.int64)
        self.folded, above = {}, None
        width = BITS // 64
        while width * 64 >= LEAST_BITS:
            table = np.zeros((len(self.words), width), np.uint64)
            if above is not None:
                table[:] = above[:, :width] ^ above[:, width:]
            own = np.flatnonzero(self.words == width)
            if len(own):
                table[own] = np.frombuffer(b"".join(sketches.iloc[own]), np.uint64).reshape(-1, width)
            self.folded[width] = above = table
            width //= 2

    def apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Bits in which the sketches of each pair differ, the longer folded to the other's length."""
        out, widths = np.zeros(len(one), np.int64), np.minimum(self.words[one], self.words[other])
        for width, table in self.folded.items():
            some = np.flatnonzero(widths == width)
            out[some] = np.bitwise_count(table[one[some]] ^ table[other[some]]).sum(axis=1, dtype=np.int64)
        return out


def most_apart(total, percent: int):
    """Members in which two linked sets of ``total`` members together can differ."""
    return total - 2 * -(-total * percent // (100 + percent))


def _sign(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, signature, tree
    keys, sketch and rarest word sequences."""
    frequencies = _frequencies(docs, words)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = np.arange(TREES) * (HASHES // TREES)
        for frame in frames:
            rows = []
            for doc_id, text in frame.itertuples(index=False):
                found = shingles(text or "", words)
                signed = signature(found)
                keys = np.zeros(TREES, np.uint64)
                for i in range(DEPTH):
                    keys = _mix(keys * _BASE + signed[starts + i])
                rows.append((doc_id, len(found), int(found.sum().view(np.int64)), int(_mix(found ^ _BASE).sum().view(np.int64)),
                             (signed >> np.uint64(56)).astype(np.uint8).tobytes(), keys.view(np.int64),
                             sketch(found, BITS), first_runs(found, frequencies, percent).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "signature", "keys", "sketch", "runs"])

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary, keys array<long>, sketch binary, runs array<long>")


def _neighbours(regions: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` that stand near each other in a tree and look alike."""
    label = F.expr(f"concat(substring(signature, tree * {HASHES // TREES} + 1), substring(signature, 1, tree * {HASHES // TREES}))")
    rows = regions.select("tree", "key", label.alias("label"), "doc_id", F.lit(1).alias("_one"))
    placed = running_totals(rows, [F.col(c) for c in ("tree", "key", "label", "doc_id")], "_one", "at")
    # Blocks of rows, each with the first rows of the next one.
    block = F.expr(f"at div {_BLOCK}")
    places = F.when(F.col("at") % _BLOCK < NEIGHBOURS, F.array(block, block - 1)).otherwise(F.array(block))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        ids, keys, trees = (block[c].to_numpy() for c in ("doc_id", "key", "tree"))
        labels = np.frombuffer(b"".join(block["label"]), np.uint8).reshape(-1, HASHES)
        found = []
        for step in range(1, min(NEIGHBOURS, len(block) - 1) + 1):
            same = (keys[step:] == keys[:-step]) & (trees[step:] == trees[:-step])
            near = np.flatnonzero(same)[(labels[step:][same] == labels[:-step][same]).mean(axis=1) >= least]
            found.append(np.stack([ids[near], ids[near + step]]))
        pairs = np.sort(np.concatenate(found, axis=1), axis=0) if found else np.zeros((2, 0), np.int64)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]}).drop_duplicates()

    return (placed.select("tree", "key", "label", "doc_id", "at", F.explode(places).alias("block"))
            .groupBy("block").applyInPandas(compare, "a long, b long").where("a != b").distinct())


def _linked(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets share at least ``percent`` percent of their union.

    Sketches as long as the sets need drop pairs that differ too much, so that
    full sets are sent for few others than links.
    """
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(t, words) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n": [len(f) for f in found], "found": [f.view(np.int64) for f in found],
                                "sketch": [sketch(f) for f in found]})

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            most = most_apart(frame["total"].to_numpy(np.int64), percent)
            yield frame.loc[[apart(a, b) <= m for a, b, m in zip(frame["sketch_a"], frame["sketch_b"], most)], ["a", "b"]]

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-ids")
    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    full = stored(chosen.mapInPandas(sets, "doc_id long, n long, found array<long>, sketch binary"), "full-sets")
    side = lambda c: full.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    sketched = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "sketch_a", "sketch_b")
    pairs = stored(sketched.mapInPandas(near, "a long, b long"), "near-pairs")
    both = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("found").alias("set_a")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("found").alias("set_b")), "b")
            .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size(F.array_intersect("set_a", "set_b")).alias("shared")))
    return stored(both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"), "links")


def _between_groups(firsts: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different groups that may be linked.

    ``grouped(doc_id, group, members)`` has the group of each document of
    ``firsts``.  A pair is left out only if the sizes or the sketches show
    that it cannot reach ``percent``.
    """
    runs = firsts.select("doc_id", F.explode("runs").alias("run")).join(grouped, "doc_id")
    between = stored(runs.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("run"), "shared-runs")
    runs = stored(runs.join(between, "run"), "shared-runs-documents")
    met = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("members", "group"))["group"].alias("largest"))
    # Many documents with one sequence are dealt to cells.  Those of the largest
    # group stay in their own cell, and all others also visit the other cells.
    cells = F.ceil(F.col("n") / CELL).cast("int")
    home = F.pmod(F.xxhash64("doc_id"), cells).cast("int")
    visited = F.when(F.col("group") == F.col("largest"), F.array(home)).otherwise(F.sequence(F.lit(0), cells - 1))
    rows = (runs.join(met, "run").select("doc_id", "group", home.alias("home"), "run", F.explode(visited).alias("cell"))
            .join(firsts.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .select("doc_id", "group", "n_shingles", "sketch", (F.col("home") == F.col("cell")).alias("own"), F.xxhash64("run", "cell").alias("cell")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "group"])
        ids, cell, group, sizes, own = (rows[c].to_numpy() for c in ("doc_id", "cell", "group", "n_shingles", "own"))
        sketches = Sketches(rows["sketch"])
        # Each row meets those of its cell that stand after its group.
        new_cell = cell[1:] != cell[:-1]
        ends = lambda new: np.append(np.flatnonzero(new) + 1, len(rows))[np.concatenate([[0], np.cumsum(new)])]
        after, end = ends(new_cell | (group[1:] != group[:-1])), ends(new_cell)
        upto = np.cumsum(end - after)
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, upto[-1], _PAIRS):
            pair = np.arange(at, min(at + _PAIRS, upto[-1]))
            one = np.searchsorted(upto, pair, "right")
            other = end[one] - (upto[one] - pair)
            near = ((own[one] | own[other])
                    & (100 * np.minimum(sizes[one], sizes[other]) >= percent * np.maximum(sizes[one], sizes[other])))
            one, other = one[near], other[near]
            near = sketches.apart(one, other) <= most_apart(sizes[one] + sizes[other], percent)
            found.append(np.unique(np.sort([ids[one[near]], ids[other[near]]], axis=0), axis=1))
        pairs = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]}).drop_duplicates()

    task = F.pmod("cell", F.lit(4 * shuffle_partitions(firsts.sparkSession)))
    return rows.groupBy(task.alias("task")).applyInPandas(compare, "a long, b long").distinct()


def group_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents that links connect.

    Two documents of ``docs(doc_id, text)`` are linked if their sets of
    ``words``-word sequences share at least ``percent`` percent of their
    union.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links reach) and ``kept`` (whether that is the document
    itself).  Documents without words are linked with nothing.
    """
    signed = stored(_sign(docs, words, percent), "signatures")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    rows = firsts.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    shared = stored(rows.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "regions")
    crowded = stored(rows.join(shared, ["tree", "key"]), "crowded-regions").join(signed.select("doc_id", "signature"), "doc_id")
    near = stored(_neighbours(crowded, percent / 100 - MARGIN), "neighbours")
    joined = contract(_linked(docs, near, words, percent))
    release_shuffles(docs.sparkSession)

    group = F.coalesce("component", "doc_id")
    grouped = stored(firsts.select("doc_id").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                     .select("doc_id", group.alias("group")), "groups")
    members = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    rest = stored(_between_groups(firsts, stored(grouped.join(members, "group"), "group-sizes"), percent), "between-groups")
    release_shuffles(docs.sparkSession)
    side = lambda c: grouped.select(F.col("doc_id").alias(c), F.col("group").alias(f"group_{c}"))
    bridges = _linked(docs, rest, words, percent).join(side("a"), "a").join(side("b"), "b")
    merged = contract(bridges.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).withColumnRenamed("id", "group")
    release_shuffles(docs.sparkSession)

    joined = stored(grouped.join(merged, "group", "left").select(F.col("doc_id").alias("first"), F.coalesce("component", "group").alias("component")), "components")
    named = stored(classes.join(joined, "first").select(*same_set, "component"), "named-sets")
    out = signed.select("doc_id", *same_set).join(named, same_set, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def deduplicate(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the first, of each group."""
    dropped = stored(group_documents(docs, words, percent).where("not kept").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with 85 % of their three-word sequences in common."""
    return group_documents(table(spark, base_dir, "documents"), words=3, percent=85)
