"""Benchmark decontamination by spaced seeds, in built-in functions only.

A mask picks some words of a window and skips the others, so a passage whose
skipped words were replaced still gives the benchmark's hash.  Each shared
hash lines a document up with a benchmark item, and the aligned words around
it decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import stored, table

#: Offsets of the words that each mask hashes.  Whichever two words of a run
#: of 13 are replaced, one of the masks still fits between them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Words that are compared, and the percentage of them that must be equal.
WINDOW, LEAST_EQUAL = 13, 80
#: Benchmark hashes that are broadcast at once (about 50 bytes each).
BLOCK_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def runs(n: int) -> list[tuple[int, int]]:
    """Start and length of the runs that an item of ``n`` words is cut into, one
    more than words of it may be replaced, so that one run stays whole."""
    parts = n * (100 - LEAST_EQUAL) // 100 + 1
    edges = [i * n // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _run_seeds(items: DataFrame, sizes: list[int], masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """Seeds of the runs of items with ``sizes`` words, hashed as by :func:`_seeds`."""
    seed = lambda start, length: F.xxhash64(F.lit(masks.index(tuple(range(length)))), *[F.get("_words", F.lit(start + o)) for o in range(length)])
    found = [F.when(F.size("_words") == n, F.array(*[F.struct(F.lit(start).alias("item_word"), seed(start, length).alias("seed"))
                                                     for start, length in runs(n)])) for n in sizes]
    return items.where(F.size("_words").isin(sizes)).select("item_id", F.inline(F.coalesce(*found)))


def _seeds(rows: DataFrame, key: str, place: str, masks: Sequence[tuple[int, ...]] = MASKS) -> DataFrame:
    """``(key, place, seed)``: the hash of each mask at each word of ``_words``."""
    offsets = sorted({o for mask in masks for o in mask})
    n = F.size("_words")
    shifted = [F.slice("_words", F.lit(o + 1), F.greatest(n - o, F.lit(0))).alias(f"w{o}") for o in offsets]
    numbered = rows.where(n > min(m[-1] for m in masks)).select(
        key, F.inline(F.arrays_zip(F.sequence(F.lit(0), n - 1).alias(place), *shifted)).alias(place, *[f"w{o}" for o in offsets]))
    hashes = [F.when(F.col(f"w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(i), *[F.col(f"w{o}") for o in mask]))
              for i, mask in enumerate(masks)]
    return numbered.select(key, place, F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items whose words stand in a document.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``; returns one
    row per document and item: ``doc_id``, ``item_id``, ``equal_words`` of the
    best alignment and ``at_word``, where the item would begin in the document
    (below 0 if its start is missing).  An item is found where, in ``WINDOW``
    aligned words in a row (or in the whole item, if it is shorter),
    ``LEAST_EQUAL`` percent are equal.  An item of a single word is found
    wherever that word stands; items without words match nothing.
    """
    items = stored(benchmark.select("item_id", words(F.col("text")).alias("_words")).where("_words is not null"), "benchmark-words")
    # Masks reach too far for short items, which are found by runs of words instead.
    sizes = sorted(r["n"] for r in items.select(F.size("_words").alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct().collect())
    masks = [*MASKS, *[tuple(range(length)) for length in sorted({length for n in sizes for _, length in runs(n)})]]
    index = _seeds(items, "item_id", "item_word")
    if sizes:
        index = index.unionByName(_run_seeds(items, sizes, masks))
    index = stored(index.distinct(), "benchmark-seeds")
    # Each block is small enough to send to every task, however large the benchmark is.
    blocks = -(-index.count() // BLOCK_ROWS) or 1
    seeds = _seeds(docs.select("doc_id", words(F.col("text")).alias("_words")), "doc_id", "doc_word", masks)
    hits = reduce(DataFrame.unionAll, [
        seeds.join(F.broadcast(index.where(F.pmod("seed", F.lit(blocks)) == b)), "seed")
        .select("doc_id", "item_id", (F.col("doc_word") - F.col("item_word")).alias("at_word")) for b in range(blocks)])
    hits = stored(hits.distinct(), "benchmark-hits")

    aligned = (docs.select("doc_id", "text").join(hits, "doc_id")
               .select("doc_id", "item_id", "at_word", words(F.col("text")).alias("_doc"))
               .join(items, "item_id"))
    start = F.greatest(F.lit(0), -F.col("at_word"))
    length = F.least(F.size("_words") - start, F.size("_doc") - F.col("at_word") - start)
    equal = F.zip_with(F.slice("_words", start + 1, length), F.slice("_doc", start + F.col("at_word") + 1, length),
                       lambda a, b: (a == b).cast("int"))
    window = F.least(F.lit(WINDOW), F.size("_words"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda s, x: s + x)
    enough = F.exists(F.sequence(F.lit(1), F.size("_equal") - window + 1),
                      lambda i: 100 * total(F.slice("_equal", i, window)) >= LEAST_EQUAL * window)
    found = (aligned.withColumn("_equal", equal).where(F.size("_equal") >= window).where(enough)
             .select("doc_id", "item_id", "at_word", total(F.col("_equal")).alias("equal_words")))
    best = F.max(F.struct("equal_words", (-F.col("at_word")).alias("place")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.equal_words", (-F.col("best.place")).alias("at_word"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, least_words: int = 2) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Items of fewer than ``least_words`` words drop nothing: a single common
    word would drop most of the corpus.  :func:`find_leaks` still lists them.
    """
    items = benchmark.where(F.size(words(F.col("text"))) >= least_words)
    leaks = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
