"""Mixing sources to target weights along a training run.

Each source has a weight, which sets how many words of it the mix takes, and
a ramp, which says when.  The ramp's integral is the source's cumulative
demand; inverting it at a document's place in its source gives the time at
which the document is due, and sorting by that time gives training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import running_totals, stored, table, with_safe_names, word_count

#: Relative rates at the start and at the end of training, in turn by source.
RAMPS = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5))


def _in_turn(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float,
                   ramps: Sequence[tuple[float, float]]) -> DataFrame:
    """One row per source: ``source``, ``code`` (its rank, null last),
    ``source_size``, ``target``, ``early`` and ``late`` (its ramp).

    The targets share ``total`` times all sizes by weight.  A target stops at
    ``most`` times its source's size, and what it leaves is shared again by
    weight until no target is above.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("_one"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = running_totals(by_source, order, "_one", "code").drop("_one")
    ranked = stored(ranked.withColumns({
        "_weight": _in_turn(weights, F.col("code")), "_cap": F.col("source_size") * F.lit(float(most)),
        "early": _in_turn([r[0] for r in ramps], F.col("code")),
        "late": _in_turn([r[1] for r in ramps], F.col("code"))}), "source-targets")
    wanted = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total
    level, capped = 0.0, -1
    while True:  # the level only rises, so each pass caps more sources or is the last
        full = F.col("_cap") <= F.lit(level) * F.col("_weight")
        row = ranked.agg(F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("_cap"))), F.lit(0.0)),
                         F.sum(F.when(~full, F.col("_weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (wanted - row[1]) / row[2]
    target = F.least("_cap", F.lit(level) * F.col("_weight")) if row[2] else F.col("_cap")
    return ranked.withColumn("target", target).drop("_weight", "_cap")


def _last_pass(placed: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill the ``rest`` of each source with whole documents in their order.

    Adds ``place`` to ``placed``, the words taken before the document (null if
    it is not taken), and ``filled`` to ``sources``, the words taken in all.
    Each round takes documents up to the first that does not fit, and the next
    one goes on behind it with those that are no larger than what is left.
    """
    end = F.col("before") + F.col("size")
    reached = placed.join(sources, "code").where(end <= F.col("rest")).groupBy("code").agg(F.max(end).alias("reached"))
    first = stored(sources.join(reached, "code", "left").fillna(0, ["reached"]).withColumn("filled", F.col("reached")), "mix-reached")
    state = first.select("code", "rest", F.col("reached").alias("filled"), F.col("reached").alias("behind"))
    later = []
    while True:
        fitting = placed.join(state, "code").where(
            (F.col("size") > 0) & (F.col("before") >= F.col("behind")) & (F.col("size") <= F.col("rest") - F.col("filled")))
        fitting = stored(fitting.select("code", "before", "size", "rest", "filled"), "mix-fitting")
        if not fitting.take(1):
            break
        ordered = running_totals(fitting, [F.col("code"), F.col("before")], "size", "place", group="code")
        ordered = stored(ordered.withColumn("place", F.col("place") + F.col("filled")), "mix-filling")
        top = F.col("place") + F.col("size")
        later.append(ordered.where(top <= F.col("rest")).select("code", "before", F.col("place").alias("_later")))
        step = ordered.groupBy("code").agg(F.max(F.when(top <= F.col("rest"), top)).alias("_filled"),
                                           F.min(F.when(top > F.col("rest"), F.col("before"))).alias("_behind"))
        # A source is done once nothing behind is left out.
        state = stored(state.join(step, "code").select("code", "rest", F.col("_filled").alias("filled"), F.col("_behind").alias("behind")), "mix-state")
        first = stored(first.join(state.select("code", F.col("filled").alias("_filled")), "code", "left")
                       .withColumn("filled", F.coalesce("_filled", "filled")).drop("_filled"), "mix-filled")
    early = F.when((F.col("size") > 0) & (end <= F.col("reached")), F.col("before"))
    out = placed.join(first.select("code", "reached"), "code").withColumn("place", early).drop("reached")
    if later:
        out = (out.join(reduce(DataFrame.unionAll, later), ["code", "before"], "left")
               .withColumn("place", F.coalesce("place", F.when(F.col("size") > 0, F.col("_later")))).drop("_later"))
    return stored(out, "mix-last-pass"), first.drop("reached")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
             ramps: Sequence[tuple[float, float]] = RAMPS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``due`` (an array with the training time, 0 to 1, of each
    copy).  A source is read in a fixed shuffled order, pass after pass, up to
    its target.  Documents stay whole: the last pass leaves out those that
    would exceed the target and goes on with smaller ones until none fits.  One
    more document, the one whose size is nearest to the shortfall, is taken if
    that brings the sum closer.
    Documents without words are taken once per full pass; a null source is a
    source of its own.  Rows that share a ``doc_id`` may differ in ``copies``.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = stored(source_targets(sizes, weights, total, most, ramps), "mix-sources")
    same = sizes["source"].eqNullSafe(sources["source"])
    coded = sizes.join(sources, same).select("doc_id", "size", "code")
    placed = stored(running_totals(coded, [F.col("code"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")],
                                   "size", "before", group="code"), "mix-order")

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    sources = sources.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    last, filled = _last_pass(placed, stored(sources, "mix-passes"))
    gap, short = F.abs(F.col("size") - F.col("short")), F.col("rest") - F.col("filled")
    # Among documents with words, ``before`` tells those of a source apart.
    extra = (last.join(filled.select("code", "filled", short.alias("short")), "code").where(F.col("place").isNull() & (gap < F.col("short")))
             .groupBy("code").agg(F.min(F.struct(gap, "doc_id", "before"))["before"].alias("extra")))
    chosen = stored(filled.join(extra, "code", "left"), "mix-choice")

    place = F.coalesce("place", F.when((F.col("size") > 0) & (F.col("before") == F.col("extra")), F.col("filled")))
    taken = last.join(chosen, "code").withColumn("place", place).withColumn(
        "copies", (F.col("passes") + F.col("place").isNotNull().cast("int")).cast("int"))
    # Share of the source's demand met when copy k is due, then the time at
    # which the ramp's integral reaches that share.
    start = lambda k: F.when(k < F.col("passes"), F.col("before")).otherwise(F.col("place"))
    share = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + start(k) + F.col("size") / 2)
                              / F.greatest("target", F.lit(1e-9)))
    early, late = F.col("early"), F.col("late")
    when = lambda u: u * (early + late) / (early + F.sqrt(early * early + (late * late - early * early) * u))
    due = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: when(share(k))))
    return taken.select("doc_id", "size", "source_size", "target", "copies",
                        F.coalesce(due, F.array().cast("array<double>")).alias("due"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``docs`` with a row for each copy taken, in training order.

    Options are those of :func:`plan_mix`.  ``doc_id`` must tell rows apart.
    """
    plan = plan_mix(docs, **options).where("copies > 0").select("doc_id", F.explode("due").alias("_due"))
    rows, columns = with_safe_names(docs, "doc_id")
    return (rows.join(plan, "doc_id").repartitionByRange("_due", "doc_id")
            .sortWithinPartitions("_due", "doc_id").select(*columns))


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of each document, against its source's target."""
    plan = plan_mix(table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "due")
