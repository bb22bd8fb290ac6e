"""Mixing text sources to target weights.

The mix is a sequence of slots, each filled with an equal number of words from
one source. Golden-ratio points, mapped through the sources' cumulative shares,
say which source fills which slot, so that every stretch of the mix holds the
sources in their target proportions. The slots of a source are ranked, and the
ranks count through its shuffled documents, cut into equal blocks of words; a
source that is to give more than it has starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep, running_starts
from ledgerflow.sources.tables import read_folder_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Of the order in which the documents of a source are used.
SEED = 11
BLOCK_WORDS = 128
# Shuffled documents are summed up separately in buckets of about so many.
BUCKET_DOCUMENTS = 1 << 16
# Points i * STEP mod PERIOD, where STEP / PERIOD is the golden ratio's inverse.
PERIOD = 1 << 31
STEP = 1327217885
# Cells of the map from points to sources.
CELLS = 1024
SLOTS_PER_BUCKET = 1 << 16


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_no, source, source_size, target (in words).

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share the words of all sources by them. No source gives more than
    ``max_repeats`` times its words; what it can't give is shared by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")
    )
    # A source's limit is the level (words per weight) that it can keep up with.
    # In order of limits, the first source whose limit exceeds the level left
    # for it and all later ones sets the level; those before it give all they can.
    by_limit = numbered.withColumn("limit", max_repeats * F.col("source_size") / F.col("weight"))
    upward = Window.orderBy("limit", "source_no")
    everything = Window.partitionBy()
    return (
        by_limit.withColumns(
            {
                "level": (
                    F.sum("source_size").over(everything)
                    - max_repeats * (F.sum("source_size").over(upward) - F.col("source_size"))
                )
                / (F.sum("weight").over(everything) - F.sum("weight").over(upward) + F.col("weight")),
            }
        )
        .withColumn(
            "level",
            F.min(F.when(F.col("limit") > F.col("level"), F.struct("limit", "source_no", "level"))).over(everything)["level"],
        )
        .withColumn(
            "target",
            F.least(
                max_repeats * F.col("source_size").cast("double"),
                F.coalesce(F.col("level") * F.col("weight"), max_repeats * F.col("source_size").cast("double")),
            ),
        )
        .select("source_no", "source", "source_size", "target")
    )


def source_schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, source_no, block, epoch, words.

    ``block`` is the source's block that fills the slot and ``epoch`` how often
    the source had been used up before. ``words`` is a whole block but for the
    source's last slot, so each source gives its target rounded to one word.
    """
    plan = (
        targets.where("source_size > 0")
        .select("source_no", "source_size", F.round("target").cast("long").alias("goal"))
        .withColumns(
            {
                "blocks": F.expr(f"(source_size + {block_words} - 1) div {block_words}"),
                "rest": F.expr("goal % source_size"),
            }
        )
        .withColumn("slots", F.expr(f"goal div source_size * blocks + (rest + {block_words} - 1) div {block_words}"))
        .withColumn("slots_up_to", F.sum("slots").over(Window.orderBy("source_no")))
    )
    plan = keep(plan, "mix-plan")
    slots = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    if not slots:
        return spark.createDataFrame([], "slot long, source_no int, block long, epoch long, words long")
    bounds = plan.where("slots > 0").select(
        "source_no",
        ((F.col("slots_up_to") - F.col("slots")) / F.lit(slots) * PERIOD).cast("long").alias("low"),
        (F.col("slots_up_to") / F.lit(slots) * PERIOD).cast("long").alias("high"),
    )
    width = PERIOD // CELLS
    by_cell = bounds.where("high > low").withColumn(
        "cell", F.explode(F.expr(f"sequence(low div {width}, (high - 1) div {width})"))
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"), F.expr(f"id % {PERIOD} * {STEP} % {PERIOD}").alias("point")
    )
    filled = (
        points.withColumn("cell", F.expr(f"point div {width}"))
        .join(by_cell, "cell")
        .where("point >= low and point < high")
        .select(
            "slot", "source_no", F.expr(f"slot div {SLOTS_PER_BUCKET}").alias("bucket"), F.lit(1).cast("long").alias("one")
        )
    )
    ranked = running_starts(filled, ["source_no"], "bucket", ["slot"], {"rank": "one"}).select("slot", "source_no", "rank")
    # The points miss a source's number of slots by a few; the mix ends with those.
    given = filled.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (
        plan.join(given, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < slots")
        .select("source_no", F.explode(F.expr("sequence(given, slots - 1)")).alias("rank"))
        .select(F.lit(slots).alias("slot"), "source_no", "rank")
    )
    return (
        ranked.unionByName(missing)
        .join(plan, "source_no")
        .where("rank < slots")
        .select(
            "slot",
            "source_no",
            F.expr("rank % blocks").alias("block"),
            F.expr("rank div blocks").alias("epoch"),
            F.when(
                (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0),
                F.col("rest") - F.expr(f"(rest - 1) div {block_words}") * block_words,
            )
            .otherwise(F.lit(block_words))
            .alias("words"),
        )
    )


def _shuffled_place(seed: int) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64("doc_id", F.lit(seed))


def mix_sources(sized: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of a mix of documents given as doc_id, source, size.

    ``documents`` has every row with its source_no, source_size, target and
    ``start``, its first word's place among its source's shuffled documents.
    ``pieces`` says what fills the mix: slot, epoch, source_no, start, and the
    number of ``taken`` words of the document at that start. Documents without
    words fill nothing.
    """
    spark = sized.sparkSession
    sized = keep(sized.select("doc_id", "source", "size"), "mix-sizes")
    targets = keep(source_targets(sized), "mix-targets")
    # The leading bits of the place, so that buckets are in the order of places.
    bits = (sized.count() // BUCKET_DOCUMENTS).bit_length()
    shuffled = (
        sized.join(targets, sized.source.eqNullSafe(targets.source))
        .drop(targets.source)
        .withColumn("shuffle", _shuffled_place(seed))
        .withColumn("bucket", F.shiftright("shuffle", 63 - bits))
    )
    documents = keep(
        running_starts(shuffled, ["source_no"], "bucket", ["shuffle", "doc_id", "size"], {"start": "size"}).drop(
            "shuffle", "bucket"
        ),
        "mix-documents",
    )
    parts = documents.where("size > 0").select(
        "source_no",
        "start",
        "size",
        F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"),
    )
    taken = F.expr(f"least(start + size, block * {block_words} + words) - greatest(start, block * {block_words})")
    pieces = (
        parts.join(source_schedule(spark, targets, block_words), ["source_no", "block"])
        .withColumn("taken", taken)
        .where("taken > 0")
        .select("slot", "epoch", "source_no", "start", "taken")
    )
    return documents, pieces


def taken_words(sized: DataFrame) -> DataFrame:
    """Every document of :func:`mix_sources` with the number of words it gives."""
    documents, pieces = mix_sources(sized)
    # A source's documents with words start at different places.
    sums = pieces.groupBy("source_no", "start").agg(F.sum("taken").alias("taken"))
    filled = documents.where("size > 0").join(sums, ["source_no", "start"], "left")
    return filled.unionByName(documents.where("size = 0"), allowMissingColumns=True).withColumn(
        "taken", F.coalesce("taken", F.lit(0).cast("long"))
    )


def with_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``size``, the number of words between white space."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes.

    Sources weigh 5, 2, 1 and so on; no document is used more than three times.
    Columns: doc_id, size and source_size (words), target (the source's words in
    the mix), taken (the document's words in the mix, repeats counted).
    """
    docs = read_folder_table(spark, folder, "documents")
    return taken_words(with_words(docs)).select("doc_id", "size", "source_size", "target", "taken")


def source_uses(sized: DataFrame) -> DataFrame:
    """How often a mix uses the documents of each source: mix_source, most, last.

    Documents up to the place ``last`` in the source's shuffled order are used
    ``most`` times, those after it once less. A last partial use counts as a whole.
    """
    uses = F.ceil(F.col("taken") / F.col("size")).cast("int").alias("most")
    return (
        taken_words(sized)
        .where("size > 0")
        .groupBy(F.col("source").alias("mix_source"))
        .agg(F.max(F.struct(uses, _shuffled_place(SEED).alias("last"))).alias("cut"))
        .select("mix_source", "cut.*")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs``, each as often as the mix uses it.

    Rows that repeat under one doc_id share their uses. A document without words,
    a NULL text included, gives the mix nothing and is left out. The texts meet
    one row per source and stay in place.
    """
    cuts = keep(source_uses(with_words(docs)), "mix-uses")
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.col("source").alias("of_source"), _shuffled_place(SEED).alias("place"), F.struct("*").alias("row")
    )
    uses = F.col("most") - F.when(F.col("place") <= F.col("last"), 0).otherwise(1)
    return (
        rows.join(cuts, F.col("of_source").eqNullSafe(F.col("mix_source")))
        .withColumn("uses", uses)
        .where("uses > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "uses")))
        .select("row.*")
    )
