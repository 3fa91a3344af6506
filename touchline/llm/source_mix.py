"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. A source passes through the mix in
whole epochs first; what is left of its target is drawn from its documents by
the Efraimidis-Spirakis scheme: each document draws an exponential variate
divided by its quality weight, and the documents with the smallest draws enter
until their words reach the budget. The document at the edge enters whole or not
at all, whichever brings the source nearer to its target.

No source is ever sorted as a whole. Draws are cut into bins of about
``ROWS_PER_BIN`` documents, the bins' words are summed, and only the bin in
which the budget ends is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import cut_lineage, read_table, whole_text
from touchline.operators.numbering import number_rows

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)  # repeating, over the sources in order
MIX_SHARE = 1.5    # words of the mix per word of the corpus
MAX_EPOCHS = 2     # times a source may pass through the mix
ROWS_PER_BIN = 2_000
SENT_BYTES = 32 << 20   # a table of sources up to this size is sent to every task
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def quality_weights(labels: DataFrame) -> DataFrame:
    """``_labelled, _weight``: 4 for documents labelled good, 1 for bad, between them if labels disagree.

    No weight may be under 1: it bounds how many draws can fall into one bin.
    """
    return (labels.where("doc_id is not null and quality is not null")
                  .groupBy(F.col("doc_id").cast("long").alias("_labelled"))
                  .agg(F.pow(F.lit(4.0), F.avg(F.col("quality").cast("double"))).alias("_weight")))


def draw_documents(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``_place`` in [0, 1): the order in which a source's documents enter the mix.

    ``rows`` has ``doc_id`` and ``_seed``, a hash of the document. An unlabelled
    document weighs 2. The place is ``1 - exp(-draw)``, which keeps the order of
    the exponential draws and spreads them evenly enough for bins.
    """
    uniform = (F.shiftrightunsigned("_seed", 11).cast("double") + 0.5) / F.lit(2.0 ** 53)
    draw = -F.log(uniform) / F.coalesce(F.col("_weight"), F.lit(2.0))
    return (rows.join(quality_weights(labels), F.col("doc_id") == F.col("_labelled"), "left")
                .withColumn("_place", F.least(1 - F.exp(-draw), F.lit(1 - 2.0 ** -53)))
                .drop("_labelled", "_weight"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target words per source from ``source, source_size, documents``.

    Sources share ``share`` times all words by weight. A target stops at
    ``max_epochs`` times its source, and the excess is shared anew among the
    others until none is above. Only sums over all sources reach the driver.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = cut_lineage(number_rows(sizes, [F.asc_nulls_last("source")], "_n", checkpoint=True)
                         .withColumn("_share", weight).withColumn("_cap", F.col("source_size") * float(max_epochs)))
    total, level, capped = None, 0.0, -1
    while True:
        full = F.col("_share") * level >= F.col("_cap")
        now = ranked.agg(F.sum("source_size").alias("words"), F.count_if(full).alias("capped"),
                         F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).alias("given"),
                         F.sum(F.when(full, 0.0).otherwise(F.col("_share"))).alias("open")).first()
        total = share * (now["words"] or 0)
        if now["capped"] == capped or not now["open"]:
            break
        capped, level = now["capped"], max(0.0, total - now["given"]) / now["open"]
    return ranked.select("source", "source_size", "documents",
                         F.least(F.col("_cap"), F.col("_share") * level).alias("target"))


def _beside_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources``, a row per source ``_of``, to ``rows``.

    The table is measured first. While it is small, the rows stay where they are;
    beyond that they are shuffled by source, and adaptive execution splits large ones.
    """
    size = sources.agg(F.sum(F.coalesce(F.octet_length("_of"), F.lit(0)) + 16 * len(sources.columns))).first()[0] or 0
    return rows.join(F.broadcast(sources) if size <= SENT_BYTES else sources.hint("merge"), F.col("source").eqNullSafe(F.col("_of")))


def _bin(place: str = "_place") -> Column:
    return F.floor(F.col(place) * F.ceil(F.col("documents") / ROWS_PER_BIN)).cast("long")


def find_edges(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, where its budget ends: ``_edge`` (bin) and ``_before`` (words in earlier bins).

    ``_epochs`` whole passes come first; ``_budget`` words are left for the draw.
    """
    planned = (targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                  .otherwise(0).cast("long"))
                      .withColumn("_budget", F.floor(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
                      .withColumnRenamed("source", "_of"))
    bins = (_beside_source(drawn, planned.select("_of", "documents"))
                 .groupBy("source", _bin().alias("_b")).agg(F.sum("size").alias("_words")))
    so_far = Window.partitionBy("source").orderBy("_b")
    ends = (bins.withColumn("_before", F.sum("_words").over(so_far) - F.col("_words"))
                .join(planned.select("_of", "_budget"), F.col("source").eqNullSafe(F.col("_of")))
                .where(F.col("_before") <= F.col("_budget"))
                .groupBy("_of").agg(F.max(F.struct("_b", "_before")).alias("_end")))
    return (planned.alias("p").join(ends.alias("e"), F.col("p._of").eqNullSafe(F.col("e._of")))
                   .select("p.*", F.col("_end._b").alias("_edge"), F.col("_end._before").alias("_before")))


def take_words(drawn: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``taken``, the words of each document in the mix, repeats counted."""
    placed = _beside_source(drawn, edges).withColumn("_b", _bin())
    whole = F.col("_epochs") * F.col("size")
    inside = placed.where("_b <> _edge").withColumn(
        "taken", whole + F.when(F.col("_b") < F.col("_edge"), F.col("size")).otherwise(0))
    order = (Window.partitionBy("source").orderBy("_place", "doc_id", "size")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("_budget") - F.col("_before") - (F.sum("size").over(order) - F.col("size"))
    at_edge = placed.where("_b = _edge").withColumn(
        "taken", whole + F.when((left > 0) & (2 * left >= F.col("size")), F.col("size")).otherwise(0))
    return inside.unionByName(at_edge)


def _measured(docs: DataFrame, *more: Column) -> DataFrame:
    text = whole_text()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", count_words(text).alias("size"),
                       F.xxhash64("doc_id", text).alias("_seed"), *more)


def _planned(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    drawn = cut_lineage(draw_documents(_measured(docs), labels))
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    return drawn, cut_lineage(find_edges(drawn, source_targets(sizes)))


def mix_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id, size, source_size, target, taken``, in words.

    A document without text has size 0 and is never taken. A null source is a
    source of its own, the last. The same rows always give the same mix; rows
    that repeat one another in full are taken like any others.
    """
    drawn, edges = _planned(docs, labels)
    return take_words(drawn, edges).select("doc_id", "size", "source_size", "target", "taken")


def mixed_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, unchanged, each as often as it was taken."""
    _, edges = _planned(docs, labels)
    rows = take_words(draw_documents(_measured(docs, F.struct("*").alias("_row")), labels), edges)
    passes = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return (rows.where("taken > 0").select("_row", F.explode(passes))
                .select(*(F.col("_row")[c].alias(c) for c in docs.columns)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the mix takes, weighted by the quality in ``labels``."""
    return mix_words(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
