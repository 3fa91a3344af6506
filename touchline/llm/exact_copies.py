"""Exact deduplication: sorted runs of text digests, merged as a tree.

Every text is reduced to a digest of its characters without white space. The
digests form ``runs`` runs; a run holds each digest once, with the row that
stays and the number of rows it stands for. In each round every second run goes
to its neighbour, and the two are merged in order of their digests, until one
run is left. A merge keeps the better of two rows, so a
text with billions of copies is never more than one row per run and task. The
winners then travel back down: from the last run to the first ones, and from
there to the documents, so that a digest's rows are dealt out over all runs.

Two rows count as equal only if a SHA-256 digest and a second, independent
hash agree, at every level of the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import WHITE_SPACE, cut_lineage, read_table, whole_text

_TEXT_KEY = ["text_sha256", "_check"]


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, _n_chars, text_sha256, _check`` of its text without white space."""
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("_text"))
                .withColumn("_bare", F.regexp_replace("_text", f"{WHITE_SPACE}+", ""))
                .select("doc_id", F.char_length("_text").cast("long").alias("_n_chars"),
                        F.sha2("_bare", 256).alias("text_sha256"), F.xxhash64("_bare").alias("_check")))


def _merged_pairs(runs: DataFrame, distance: int) -> DataFrame:
    """Runs at twice the ``distance``, each merged with the sorted run that its partner at ``distance`` sends."""
    key, sends = [*_TEXT_KEY, "_run"], (F.col("_run") / distance).cast("int") % 2 == 1
    sent = runs.where(sends).select(*_TEXT_KEY, (F.col("_run") - distance).alias("_run"), F.col("_best").alias("_other"), F.col("_size").alias("_more"))
    both = runs.where(~sends).join(sent.hint("merge"), key, "full")
    return both.select(*key, F.greatest("_best", "_other").alias("_best"),
                       (F.coalesce("_size", F.lit(0)) + F.coalesce("_more", F.lit(0))).alias("_size"))


def merge_runs(digests: DataFrame, runs: int = 8) -> tuple[DataFrame, DataFrame]:
    """The first runs and the last one: per digest ``_best`` (the row that stays) and ``_size``.

    The best row has the most characters, then the smallest identifier; a null
    identifier comes last.
    """
    # ~doc_id falls as doc_id rises, without the overflow of a minus sign
    rank = F.struct(F.col("_n_chars"), F.bitwise_not("doc_id").alias("_order"), F.col("doc_id"))
    first = digests.groupBy(*_TEXT_KEY, "_run").agg(F.max(rank).alias("_best"), F.count(F.lit(1)).alias("_size"))
    first = merged = cut_lineage(first)
    distance = 1
    while distance < runs:
        merged = cut_lineage(_merged_pairs(merged, distance))
        distance *= 2
    return first, merged


def _decided(digests: DataFrame, runs: int) -> DataFrame:
    dealt = cut_lineage(digests.withColumn(
        "_run", F.pmod(F.xxhash64("doc_id", "_n_chars"), F.lit(runs)).cast("int")))
    first, last = merge_runs(dealt, runs)
    winners = last.select(*_TEXT_KEY, F.col("_best.doc_id").alias("keep_id"), F.col("_size").alias("group_size"))
    by_run = first.select(*_TEXT_KEY, "_run").join(winners, _TEXT_KEY)
    return dealt.join(by_run, [*_TEXT_KEY, "_run"])


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                runs: int = 8) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space; null counts as
    empty. Of equal texts the longest stays, then the one with the smallest id.
    Rows that repeat an identifier and its text are all marked alike. Other
    columns of ``docs`` play no part; an empty table gives an empty result.
    """
    return _decided(text_digests(docs, id_column, text_column), runs).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                runs: int = 8) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns unchanged.

    Of rows that repeat both identifier and text one stays.
    """
    decided = cut_lineage(_decided(text_digests(docs, id_column, text_column), runs)
                          .select("doc_id", "text_sha256", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))
    kept = decided.where("kept")
    counted = decided.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.bool_or("kept").alias("kept")).where("kept")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"))
    same_id = F.col("id").eqNullSafe(F.col("doc_id"))
    result = rows.join(counted.where("rows = 1"), same_id, "left_semi")
    again = counted.where("rows > 1")
    if not again.isEmpty():  # identifiers that repeat: tell their rows apart by text
        bare = F.regexp_replace(whole_text(F.col("row")[text_column]), f"{WHITE_SPACE}+", "")
        repeated = rows.join(again, same_id, "left_semi").withColumn("digest", F.sha2(bare, 256))
        result = result.unionByName(
            repeated.join(kept, same_id & (F.col("digest") == F.col("text_sha256")), "left_semi")
                    .dropDuplicates(["id", "digest"]).select("row", "id"))
    return result.select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every row of ``documents``."""
    return find_copies(read_table(spark, folder, "documents"))
