"""Drops lines that recur across documents, found by a fixed-depth template tree.

A line descends by its number of tokens and its leading tokens to a leaf; tokens with digits count as variable
fields, unless they make up most of the line, as in a table of numbers. A leaf holds any number of templates. A line
joins the first one that it agrees with in most of the tokens after the leading ones, or starts a template itself.
Only hashes of tokens and lines travel between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored

#: The lines of a leaf are first compared within so many parts, so that a template with many variants is spread out.
PARTS = 64


def _document_key() -> Column:
    """Tells documents apart even if their ids repeat or are missing; equal rows are one document."""
    return F.xxhash64("doc_id", "text")


def line_table(docs: DataFrame, depth: int) -> DataFrame:
    """One row per non-blank line: its document and position, its leaf in the tree, a hash of
    its wording, and hashes of the tokens that the leaf leaves open."""
    # From one token with a digit to the next: what lies between stays, so long texts take linear time.
    fields = F.regexp_replace("text", r"\G((?:[^0-9]*\s)?)[^\s0-9]*+[0-9]\S*", "$1*")
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), F.split(fields, "\n").alias("fields"))
    words, masked = F.split(F.trim("pair.line"), r"\s+"), F.split(F.trim("pair.fields"), r"\s+")
    fixed = F.size(F.array_remove(masked, "*"))
    lines = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _document_key().alias("doc"),
                         F.posexplode(pairs).alias("pos", "pair")).where(F.trim("pair.line") != "")
             .withColumn("tokens", F.when(2 * fixed >= F.size(masked), masked).otherwise(words))
             .withColumn("n", F.size("tokens")))
    rest = F.slice("tokens", depth + 1, F.greatest(F.col("n") - depth, F.lit(0)))
    return lines.select("doc_id", "doc", "pos", "n", F.xxhash64("n", F.slice("tokens", 1, depth)).alias("leaf"),
                        F.xxhash64("n", "tokens").alias("wording"), F.transform(rest, lambda t: F.hash(t)).alias("rest"))


def _grouped(wordings: DataFrame, alike: float, *cell: str | Column) -> DataFrame:
    """``wordings`` of each cell with the ``template`` they join: the first wording, in document order, that starts
    a template and agrees in a share of ``alike`` of the open tokens."""
    def agrees(one: Column, other: Column) -> Column:
        same = F.zip_with(one["rest"], other["rest"], lambda a, b: a == b)
        return F.size(F.filter(same, lambda equal: equal)) >= alike * F.size(one["rest"])

    def with_template(starts: Column) -> Column:
        return F.transform("lines", lambda line: F.struct(
            *[line[c].alias(c) for c in ("first", "leaf", "wording", "rest")],
            F.get(F.filter(starts, lambda start: agrees(start, line)), F.lit(0))["wording"].alias("template")))

    lines = F.sort_array(F.collect_list(F.struct("first", "leaf", "wording", "rest"))).alias("lines")
    return wordings.groupBy(*cell).agg(lines).select(F.inline(F.aggregate(
        "lines", F.slice("lines", 1, 1), lambda starts, line: F.when(
            F.exists(starts, lambda start: agrees(start, line)), starts).otherwise(F.concat(starts, F.array(line))),
        with_template)))


def line_templates(lines: DataFrame, alike: float) -> DataFrame:
    """The ``template`` of every ``wording`` that shares its leaf with others; both are hashes of wordings."""
    wordings = lines.where("rest is not null").groupBy("leaf", "wording").agg(
        F.min(F.struct(F.struct("doc_id", "doc", "pos").alias("first"), "rest")).alias("line")).select("leaf", "wording", "line.*")
    parts = stored(_grouped(wordings, alike, "leaf", F.pmod("wording", F.lit(PARTS))), "line-parts")
    starts = _grouped(parts.where("wording = template").drop("template"), alike, "leaf")
    return parts.select("wording", F.col("template").alias("part")).join(
        starts.select(F.col("wording").alias("part"), "template"), "part").select("wording", "template")


def recurring_lines(docs: DataFrame, depth: int = 4, alike: float = 0.75, long_line: int = 8,
                    short_share: float = 0.0005) -> DataFrame:
    """``doc`` and the positions ``drop`` of its lines whose template occurred before, in document order.

    A template recurs if two documents hold it. Templates under ``long_line`` tokens, which recur by chance, must
    also occur ``short_share`` times per document of the corpus, so that its size doesn't matter. The first line of a
    template, by ``doc_id`` and position, stays."""
    short_repeats = short_share * docs.count()
    lines = stored(line_table(docs, depth), "lines")
    order = F.struct("doc_id", "doc", "pos")
    shared = F.min("doc") != F.max("doc")
    leaves = (lines.groupBy("leaf").agg(shared.alias("shared"), (F.min("wording") != F.max("wording")).alias("varied"))
              .where("shared").drop("shared"))
    lines = stored(lines.join(leaves, "leaf").withColumn("rest", F.when(F.col("varied"), F.col("rest"))).drop("varied"),
                   "shared-lines")
    wordings = lines.groupBy("wording", "n").agg(F.min("doc").alias("low"), F.max("doc").alias("high"),
                                                 F.count("*").alias("repeats"), F.min(order).alias("first"))
    members = stored(wordings.join(line_templates(lines, alike), "wording", "left")
                     .withColumn("template", F.coalesce("template", "wording")), "line-templates")
    recurring = (members.groupBy("template").agg(
        (F.min("low") != F.max("high")).alias("shared"), F.sum("repeats").alias("repeats"), F.max("n").alias("n"),
        F.min("first").alias("first"))
        .where(F.col("shared") & ((F.col("n") >= long_line) | (F.col("repeats") >= short_repeats))))
    found = members.select("template", "wording").join(recurring.select("template", "first"), "template")
    repeats = lines.select("wording", "doc_id", "doc", "pos").join(found, "wording").where(order != F.col("first"))
    return repeats.groupBy("doc").agg(F.collect_set("pos").alias("drop"))


def without_recurring_lines(docs: DataFrame, depth: int = 4, alike: float = 0.75, long_line: int = 8,
                            short_share: float = 0.0005, dropped: str | None = None) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; ``dropped`` names a column for their number.

    Every row stays: a copy of an earlier document is left with an empty text. Null and empty texts and blank
    lines stay as they are, and so do repeats within one document. Rows with equal ``doc_id`` and ``text`` are one
    document. Other columns pass through."""
    found = recurring_lines(docs, depth, alike, long_line, short_share).select(
        F.col("doc").alias("_line_doc"), F.col("drop").alias("_line_drop"))
    joined = docs.withColumn("_line_doc", _document_key()).join(found, "_line_doc", "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_line_drop"))
    text = F.when(F.col("_line_drop").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_line_lines"), i)), "\n"))
    joined = joined.withColumn("_line_lines", F.when(F.col("_line_drop").isNotNull(), lines))
    count = [F.coalesce(F.size("_line_drop"), F.lit(0)).alias(dropped)] if dropped else []
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns], *count)
