"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

A fingerprint is a string ``root:tree``. In the tree, ``|`` ends a section, ``,`` a paragraph and
``.`` a sentence, and every sentence stands as twelve hexadecimal digits of its hash. The root
hashes the hashes of the sections, so two documents are equal exactly when their roots are, and the
branches in which two trees differ show where an edit lies. A section ends after a paragraph whose
own hash says so, so an inserted paragraph changes one section and moves no other.

Everything here is built from column functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Documents that follow each other by id are brought together in ranges of about this many.
RANGE_ROWS = 1000
# One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 4


def _paragraph(text: Column) -> Column:
    """A paragraph's branch: the hashes of its sentences; an empty paragraph has none."""
    sentences = F.transform(F.split(text, r"(?<=[.!?]) "), lambda s: F.right(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), F.lit(12)))
    end = F.when(F.pmod(F.xxhash64(text), F.lit(SECTION_PARAGRAPHS)) == 0, "|").otherwise(",")
    return F.when(text == "", F.lit(",")).otherwise(F.concat(F.array_join(sentences, "."), end))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as empty. Equal texts have equal fingerprints."""
    tree = F.array_join(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph), "")
    sections = F.transform(F.split(tree, r"\|"), lambda section: F.sha2(section.cast("binary"), 256))
    return F.concat(F.substring(F.sha2(F.array_join(sections, "").cast("binary"), 256), 1, 32), F.lit(":"), tree)


def _branches(print_: Column) -> Column:
    return F.array_remove(F.split(F.substring_index(print_, ":", -1), "[.,|]"), "")


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of distinct sentences that both hold."""
    a, b = F.array_distinct(_branches(one)), F.array_distinct(_branches(other))
    shared = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.when(one == other, F.lit(1.0)).otherwise(shared)


def differing_sections(one: Column, other: Column) -> Column:
    """Positions (from 0) of the sections of ``one`` that ``other`` does not hold: where the edits lie."""
    a = F.split(F.substring_index(one, ":", -1), r"\|")
    b = F.split(F.substring_index(other, ":", -1), r"\|")
    found = F.transform(a, lambda section, at: F.when(~F.array_contains(b, section), at))
    return F.array_compact(found)


def _ranges(ids: DataFrame) -> tuple[Column, int, int]:
    """A column that cuts ids into ranges of about ``RANGE_ROWS`` rows, the least id and the number of rows."""
    low, high, rows = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * RANGE_ROWS // max(rows, 1))
    return F.expr(f"(doc_id - ({low or 0})) div {width}"), low, rows


def _next_ids(ids: DataFrame) -> DataFrame:
    """Give each distinct id the next larger one; the largest has null.

    Neighbours meet inside ranges. The first id of each range goes through the same step once more,
    a thousandth of the ids at a time, so no task sorts them all.
    """
    cut, _, rows = _ranges(ids)
    if rows <= RANGE_ROWS:
        return ids.select("doc_id", F.lead("doc_id").over(Window.orderBy("doc_id")).alias("next_id"))
    ids = ids.select("doc_id", cut.alias("range"))
    heads = ids.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    after = heads.join(_next_ids(heads.select("doc_id")), "doc_id").select("range", F.col("next_id").alias("after"))
    lead = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ids.withColumn("lead", lead).join(after, "range").select("doc_id", F.coalesce("lead", "after").alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the same document with its second half replaced.

    The edited text keeps the first half of the code points (the larger one) and takes as many as it
    lost, or all, from the beginning of the next document by ``doc_id`` (after the last, the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    Rows with the same ``doc_id`` follow each other by text.
    """
    cut, lowest, _ = _ranges(docs)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), fingerprint(F.col("text")).alias("fingerprint"), cut.alias("range"))
    # The document after a range's last one opens the next range: one small row a range.
    openings = docs.select(cut.alias("range"), F.struct("doc_id", text.alias("text")).alias("row"))
    openings = openings.groupBy("range").agg(F.min("row").alias("row")).select("range", "row.doc_id", "row.text")
    after = openings.select("range", "doc_id").join(_next_ids(openings.select("doc_id")), "doc_id").select(
        "range", F.coalesce("next_id", F.lit(lowest)).alias("doc_id"))
    after = after.join(openings.drop("range"), "doc_id").select(
        "range", F.col("text").alias("after_text"), fingerprint(F.col("text")).alias("after_print"))

    order = Window.partitionBy("range").orderBy("doc_id", "text")
    rows = rows.withColumns({"lead_text": F.lead("text").over(order), "lead_print": F.lead("fingerprint").over(order)})
    rows = rows.join(after, "range").withColumn("n", F.length("text")).withColumn("half", F.expr("n div 2"))
    edited = F.concat(F.left("text", F.col("n") - F.col("half")),
                      F.left(F.coalesce("lead_text", "after_text"), F.col("half")))
    rows = rows.select("doc_id", F.col("n").cast("long").alias("n_chars"), "fingerprint", edited.alias("edited"),
                       F.coalesce("lead_print", "after_print").alias("next_print"))
    rows = rows.select("*", fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"))
