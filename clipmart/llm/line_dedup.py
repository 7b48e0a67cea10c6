"""Repeated and nearly repeated lines across documents, by a deletion-neighbourhood join of column expressions.

Equal lines meet by their hash. Lines within one edit (a word put in, left out or changed) become equal when each loses
at most one word: every such variant is emitted as a hashed key, equal keys are joined, and the edit distance of the
joined lines is verified on their words. Only lines that share their first or last half with a different line emit
variants, which holds for all lines within one edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmart.llm.storage import saved

NEAR_WORDS = 8  # shorter lines are only compared for equality
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
LATER = r"[\x{E00}-\x{10FFFF}]"  # all of these scripts and more, but quick to search for


def words_of(line: Column) -> Column:
    """The words between spaces; of scripts that put none between words, every character is one."""
    apart = F.split(line, f" |(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})")
    return F.when(line.rlike(LATER), apart).otherwise(F.split(line, " "))


def half_keys(words: Column) -> Column:
    """Hashes of the first and last halves that the line has in common with any line within one edit. A partner may have
    one word less, so a line of even length has halves of two lengths."""
    ends = []
    for half in ((F.size(words) / 2).cast("int"), ((F.size(words) - 1) / 2).cast("int")):
        ends += [F.xxhash64(F.lit(0), half, F.slice(words, 1, half)), F.xxhash64(F.lit(1), half, F.slice(words, F.size(words) - half + 1, half))]
    return F.array_distinct(F.array(*ends))


def variants(words: Column) -> Column:
    """Keys of the line as it is (`cut` 0) and without each one of its words; equal words in equal number give equal keys."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    def keys(pair: Column) -> Column:
        n = F.size(pair["hashes"])
        full = F.struct(F.lit(0).alias("cut"), F.xxhash64(n, pair["whole"]).alias("key"))
        return F.concat(F.array(full), F.transform(F.array_distinct(pair["hashes"]), lambda h: F.struct(F.lit(1).alias("cut"), F.xxhash64(n - 1, pair["whole"].bitwiseXOR(h)).alias("key"))))

    return F.transform(F.array(F.struct(hashes.alias("hashes"), whole.alias("whole"))), keys)[0]


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ in one word at most: what their common start and end leave is one word."""

    def common(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first > 0, first - 1).otherwise(F.least(F.size(x), F.size(y)))

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank; `at` orders them by document, then line."""
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")  # hashed here once, not for each line
    lines = docs.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    lines = lines.where(F.trim("line") != "")
    return lines.select(F.struct("doc_id", "doc", "n").alias("at"), F.xxhash64("line").alias("hash"), "line")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: `doc_id`, `doc` (a hash of id and text), `n` (from 0) and `near`.

    The earliest line by document id, then place, is kept; `near` tells lines within one edit of an earlier line from
    equal ones. Rows with equal id and text are one document. Null ids come first. Null texts have no lines; blank lines
    are never repeats.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    lines = _lines(docs)
    firsts = lines.groupBy("hash").agg(F.min("at").alias("at"), F.count_if(F.lit(True)).alias("copies"))

    long = lines.where(F.length("line") >= NEAR_WORDS - 1)  # all lines of NEAR_WORDS and some more, without splitting them
    split = long.select("hash", words_of(F.col("line")).alias("words"))
    halves = split.select("hash", F.explode(F.when(F.size("words") >= NEAR_WORDS, half_keys(F.col("words")))).alias("half"))
    halves = halves.repartition("half")  # one shuffle for both uses, so that lines are split into words once
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("half")
    near = halves.join(shared, "half").select("hash").distinct()  # a semi join would be planned before the shuffle
    near = firsts.select("hash", "at").join(near, "hash", "left_semi")
    near = saved(long.join(near.hint("shuffle_hash"), ["hash", "at"]).dropDuplicates(["hash"]).select("hash", "at", words_of(F.col("line")).alias("words")), "lines")

    keys = near.select("hash", "at", F.inline(variants(F.col("words"))))
    earliest = keys.groupBy("key", "cut").agg(F.min(F.struct("at", "hash")).alias("to"))
    texts = near.select("hash", "words")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (hash, to, ...) with `edit`, whether the lines are within one edit."""
        to = texts.select(F.col("hash").alias("to"), F.col("words").alias("to_words"))
        return pairs.join(texts, "hash").join(to, "to").withColumn("edit", within_one_edit(F.col("words"), F.col("to_words"))).drop("words", "to_words")

    # of each key the earliest line as it is and the earliest that lost a word
    pairs = keys.join(earliest.withColumnRenamed("cut", "to_cut"), "key").where("to.at < at and cut + to_cut > 0")
    pairs = saved(verified(pairs.select("hash", "at", "key", "cut", F.col("to.hash").alias("to"))), "lines")
    edited = pairs.where("edit").select("hash").distinct()
    # The same words in another order have equal keys too; lines that met only such ones are compared with the others.
    rest = pairs.where("not edit").join(edited, "hash", "left_anti").select("hash", "at", "key", "cut").distinct()
    others = keys.select("key", F.col("hash").alias("to"), F.col("at").alias("to_at"), F.col("cut").alias("to_cut"))
    rest = verified(rest.join(others, "key").where("to_at < at and cut + to_cut > 0").select("hash", "to").distinct())
    edited = edited.union(rest.where("edit").select("hash").distinct()).withColumn("near", F.lit(True))

    known = firsts.join(edited, "hash", "left").where("near or copies > 1").select("hash", F.col("at").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    found = lines.select("hash", "at").join(known, "hash").where("near or at <> first")
    return found.select("at.doc_id", "at.doc", "at.n", "near").distinct()


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs with their repeated lines taken out of the text; rows that lose all of their lines go.

    Rows that had no line but blank ones, or no text, stay as they are. Other columns pass unchanged.
    """
    found = repeated_lines(docs, doc_id, text)
    lost = found.groupBy("doc").agg(F.sort_array(F.collect_list("n")).alias("lost"))
    key = F.xxhash64(F.col(doc_id), F.col(text))
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), key.alias("doc")).join(lost, "doc", "left")
    lines = F.split(F.col(f"row.`{text}`"), "\n")
    # the stretches between lost lines
    ends = F.concat("lost", F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform("lost", lambda n: n + 1))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    rows = rows.withColumn("kept", F.when(F.col("lost").isNotNull(), F.array_join(kept, "\n")))
    rows = rows.where("kept is null or trim(replace(kept, '\n', '')) <> ''")
    return rows.select(*(F.coalesce("kept", f"row.`{c}`").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in names))
