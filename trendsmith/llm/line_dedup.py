"""Line deduplication with an edit bound, by a deletion-neighbourhood join.

Two lines count as the same if they have the same words, or, from ten words
on, if they differ by one word put in, left out or replaced. To find such
pairs without comparing lines, each line emits hashed variants of itself: for
each place, the line without the word there, and the line with a gap there.
Lines that share a variant are one edit apart. Each group of equal variants
keeps only its earliest line as a witness, so a group never turns into pairs,
and the words of line and witness are compared before the line goes.

A single edit leaves the first or the second half of a line unchanged. Only
lines that share such a half with another one emit variants, which loses no
pair and spares most lines the cost.

Scripts such as Chinese and Thai put no spaces between words, so lines of few
words are also judged by their length, and their characters take the place of
words in the comparison.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import bind, row_key, sized, split_words, stored

# Lines with fewer words and also fewer characters, not counting ASCII signs, carry too little to be called
# repeated and always stay.
MIN_WORDS = 5
MIN_CHARS = 15
# From this length on, one differing word still means the same line.
NEAR_WORDS = 10
# The same for characters of scripts without spaces.
NEAR_CHARS = 20
# Words hashed together in long lines.
RUN = 256
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _long_enough(words: Column) -> Column:
    letters = F.translate(F.array_join(words, ""), string.punctuation, "")
    return (F.size(words) >= MIN_WORDS) | (F.length(letters) >= MIN_CHARS)


def _units(words: Column) -> Column:
    """What an edit changes: a word or, in lines of few words, a character of a script without spaces."""
    line = F.array_join(words, " ")
    apart = bind(split_words(F.regexp_replace(line, _UNSPACED, " $0 ")),
                 lambda signs: F.when(F.size(signs) >= NEAR_CHARS, signs).otherwise(words))
    return F.when((F.size(words) >= NEAR_WORDS) | (F.octet_length(line) == F.length(line)), words).otherwise(apart)


def _halves(words: Column) -> Column:
    """Hashes of the leading and trailing halves that a line shares with any line one edit away."""
    n = F.size(words)
    def head(k: Column) -> Column:
        return F.xxhash64(F.lit("head"), F.slice(words, F.lit(1), k))
    def tail(k: Column) -> Column:
        return F.xxhash64(F.lit("tail"), F.slice(words, n - k + 1, k))
    half, less, more = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int"), F.floor((n + 1) / 2).cast("int")
    keys = F.array_distinct(F.array(head(half), head(less), tail(half), tail(more)))
    return F.when(n >= NEAR_WORDS, keys).otherwise(F.array().cast("array<long>"))


def _variants(words: Column) -> Column:
    """Hashes of a line with each word left out, and with a gap at each place.

    Each one is made from the words before the place and those after it. Runs of
    ``RUN`` words, counted from the start of the line before the place and from
    its end after it, are hashed once, so that a variant of a long line is cheap.
    """
    n, width = F.size(words), 8 * RUN
    # Eight bytes stand for each word, so that the words around a place are plain ranges of bytes.
    line = F.unhex(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(F.xxhash64(w)), 16, "0")), ""))

    def runs(start: Callable[[Column], Column]) -> Column:
        count = F.floor(n / RUN).cast("int")
        hashes = F.transform(F.sequence(F.lit(1), count), lambda k: F.lpad(F.hex(F.xxhash64(start(k))), 16, "0"))
        return F.when(count > 0, F.unhex(F.array_join(hashes, ""))).otherwise(F.unhex(F.lit("")))

    def around(parts: Column, i: Column, skip: int) -> Column:
        line, before, after = parts["line"], i - 1, n - i + 1 - skip
        first, last = F.floor(before / RUN).cast("int"), F.floor(after / RUN).cast("int")
        return F.xxhash64(i, F.substring(parts["first"], F.lit(1), 8 * first),
                          F.substring(line, first * width + 1, 8 * before - first * width),
                          F.substring(line, 8 * (i + skip) - 7, 8 * after - last * width),
                          F.substring(parts["last"], F.lit(1), 8 * last))
    parts = bind(line, lambda line: F.struct(
        line.alias("line"), runs(lambda k: F.substring(line, (k - 1) * width + 1, F.lit(width))).alias("first"),
        runs(lambda k: F.substring(line, 8 * n - k * width + 1, F.lit(width))).alias("last")))
    return bind(parts, lambda parts: F.concat(
        F.transform(F.sequence(F.lit(1), n), lambda i: around(parts, i, 1)),
        F.transform(F.sequence(F.lit(1), n + 1), lambda i: around(parts, i, 0))))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two different word lists are one insertion, removal or replacement apart."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    def rest(words: Column, skip: int) -> Column:
        return F.slice(words, at + skip, F.size(words))
    return (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def _near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (at) one edit away from an earlier line; ``lines`` are distinct and have their halves."""
    halves = lines.select("at", F.explode("halves").alias("half"))
    # Grouped sides are stored before they are joined, so that Spark can split the join of a very common half or variant.
    shared = sized(halves.groupBy("half").count().filter("count > 1").select("half"))
    asked = (halves.join(shared, "half").select("at").distinct()
             .groupBy("at.doc").agg(F.collect_set("at.line").alias("asked")))
    # A row gets its line and nothing else of the text.
    held = bind(_text_lines(F.col("text")), lambda lines: F.transform(
        "asked", lambda n: F.struct(n.alias("line"), lines[n].alias("text"))))
    # Repeated rows of a document give its lines twice; one of each is enough.
    lines = stored(docs.join(sized(asked), "doc").select("doc", F.explode(held).alias("held"))
                   .select(F.struct("doc", "held.line").alias("at"), _units(split_words(F.col("held.text"))).alias("words"))
                   .dropDuplicates(["at"]))
    variants = lines.select("at", F.explode(_variants(F.col("words"))).alias("variant"))
    groups = sized(variants.groupBy("variant").agg(F.min("at").alias("witness"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"))
    pairs = variants.join(groups, "variant").filter("at > witness").select("at", "witness").distinct()
    witnesses = lines.select(F.col("at").alias("witness"), F.col("words").alias("earlier"))
    return (pairs.join(lines, "at").join(witnesses, "witness")
            .filter(_one_edit(F.col("words"), F.col("earlier"))).select("at").distinct())


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with a word: its place (at), a digest of its words (same), whether it is judged, and its halves."""
    def line(text: Column, number: Column) -> Column:
        return bind(split_words(text), lambda words: F.struct(
            number.alias("line"), F.size(words).alias("n"), F.unhex(F.md5(F.array_join(words, " "))).alias("same"),
            _long_enough(words).alias("judged"), bind(_units(words), _halves).alias("halves")))
    found = F.filter(F.transform(_text_lines(F.col("text")), line), lambda line: line["n"] > 0)
    return (docs.select("doc", F.explode(found).alias("found"))
            .select(F.struct("doc", "found.line").alias("at"), "found.same", "found.judged", "found.halves"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one; ``docs`` has doc and text.

    Returns per document that has any: doc, gone (the numbers of these lines)
    and whether nothing new is left without them (all_gone): each other line with a
    word stands in an earlier document, too.
    """
    lines = stored(_lines(docs))
    firsts = stored(lines.groupBy("same").agg(F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("n"))
                    .select("same", "first.*", "n"))
    copies = (lines.filter("judged").select("same", "at").join(firsts.filter("n > 1").select("same", F.col("at").alias("first")), "same")
              .filter("at > first").select("at", F.lit(0).alias("near")))
    near = _near_repeats(docs, firsts.select("at", "halves")).withColumn("near", F.lit(1))
    gone = copies.unionByName(near).groupBy("at.doc").agg(F.collect_set("at.line").alias("gone"), F.sum("near").alias("near"))
    # Near repeats are the first of their words, so a document has something new if it has more firsts than these.
    new = firsts.groupBy("at.doc").agg(F.count("*").alias("new"))
    return (gone.join(new, "doc", "left")
            .select("doc", "gone", (F.coalesce("new", F.lit(0)) == F.col("near")).alias("all_gone")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text, any others) each line that an earlier line already said.

    Earlier means a smaller doc_id or a higher place in the same text; lines
    are judged on the input, so a chain of small changes goes but for its
    start. Words are compared, not the white space between them. Returns one
    row per input row: n_lines, n_removed, text (the lines that stay), all_gone
    (whether lines went and all that stay with a word stand in earlier documents,
    too) and row (the input row as a struct). A null text is one empty line. A
    null doc_id comes last. Different texts with the same or no doc_id are
    documents of their own, in a fixed order; equal ones are one document.
    """
    rows = docs.select(row_key().alias("doc"), "text", F.struct("*").alias("row"))
    gone = sized(repeated_lines(rows.select("doc", "text")))
    lines = rows.join(gone, "doc", "left").select("row", "gone", "all_gone", _text_lines(F.col("text")).alias("lines"))
    n = F.size("lines")
    stays = F.array_except(F.sequence(F.lit(0), n - 1), F.coalesce("gone", F.array().cast("array<int>")))
    left = F.array_join(F.transform(stays, lambda i: F.col("lines")[i]), "\n")
    return lines.select(n.cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                        left.alias("text"), F.coalesce("all_gone", F.lit(False)).alias("all_gone"), "row")
