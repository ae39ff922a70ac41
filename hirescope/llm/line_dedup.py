"""Removing lines that repeat an earlier line of the corpus, exactly or nearly, with built-in functions only.

Two lines are within k edits exactly if they share a *variant*: what is left after making k gaps, each of which
deletes one character or none. All lines with the same variant are within k edits of each other, so each is
compared with the earliest of them only, and no group is expanded into pairs.

Variants of all lines would outweigh the corpus. For one edit they are therefore reached from coarse to fine, which
loses no match: such lines also agree after deleting the half, and after deleting the block, that holds the edit.
Long lines take the same steps once more as arrays of words, which finds the lines that are one whole word apart.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import (
    document_key,
    indices,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
)
from hirescope.scale.lookup import lookup_join, salted_join, bloom_filter_join
from hirescope.session import materialize_to_parquet

_WHITESPACE = " \t\x0b\f\r"


@dataclass(frozen=True)
class _EditUnit:
    """What an edit changes: a character of a string, or a word of an array. ``part`` counts from 1."""

    length: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]
    are_within: Callable[[Column, Column], Column]
    max_edits: int
    half_step: int
    min_block: int

    def head(self, line: Column, size: Column) -> Column:
        return self.part(line, F.lit(1), size)

    def tail(self, line: Column, length: Column, size: Column) -> Column:
        return self.part(line, length - size + 1, size)


def deduplicate_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_chars: int = 20,
    min_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated lines from every text, and add ``n_lines``, ``n_exact_repeats`` and ``n_near_repeats``.

    Lines end at ``\\n`` and are ordered by document id, then by position. A line goes if an earlier one, kept or not,
    is equal to it, or if both have ``min_chars`` characters and their Levenshtein distance is ``max_edits`` or less.
    Beyond one edit a line has about ``length ** max_edits`` variants, which suits titles and log lines only.
    Unless ``max_edits`` is 0, a line also goes if it and an earlier one have ``min_words`` words, and are the same
    but for white space and at most one inserted, deleted or replaced word.

    Blank lines always stay and are not counted. A null text stays null, and a text that loses all lines becomes
    empty. Null ids come last, and equal ids are ordered by a digest of their texts. Rows with the same id and text
    are one document, and all get its result. An empty table stays empty. Long lines are compared whole.
    Other columns are kept, except those with the name of a count.
    """
    cleaned = _deduplicate_packed_rows(
        docs, max_edits, min_chars, min_words, id_column, text_column
    )
    counts = {
        name: F.col(name).cast("long")
        for name in ("n_lines", "n_exact_repeats", "n_near_repeats")
    }
    return unpack_row(cleaned, {text_column: F.col("kept_text"), **counts})


def drop_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_chars: int = 20,
    min_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """As ``deduplicate_lines``, but nothing changes besides the text: no counts are added."""
    cleaned = _deduplicate_packed_rows(
        docs, max_edits, min_chars, min_words, id_column, text_column
    )
    return unpack_row(cleaned, {text_column: F.col("kept_text")})


def _deduplicate_packed_rows(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    min_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Each packed row with its ``kept_text`` and its counts of lines."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keyed = pack_row(
        docs,
        document=document_key(id_column, text_column),
        text=text_or_empty(text_column),
    )
    firsts = materialize_to_parquet(
        _find_first_occurrences(keyed, min_chars, min_words)
    )
    verdicts = firsts.select("document", "number", F.lit(False).alias("is_near"))
    if max_edits:
        places = (
            _find_candidate_lines(firsts)
            if max_edits == 1
            else firsts.where(F.size("halves") > 0)
        )
        lines = _lookup_lines(keyed, places)
        spelled = lines.where(F.length("line") >= min_chars)
        characters = _character_edit_unit(max_edits)
        worded = lines.withColumn("line", _split_line_words(F.col("line"))).where(
            F.size("line") >= min_words
        )
        windows = (
            _shared_block_windows(spelled, characters)
            if max_edits == 1
            else _whole_line_windows(spelled)
        )
        near = _find_near_duplicates(windows, characters).union(
            _find_near_duplicates(_shared_block_windows(worded, _words()), _words())
        )
        verdicts = verdicts.unionByName(near.withColumn("is_near", F.lit(True)))

    by_document = verdicts.groupBy("document").agg(
        F.collect_list(F.when(~F.col("is_near"), F.col("number"))).alias("firsts"),
        F.collect_set(F.when(F.col("is_near"), F.col("number"))).alias("near"),
    )
    original = F.col("row")[text_column]
    # A document's key is hot where one row is repeated very often, as is a null id beside a null text.
    judged = salted_join(
        keyed.select("row", "document"),
        by_document,
        ["document"],
        "left",
        null_safe=False,
    )
    judged = judged.withColumn("text", original)
    rebuilt = judged.select(
        "row",
        F.inline(F.array(let(F.split(text_or_empty("text"), "\n"), _rebuild_text))),
    )
    return rebuilt.withColumn(
        "kept_text", F.when(original.isNotNull(), F.col("kept_text"))
    )


def _character_edit_unit(max_edits: int = 1) -> _EditUnit:
    def are_within(one: Column, other: Column) -> Column:
        return F.levenshtein(one, other, max_edits) >= 0

    return _EditUnit(
        F.length, F.substring, are_within, max_edits, half_step=4, min_block=32
    )


def _words() -> _EditUnit:
    def common_start(one: Column, other: Column) -> Column:
        agreeing = F.zip_with(one, other, lambda word, facing: word.eqNullSafe(facing))
        return F.array_position(F.array_append(agreeing, False), False) - 1

    def are_within(one: Column, other: Column) -> Column:
        common = common_start(one, other) + common_start(
            F.reverse(one), F.reverse(other)
        )
        return (
            F.greatest(F.size(one), F.size(other))
            - F.least(common, F.size(one), F.size(other))
            <= 1
        )

    return _EditUnit(F.size, F.slice, are_within, max_edits=1, half_step=2, min_block=8)


def _split_line_words(line: Column) -> Column:
    return F.array_remove(F.split(line, f"[{_WHITESPACE}]"), "")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) == ""


def _hash128(*values: Column | str) -> tuple[Column, Column]:
    """Two independent hashes. Their 128 bits stand in for text, which then need not be shuffled."""
    return F.xxhash64(*values).alias("digest"), F.xxhash64(F.lit(1), *values).alias(
        "check"
    )


def _candidate_pair_lengths(length: Column) -> Column:
    """How long the longer of two lines can be, if they are one edit apart and one of them has this length."""
    return F.array(length, length + 1)


def _hash_halves(line: Column, unit: _EditUnit, min_length: int) -> Column:
    """Hashes of both ends of a line, one of which any line within one edit has too. A short line has none."""

    def half_size(length: Column) -> Column:
        return F.floor(length / (2 * unit.half_step)).cast("int") * unit.half_step

    def hashes(length: Column) -> Column:
        def both_ends(size: Column) -> Column:
            head = unit.head(line, size)
            tail = unit.tail(line, length, size)
            return F.array(
                F.xxhash64(F.lit("head"), head), F.xxhash64(F.lit("tail"), tail)
            )

        sizes = F.array_distinct(
            F.transform(_candidate_pair_lengths(length), half_size)
        )
        return F.when(
            length >= min_length, F.flatten(F.transform(sizes, both_ends))
        ).otherwise(F.array())

    return let(unit.length(line), hashes)


def _find_first_occurrences(
    keyed: DataFrame, min_chars: int, min_words: int
) -> DataFrame:
    """``(document, number, halves)`` for the earliest occurrence of each line; a task sends on one row per line."""
    line = F.col("line")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.where(~_is_blank(line))
    word_halves = let(
        _split_line_words(line), lambda words: _hash_halves(words, _words(), min_words)
    )
    halves = F.concat(
        _hash_halves(line, _character_edit_unit(), min_chars), word_halves
    )
    occurrences = lines.select(
        *_hash128("line"),
        F.struct("document", "number", halves.alias("halves")).alias("at"),
    )
    return (
        occurrences.groupBy("digest", "check")
        .agg(F.min("at").alias("first"))
        .select("first.*")
    )


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is also that of another row."""
    shared = rows.groupBy(key).count().where("count > 1").select(key)
    return lookup_join(rows, shared, [key], "left_semi", null_safe=False)


def _find_candidate_lines(firsts: DataFrame) -> DataFrame:
    return _filter_duplicate_keys(
        firsts.select("document", "number", F.explode("halves").alias("half")), "half"
    )


def _lookup_lines(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """``(place, line)`` once for each ``(document, number)`` of ``places``, however often its row is repeated."""
    wanted = places.groupBy("document").agg(F.collect_set("number").alias("numbers"))

    def pick(lines: Column) -> Column:
        def line_at(number: Column) -> Column:
            return F.struct(
                F.struct("document", number.alias("number")).alias("place"),
                lines[number].alias("line"),
            )

        return F.transform("numbers", line_at)

    holders = bloom_filter_join(
        keyed.select("document", "text"), wanted, ["document"], null_safe=False
    )
    return materialize_to_parquet(
        holders.select(F.inline(let(F.split("text", "\n"), pick))).distinct()
    )


def _whole_line_windows(lines: DataFrame) -> DataFrame:
    return lines.select("place", *_hash128(F.lit("")), F.col("line").alias("window"))


def _shared_block_windows(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """``(place, digest, check, window)`` for each block of a line around which another line has the same text.

    Blocks have about √length units, which keeps the hashing of a very long line far from quadratic.
    """
    longer = F.col("longer")
    size = F.col("size")
    start = F.col("block") * F.col("size")
    line, length = F.col("line"), F.col("length")
    sized = lines.withColumn("length", unit.length(line)).withColumn(
        "longer", F.explode(_candidate_pair_lengths(length))
    )
    sized = sized.withColumn(
        "size", F.greatest(F.lit(unit.min_block), F.sqrt(longer).cast("int"))
    )
    blocks = sized.withColumn(
        "block", F.explode(indices(F.ceil(longer / size).cast("int")))
    )

    after = F.greatest(longer - start - size, F.lit(0))
    around = F.concat(unit.head(line, start), unit.tail(line, length, after))
    window = unit.part(line, start + 1, length - after - start).alias("window")
    return materialize_to_parquet(
        _filter_duplicate_keys(
            blocks.select("place", *_hash128(longer, "block", around), window), "digest"
        )
    )


def _find_near_duplicates(windows: DataFrame, unit: _EditUnit) -> DataFrame:
    """``(document, number)`` of the lines that share a variant with an earlier line, and are verified to be close.

    Equal text before and after two windows adds nothing to their distance, so the windows alone are compared.
    """
    variants = windows.select(
        F.struct("*").alias("line"),
        F.col("digest").alias("key"),
        F.col("window").alias("rest"),
    )
    rest = F.col("rest")
    length = unit.length(F.col("rest"))
    for _ in range(unit.max_edits):
        gaps = variants.withColumn("start", F.explode(F.sequence(F.lit(0), length)))
        gaps = gaps.withColumn(
            "end", F.explode(F.sequence("start", F.least(F.col("start") + 1, length)))
        )
        key = F.xxhash64("key", unit.head(rest, F.col("start")))
        after = unit.part(rest, F.col("end") + 1, length)
        variants = gaps.select("line", key.alias("key"), after.alias("rest"))
    variants = variants.select(F.xxhash64("key", "rest").alias("variant"), "line")

    shared = materialize_to_parquet(_filter_duplicate_keys(variants, "variant"))
    earliest = shared.groupBy("variant").agg(F.min("line").alias("earliest"))
    return (
        lookup_join(shared, earliest, ["variant"], null_safe=False)
        .where(
            "earliest.place < line.place AND earliest.digest = line.digest AND earliest.check = line.check"
        )
        .where(unit.are_within(F.col("line.window"), F.col("earliest.window")))
        .select("line.place.*")
    )


def _rebuild_text(lines: Column) -> Column:
    firsts, near = (F.coalesce(name, F.array()) for name in ("firsts", "near"))

    def with_blanks(blanks: Column) -> Column:
        kept = F.sort_array(F.concat(F.array_except(firsts, near), blanks))
        written = F.size(lines) - F.size(blanks)
        return F.struct(
            F.concat_ws("\n", F.transform(kept, lambda number: lines[number])).alias(
                "kept_text"
            ),
            written.alias("n_lines"),
            (written - F.size(firsts)).alias("n_exact_repeats"),
            F.size(near).alias("n_near_repeats"),
        )

    return let(
        F.filter(indices(F.size(lines)), lambda number: _is_blank(lines[number])),
        with_blanks,
    )
