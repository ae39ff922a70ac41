"""Detect benchmark items in training documents using BM25 retrieval (block-max WAND) and n-gram overlap verification.

Items are indexed in parts no longer than a passage. Each document passage is a query that retrieves every part for
which it reaches a minimum fraction of the part's BM25 self-score. Any part fits within two adjacent passages, so a
threshold of 0.5 or less always retrieves an item that a document quotes in full.

A short quote from a long item scores below that threshold. Each item therefore has an extra index entry whose terms
are its *phrases*: all sequences of ``quote_words`` consecutive words. A single matching phrase retrieves the item.

An edited quote can evade both lookups, because the changed word may account for much of the score. Each verified
*span* (an item, its question or its answer) therefore also has an entry of its n-grams. These are queried with the
whole document, and a span is retrieved if the shared n-grams could cover enough of it. As a result, retrieval has no
false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hirescope.llm.batches import (
    build_binary_array,
    get_buffers,
    slice_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    split_words,
)
from hirescope.llm.block_max_wand import BlockMaxIndex
from hirescope.llm.columns import (
    document_key,
    indices,
    quoted_col,
    pack_row,
    text_or_empty,
    unpack_row,
)
from hirescope.scale.lookup import lookup_join, bloom_filter_join
from hirescope.session import materialize_to_parquet

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_QUERY_SLICE_BYTES = 1024**2
# Odd multiplier with well-mixed bits, used for the polynomial hash of a phrase.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_METRIC_FIELDS = ("bm25", "question_overlap", "answer_overlap", "overlap")
_WORD_COUNT_FIELDS = ("question_words", "answer_words", "quoted_words")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    passage_words: int = 32,
    min_bm25_share: float = 0.5,
    ngram_words: int = 4,
    min_overlap: float = 0.5,
    min_part_overlap: float = 0.8,
    min_part_words: int = 13,
    quote_words: int = 13,
    words_per_index: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``matches`` array and a ``contaminated`` flag, given ``items`` of ``(item_id, question, answer)``.

    Comparison ignores case and punctuation. An item's *overlap* is the fraction of its words covered by n-grams of
    length ``ngram_words`` that also occur in the document; shorter items must occur in full. An item matches if its
    overlap reaches ``min_overlap``, or if a question or answer of at least ``min_part_words`` words reaches
    ``min_part_overlap``. An item of any length also matches if the document contains ``quote_words`` of its words
    consecutively. ``matches`` is a sorted array of ``(item_id, bm25, question_overlap, answer_overlap, overlap)``.
    ``bm25`` is the highest normalized score of any passage against any indexed part, or 0 if the item was retrieved
    only by phrases or n-grams.

    Each broadcast index holds about ``words_per_index`` words, at a few hundred bytes per word. Larger benchmarks are
    sharded across several indexes, each requiring its own scan; sharding does not affect scores. Null texts, questions
    and answers are treated as empty and never match. Duplicate rows each get a result, and items are deduplicated.
    With no items, no document is flagged, and empty input gives empty output. Texts and items are never truncated.
    Other columns are preserved unless they share a name with an output column.
    """
    if (
        passage_words < 2
        or passage_words % 2
        or min(ngram_words, quote_words) < 1
        or min_bm25_share <= 0
    ):
        raise ValueError(
            "passage_words must be even, and it, ngram_words, quote_words and min_bm25_share positive"
        )
    keyed = pack_row(docs, document=document_key(id_column, text_column))
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        text_or_empty(text_column).alias("text"),
    )
    tokenized = materialize_to_parquet(_tokenize_items(items))
    postings = materialize_to_parquet(_build_postings(tokenized, passage_words))
    shard_count = -(
        -(tokenized.agg(F.sum(F.size("words"))).first()[0] or 0) // words_per_index
    )

    numeric_fields = [
        StructField(name, DoubleType())
        for name in (*_METRIC_FIELDS, *_WORD_COUNT_FIELDS)
    ]
    schema = StructType(
        [texts.schema["document"], tokenized.schema["item_id"], *numeric_fields]
    )
    candidate_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    build_spans = partial(
        _build_match_spans, min_overlap, min_part_overlap, min_part_words
    )
    for shard_id in range(shard_count):
        in_shard = F.pmod("item", F.lit(shard_count)) == shard_id
        if shard_items := tokenized.where(in_shard).toArrow():
            shard_postings = postings.where(in_shard).toArrow()
            index = _ItemIndex(
                shard_items,
                shard_postings,
                build_spans,
                quote_words,
                ngram_words,
                min_bm25_share,
            )
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            search = partial(
                _search_batches,
                broadcast_index,
                passage_words,
                min_bm25_share,
                ngram_words,
            )
            candidate_dfs.append(texts.mapInArrow(search, schema))

    def is_leaked(part: str) -> Column:
        return (F.col(f"{part}_words") >= min_part_words) & (
            F.col(f"{part}_overlap") >= min_part_overlap
        )

    verified = reduce(DataFrame.union, candidate_dfs).where(
        (F.col("overlap") >= min_overlap)
        | is_leaked("question")
        | is_leaked("answer")
        | (F.col("quoted_words") > 0)
    )
    doc_matches = verified.groupBy("document").agg(
        F.collect_set(F.struct("item_id", *_METRIC_FIELDS)).alias("matches")
    )
    joined = bloom_filter_join(
        keyed, doc_matches, ["document"], "left", null_safe=False
    )
    matches = F.coalesce(F.sort_array("matches"), F.array())
    return unpack_row(
        joined, {"matches": matches, "contaminated": F.col("matches").isNotNull()}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **options: float | str
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the given ``options``, leaving the rest unchanged."""
    id_column = options.pop("id_column", "doc_id")
    text_column = options.pop("text_column", "text")
    packed = pack_row(docs, doc_id=quoted_col(id_column), text=quoted_col(text_column))
    return unpack_row(
        find_contamination(packed, items, **options).where(~F.col("contaminated"))
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` into a flat array of lowercase alphanumeric words, and return it with per-text word counts."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    content, offsets = get_buffers(lowered)
    normalized = np.frombuffer(
        content.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return split_words(build_binary_array(normalized, offsets).view(pa.string()))


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return ``(item, item_id, question_words, words)`` for each distinct item with at least one word."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words, lengths = _words(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), words
        )

    tokenized = items.select(
        "item_id",
        *(tokenize(text_or_empty(part)).alias(part) for part in ("question", "answer")),
    )
    combined = tokenized.selectExpr(
        "item_id",
        "size(question) AS question_words",
        "concat(question, answer) AS words",
    )
    return (
        combined.distinct()
        .where(F.size("words") > 0)
        .select(F.xxhash64(*combined.columns).alias("item"), "*")
    )


def _build_postings(tokenized: DataFrame, max_part_words: int) -> DataFrame:
    """Build ``(item, part, term, impact)`` postings, with BM25 term weights normalized by each part's self-score."""
    length = F.size("words").cast("long")
    part = F.col("part")
    part_count = F.col("part_count")
    start = F.floor(part * length / part_count)
    end = F.floor((part + 1) * length / part_count)
    parts = tokenized.withColumn(
        "part_count", F.ceil(length / max_part_words).cast("int")
    )
    parts = parts.withColumn("part", F.explode(indices(part_count)))
    part_words = F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
    parts = parts.select("item", "part", part_words.alias("words"))
    total_parts, mean_length = parts.agg(F.count("*"), F.avg(length)).first()

    terms = parts.withColumn("term", F.explode(F.array_distinct("words")))
    term_freq = F.size(F.filter("words", lambda word: word == F.col("term")))
    saturated_tf = (
        term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * length / F.lit(mean_length or 1.0)))
    )
    terms = terms.select("item", "part", "term", saturated_tf.alias("saturated"))
    doc_freq = F.count("*")
    idf = terms.groupBy("term").agg(
        F.log1p((total_parts - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    weight = F.col("saturated") * F.col("rarity")
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "part"))
    terms_with_idf = lookup_join(terms, idf, ["term"], null_safe=False)
    return terms_with_idf.select("item", "part", "term", impact.alias("impact"))


def _build_match_spans(
    min_overlap: float,
    min_part_overlap: float,
    min_part_words: int,
    lengths: np.ndarray,
    asked: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the item index, start, length and minimum number of covered words for each span to verify.

    Spans are whole items, plus questions and answers of at least ``min_part_words`` words. ``lengths`` and ``asked``
    hold each item's total word count and question word count.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    sizes = np.concatenate([lengths, asked, lengths - asked])
    span_types, items = np.divmod(np.arange(len(sizes)), len(lengths))
    min_covered = np.maximum(
        np.floor(sizes * np.where(span_types == 0, min_overlap, min_part_overlap)), 1
    )
    is_eligible = (span_types == 0) | (sizes >= min_part_words)
    return tuple(
        values[is_eligible]
        for values in (items, np.r_[starts, starts, starts + asked], sizes, min_covered)
    )


class _ItemIndex:
    """Inverted index over one shard of benchmark items.

    Term IDs and entry IDs are each assigned in consecutive ranges: words first, then phrases, then n-grams.
    """

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        span_fn: Callable,
        quote_words: int,
        ngram_words: int,
        threshold: float,
    ):
        items = items.sort_by("item")
        postings = postings.sort_by([("item", "ascending"), ("part", "ascending")])
        encoded = postings["term"].combine_chunks().dictionary_encode()
        self.terms = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()

        lengths = pc.list_value_length(items["words"]).to_numpy()
        self._question_words = items["question_words"].to_numpy()
        self._quote_words = quote_words
        self._words = pc.index_in(
            pc.list_flatten(items["words"]), self.terms
        ).to_numpy()
        self._offsets = lengths_to_offsets(lengths)

        posting_items = postings["item"].to_numpy()
        part_starts = find_run_starts(posting_items, postings["part"].to_numpy())
        part_to_item = np.searchsorted(
            items["item"].to_numpy(), posting_items[part_starts]
        )
        span_to_item, starts, sizes, min_covered = span_fn(
            lengths, self._question_words
        )
        self.part_count = len(part_starts)
        self.item_of_entry = np.r_[part_to_item, np.arange(len(items)), span_to_item]

        positions, hashes = _hash_phrases(self._words, lengths, quote_words)
        self._phrase_hashes, phrases = np.unique(hashes, return_inverse=True)
        phrases, phrase_items = np.divmod(
            np.unique(
                phrases * len(items) + lengths_to_segment_ids(lengths)[positions]
            ),
            len(items),
        )

        positions, hashes = _hash_phrases(
            self._words[concat_ranges(starts, sizes)], sizes, ngram_words
        )
        self._ngram_hashes, ngrams = np.unique(hashes, return_inverse=True)
        self._ngram_words, self._first_ngram = ngram_words, len(self.terms) + len(
            self._phrase_hashes
        )
        pairs, counts = np.unique(
            ngrams * len(sizes) + lengths_to_segment_ids(sizes)[positions],
            return_counts=True,
        )
        ngrams, span_ids = np.divmod(pairs, len(sizes))
        # Each occurrence covers at most ngram_words words. The 0.5 margin keeps rounding errors from dropping a span.
        coverage = threshold * ngram_words * counts / (min_covered[span_ids] - 0.5)

        part_ids = lengths_to_segment_ids(np.diff(part_starts, append=len(postings)))
        self.entries = BlockMaxIndex(
            np.r_[
                encoded.indices.to_numpy(),
                len(self.terms) + phrases,
                self._first_ngram + ngrams,
            ],
            np.r_[
                part_ids,
                self.part_count + phrase_items,
                self.part_count + len(items) + span_ids,
            ],
            np.r_[
                postings["impact"].to_numpy(),
                np.full(len(phrases), threshold),
                coverage,
            ],
        )

    def query_terms(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and term ID of each indexed word or phrase. Out-of-vocabulary ``words`` are negative."""
        positions, hashes = _hash_phrases(words, lengths, self._quote_words)
        phrases = np.searchsorted(self._phrase_hashes, hashes)
        is_known = phrases < np.searchsorted(self._phrase_hashes, hashes, "right")
        indexed = np.flatnonzero(words >= 0)
        return np.append(indexed, positions[is_known]), np.append(
            words[indexed], len(self.terms) + phrases[is_known]
        )

    def query_ngrams(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``(text, term)`` pairs for the indexed n-grams found in the texts."""
        positions, hashes = _hash_phrases(words, lengths, self._ngram_words)
        ngrams = (
            pc.index_in(pa.array(hashes), pa.array(self._ngram_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        pairs = np.unique(
            lengths_to_segment_ids(lengths)[positions[ngrams >= 0]].astype(np.int64)
            << 32
            | ngrams[ngrams >= 0]
        )
        return pairs >> 32, self._first_ngram + (pairs & (2**32 - 1))

    def overlaps(
        self, item: int, document: np.ndarray, ngram_words: int
    ) -> tuple[float, ...]:
        """Return the question, answer and whole-item overlap ratios, followed by the ``_WORD_COUNT_FIELDS`` values."""
        words = self._words[self._offsets[item] : self._offsets[item + 1]]
        question_len = int(self._question_words[item])
        covered = _ngram_overlap_mask(words, document, min(ngram_words, len(words)))
        ratios = (
            mask.sum() / max(len(mask), 1)
            for mask in (covered[:question_len], covered[question_len:], covered)
        )
        return (
            *ratios,
            question_len,
            len(words) - question_len,
            _ngram_overlap_mask(words, document, self._quote_words).sum(),
        )


def _hash_phrases(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each window of ``width`` in-vocabulary words within a single text.

    Hash collisions are harmless: they only produce extra candidates.
    """
    oov_cumsum = lengths_to_offsets(words < 0)
    text_ids = lengths_to_segment_ids(lengths)
    starts = np.flatnonzero(oov_cumsum[width:] == oov_cumsum[:-width])
    starts = starts[text_ids[starts] == text_ids[starts + width - 1]]
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = (hashes + words[starts + shift].astype(np.uint64)) * _HASH_MULTIPLIER
    return starts, hashes


def _ngram_overlap_mask(
    words: np.ndarray, document: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the ``words`` covered by an n-gram of length ``width`` that also occurs in ``document``."""
    covered = np.zeros(len(words), bool)
    if min(len(words), len(document)) >= width:
        windows = np.lib.stride_tricks.sliding_window_view(document, width)
        is_candidate = (
            np.convolve(np.isin(document, words), np.ones(width, int), "valid") == width
        )
        doc_ngrams = set(map(tuple, windows[is_candidate].tolist()))
        word_list = words.tolist()
        for start in range(len(words) - width + 1):
            if tuple(word_list[start : start + width]) in doc_ngrams:
                covered[start : start + width] = True
    return covered


def _search_batches(
    shared: Broadcast,
    passage_words: int,
    threshold: float,
    ngram_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for batch in slice_batches(batches, "text", _QUERY_SLICE_BYTES):
        words, lengths = _words(batch["text"])
        terms, offsets = pc.index_in(words, index.terms).fill_null(
            -1
        ).to_numpy(), lengths_to_offsets(lengths)
        positions, query_terms = index.query_terms(terms, lengths)
        passages, passage_terms, passage_to_row = _split_passages(
            positions, query_terms, lengths, passage_words // 2
        )
        text_ids, ngrams = index.query_ngrams(terms, lengths)
        queries = np.r_[passages, len(passage_to_row) + text_ids]
        query_to_row = np.r_[passage_to_row, : len(lengths)]
        hits, entries, scores = index.entries.search(
            queries, np.r_[passage_terms, ngrams], threshold
        )
        if not len(hits):
            continue
        rows, items = query_to_row[hits], index.item_of_entry[entries]
        scores = np.where(entries < index.part_count, scores, 0.0)
        order = np.lexsort([-scores, items, rows])
        best = order[find_run_starts(rows[order], items[order])]
        metrics = [
            (
                min(score, 1.0),
                *index.overlaps(
                    item, terms[offsets[row] : offsets[row + 1]], ngram_words
                ),
            )
            for row, item, score in zip(rows[best], items[best], scores[best])
        ]
        columns = [
            batch["document"].take(rows[best]),
            index.item_ids.take(items[best]),
            *np.array(metrics).T,
        ]
        yield pa.record_batch(
            columns, ["document", "item_id", *_METRIC_FIELDS, *_WORD_COUNT_FIELDS]
        )


def _split_passages(
    positions: np.ndarray, terms: np.ndarray, lengths: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    """Return distinct ``(passage, term)`` pairs for passages with 50% overlap, and the text index of each passage."""
    passage_counts = -(-lengths // stride) + 1
    text_ids = lengths_to_segment_ids(lengths)[positions]
    first_passage = (
        lengths_to_offsets(passage_counts)[text_ids]
        + (positions - lengths_to_offsets(lengths)[text_ids]) // stride
    )
    pairs = first_passage << 32 | terms
    pairs = np.sort(np.concatenate([pairs, pairs + (1 << 32)]))
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & (2**32 - 1), lengths_to_segment_ids(passage_counts)
