"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored side by side, so one lookup returns a bit mask of all languages that
contain an n-gram. The predicted language has the highest hit rate, corrected for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.columns import require_columns
from shelfgap.llm.arrays import (
    to_utf8_bytes,
    sum_segments,
    mix64,
    rebatch_by_text_size,
    make_text_udf,
)
from shelfgap.llm.words import CAPITAL, normalise_texts, hash_ngrams, split_characters
from shelfgap.session import register_pickle_by_value
from shelfgap.sources.workspace import materialise

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
MAX_LANGUAGES = 256

# Bit offset of each Bloom filter hash within the 64-bit hash of an n-gram.
_HASH_SHIFTS = (0, 21, 42)
_MAX_COUNTS_IN_MEMORY = 1_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``l`` (least significant first) of row ``s`` in ``masks`` is slot ``s`` of language ``l``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    documents: DataFrame,
    slot_bits: int = 20,
    min_rate: float = 2e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Count the n-grams in ``documents(text, lang)`` and build one Bloom filter per language.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_rate``, which bounds the fill ratio, and at least ``min_ratio`` times that in any other
    language, which excludes quotations and mislabelled text. Rows without a language or letters
    contribute nothing, and duplicate rows are counted each time. Each filter has ``2 ** slot_bits``
    slots, at most 2 ** 21.
    """
    require_columns(documents, ["text", "lang"], "documents")
    if not 6 <= slot_bits <= 21:
        raise ValueError("slot_bits must be from 6 to 21")
    register_pickle_by_value()
    counts = (
        documents.selectExpr("string(lang) AS lang", "text")
        .filter("lang IS NOT NULL")
        .mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialise(counts, "gram-counts")
    totals = dict(
        counts.groupBy("lang").sum("n").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language column?"
        )

    bitmaps = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
    if totals:
        bitmap_rows = _build_filter_bitmaps(
            counts, totals, slot_bits, min_rate, min_ratio
        ).toArrow()
        bitmaps[bitmap_rows["language"].to_numpy(), bitmap_rows["word"].to_numpy()] = (
            bitmap_rows["bits"]
        )
    masks = np.zeros((2**slot_bits, -(-len(totals) // 8)), np.uint8)
    for index, bitmap in enumerate(bitmaps.view(np.uint8)):
        masks[:, index // 8] |= np.unpackbits(bitmap, bitorder="little") << index % 8
    fill_ratios = np.bitwise_count(bitmaps.view(np.uint8)).sum(axis=1) / 2**slot_bits
    return LanguageFilters(list(totals), masks, fill_ratios ** len(_HASH_SHIFTS))


def identify_language(
    spark: SparkSession, filters: LanguageFilters, text: Column | str = "text"
) -> Column:
    """Return a struct column with the predicted ``lang`` of a full text and a ``score`` in [0, 1].

    The score estimates the fraction of the text's n-grams that are characteristic of that language.
    Ties go to the first language by name. The result is ``und`` with score 0 if the text is null or
    has no letters, or if no languages were fitted. As a column expression, it gives duplicate rows
    the same result, needs no shuffle and cannot conflict with existing column names.
    """
    broadcast_filters = spark.sparkContext.broadcast(vars(filters))

    def predict(texts: list[bytes]) -> pa.StructArray:
        return _predict_languages(texts, LanguageFilters(**broadcast_filters.value))

    return make_text_udf(predict, "lang string, score double")(text)


@dataclass(frozen=True)
class _Vocabulary:
    """Dictionary-encoded words of a batch of texts, so n-grams are computed once per distinct word.

    ``codes`` holds the dictionary index of each word occurrence, with per-text offsets in
    ``text_bounds``. ``characters`` holds the distinct words, each padded with a space on both
    sides, with per-word offsets in ``word_bounds``.
    """

    codes: np.ndarray
    text_bounds: np.ndarray
    characters: np.ndarray
    word_bounds: np.ndarray
    n_letters: np.ndarray

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and n-gram hashes for each length, skipping space-only n-grams."""
        word_ids = np.repeat(np.arange(len(self.n_letters)), np.diff(self.word_bounds))
        hashes = mix64(self.characters)
        is_non_space = self.characters != ord(" ")
        for length in NGRAM_LENGTHS:
            ngrams = hash_ngrams(hashes, length)
            first = slice(len(ngrams))
            last = slice(length - 1, None)
            is_valid = word_ids[first] == word_ids[last]
            if length <= 2:
                is_valid &= is_non_space[first] | is_non_space[last]
            yield word_ids[first][is_valid], ngrams[is_valid].view(np.int64)


def _build_vocabulary(texts: list[bytes]) -> _Vocabulary:
    normalised = pa.array(
        [text.strip() for text in normalise_texts(texts, keep_digits=False)],
        pa.string(),
    )
    words = pc.ascii_split_whitespace(normalised)
    encoded = words.flatten().dictionary_encode()
    padded = pc.binary_join_element_wise(" ", encoded.dictionary, " ", "")
    characters = split_characters([b"".join(padded.view(pa.binary()).to_numpy(False))])
    word_bounds = np.append(0, np.cumsum(pc.utf8_length(padded)))
    n_letters = sum_segments(characters.kinds[:-1] <= CAPITAL, word_bounds)
    codes = encoded.indices.to_numpy()
    text_bounds = words.offsets.to_numpy()
    return _Vocabulary(
        codes, text_bounds, characters.codes[:-1], word_bounds, n_letters
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer = []
    for batch in rebatch_by_text_size(batch.sort_by("lang") for batch in batches):
        for lang in batch["lang"].unique():
            vocabulary = _build_vocabulary(
                to_utf8_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)))
            )
            word_counts = np.bincount(vocabulary.codes)
            for word_ids, ngrams in vocabulary.grams():
                lang_column = pa.repeat(lang, len(word_ids))
                buffer.append(
                    pa.table(
                        {
                            "lang": lang_column,
                            "gram": ngrams,
                            "n": word_counts[word_ids],
                        }
                    )
                )
        if sum(map(len, buffer)) > _MAX_COUNTS_IN_MEMORY:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _MAX_COUNTS_IN_MEMORY:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _build_filter_bitmaps(
    counts: DataFrame,
    totals: dict[str, int],
    slot_bits: int,
    min_rate: float,
    min_ratio: float,
) -> DataFrame:
    """Build the filters as 64-bit words, with at most ``2 ** slot_bits / 64`` rows per language."""
    language_index = (
        F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
    )
    rate = F.col("n") / F.get(
        F.lit([float(total) for total in totals.values()]), language_index
    )
    slots_sql = ", ".join(
        f"shiftright(gram, {shift}) & {2**slot_bits - 1}" for shift in _HASH_SHIFTS
    )
    return (
        counts.select(language_index.alias("language"), "gram", rate.alias("rate"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_ratio * F.col("highest"))
        .selectExpr("language", f"explode(array({slots_sql})) AS slot")
        .groupBy("language", F.expr("slot DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )


def _predict_languages(texts: list[bytes], filters: LanguageFilters) -> pa.StructArray:
    vocabulary = _build_vocabulary(texts)
    n_words = len(vocabulary.n_letters)
    n_languages = len(filters.languages)
    hits = np.zeros((n_languages, n_words), np.int64)
    ngram_counts = np.zeros(n_words, np.int64)
    for word_ids, ngrams in vocabulary.grams():
        slots = (ngrams >> shift & len(filters.masks) - 1 for shift in _HASH_SHIFTS)
        masks = np.bitwise_and.reduce(
            [filters.masks.take(slot, axis=0) for slot in slots]
        )
        ngram_counts += np.bincount(word_ids, minlength=n_words)
        for index in range(n_languages):
            has_ngram = (masks[:, index // 8] >> index % 8 & 1).view(bool)
            hits[index] += np.bincount(word_ids[has_ngram], minlength=n_words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_segments(word_values.take(vocabulary.codes), vocabulary.text_bounds)

    total_ngrams = np.maximum(sum_per_text(ngram_counts), 1)
    hit_rates = [
        (sum_per_text(language_hits) / total_ngrams - fp_rate) / max(1 - fp_rate, 1e-9)
        for language_hits, fp_rate in zip(hits, filters.false_positive_rates)
    ]
    # Row 0 represents "und" and is selected only if the text has no letters or no languages exist.
    hit_rates = np.stack(
        [np.where(sum_per_text(vocabulary.n_letters) > 0, -np.inf, np.inf), *hit_rates]
    )
    best_indices = hit_rates.argmax(axis=0)
    scores = np.where(best_indices > 0, hit_rates.max(axis=0).clip(0, 1), 0)
    languages = pa.array([UNDETERMINED, *filters.languages]).take(best_indices)
    return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])
