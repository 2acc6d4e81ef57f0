"""An interpretable rule-based quality classifier over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import words as kinds
from shelfgap.llm.arrays import distinct, sum_segments, flag_run_starts, make_text_udf
from shelfgap.llm.documents import sample_texts
from shelfgap.llm.rules import RuleEnsemble, fit_rule_ensemble
from shelfgap.llm.words import hash_ngrams, split_characters, split_words

STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_phrase_share",
)

_PHRASE_WORDS = 5
# A batch has fewer than 2**20 texts, so a text index and this many hash bits pack into 64 bits.
_HASH_BITS = 44


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for text in any script; all 0 for null or empty text."""
    return make_text_udf(
        _compute_batch_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels(doc_id, quality)`` using at most ``max_examples`` examples.

    Labels other than 0 and 1 are ignored, as are texts without words. Duplicate labels count once,
    and conflicting labels are both kept. With no labels, the model predicts 0.5 for every text.
    """
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    examples = (
        sample_texts(documents, valid_labels, max_examples)
        .select(
            "doc_id", "quality", compute_text_statistics("text").alias("statistics")
        )
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    has_words = examples["n_words"].to_numpy() > 0
    statistics = {name: examples[name].to_numpy()[has_words] for name in STATISTICS}
    return fit_rule_ensemble(statistics, examples["quality"].to_numpy()[has_words])


def quality_score(model: RuleEnsemble, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, or 0 if it is null or has no words.

    As a column expression, it scores duplicate rows identically, needs no shuffle and cannot
    collide with existing column names.
    """
    statistics = compute_text_statistics(text)
    return F.when(statistics["n_words"] > 0, model.probability(statistics)).otherwise(
        0.0
    )


def _compute_batch_statistics(texts: list[bytes]) -> pa.StructArray:
    words = split_words(texts)
    characters = split_characters(texts)
    hashes, n_words = words.hashes(), words.counts

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, characters.bounds)

    def count_distinct_ngrams(n: int) -> np.ndarray:
        text_indices, starts = words.runs(n)
        ngram_hashes = hash_ngrams(hashes, n)[starts] >> 64 - _HASH_BITS
        ngram_text_indices = (
            distinct(text_indices.astype(np.uint64) << _HASH_BITS | ngram_hashes)
            >> _HASH_BITS
        )
        return np.bincount(ngram_text_indices.view(np.int64), minlength=len(texts))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_non_space = count_chars(characters.kinds != kinds.SPACE)
    n_letters = count_chars(characters.kinds <= kinds.MARK)
    n_phrases = np.maximum(n_words - _PHRASE_WORDS + 1, 0)
    repeats_previous = ~flag_run_starts(hashes, words.runs(1)[0])
    values = {
        "n_words": n_words.astype(float),
        "word_length": ratio(n_non_space, n_words),
        "words_per_line": ratio(n_words, count_chars(characters.codes == ord("\n"))),
        "letter_share": ratio(n_letters, n_non_space),
        "capital_share": ratio(
            count_chars(characters.kinds == kinds.CAPITAL), n_letters
        ),
        "digit_share": ratio(count_chars(characters.kinds == kinds.DIGIT), n_non_space),
        "symbol_share": ratio(
            count_chars(characters.kinds == kinds.SYMBOL), n_non_space
        ),
        "punctuation_share": ratio(
            count_chars(characters.kinds == kinds.PUNCTUATION), n_non_space
        ),
        "short_word_share": ratio(
            sum_segments(words.ends - words.starts < 4, words.bounds), n_words
        ),
        "distinct_word_share": ratio(count_distinct_ngrams(1), n_words),
        "stutter_share": ratio(sum_segments(repeats_previous, words.bounds), n_words),
        "repeated_phrase_share": ratio(
            n_phrases - count_distinct_ngrams(_PHRASE_WORDS), n_phrases
        ),
    }
    return pa.StructArray.from_arrays([values[name] for name in STATISTICS], STATISTICS)
