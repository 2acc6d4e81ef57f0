"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Moderators confirm what is toxic but seldom what is clean. With the share of toxic texts known, the
risk on clean texts is the risk on all texts less that on the toxic share. A flexible model drives
that estimate below zero by memorising its examples, so it is held at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    find_sorted,
    sigmoid,
    make_text_udf,
)
from shelfgap.llm.documents import sample_texts
from shelfgap.llm.words import normalise_texts, split_words
from shelfgap.sources.workspace import materialise

# A term is a word, or the start of a longer word, which carries over to its other forms.
_STEM_BYTES = (4, 6)
# A slice has fewer than 2**20 texts, so the text's number fits above this much of a term's hash.
_TERM_BITS = 43
_SCREEN_CELLS = 2**18
# Uses count half in a text of this many words, since a long text may have a term by chance.
_HALF_WEIGHT_WORDS = 200
# As evidence for a term, one text counts for no more than this many uses.
_MAX_TERM_COUNT = 4
# Every term starts with this many uses that tell nothing, which a coincidence cannot outweigh.
_SMOOTHING_COUNT = 3
_MIN_Z_SCORE = 2.5
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_L1_PENALTY, _L2_PENALTY = 1e-4, 5e-4
_TERM_COUNTS_TYPE = "array<struct<term long, n long>>"


class SparseFeatures(NamedTuple):
    """A sparse matrix of texts by terms."""

    n_texts: int
    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum for each text."""
        return np.bincount(self.text, weights[self.term] * self.value, self.n_texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the sorted hashes of ``terms``. No term makes a text less toxic."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 15_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Learn from the ``confirmed(doc_id)`` toxic documents and from ``documents`` at large.

    ``prior`` is the share of all documents that are toxic. At most ``max_confirmed`` and
    ``max_unlabelled`` texts are used, and the ``max_terms`` terms that are most clearly commoner in
    the confirmed ones. Copies of a text count once. Without examples every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    toxic = sample_texts(documents, confirmed.select("doc_id"), max_confirmed)
    unlabelled = sample_texts(documents, documents.select("doc_id"), max_unlabelled)
    describe = make_text_udf(
        _compute_term_statistics, f"n_words long, uses {_TERM_COUNTS_TYPE}"
    )
    examples = (
        toxic.selectExpr("text", "true AS confirmed")
        .union(unlabelled.selectExpr("text", "false"))
        .distinct()
        .select(
            "confirmed",
            F.xxhash64("text").alias("draw"),
            describe("text").alias("about"),
        )
    )
    examples = materialise(examples, "toxicity-examples")
    terms = _select_discriminative_terms(examples, max_terms)
    return ToxicityModel(
        terms, *fit_nnpu(*_collect_features(examples, terms), len(terms), prior)
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """How likely a whole text is toxic, from 0 to 1.

    A null or empty text gets the lowest score that the model gives. Being a column, it scores
    repeated rows alike, needs no shuffle and clashes with no name.
    """
    screen = np.zeros(_SCREEN_CELLS, bool)
    screen[model.terms[model.weights > 0] % _SCREEN_CELLS] = True

    def score(texts: list[bytes]) -> pa.Array:
        n_words, pairs = _encode_term_pairs(texts)
        text, hashes, n = _count_terms(pairs[screen[pairs & _SCREEN_CELLS - 1]])
        term = find_sorted(model.terms, hashes)
        features = _build_features(
            n_words, *(values[term >= 0] for values in (text, term, n))
        )
        return pa.array(sigmoid(model.intercept + features.times(model.weights)))

    return make_text_udf(score, "double")(text)


def fit_nnpu(
    features: SparseFeatures, confirmed: np.ndarray, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Non-negative weights and an intercept that minimise the non-negative PU risk.

    The loss is the sigmoid loss with a light elastic-net penalty, and the optimiser is projected
    Adam on the whole sample.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    parameters = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    if not n_terms or confirmed.all() or not confirmed.any():
        return parameters[:-1], float(parameters[-1])
    as_toxic = prior * confirmed / confirmed.sum()
    as_clean = ~confirmed / (~confirmed).sum() - as_toxic

    momentum, scale = np.zeros((2, n_terms + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        score = sigmoid(parameters[-1] + features.times(parameters))
        # While the risk on clean texts is estimated below zero, the step only raises it again.
        weight = as_clean - as_toxic if as_clean @ score >= 0 else -as_clean
        slope = weight * score * (1 - score)
        of_terms = np.bincount(
            features.term, slope[features.text] * features.value, n_terms
        )
        penalty = prior * (_L1_PENALTY + _L2_PENALTY * parameters[:-1])
        gradient = np.append(of_terms + penalty, slope.sum())
        momentum += 0.1 * (gradient - momentum)
        scale += 0.01 * (gradient**2 - scale)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _encode_term_pairs(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words per text, and every term as one number: its text's index above its hash."""
    words = split_words(normalise_texts(texts))
    text = words.runs(1)[0] << _TERM_BITS
    pairs = []
    for stem in (0, *_STEM_BYTES):
        hashes = words.hashes(stem or None) >> 64 - _TERM_BITS ^ stem
        pairs.append((text | hashes.view(np.int64))[words.ends - words.starts > stem])
    return words.counts, np.concatenate(pairs)


def _count_terms(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the term and the number of uses of each distinct pair."""
    pairs, n = np.unique(pairs, return_counts=True)
    return pairs >> _TERM_BITS, pairs & 2**_TERM_BITS - 1, n


def _compute_term_statistics(texts: list[bytes]) -> pa.StructArray:
    n_words, pairs = _encode_term_pairs(texts)
    text, *uses = _count_terms(pairs)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    uses = to_list_array(pa.StructArray.from_arrays(uses, ["term", "n"]), bounds)
    return pa.StructArray.from_arrays([n_words, uses], ["n_words", "uses"])


def _build_features(
    n_words: np.ndarray, text: np.ndarray, term: np.ndarray, n: np.ndarray
) -> SparseFeatures:
    """Further uses of a term in one text count less than the first."""
    return SparseFeatures(
        len(n_words), text, term, np.sqrt(_normalise_by_length(n, n_words[text]))
    )


def _normalise_by_length(n_uses, n_words):
    """Uses weighed by the length of their text; for arrays or columns."""
    return n_uses / (1 + n_words / _HALF_WEIGHT_WORDS)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """The terms that the confirmed texts most surely use more often than the unlabelled ones.

    Uses are counted, not texts. A language with a handful of confirmed texts then yields the stems
    that they keep using, and not the many rare words that two long ones happen to share.
    """
    (share,) = examples.selectExpr("avg(int(confirmed))").first()
    if share in (None, 0, 1):
        return np.empty(0, np.int64)
    # Decimals add up exactly, so the choice does not depend on the order in which tasks finish.
    uses = F.least(
        _normalise_by_length(F.col("n"), F.col("n_words")), F.lit(_MAX_TERM_COUNT)
    ).cast("decimal(7,6)")
    in_all = F.sum(uses).cast("double")
    in_confirmed = F.sum(F.when(F.col("confirmed"), uses)).cast("double")
    deviation = F.sqrt((in_all + _SMOOTHING_COUNT) * share * (1 - share))
    z_score = (in_confirmed - in_all * share) / deviation
    best = (
        examples.selectExpr("confirmed", "about.n_words", "inline(about.uses)")
        .groupBy("term")
        .agg(F.when(F.count_if("confirmed") > 1, z_score).alias("z"))
        .filter(F.col("z") > _MIN_Z_SCORE)
        .orderBy(F.desc("z"), "term")
        .limit(max_terms)
    )
    return np.sort(best.toArrow()["term"].to_numpy())


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseFeatures, np.ndarray]:
    """The examples reduced to the chosen terms, in a fixed order, and which are confirmed."""

    def keep_chosen(lists: pa.Array) -> pa.Array:
        hashes, n = lists.flatten().flatten()
        term = find_sorted(terms, hashes.to_numpy())
        bounds = sizes_to_bounds(term >= 0)[
            sizes_to_bounds(pc.list_value_length(lists).to_numpy())
        ]
        numbered = pa.StructArray.from_arrays([term, n], ["term", "n"])
        return to_list_array(numbered.filter(term >= 0), bounds)

    uses = F.arrow_udf(keep_chosen, _TERM_COUNTS_TYPE)("about.uses").alias("uses")
    table = examples.select("confirmed", "draw", "about.n_words", uses).toArrow()
    table = table.sort_by([("draw", "ascending"), ("confirmed", "ascending")])
    lists = table["uses"].combine_chunks()
    columns = [
        table["n_words"],
        pc.list_parent_indices(lists),
        *lists.flatten().flatten(),
    ]
    return (
        _build_features(*(column.to_numpy() for column in columns)),
        table["confirmed"].to_numpy(),
    )
