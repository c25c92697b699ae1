"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions (LFs) vote on every document. Expectation-maximisation
estimates the accuracy of each LF from their agreement, which turns the votes into a posterior
probability that the document is good. Those posteriors are the soft labels for a linear classifier
over hashed features, which produces the final score.

For text with few spaces, "words" are the character n-grams produced by ``unspaced``.
"""

from collections.abc import Sequence
from enum import IntFlag, auto
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.batches import (
    TokenizedTexts,
    chunk_ranges,
    to_list_array,
    map_chunks,
    offsets_to_row_indices,
    splitmix64,
)
from threadlake.llm.tables import bottom_k_sample, text_or_empty
from threadlake.llm.unspaced import CONTINUATION_MARKER, split_units
from threadlake.sources.scratch import Workspace

_NUM_HASHED_FEATURES = 2**16
# Added to the word count when normalising features, so that short documents give weak evidence.
_SMOOTHING_WORDS = 20
_SEGMENT_WORDS = 100
_SHARD_ROWS = 1000
_DESCENT_STEPS = 20_000
_FIRST_STEP_SIZE = 8.0
# n LFs give up to 3 ** n vote patterns, and one count per pattern is collected to the driver.
_MAX_LABELLING_FUNCTIONS = 12

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it was for on with as are be this by at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en que est pour qui dans par sur au avec
    el y los se del las por con no una su para es al lo como""".split()


class WordTrait(IntFlag):
    """Bit flags for the properties of a word, derived from its spelling or the preceding words."""

    SYMBOLS = auto()
    NO_LETTER = auto()
    PILED_MARKS = auto()
    SHOUTED = auto()
    ODD_SPELLING = auto()
    ENDS_SENTENCE = auto()
    STOP_WORD = auto()
    STUTTER = auto()
    SEEN_NEARBY = auto()
    ENDS_SEEN_PHRASE = auto()
    NO_WORD = auto()


# The hashed features, plus one feature for each combination of traits.
NUM_FEATURES = _NUM_HASHED_FEATURES + int(WordTrait.NO_WORD) + 1
# These kinds of junk may be too rare in a corpus to learn from, so their weights start negative.
_TRAIT_PRIORS = {
    WordTrait.NO_WORD: -12.0,
    WordTrait.SEEN_NEARBY | WordTrait.ENDS_SEEN_PHRASE: -8.0,
}

_TRAIT_PATTERNS = {
    WordTrait.SYMBOLS: r"[#$%&*|~^=<>{}\\_•]",
    WordTrait.NO_LETTER: r"^\PL*$",
    WordTrait.PILED_MARKS: r"[\pP\pS]{3}|[!?]{2}",
    WordTrait.SHOUTED: r"\p{Lu}{2}",
    WordTrait.ODD_SPELLING: r"""[^\pL\pM\pN.,;:!?'"’“”()。，、；：！？（）《》「」-]|[!?]{2}|\pL\p{Lu}""",
    WordTrait.ENDS_SENTENCE: r"""[.!?。！？]["')”」]?$""",
    # The most common function characters in Chinese and Japanese.
    WordTrait.STOP_WORD: "[的了是在和有不我也就都而与與这這のはをにがでと]",
    WordTrait.NO_WORD: f"^{CONTINUATION_MARKER}",
}


class LabellingFunction(NamedTuple):
    """Votes on the fraction of words that have a trait, abstaining between its two thresholds."""

    trait: WordTrait
    good_at: float
    junk_at: float
    min_words: int = 10

    def votes(self, fractions: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return 1 (good), -1 (junk) or 0 (abstain) for each document."""
        scaled = (fractions - self.good_at) / (self.junk_at - self.good_at)
        return ((scaled <= 0).astype(np.int8) - (scaled >= 1)) * (
            word_counts >= self.min_words
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(WordTrait.SYMBOLS, good_at=0.05, junk_at=0.2),
    LabellingFunction(WordTrait.NO_LETTER, good_at=0.1, junk_at=0.35, min_words=20),
    LabellingFunction(WordTrait.PILED_MARKS, good_at=0.05, junk_at=0.2),
    LabellingFunction(WordTrait.SHOUTED, good_at=0.1, junk_at=0.4),
    LabellingFunction(WordTrait.ODD_SPELLING, good_at=0.1, junk_at=0.35),
    LabellingFunction(
        WordTrait.ENDS_SENTENCE, good_at=0.02, junk_at=0.002, min_words=100
    ),
    LabellingFunction(WordTrait.STOP_WORD, good_at=0.1, junk_at=0.02, min_words=50),
    LabellingFunction(WordTrait.STUTTER, good_at=0.05, junk_at=0.3),
    LabellingFunction(WordTrait.SEEN_NEARBY, good_at=0.4, junk_at=0.55),
    LabellingFunction(WordTrait.ENDS_SEEN_PHRASE, good_at=0.15, junk_at=0.35),
    # Most junk also consists of words, so this LF never votes good.
    LabellingFunction(WordTrait.NO_WORD, good_at=-1.0, junk_at=0.6),
)


class LabelModel(NamedTuple):
    """The prior probability of a good document, and each LF's accuracy on good and junk ones."""

    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    @property
    def prior_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of being good for each row of votes, ignoring abstentions."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_junk))
        junk_weights = np.log(self.right_on_junk / (1 - self.right_on_good))
        return _sigmoid(
            self.prior_odds + (votes > 0) @ good_weights - (votes < 0) @ junk_weights
        )


class QualityModel(NamedTuple):
    """``NUM_FEATURES`` feature weights, and the label model whose prior log odds are the bias."""

    weights: np.ndarray
    labels: LabelModel


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Estimate LF accuracies from the frequency of each vote pattern (Dawid and Skene, 1979).

    A prior of ten pseudo-votes per class, nine of them correct, determines which class is the good
    one and regularises an LF's accuracy on a class that is absent from the corpus.
    """
    model = LabelModel(0.75, *np.full((2, votes.shape[1]), 0.9))
    # One kind of junk passes the checks for the other kinds, so two junk votes outweigh the rest.
    p_good = np.clip(1 - (votes < 0).sum(axis=1) / 2, 0, 1)
    for _ in range(iterations):
        good_counts = counts * p_good
        junk_counts = counts * (1 - p_good)
        model = LabelModel(
            (good_counts.sum() + 3) / (counts.sum() + 4),
            (good_counts @ (votes > 0) + 9) / (good_counts @ (votes != 0) + 10),
            (junk_counts @ (votes < 0) + 9) / (junk_counts @ (votes != 0) + 10),
        )
        p_good = model.posterior(votes)
    return model


def fit_quality_model(
    documents: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Train a quality classifier on ``documents(doc_id, text)``.

    The label model is fitted to the votes of ``lfs`` on all documents. The classifier is fitted to
    a deduplicated uniform sample of at most ``sample_rows`` documents. Texts that are null or have
    no words are excluded from training; if none remain, the resulting model keeps every text that
    has words.
    """
    if not 0 < len(lfs) <= _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"expected 1 to {_MAX_LABELLING_FUNCTIONS} labellers")
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("ticket"), text_or_empty()
    )

    def apply_lfs(chunk: pa.RecordBatch) -> list:
        words = split_units(chunk["text"])
        votes = _compute_votes(words, _compute_traits(words), lfs)
        patterns = to_list_array(votes.ravel(), len(lfs) * np.arange(len(votes) + 1))
        return [
            column.filter(np.diff(words.bounds) > 0)
            for column in (chunk["ticket"], patterns)
        ]

    with Workspace(documents.sparkSession) as workspace:
        votes_df = workspace.stage(
            map_chunks(texts, apply_lfs, "ticket BIGINT, votes ARRAY<TINYINT>")
        )
        patterns = votes_df.groupBy("votes").count().toArrow()
        votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, len(lfs))
        counts = patterns["count"].to_numpy()
        label_model = fit_label_model(votes, counts)
        sampled_hashes = bottom_k_sample(
            votes_df.select("ticket"), int(counts.sum()), sample_rows
        )
        max_hash, sample_size = sampled_hashes.agg(
            F.max("ticket"), F.count("*")
        ).first()
    if not sample_size:
        return QualityModel(_build_prior_weights(), label_model)
    sample = texts.where(F.col("ticket") <= max_hash)
    examples = _build_training_examples(sample, lfs, label_model).where(
        "size(features) > 0"
    )
    return QualityModel(
        _fit_weights(examples, sample_size, label_model.prior_odds), label_model
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with the predicted probability that ``text`` is good.

    Each row is scored independently on its full text. A text that is null or has no words scores 0.
    Text without spaces is scored on its character n-grams, and long runs of letters or symbols that
    no script would leave unspaced are penalised. Other columns are preserved, but an existing
    ``quality`` column is overwritten. Empty input returns no rows.
    """
    return documents.withColumn("quality", _make_scorer(model)(text_or_empty()))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return documents.where(_make_scorer(model)(text_or_empty()) >= threshold)


def _make_scorer(model: QualityModel):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start, end in chunk_ranges(texts):
            words = split_units(texts[start:end])
            word_counts = np.diff(words.bounds)
            weights = model.weights[_extract_features(words, _compute_traits(words))]
            sums = np.bincount(
                offsets_to_row_indices(words.bounds),
                weights.sum(axis=0),
                len(word_counts),
            )
            logits = model.labels.prior_odds + sums / (word_counts + _SMOOTHING_WORDS)
            scores[start:end] = _sigmoid(logits) * (word_counts > 0)
        return pa.array(scores)

    return score


def _compute_traits(words: TokenizedTexts) -> np.ndarray:
    """Return the ``WordTrait`` bitmask of each word, in order."""
    vocabulary = words.distinct.view(pa.string())
    masks = {
        trait: pc.match_substring_regex(vocabulary, pattern)
        for trait, pattern in _TRAIT_PATTERNS.items()
    }
    is_stop_word = pc.is_in(pc.utf8_lower(vocabulary), pa.array(_STOP_WORDS))
    masks[WordTrait.STOP_WORD] = pc.or_(masks[WordTrait.STOP_WORD], is_stop_word)
    traits = sum(np.int16(trait) * np.asarray(mask) for trait, mask in masks.items())[
        words.slots
    ]

    row_indices = offsets_to_row_indices(words.bounds)
    segment_ids = (
        np.arange(len(row_indices)) - words.bounds[row_indices]
    ) // _SEGMENT_WORDS
    word_hashes = splitmix64((row_indices << 32 | words.slots).view(np.uint64) + 1)
    prev_hashes = _shift_right(word_hashes, words.bounds)
    trigram_hashes = (
        word_hashes + 3 * prev_hashes + 5 * _shift_right(prev_hashes, words.bounds)
    )
    traits += np.int16(WordTrait.STUTTER) * (word_hashes == prev_hashes)
    traits += np.int16(WordTrait.SEEN_NEARBY) * _mark_duplicates(
        word_hashes + segment_ids.view(np.uint64)
    )
    traits += np.int16(WordTrait.ENDS_SEEN_PHRASE) * _mark_duplicates(trigram_hashes)
    return traits


def _shift_right(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shift each row of a ragged array right by one position, padding with 0."""
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _mark_duplicates(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _compute_votes(
    words: TokenizedTexts, traits: np.ndarray, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    word_counts, columns = np.diff(words.bounds), []
    for lf in lfs:
        match_indices = np.flatnonzero(traits & int(lf.trait) != 0)
        fractions = np.diff(np.searchsorted(match_indices, words.bounds)) / np.maximum(
            word_counts, 1
        )
        columns.append(lf.votes(fractions, word_counts))
    return np.column_stack(columns)


def _extract_features(words: TokenizedTexts, traits: np.ndarray) -> np.ndarray:
    """Return three feature indices per word: the word, its trait bigram and its own traits."""
    # All non-word tokens share one trait combination, regardless of their other traits.
    trait_ids = np.minimum(traits, int(WordTrait.NO_WORD)).astype(np.uint64)
    bigram_hashes = splitmix64(
        _shift_right(trait_ids + 1, words.bounds) << 16 | trait_ids
    )
    hashed_features = (
        hashes & (_NUM_HASHED_FEATURES - 1)
        for hashes in (words.hashes(), bigram_hashes)
    )
    return np.stack([*hashed_features, _NUM_HASHED_FEATURES + trait_ids]).view(np.int64)


def _build_prior_weights() -> np.ndarray:
    combinations = np.arange(NUM_FEATURES - _NUM_HASHED_FEATURES)
    priors = (
        weight * (~combinations & int(traits) == 0)
        for traits, weight in _TRAIT_PRIORS.items()
    )
    return np.concatenate([np.zeros(_NUM_HASHED_FEATURES), sum(priors)])


def _build_training_examples(
    sample: DataFrame, lfs: Sequence[LabellingFunction], label_model: LabelModel
) -> DataFrame:
    def featurise(chunk: pa.RecordBatch) -> list:
        words = split_units(chunk["text"])
        traits = _compute_traits(words)
        flat_indices = offsets_to_row_indices(
            words.bounds
        ) * NUM_FEATURES + _extract_features(words, traits)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_indices, features = np.divmod(flat_indices, NUM_FEATURES)
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        frequencies = counts / (np.diff(words.bounds)[row_indices] + _SMOOTHING_WORDS)
        soft_labels = label_model.posterior(_compute_votes(words, traits, lfs))
        return [
            chunk["ticket"],
            soft_labels,
            to_list_array(features, offsets),
            to_list_array(frequencies, offsets),
        ]

    schema = "ticket BIGINT, good DOUBLE, features ARRAY<INT>, shares ARRAY<FLOAT>"
    return map_chunks(sample, featurise, schema)


def _fit_weights(examples: DataFrame, num_examples: int, bias: float) -> np.ndarray:
    """Fit a logistic regression to soft labels with per-shard SGD, then average the weights."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard, weights = shard.sort_by("ticket"), _build_prior_weights()
        rows = list(
            zip(*(shard[name].to_numpy() for name in ("good", "features", "shares")))
        )
        for step, learning_rate in enumerate(
            np.linspace(_FIRST_STEP_SIZE, 0, _DESCENT_STEPS)
        ):
            soft_label, features, frequencies = rows[step % len(rows)]
            error = soft_label - _sigmoid(bias + weights[features] @ frequencies)
            weights[features] += learning_rate * error * frequencies
        return pa.table({"shard": shard["shard"][:1], "weights": [weights]})

    shard_id = F.pmod("ticket", F.lit(-(-num_examples // _SHARD_ROWS)))
    shards = (
        examples.dropDuplicates(["ticket"])
        .withColumn("shard", shard_id)
        .groupBy("shard")
    )
    shard_weights = shards.applyInArrow(
        fit_shard, "shard BIGINT, weights ARRAY<DOUBLE>"
    ).toArrow()
    return np.stack(shard_weights.sort_by("shard")["weights"].to_numpy()).mean(axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
