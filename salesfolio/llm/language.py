"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed character n-grams. The SVM for
two related languages is trained on only those two, so its weights focus on the few n-grams that distinguish them.

The classifier always predicts a known class, even for a language absent from the training data. Each language
therefore also has a profile of its common n-grams, used to detect such out-of-distribution texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from salesfolio.functions.text import literal
from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    slice_batches,
    get_utf8_buffers,
)
from salesfolio.llm.frames import materialise, select_texts
from salesfolio.sources.scratch import staging_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_ROWS_PER_BATCH = 256
_KEEP_LETTERS = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase else ord(" ")
    for byte in range(256)
)
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_PENALTY, _EPOCHS = 4.0, 12
_CONFIDENCE_SLOPE = 4.0
_ALL_FAMILIES = ""
# A profile holds the most frequent n-grams that together cover this fraction of a language's texts.
_PROFILE_COVERAGE = 0.98
# A text matches a profile if it reaches this fraction of the 5th-percentile coverage of the language's held-out texts.
_PROFILE_TOLERANCE = 0.78
_FEATURES_PER_WORD = 8


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of the relative frequencies of hashed byte bigrams and trigrams."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
        )
    )
    letters = np.frombuffer(
        data.tobytes().translate(_KEEP_LETTERS) + b"  ", np.uint8
    ).astype(np.uint32)
    bigrams = letters[:-2] << 8 | letters[1:-1]
    trigrams = bigrams << 8 | letters[2:]
    in_word = bigrams != int.from_bytes(b"  ", "big")
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    buckets = (
        row_starts | ((ngrams * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS))
        for ngrams in (bigrams, trigrams)
    )
    counts = sum(
        np.bincount(indices[in_word], minlength=len(texts) * _FEATURES)
        for indices in buckets
    )
    counts = counts.astype(np.float32).reshape(len(texts), _FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _featurize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slice_batches(batches):
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch[start : start + _ROWS_PER_BATCH]
            yield rows, _extract_features(rows["text"])


def fit_linear_svm(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights followed by the bias.

    Uses dual coordinate descent (Hsieh et al., ICML 2008) with balanced class weights.
    """
    labels = np.where(is_positive, 1.0, -1.0).tolist()
    ridge_terms = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / _PENALTY
    ).tolist()
    weights = np.zeros(features.shape[1], np.float32)
    bias = 0.0
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[i] * (float(features[i] @ weights) + bias)
                - 1
                + ridge_terms[i] * duals[i]
            )
            # A unit feature vector augmented with the constant bias feature has squared norm 2.
            step = max(-gradient / (2 + ridge_terms[i]), -duals[i])
            if step:
                duals[i] += step
                weights += step * labels[i] * features[i]
                bias += step * labels[i]
    return np.append(weights, np.float32(bias))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one SVM per pair of ``classes``, in ``itertools.combinations`` order."""

    classes: tuple[str, ...]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and a confidence derived from that class's minimum margin.

        The class with the most pairwise votes wins. Ties go to the largest minimum margin.
        """
        num_classes = len(self.classes)
        margins = np.full((len(features), num_classes, num_classes), np.inf, np.float32)
        first, second = np.triu_indices(num_classes, 1)
        margins[:, first, second] = (
            features @ self.machines[:, :-1].T + self.machines[:, -1]
        )
        margins[:, second, first] = -margins[:, first, second]
        confidence = (
            1 + np.tanh(margins.min(axis=2).astype(float) * _CONFIDENCE_SLOPE / 2)
        ) / 2
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class Profile:
    """A language's mask of common n-gram features (``usual``) and the minimum coverage a text needs (``least``)."""

    usual: bytes
    least: float

    @classmethod
    def fit(cls, features: np.ndarray) -> "Profile":
        """Select the common features from half of the examples and calibrate the coverage threshold on the rest."""
        frequencies = np.square(features[::2]).mean(axis=0)
        held_out = features[1::2]
        order = np.argsort(-frequencies, kind="stable")
        is_common = np.zeros(len(frequencies), bool)
        is_common[
            order[
                : frequencies[order]
                .cumsum()
                .searchsorted(_PROFILE_COVERAGE * frequencies.sum())
                + 1
            ]
        ] = True
        coverage = (
            np.quantile(np.square(held_out) @ is_common, 0.05) if len(held_out) else 0
        )
        return cls(is_common.tobytes(), _PROFILE_TOLERANCE * float(coverage))

    def admits(self, features: np.ndarray) -> np.ndarray:
        """Return whether each text meets the coverage threshold.

        Allows one standard error of tolerance, which matters for texts with few distinct words.
        """
        num_words = np.count_nonzero(features, axis=1) / _FEATURES_PER_WORD
        std_error = np.sqrt(self.least * (1 - self.least) / np.maximum(num_words, 1))
        return (
            np.square(features) @ np.frombuffer(self.usual, bool)
            >= self.least - std_error
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, one language classifier per family (in class order), and a profile per language."""

    family: OneVsOneClassifier
    within: tuple[OneVsOneClassifier, ...]
    profiles: Mapping[str, Profile]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``lang_pred``, ``score`` and ``is_familiar`` (whether it fits that language's profile)."""
        languages = [np.empty(0, object)]
        scores = [np.empty(0)]
        profile_matches = [np.empty(0, bool)]
        for rows, features in _featurize_batches(
            [pa.record_batch([texts.fill_null("")], ["text"])]
        ):
            language = np.full(len(features), UNDETERMINED, object)
            score = np.zeros(len(features))
            if self.within:
                has_letter = pc.match_substring_regex(rows["text"], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                families, family_confidence = self.family.decide(features)
                for family_idx, classifier in enumerate(self.within):
                    in_family = has_letter & (families == family_idx)
                    predictions, confidence = classifier.decide(features[in_family])
                    language[in_family] = np.array(classifier.classes, object)[
                        predictions
                    ]
                    score[in_family] = family_confidence[in_family] * confidence
            languages.append(language)
            scores.append(score)
            profile_matches.append(np.zeros(len(features), bool))
            for name in self.profiles.keys() & set(language):
                profile_matches[-1][language == name] = self.profiles[name].admits(
                    features[language == name]
                )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            *map(np.concatenate, (scores, profile_matches)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "is_familiar"]
        )


def _featurize_examples(batches: Batches) -> Batches:
    for rows, features in _featurize_batches(batches):
        packed = to_binary_array(
            features.astype(np.float16).ravel(),
            np.arange(len(features) + 1) * _FEATURES,
        )
        yield rows.drop_columns(["text"]).append_column("features", packed)


def _stack_features(examples: pa.Table) -> np.ndarray:
    return np.stack(
        [np.frombuffer(row.as_buffer(), np.float16) for row in examples["features"]],
        dtype=np.float32,
    )


def _fit_profile(examples: pa.Table) -> pa.Table:
    profile = Profile.fit(_stack_features(examples.sort_by("lot")))
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "usual": [profile.usual],
            "least": [profile.least],
        }
    )


def _fit_class_pair(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("lot")
    weights = fit_linear_svm(_stack_features(examples), examples["is_first"].to_numpy())
    return pa.table(
        {"contest": examples["contest"][:1], "machine": [weights.tobytes()]}
    )


def _sample_examples(
    labelled: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Hash-sample and featurize up to ``limit`` texts per language. Only about twice that many are shuffled."""
    fractions_sql = ", ".join(
        f"{literal(language)}, {2 * limit / count}D"
        for language, count in counts.items()
    )
    hashed = labelled.selectExpr(
        "*", "shiftrightunsigned(xxhash64(text, doc_id), 11) / pow(2, 53) AS lot"
    )
    ranked = hashed.filter(f"lot < map({fractions_sql})[lang]").selectExpr(
        "lang",
        "text",
        "lot",
        "row_number() OVER (PARTITION BY lang ORDER BY lot) AS rank",
    )
    examples = ranked.filter(f"rank <= {limit}")
    return examples.mapInArrow(
        _featurize_examples, "lang string, lot double, rank int, features binary"
    )


@staging_scope()
def train_language_model(
    documents: DataFrame,
    examples_per_class: int = 1000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the full texts of ``documents`` that contain a letter and have a non-null ``lang``.

    Each SVM is fitted in its own task, on at most ``examples_per_class`` documents per class.
    If no documents qualify, the model is empty. Duplicate rows count as separate examples.
    """
    labelled = documents.selectExpr(
        "doc_id", "string(lang) AS lang", "string(text) AS text"
    )
    labelled = labelled.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return LanguageModel(
            OneVsOneClassifier((), np.empty((0, _FEATURES + 1))), (), {}
        )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    members: dict[str, list[str]] = {}
    for language in sorted(counts):
        members.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)

    class_maps = {_ALL_FAMILIES: members}
    class_maps |= {
        family: {language: [language] for language in languages}
        for family, languages in members.items()
    }
    class_pairs = [
        (name, *pair)
        for name, classes in class_maps.items()
        for pair in combinations(classes.values(), 2)
    ]
    examples = materialise(
        _sample_examples(labelled, counts, examples_per_class), "examples"
    )
    profiles = (
        examples.groupBy("lang")
        .applyInArrow(_fit_profile, "lang string, usual binary, least double")
        .collect()
    )
    weights = _fit_pairwise_svms(
        examples, [pair for _, *pair in class_pairs], examples_per_class
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            tuple(classes),
            weights[np.array([entry[0] == name for entry in class_pairs], bool)],
        )
        for name, classes in class_maps.items()
    )
    return LanguageModel(
        family_classifier,
        tuple(language_classifiers),
        {language: Profile(*fields) for language, *fields in profiles},
    )


def _fit_pairwise_svms(
    examples: DataFrame, class_pairs: list, limit: int
) -> np.ndarray:
    """Fit one SVM per class pair. Each class is a list of languages that split ``limit`` examples evenly."""
    weights = np.zeros((len(class_pairs), _FEATURES + 1), np.float32)
    if class_pairs:
        assignments = [
            {
                "contest": pair_id,
                "lang": language,
                "is_first": group is pair[0],
                "quota": max(limit // len(group), 1),
            }
            for pair_id, pair in enumerate(class_pairs)
            for group in pair
            for language in group
        ]
        assignments_df = examples.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignments)
        )
        training_df = examples.join(broadcast(assignments_df), "lang").filter(
            "rank <= quota"
        )
        fitted = training_df.groupBy("contest").applyInArrow(
            _fit_class_pair, "contest long, machine binary"
        )
        for pair_id, weight_bytes in fitted.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double, is_familiar boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(documents["text"].cast("string"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the product of the two stages' confidences; a stage with zero margin contributes 0.5. Texts without
    letters are ``und`` with score 0, as are all texts if the model is empty. Texts are never truncated. If classes tie
    on both votes and margin, the first in sorted order is chosen.
    """
    texts = select_texts(documents)
    predicted = texts.select(
        "doc_id", _prediction_column(texts, model).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.lang_pred", "prediction.score")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows of ``documents`` whose predicted language scores at least ``min_score``, preserving all columns.

    The default rejects texts without letters and those where both stages are at chance level. Texts that do not match
    the predicted language's n-gram profile are also dropped. This catches unseen languages, although close relatives
    of a training language may pass. An empty model cannot score texts, so it keeps any that contain a letter.
    """
    if not model.within:
        return documents.filter(documents["text"].cast("string").rlike(r"\p{L}"))
    prediction = _prediction_column(documents, model)
    return documents.filter(
        (prediction["score"] > 0)
        & (prediction["score"] >= min_score)
        & prediction["is_familiar"]
    )
