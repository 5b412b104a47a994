"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear SVM classifiers over hashed character n-grams. The classifier
for two closely related languages is trained on those two alone, so its weights focus on the
features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.llm.columns import unique_column_name
from lingomart.operators.skew import join_lookup, keep_top_k
from lingomart.sources.scratch import materialize

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Any other label is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4
# The model is broadcast, so training rejects label sets that would exceed this size.
MAX_MODEL_BYTES = 256 * 2**20

_N_FEATURES = 2**FEATURE_BITS
# Storage format for one entry of a training example's sparse feature vector.
_FEATURE_DTYPE = np.dtype(
    [("index", np.min_scalar_type(_N_FEATURES - 1)), ("value", np.float16)]
)
_CHARS_PER_STEP = 2**20
# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EPOCHS = 50
_TOLERANCE = 0.02

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Language families and SVM weights per class pair. Positive margins favour the first class."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = extract_ngram_features(text)
        family, family_score = self._winner(self.families, *features)
        (language,), language_score = self._winner(
            _to_singleton_groups(family), *features
        )
        return language, family_score * language_score

    def _winner(
        self, classes: Sequence[LanguageGroup], indices: np.ndarray, values: np.ndarray
    ) -> tuple[LanguageGroup, float]:
        """Return the class with the most one-vs-one votes and its lowest pairwise probability."""
        margins = {label: [1.0] for label in classes}
        for positive, negative in combinations(classes, 2):
            margin = float(self.machines[positive, negative][indices] @ values)
            margins[positive].append(margin)
            margins[negative].append(-margin)
        best = max(
            classes,
            key=lambda label: (sum(m > 0 for m in margins[label]), sum(margins[label])),
        )
        # Under squared hinge loss, a margin between -1 and 1 estimates 2p - 1.
        return best, max(0.0, (1 + min(margins[best])) / 2)


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    samples_per_language: int = 1000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train on the full text of at most ``samples_per_language`` documents per ``lang``.

    Documents are sampled by a hash of ``doc_id``. Rows with no label or no letters are skipped,
    and identical texts are deduplicated. Each pairwise classifier is fitted in its own task;
    ``cost`` is the SVM penalty that trades training errors against margin width. If no rows are
    usable, the model always predicts ``UNDETERMINED``.
    """
    examples = materialize(
        _sample_training_examples(docs, samples_per_language), "language-examples"
    )
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family = defaultdict(tuple)
    for language in languages:
        languages_by_family[family_by_language.get(language, (language,))] += (
            language,
        )
    groups = tuple(languages_by_family.values())
    class_pairs = [
        pair
        for classes in (groups, *map(_to_singleton_groups, groups))
        for pair in combinations(classes, 2)
    ]
    if len(class_pairs) * _N_FEATURES * 4 > MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(class_pairs)} contests are too many; group more labels into families."
        )
    if not class_pairs:
        return LanguageModel(groups, {})

    def fit_classifier(pair_examples: pa.Table) -> pa.Table:
        weights = _fit_linear_svm(pair_examples, cost)
        return pa.table(
            {"contest": pair_examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    labelled = examples.select(
        "*", F.posexplode(_encode_binary_labels(class_pairs)).alias("contest", "sign")
    )
    fitted = labelled.filter("sign != 0").groupBy("contest")
    fitted = fitted.applyInArrow(
        fit_classifier, "contest int, weights binary"
    ).collect()
    classifiers = {
        class_pairs[row.contest]: np.frombuffer(row.weights, np.float32)
        for row in fitted
    }
    return LanguageModel(groups, classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    Existing columns with these names are replaced. All rows are kept, including duplicates. Text
    that is null or has no letters is ``UNDETERMINED`` with score 0. Tied votes are broken by the
    sum of the margins, then alphabetically. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.machines)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        local_model = LanguageModel(*broadcast_model.value)
        for texts in batches:
            yield pa.array(
                [local_model.predict(text.as_py()) for text in texts], result_type
            )

    prediction_col = unique_column_name(docs, "guess")
    output_columns = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score")
    }
    # Mark the UDF nondeterministic so a downstream filter does not rerun it in another Python worker.
    predicted = docs.withColumn(prediction_col, predict.asNondeterministic()("text"))
    return predicted.withColumns(output_columns).drop(prediction_col)


def extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector with the square root of each hashed n-gram's relative frequency.

    The text is lowercased, and consecutive non-letter characters are collapsed into one space.
    """
    counts = np.zeros(_N_FEATURES, np.int32)
    for start in range(0, len(text), _CHARS_PER_STEP):
        chunk = f" {text[start : start + _CHARS_PER_STEP].lower()} "
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(codes.view("U1"))
        codes = np.where(is_letter, codes, ord(" "))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
            np.add.at(counts, hashes >> 32 - FEATURE_BITS, np.int32(1))
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


def _to_singleton_groups(languages: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in languages]


def _encode_binary_labels(
    class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
) -> Column:
    lang = F.col("lang")
    return F.array(
        *(lang.isin(*a).cast("int") - lang.isin(*b).cast("int") for a, b in class_pairs)
    )


def _sample_training_examples(docs: DataFrame, limit: int) -> DataFrame:
    """Downsample each language map-side to about twice ``limit``, then cap it at ``limit`` rows."""
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", "text", uniform.alias("draw")
    )
    language_stats = labelled.groupBy("lang").agg(
        F.count("*").alias("n"), F.min("draw").alias("least")
    )
    candidates = join_lookup(labelled, language_stats, ["lang"], spread_by="draw")
    candidates = candidates.filter(
        F.col("draw") <= F.col("least") + 2 * limit / F.col("n")
    )
    deduplicated = (
        candidates.filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .distinct()
    )
    sample = keep_top_k(
        deduplicated.withColumn("order", F.xxhash64("text")), ["lang"], ["order"], limit
    )

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        vectors = (
            np.rec.fromarrays(extract_ngram_features(text.as_py()), _FEATURE_DTYPE)
            for text in texts
        )
        return pa.array((vector.tobytes() for vector in vectors), pa.binary())

    return sample.select("lang", "order", encode_features("text").alias("vector"))


def _fit_linear_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit a class-balanced, squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008)."""
    order = np.lexsort([examples["sign"].to_numpy(), examples["order"].to_numpy()])
    labels = examples["sign"].take(order).to_pylist()
    vectors = [
        np.frombuffer(examples["vector"][row].as_buffer(), _FEATURE_DTYPE)
        for row in order
    ]
    ridge = {label: labels.count(label) / (cost * len(labels)) for label in (1, -1)}
    weights = np.zeros(_N_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            label, vector = labels[row], vectors[row]
            indices = vector["index"].astype(np.intp)
            values = vector["value"].astype(float)
            gradient = (
                label * (weights[indices] @ values) - 1 + ridge[label] * duals[row]
            )
            if step := max(-gradient / (1 + ridge[label]), -duals[row]):
                duals[row] += step
                weights[indices] += step * label * values
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    return weights.astype(np.float32)
