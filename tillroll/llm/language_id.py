"""Language identification with one unigram model per language over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece, and a word's probability is the sum over all its segmentations.
This avoids the bias of a single tokenizer's segmentation, which favors the languages it was trained on. The vocabulary
is never modified. Text is lowercased and split into words on non-letter ASCII characters. Pieces do not span words, so
a text's probability is the product of its word probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    WordCache,
    WordBatch,
    as_bytes,
    to_list_array,
    map_chunks,
    pieces,
    chunk_slices,
    split_words,
    sum_runs,
)
from tillroll.llm.broadcasts import broadcast_object
from tillroll.llm.segmentations import Lattice, Vocabulary
from tillroll.sources import tables
from tillroll.sources.scratch import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model: each language takes 200 kB with 50,000 pieces.
MAX_LANGUAGES = 500
MAX_DOCUMENTS_PER_LANGUAGE = 20_000

# Size limit per lattice: total word bytes times the number of languages scored.
_LATTICE_CELLS = 100_000
_WORD_COUNT_BATCH_BYTES = 8 * 1024**2
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _extract_words(texts: pa.Array) -> WordBatch:
    return split_words(
        [
            text.translate(_LETTER_TRANSLATION_TABLE)
            for text in as_bytes(pc.utf8_lower(texts))
        ]
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters: sorted `languages`, their log priors, and a piece-by-language log probability matrix."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, table: str) -> None:
        """Write one row per `piece`, with its `log_probabilities` in the order of `languages`."""
        n_pieces, n_languages = self.log_probabilities.shape
        log_prob_lists = to_list_array(
            self.log_probabilities.ravel(), np.full(n_pieces, n_languages)
        )
        model_df = spark.createDataFrame(
            pa.table(
                {"piece": self.vocabulary.pieces, "log_probabilities": log_prob_lists}
            )
        )
        tables.publish_version(
            model_df,
            table,
            notes={"languages": self.languages, "log_priors": self.log_priors.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "LanguageProfiles":
        version = tables.latest(spark, table)
        rows = version.read().toArrow().sort_by("piece")
        languages = version.notes["languages"]
        log_priors = np.array(version.notes["log_priors"], np.float32)
        weights = (
            pc.list_flatten(rows["log_probabilities"])
            .to_numpy()
            .reshape(len(rows), len(languages))
        )
        return cls(
            Vocabulary(rows["piece"].to_pylist()), languages, log_priors, weights
        )

    def word_log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Return log likelihoods with one row per word and one column per language."""
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for chunk in chunk_slices(
            np.fromiter(map(len, words), np.int64),
            _LATTICE_CELLS // len(self.languages),
        ):
            lattice = Lattice(self.vocabulary, words[chunk])
            scores[chunk] = lattice.log_likelihoods(
                self.log_probabilities[lattice.pieces]
            )
        return scores

    @cached_property
    def _known_words(self) -> WordCache:
        return WordCache(self.word_log_likelihoods)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most probable language as `lang_pred` and its posterior probability as `score`."""
        words = _extract_words(texts)
        log_likelihoods = np.column_stack(
            [sum_runs(scores, words.lengths) for scores in self._known_words(words).T]
        )
        log_joint = log_likelihoods + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, posterior], ["lang_pred", "score"]
        )


def _count_words(labeled_docs: DataFrame, languages: list[str]) -> DataFrame:
    """Count each `word` per `language`, where `language` is an index into `languages`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["lang"].unique():
                for words in map(
                    _extract_words,
                    pieces(
                        batch["text"].filter(pc.equal(batch["lang"], label)),
                        _WORD_COUNT_BATCH_BYTES,
                    ),
                ):
                    _, first_indices, counts = np.unique(
                        words.hashes(), return_index=True, return_counts=True
                    )
                    language = np.full(
                        len(first_indices), languages.index(label.as_py())
                    )
                    word = pa.array(words.spell(first_indices), pa.binary())
                    yield pa.record_batch(
                        {"language": language, "word": word, "count": counts}
                    )

    partial_counts = labeled_docs.mapInArrow(
        count_partition, "language long, word binary, count long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language under `log_probabilities` (the E-step)."""
    model_broadcast = broadcast_object(
        word_counts.sparkSession, (vocabulary, log_probabilities)
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary, weights = model_broadcast.value
        piece_counts = np.zeros(weights.size)
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["word"]).to_numpy(), _LATTICE_CELLS
            ):
                lattice = Lattice(local_vocabulary, batch["word"][chunk].to_pylist())
                language, count = (
                    batch[name][chunk].to_numpy()[lattice.words]
                    for name in ("language", "count")
                )
                cells = lattice.pieces * weights.shape[1] + language
                np.add.at(
                    piece_counts, cells, count * lattice.posteriors(weights.take(cells))
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    model_broadcast.destroy()
    counts = np.zeros(log_probabilities.shape)
    counts.put(totals["cell"].to_numpy(), totals["uses"].to_numpy())
    return counts


def train_language_profiles(
    labeled_docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    pseudo_count: float = 0.01,
    documents_per_language: int = MAX_DOCUMENTS_PER_LANGUAGE,
) -> LanguageProfiles:
    """Fit piece probabilities for each `lang` label using expectation maximization.

    Languages with more than `documents_per_language` documents are downsampled by hash to about that many; priors use
    the full counts. Each iteration processes the distinct words of each language, partitioned by word, so a dominant
    language does not become a hot key. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    labeled_docs = labeled_docs.filter("lang IS NOT NULL")
    doc_counts = dict(
        sorted(labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def log_normalize(counts: np.ndarray) -> np.ndarray:
        return np.log(counts / counts.sum(axis=0)).astype(np.float32)

    n_docs = map_from_arrays(
        lit(list(doc_counts)).cast("array<string>"), lit([*doc_counts.values()])
    )[col("lang")]
    sample = labeled_docs.filter(
        pmod(xxhash64("doc_id", "text"), n_docs.cast("long")) < documents_per_language
    )
    sample = sample.select("lang", make_valid_utf8("text").alias("text"))
    word_counts = materialize(_count_words(sample, list(doc_counts)), "language-words")
    log_probabilities = log_normalize(
        np.ones((len(vocabulary.pieces), len(doc_counts)))
    )
    for _ in range(iterations):
        log_probabilities = log_normalize(
            _expected_counts(word_counts, vocabulary, log_probabilities) + pseudo_count
        )
    return LanguageProfiles(
        vocabulary,
        list(doc_counts),
        log_normalize(np.array([*doc_counts.values()])),
        log_probabilities,
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (that language's posterior probability given only the text) per row.

    Null texts and texts without letters get 'und' and 0, as do all texts if the model has no languages. Ties are broken
    alphabetically by language. Duplicate rows get the same result, and other columns are ignored.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if profiles.languages:
        profiles_broadcast = broadcast_object(docs.sparkSession, profiles)

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            return map_chunks(texts, profiles_broadcast.value.predict)

        prediction = when(
            col("text").rlike(r"\p{L}"), predict(make_valid_utf8("text"))
        ).otherwise(prediction)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")
