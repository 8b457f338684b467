"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its membership in each
language's lexicon of frequent words. Learned transition scores propagate context across ambiguous
words, so code-switched text is labelled span by span.

Only document-level labels are available. Training therefore splices word spans from different
documents into synthetic code-switched sentences and maximises their conditional likelihood.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, row_number, when

from tripstrata.llm.crf import forward_backward
from tripstrata.llm.documents import DOCUMENT_KEY, select_keyed_text, exclude_documents
from tripstrata.llm.training import sample_ids, train
from tripstrata.llm.words import (
    Words,
    to_bytes_and_offsets,
    iter_chunks,
    extend_hash,
    map_texts,
    split_words,
)
from tripstrata.operators.joins import broadcast_if_small, null_safe_join
from tripstrata.runtime.workspace import materialize

UNDETERMINED = "und"
MAX_DOCUMENTS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
LEXICON_WORDS = 2_000
FEATURE_BITS = 16
LONGEST_NGRAM = LONGEST_AFFIX = 3
EPOCHS = 3
MIN_CERTAINTY = 0.5

# Training settings: mean words per spliced span, spans per sentence, and AdaGrad hyperparameters.
RUN_WORDS, SENTENCE_RUNS = 20, 3
STEP_WORDS = 8_000
LEARNING_RATE, INITIAL_SQUARES = 0.3, 1.0

RESULT_SCHEMA = (
    "doc_id bigint, text_hash bigint, lang string, score double, certainty double, "
    "n_words bigint, spans array<struct<lang: string, start: bigint, length: bigint>>"
)


class _VocabularyLetters:
    """The lowercased letters of each vocabulary word, with non-letter characters removed."""

    def __init__(self, vocabulary: pa.Array):
        lowered = pc.utf8_lower(vocabulary)
        text = to_bytes_and_offsets(lowered)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        word_ids = np.repeat(
            np.arange(len(vocabulary)), pc.utf8_length(lowered).to_numpy()
        )
        self.letters = code_points[is_letter].astype(np.uint64)
        self.owners = word_ids[is_letter]
        self.lengths = np.bincount(self.owners, minlength=len(vocabulary))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.places = np.arange(len(self.letters)) - self.starts[self.owners]

    def word_hashes(self) -> np.ndarray:
        """Return a hash of each word's letters."""
        letter_hashes = extend_hash(
            extend_hash(self.letters, 0), self.places.astype(np.uint64)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(letter_hashes))
        return (
            prefix_sums[self.starts + self.lengths] - prefix_sums[self.starts]
        ).view(np.int64)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, hashes) arrays for the character n-grams, prefixes and suffixes."""
        remaining = self.lengths[self.owners] - self.places
        hashes = np.zeros_like(self.letters)
        for size in range(1, max(LONGEST_NGRAM, LONGEST_AFFIX) + 1):
            hashes = extend_hash(hashes, np.roll(self.letters, 1 - size))
            if size <= LONGEST_NGRAM:
                yield self.owners[remaining >= size], hashes[remaining >= size]
            if size <= LONGEST_AFFIX:
                word_ids = np.flatnonzero(self.lengths >= size)
                yield word_ids, extend_hash(hashes[self.starts[word_ids]], ord("^"))
                ends = self.starts[word_ids] + self.lengths[word_ids]
                yield word_ids, extend_hash(hashes[ends - size], ord("$"))


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification.

    Attributes:
        lexicons: the hashes of each language's frequent words.
        weights: one row per language, holding a weight for each hashed feature followed by the
            transition score to each language.
    """

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of every word in each row's `text`.

        A word is a whitespace-delimited token containing a letter. Null texts and texts without
        letters are labelled `und` with score 0, as is every text if the model has learned no
        language. Ties are broken by language name. Duplicate rows are labelled separately, null
        ids are preserved, and other columns are ignored.

        Returns:
            `doc_id`, `text_hash`, `lang` (the dominant language), `score` (the expected fraction of
            words in it), `certainty` (the mean probability of each word's predicted label, which
            stays high in mixed-language text), `n_words`, and single-language `spans` with `start`
            and `length` in words.
        """
        return map_texts(select_keyed_text(docs), self._label_chunk, RESULT_SCHEMA)

    def learn(
        self, state: np.ndarray, examples: pa.Table, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass, updating `state` (weights, then squared-gradient sums) in place."""
        weights, squared_grads = state.reshape(2, *self.weights.shape)
        for chunk in iter_chunks(
            examples.take(rng.permutation(len(examples))).to_batches()
        ):
            words, _ = _extract_words_with_letters(chunk["text"])
            labels = pc.index_in(chunk["lang"], pa.array(self.languages)).to_numpy()[
                words.owners
            ]
            order, is_start = _shuffle_word_spans(len(labels), rng)
            for start in range(0, len(order), STEP_WORDS):
                batch = order[start : start + STEP_WORDS]
                batch_is_start = is_start[start:][:STEP_WORDS]
                batch_is_start[0] = True
                vocab_ids, codes = np.unique(words.codes[batch], return_inverse=True)
                letters = _VocabularyLetters(words.vocabulary.take(vocab_ids))
                gradient = self.gradient(
                    weights, letters, codes, labels[batch], batch_is_start
                )
                squared_grads += gradient**2
                weights += (
                    LEARNING_RATE * gradient / np.sqrt(INITIAL_SQUARES + squared_grads)
                )

    def gradient(
        self,
        weights: np.ndarray,
        letters: _VocabularyLetters,
        codes: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-likelihood gradient: observed minus expected feature counts."""
        n_labels = len(self.languages)
        n_features = 1 << FEATURE_BITS
        word_ids, feature_ids = map(np.concatenate, zip(*self._features(letters)))
        emissions = _sum_by_group(
            word_ids, weights[:, feature_ids], len(letters.lengths)
        )
        posterior = forward_backward(
            emissions[:, codes], weights[:, n_features:], is_start
        )
        errors = np.eye(n_labels)[:, labels] - posterior.marginals()
        word_errors = _sum_by_group(codes, errors, len(letters.lengths))
        non_starts = np.flatnonzero(~is_start)
        observed = np.bincount(
            labels[non_starts - 1] * n_labels + labels[non_starts],
            minlength=n_labels**2,
        )
        transition_grad = observed.reshape(
            n_labels, -1
        ) - posterior.expected_transitions(is_start)
        return np.hstack(
            [
                _sum_by_group(feature_ids, word_errors[:, word_ids], n_features),
                transition_grad,
            ]
        )

    def _features(
        self, letters: _VocabularyLetters
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, feature ids) arrays for each feature type."""
        for word_ids, hashes in letters.parts():
            yield word_ids, (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        word_hashes = pa.array(letters.word_hashes())
        for lang_index, lexicon in enumerate(self.lexicons):
            in_lexicon = pc.is_in(word_hashes, pa.array(lexicon)).to_numpy(
                zero_copy_only=False
            )
            yield np.flatnonzero(in_lexicon), np.full(in_lexicon.sum(), lang_index)

    def _label_chunk(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, letters = _extract_words_with_letters(chunk["text"])
        emissions = sum(
            _sum_by_group(
                word_ids, self.weights.take(feature_ids, axis=1), len(letters.lengths)
            )
            for word_ids, feature_ids in self._features(letters)
        ).astype(np.float32)
        doc_indices = words.owners
        doc_lengths = np.maximum(words.counts, 1)
        is_start = np.diff(doc_indices, prepend=-1) != 0
        transitions = self.weights[:, 1 << FEATURE_BITS :]
        posterior = forward_backward(
            emissions.take(words.codes, axis=1), transitions, is_start
        )
        marginals = posterior.marginals()

        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        boundaries = np.flatnonzero(is_start | (np.diff(labels, prepend=-1) != 0))
        starts = boundaries - words.offsets[doc_indices[boundaries]]
        lengths = np.diff(boundaries, append=len(labels))
        spans = pa.StructArray.from_arrays(
            [lang_names.take(labels[boundaries]), starts, lengths],
            ["lang", "start", "length"],
        )
        scores = _sum_by_group(doc_indices, marginals, len(chunk)) / doc_lengths
        lang = lang_names.take(
            np.where(words.counts > 0, scores.argmax(axis=0), len(self.languages))
        )
        return pa.record_batch(
            {
                **{name: chunk[name].cast(pa.int64()) for name in DOCUMENT_KEY},
                "lang": lang,
                "score": pc.if_else(
                    pc.equal(lang, UNDETERMINED), 0, scores.max(axis=0).clip(0, 1)
                ),
                "certainty": np.bincount(doc_indices, marginals.max(axis=0), len(chunk))
                / doc_lengths,
                "n_words": words.counts,
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(boundaries, words.offsets).astype(np.int32), spans
                ),
            }
        )


def fit_language_model(
    docs: DataFrame,
    max_documents_per_language: int = MAX_DOCUMENTS_PER_LANGUAGE,
    epochs: int = EPOCHS,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows where either is null.

    Up to `max_documents_per_language` ids per language are sampled by hash. Rows with the same id
    and language are deduplicated to the lexicographically greatest text. More than `MAX_LANGUAGES`
    languages raise a ValueError.
    """
    labelled = docs.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    sampled_ids = sample_ids(
        labelled.drop("text"), max_documents_per_language, within=["lang"]
    )
    sampled_ids = broadcast_if_small(materialize(sampled_ids, "chosen"))
    sample = null_safe_join(
        labelled, sampled_ids, ["doc_id", "lang"], "left_semi"
    ).dropna(subset="text")
    examples = materialize(
        sample.groupBy("doc_id", "lang").agg(F.max("text").alias("text")), "examples"
    )

    lexicons = _build_lexicons(examples)
    languages = tuple(lexicons) or (UNDETERMINED,)
    shape = (len(languages), (1 << FEATURE_BITS) + len(languages))
    model = LanguageModel(
        languages, tuple(lexicons.values()), np.zeros(shape, np.float32)
    )
    if len(languages) == 1:
        return model
    state = np.zeros(2 * model.weights.size, np.float32)
    state = train(
        examples.filter(col("lang").isin(*languages)), state, model.learn, epochs
    )
    return replace(model, weights=state.reshape(2, *shape)[0])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_certainty: float = MIN_CERTAINTY,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that reach `min_certainty`, including mixed-language ones, with all their columns.

    Texts without letters are dropped. If `languages` is given, the dominant language must be in it.
    """
    is_accepted = (col("n_words") > 0) & (col("certainty") >= min_certainty)
    if languages is not None:
        is_accepted &= col("lang").isin(list(languages))
    return exclude_documents(docs, model.identify(docs).filter(~is_accepted))


def _build_lexicons(examples: DataFrame) -> dict[str, np.ndarray]:
    """Map each language that has words to its most frequent word hashes, sorted by language."""

    def count_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, letters = _extract_words_with_letters(chunk["text"])
        doc_word_keys = (
            words.owners.astype(np.int64) * len(words.vocabulary) + words.codes
        )
        unique_keys, counts = np.unique(doc_word_keys, return_counts=True)
        doc_indices, codes = np.divmod(unique_keys, len(words.vocabulary))
        columns = [
            chunk["lang"].take(doc_indices),
            letters.word_hashes()[codes],
            counts,
        ]
        return pa.record_batch(columns, names=["lang", "word", "n"])

    by_frequency = Window.partitionBy("lang").orderBy(desc("n"), "word")
    rows = (
        map_texts(examples, count_words, "lang string, word bigint, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= LEXICON_WORDS)
        .groupBy("lang")
        # Exclude words seen once: they would leak the label of their own training example.
        .agg(collect_list(when(col("n") > 1, col("word"))))
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: np.array(word_hashes, np.int64) for lang, word_hashes in sorted(rows)}


def _extract_words_with_letters(texts: pa.Array) -> tuple[Words, _VocabularyLetters]:
    words = split_words(texts)
    letters = _VocabularyLetters(words.vocabulary)
    return words.only(letters.lengths > 0), letters


def _shuffle_word_spans(
    n_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random-length word spans; return the new word order and a sentence-start mask."""
    span_ids = np.cumsum(rng.random(n_words) < 1 / RUN_WORDS)
    span_positions = rng.permutation(span_ids.max(initial=0) + 1)[span_ids]
    order = np.argsort(span_positions, kind="stable")
    return order, np.diff(span_positions[order] // SENTENCE_RUNS, prepend=-1) != 0


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the columns of a matrix by group."""
    return np.array(
        [np.bincount(group_ids, row, n_groups) for row in matrix], np.float64
    )
