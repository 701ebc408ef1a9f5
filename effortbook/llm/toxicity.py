"""Score texts for toxicity with a recurrent network over sliding windows of words.

Each word's embedding is concatenated with the mean embedding of its character n-grams, so unseen
variants of a slur are still detected. A text's score is the maximum over its windows, so a single
toxic passage flags the text regardless of its length.

Labels are per text, so training uses multiple-instance learning. Each epoch scores all windows in
the sample, then trains on each text's highest-scoring windows plus random windows of clean texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from effortbook.llm import arrays
from effortbook.llm.columns import unique_column_name
from effortbook.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from effortbook.llm.samples import SampleLimits, collect_labelled_sample
from effortbook.llm.words import SPACE_AND_PUNCTUATION, split_words
from effortbook.llm.workers import SLICE_BYTES, with_computed_columns

WINDOW, STRIDE = 32, 24

_NGRAM_BYTES = 8
_HASH_TABLE_BITS = 19
_EMBEDDING, _HIDDEN = 4, 12
_WINDOWS_PER_BATCH, _WINDOWS_PER_STEP = 384, 64
_TRAINING_WINDOWS_PER_TEXT = 40


class TextWindows:
    """Sliding windows over a batch of texts.

    A text's last window is aligned to its end, and short texts are padded. `codes`, with shape
    (step, window), indexes the distinct words, which `word_rows` and `gram_rows` map to the two
    embedding tables. The windows of text `t` start at `offsets[t]`; an empty text has none.
    """

    def __init__(self, texts: pa.StringArray):
        self._words = words = split_words(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)
        max_shifts = np.maximum(words.counts - WINDOW, 0)
        self.offsets = arrays.counts_to_offsets(
            -(-max_shifts // STRIDE) + (words.counts > 0)
        )
        self.owners = text_indices = arrays.owners(self.offsets)
        shifts = STRIDE * (np.arange(len(text_indices)) - self.offsets[text_indices])
        self._firsts = words.offsets[text_indices] + np.minimum(
            shifts, max_shifts[text_indices]
        )
        positions = self._firsts + np.arange(WINDOW)[:, None]
        self.is_real = positions < words.offsets[text_indices + 1]

        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        self.codes = np.where(
            self.is_real, codes.take(positions, mode="clip"), codes[self._firsts]
        )
        self.word_rows = (
            encoded.dictionary.to_numpy() >> (64 - _HASH_TABLE_BITS)
        ).astype(np.intp)
        occurrence_indices = np.empty(len(self.word_rows), np.intp)
        occurrence_indices[codes] = np.arange(len(codes))
        self.gram_counts = (words.ends - words.starts)[occurrence_indices]
        self.gram_offsets = arrays.counts_to_offsets(self.gram_counts)
        self.gram_rows = _ngram_bucket_ids(
            words.data, words.starts[occurrence_indices], self.gram_counts
        )

    def text(self, window_index: int) -> str:
        """Return the words of a window as a string."""
        first = self._firsts[window_index]
        last = first + self.is_real[:, window_index].sum() - 1
        data = self._words.data[self._words.starts[first] : self._words.ends[last]]
        return np.where(data, data - 1, ord(" ")).tobytes().decode()


@dataclass(frozen=True)
class ToxicityModel:
    """Word embeddings, character n-gram embeddings and recurrent network weights."""

    words: np.ndarray
    grams: np.ndarray
    network: Weights

    def score(self, texts: pa.StringArray) -> tuple[np.ndarray]:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        windows = TextWindows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.owners, self.logits(windows))
        return (np.exp(-np.logaddexp(0, -max_logits)),)

    def logits(self, windows: TextWindows) -> np.ndarray:
        """Return the logit of each window."""
        embeddings = self.embed(
            windows.word_rows, windows.gram_rows, windows.gram_counts
        )
        logits = np.empty(len(windows.owners))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            mask = windows.is_real[:, batch]
            inputs = embeddings.take(windows.codes[:, batch], axis=0)
            inputs[~mask] = 0
            logits[batch] = ForwardPass(self.network, inputs, mask).logits
        return logits

    def embed(
        self, word_rows: np.ndarray, gram_rows: np.ndarray, gram_counts: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its n-gram embeddings."""
        gram_embeddings = arrays.sums(
            self.grams.take(gram_rows, axis=0), arrays.counts_to_offsets(gram_counts)
        )
        gram_embeddings /= gram_counts[:, None]
        return np.hstack([self.words.take(word_rows, axis=0), gram_embeddings])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each of `passes` epochs resamples windows for `steps` updates."""

    passes: int = 4
    steps: int = 200
    rate: float = 0.01
    embedding_rate: float = 0.5
    input_dropout: float = 0.3
    seed: int = 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_expr: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to predict `label_expr` (0 or 1) from `labels`, joined to `docs` on `doc_id`.

    Training uses a sample within `limits` that is class-balanced if there are enough toxic
    documents. Null labels are excluded. Unless the sample has both toxic and clean texts containing
    words, the model cannot be trained and scores every text 0.
    """
    texts, targets = collect_labelled_sample(
        docs, labels, f"CAST({label_expr} AS int) > 0", limits, balanced=True
    )
    return train(texts, np.array(targets, bool), training)


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, a toxicity score from 0 to 1 based only on the full `text`.

    Null texts and texts with no words score 0. Rows are scored independently, without a shuffle.
    Duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    return with_computed_columns(docs, model.score, "score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    score_col = unique_column_name(docs)
    scored_df = with_computed_columns(docs, model.score, f"{score_col} double")
    return scored_df.filter(scored_df[score_col] < threshold).drop(score_col)


def train(
    texts: pa.StringArray, is_toxic: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Train a model on in-memory texts."""
    rng = np.random.default_rng(training.seed)
    embedding_tables = np.zeros((2, 1 << _HASH_TABLE_BITS, _EMBEDDING), np.float32)
    model = ToxicityModel(*embedding_tables, init_weights(2 * _EMBEDDING, _HIDDEN, rng))
    chunks = list(arrays.iter_chunks(texts, SLICE_BYTES))
    labelled_chunks = list(
        zip(chunks, np.split(is_toxic, np.cumsum([len(chunk) for chunk in chunks])))
    )
    embedding_tables[:, :, 0] = _compute_log_odds(labelled_chunks)
    optimizer = Adam(model.network)
    for epoch in range(training.passes):
        toxic, clean = [], []
        for chunk, labels in labelled_chunks:
            windows = TextWindows(chunk)
            scores = (
                model.logits(windows) if epoch else _max_window_log_odds(model, windows)
            )
            for window_index in _select_training_windows(windows, scores, labels, rng):
                (toxic if labels[windows.owners[window_index]] else clean).append(
                    windows.text(window_index)
                )
        if not (toxic and clean):
            model.network["output_bias"][:] = -np.inf
            break
        train_windows = TextWindows(pa.array(toxic + clean))
        half_batch = _WINDOWS_PER_STEP // 2
        for step in range(training.steps):
            batch = np.append(
                rng.integers(len(toxic), size=half_batch),
                len(toxic) + rng.integers(len(clean), size=half_batch),
            )
            lr_scale = 1 - (epoch + step / training.steps) / training.passes
            gradients = _train_step(
                model, train_windows, batch, batch < len(toxic), training, lr_scale, rng
            )
            optimizer.step(gradients, lr_scale * training.rate)
    return model


def _ngram_bucket_ids(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each byte, without crossing word boundaries."""
    positions = arrays.concat_ranges(starts, lengths)
    padded = np.append(np.zeros(7, np.uint8), data)
    trailing_bytes = np.ndarray(len(data), "<u8", padded, strides=(1,))[positions]
    ngram_sizes = np.minimum(
        positions - np.repeat(starts, lengths) + 1, _NGRAM_BYTES
    ).astype(np.uint64)
    return (
        arrays.splitmix64(trailing_bytes >> (64 - 8 * ngram_sizes))
        >> (64 - _HASH_TABLE_BITS)
    ).astype(np.intp)


def _compute_log_odds(
    labelled_chunks: list[tuple[pa.StringArray, np.ndarray]],
) -> np.ndarray:
    """Compute each hash bucket's smoothed log-odds of toxicity relative to the baseline.

    These initialize the embeddings. With zero initialization, the network would have to discover a
    few predictive words from windows that mostly contain none.
    """
    n_buckets = 1 << _HASH_TABLE_BITS
    doc_freqs = np.zeros((2, 2, n_buckets))
    for chunk, labels in labelled_chunks:
        windows = TextWindows(chunk)
        pairs = np.sort((windows.owners << 32 | windows.codes).ravel())
        text_indices, codes = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
        gram_counts = windows.gram_counts[codes]
        gram_rows = windows.gram_rows[
            arrays.concat_ranges(windows.gram_offsets[codes], gram_counts)
        ]
        keys_by_table = (
            text_indices * n_buckets + windows.word_rows[codes],
            np.repeat(text_indices, gram_counts) * n_buckets + gram_rows,
        )
        for table_freqs, keys in zip(doc_freqs, map(np.sort, keys_by_table)):
            key_text_indices, buckets = np.divmod(
                keys[arrays.run_start_mask(keys)], n_buckets
            )
            table_freqs += np.bincount(
                labels[key_text_indices] * n_buckets + buckets, minlength=2 * n_buckets
            ).reshape(2, n_buckets)
    clean_freqs = doc_freqs[:, 0]
    toxic_freqs = doc_freqs[:, 1]
    baseline_odds = (toxic_freqs.sum(axis=1, keepdims=True) + 1) / (
        clean_freqs.sum(axis=1, keepdims=True) + 1
    )
    # Ignore odds below twice the baseline: a rare word can occur in a few toxic texts by chance.
    return np.log(
        np.maximum((toxic_freqs + 1) / (baseline_odds * clean_freqs + 2) / 2, 1)
    )


def _max_window_log_odds(model: ToxicityModel, windows: TextWindows) -> np.ndarray:
    embeddings = model.embed(windows.word_rows, windows.gram_rows, windows.gram_counts)
    return embeddings.sum(axis=1)[windows.codes].max(axis=0)


def _select_training_windows(
    windows: TextWindows,
    scores: np.ndarray,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Select each text's top-scoring windows, plus about as many random ones from clean texts."""
    order = np.lexsort((-scores, windows.owners))
    text_indices = windows.owners
    ranks = np.arange(len(order)) - windows.offsets[text_indices]
    is_top_ranked = (
        ranks * _TRAINING_WINDOWS_PER_TEXT < np.diff(windows.offsets)[text_indices]
    )
    is_sampled = rng.integers(_TRAINING_WINDOWS_PER_TEXT, size=len(order)) == 0
    return order[is_top_ranked | (is_sampled & ~is_toxic[text_indices])]


def _train_step(
    model: ToxicityModel,
    windows: TextWindows,
    batch: np.ndarray,
    is_toxic: np.ndarray,
    training: TrainingConfig,
    lr_scale: float,
    rng: np.random.Generator,
) -> Weights:
    """Update the embeddings in place for a batch of windows and return the network gradients."""
    unique_codes, batch_codes = np.unique(windows.codes[:, batch], return_inverse=True)
    gram_counts = windows.gram_counts[unique_codes]
    mask = windows.is_real[:, batch]
    word_rows = windows.word_rows[unique_codes]
    gram_rows = windows.gram_rows[
        arrays.concat_ranges(windows.gram_offsets[unique_codes], gram_counts)
    ]

    # Word dropout makes the network rely on character n-grams, as it must for unseen words.
    keep_mask = np.repeat(mask[:, :, None], 2 * _EMBEDDING, axis=2)
    keep_mask[rng.random(mask.shape) < training.input_dropout, :_EMBEDDING] = False
    inputs = model.embed(word_rows, gram_rows, gram_counts)[batch_codes] * keep_mask
    forward = ForwardPass(model.network, inputs, mask, learning=True)
    gradients, input_gradients = forward.gradients(
        (sigmoid(forward.logits) - is_toxic) / len(batch)
    )

    updates = np.zeros((len(unique_codes), 2 * _EMBEDDING), np.float32)
    np.add.at(
        updates,
        batch_codes,
        input_gradients * keep_mask * (-lr_scale * training.embedding_rate),
    )
    np.add.at(model.words, word_rows, updates[:, :_EMBEDDING])
    np.add.at(
        model.grams,
        gram_rows,
        np.repeat(updates[:, _EMBEDDING:] / gram_counts[:, None], gram_counts, 0),
    )
    return gradients
