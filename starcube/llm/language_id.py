"""Language identification using a small convolutional neural network (CNN) over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import counts_to_group_ids, concat_ranges
from starcube.llm.batches import apply_text_udf
from starcube.llm.frames import materialize, select_id_and_text
from starcube.llm.optimizers import Adam
from starcube.llm.words import to_utf8_buffer
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
WINDOW_BYTES = 128
EXCERPT_BYTES = 1024
_PADDING_ID = 256
_BATCH_SIZE = 64


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of ``WINDOW_BYTES`` byte IDs per start offset, padded from the matching end offset onward."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN with multiple kernel widths, global max pooling, ReLU and a softmax output layer.

    The input is one-hot, so each kernel is indexed by (position, byte ID, filter) and convolution sums kernel rows.
    """

    languages: tuple[str, ...]
    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @staticmethod
    def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
        n_positions = len(windows) - len(kernel) + 1
        feature_map = kernel[0].take(windows[:n_positions], axis=0, mode="clip")
        for shift in range(1, len(kernel)):
            feature_map += kernel[shift].take(
                windows[shift : shift + n_positions], axis=0, mode="clip"
            )
        return feature_map

    def _classify(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(np.hstack(pooled), 0)
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        return self._classify(
            [self._convolve(kernel, windows).max(axis=0) for kernel in self.kernels]
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the kernels, dense weights and bias."""
        feature_maps = [self._convolve(kernel, windows) for kernel in self.kernels]
        features, logit_grads = self._classify(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        )
        batch_idx = np.arange(len(labels))
        logit_grads[batch_idx, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, grad in zip(
            kernel_grads, feature_maps, pooled_grads, strict=True
        ):
            max_idx = feature_map.argmax(axis=0)
            for shift, shift_grad in enumerate(kernel_grad):
                np.add.at(
                    shift_grad,
                    (
                        windows[max_idx + shift, batch_idx[:, None]],
                        np.arange(grad.shape[1]),
                    ),
                    grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        data = np.frombuffer(data, np.uint8)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        lengths = np.diff(offsets) * (has_letter & bool(self.languages))
        # Overlap the windows so the widest kernel covers every byte n-gram.
        stride = WINDOW_BYTES - max(map(len, self.kernels)) + 1
        n_windows = -(-lengths // stride)
        doc_idx = counts_to_group_ids(n_windows)
        starts = offsets[doc_idx] + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        ends = offsets[doc_idx + 1]
        window_weights = np.minimum(ends - starts, stride) / lengths[doc_idx]
        # Column 0 (UNDETERMINED) stays zero, so argmax selects it only for texts with no windows.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(doc_idx), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            probabilities = self.probabilities(
                extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(
                scores[:, 1:],
                doc_idx[batch],
                probabilities * window_weights[batch, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, np.minimum(scores.max(axis=1), 1)], ["lang_pred", "score"]
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its byte-weighted mean probability (``score``)."""
        return apply_text_udf(self._identify, "lang_pred string, score double", text)


def _sample_excerpts(labelled_df: DataFrame, max_documents: int) -> pa.Table:
    """Sample excerpts at pseudorandom offsets from up to ``max_documents`` texts, with an equal quota per language."""
    docs = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    # The sample cannot contain more languages than documents, so max_documents also bounds this table.
    lang_counts = materialize(
        docs.groupBy("lang")
        .count()
        .dropna()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
    )
    counts = np.sort(lang_counts.toArrow()["count"].to_numpy())
    quota = (
        (max_documents - counts.cumsum() + counts) / np.arange(len(counts), 0, -1)
    ).max(initial=0)
    text_hash = F.xxhash64("text")
    max_offset = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0))
    excerpt = F.substring(
        F.col("text").cast("binary"),
        (F.pmod(text_hash, max_offset + 1) + 1).cast("int"),
        EXCERPT_BYTES,
    )
    expected_rank = (text_hash / 2.0**64 + 0.5) * F.col("count")
    sampled_docs = docs.join(F.broadcast(lang_counts), "lang").where(
        (expected_rank <= float(quota)) & F.col("text").rlike(r"\p{L}")
    )
    excerpts = sampled_docs.select(
        expected_rank.alias("rank"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return excerpts.orderBy("rank", "lang").limit(max_documents).toArrow()


def train_byte_cnn(
    labelled_df: DataFrame,
    *,
    max_documents: int = 8000,
    widths: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a ``ByteNetwork`` on random windows from up to ``max_documents`` sampled rows with ``text`` and ``lang``.

    Rows with a null language or no letters are dropped, and the sample is deduplicated. Training batches sample
    languages uniformly. If there are no usable rows, the returned model has no languages.
    """
    sample = _sample_excerpts(labelled_df, max_documents)
    rng = np.random.default_rng(seed)
    languages, labels, class_sizes = np.unique(
        sample["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    model = ByteNetwork(
        tuple(languages),
        kernels=[
            rng.normal(0, 0.1, (width, _PADDING_ID + 1, n_filters)).astype(np.float32)
            for width in widths
        ],
        dense=rng.normal(0, 0.1, (len(widths) * n_filters, len(languages))).astype(
            np.float32
        ),
        bias=np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model
    data, offsets = to_utf8_buffer(sample["excerpt"].combine_chunks())
    data = np.frombuffer(data, np.uint8)
    sampling_probs = 1 / (len(languages) * class_sizes[labels])
    optimizer = Adam([*model.kernels, model.dense, model.bias])
    for step, rows in enumerate(
        rng.choice(len(labels), (steps, _BATCH_SIZE), p=sampling_probs)
    ):
        # Truncate about half of the windows to simulate short texts.
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, _BATCH_SIZE), WINDOW_BYTES
        )
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - lengths, offsets[rows]),
            endpoint=True,
        )
        windows = extract_windows(
            data, starts, np.minimum(starts + lengths, offsets[rows + 1])
        )
        optimizer.step(
            model.gradients(windows, labels[rows]), rate=0.02 * (1 - step / steps)
        )
    return model


def identify_languages(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, scoring the full text without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. IDs may be null or duplicated. Empty input produces an empty result.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", model.identify(F.col("text")).alias("found"))
        .select("doc_id", "found.*")
    )
