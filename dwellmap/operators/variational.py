"""NumPy routines that each task runs to infer topic assignments for a batch of documents.

This is the E-step of variational Bayes for LDA (Hoffman, Blei and Bach, 2010). Documents of similar
length are padded into a block so that one batched matrix multiplication updates them all.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Convergence tolerances for one step, as (tokens per topic, fraction of the document's tokens).
# Incremental updates see each document only once, so they use a tighter tolerance.
FIT_TOLERANCE = (1e-3, 0.0)
_UPDATE_TOLERANCE = (0.0, 1e-7)

# Relative changes below this many machine epsilons are indistinguishable from rounding error.
_ROUNDING_ERRORS = 64

# Documents are processed in blocks of about this many entries to bound task memory.
_ENTRIES_PER_GROUP = 50_000

# Sums over more entries than this need double precision.
_LONG_DOCUMENT = 4_096

# Lower bound on odds, so that the product of two does not underflow in single precision.
_LEAST_ODDS = 1e-18

# After this many SQUAREM iterations, fall back to plain fixed-point steps, which always converge.
_LEAPS = 500
_LONGEST_LEAP = 1_024


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute digamma for positive values using six recurrence steps and the asymptotic series."""
    recurrence_sum = sum(1 / (values + i) for i in range(6))
    shifted = values + 6
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    return np.log(shifted) - 0.5 / shifted - series - recurrence_sum


def dirichlet_expectation(concentrations: np.ndarray, axis: int) -> np.ndarray:
    """Compute E[log p] for Dirichlet distributions whose parameters lie along ``axis``."""
    return digamma(concentrations) - digamma(
        concentrations.sum(axis=axis, keepdims=True)
    )


def exp_dirichlet_expectation(concentrations: np.ndarray, axis: int) -> np.ndarray:
    """Compute exp(E[log p]) for Dirichlet distributions whose parameters lie along ``axis``."""
    return np.exp(dirichlet_expectation(concentrations, axis))


def odds(geometric_means: np.ndarray) -> np.ndarray:
    """Scale each row by its maximum; topic assignments depend only on these ratios."""
    return np.maximum(
        geometric_means / geometric_means.max(axis=1, keepdims=True),
        _LEAST_ODDS,
        order="C",
    )


def compute_term_odds(weights: np.ndarray) -> np.ndarray:
    """Compute each term's topic ``odds`` from a matrix of pseudo-counts."""
    elog_beta = dirichlet_expectation(weights, axis=0)
    return odds(np.exp(elog_beta - elog_beta.max(axis=1, keepdims=True)))


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def blocks(
    documents: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket non-empty count vectors by length; yield row indexes and padded terms and counts."""
    lengths = documents["term_indexes"].value_lengths().to_numpy().astype(np.int64)
    terms = documents["term_indexes"].flatten().to_numpy()
    counts = documents["term_counts"].flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        width = lengths[remaining[0]]
        row_indexes = remaining[: max(_ENTRIES_PER_GROUP // width, 1)]
        remaining = remaining[len(row_indexes) :]
        valid_mask = np.arange(width) < lengths[row_indexes, None]
        flat_indexes = offsets[row_indexes, None] + np.arange(width) * valid_mask
        yield row_indexes, terms[flat_indexes], counts[flat_indexes] * valid_mask


class DocumentBlock:
    """A block of padded documents, with the topic odds for each of their terms."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, term_odds: np.ndarray):
        self.precision = (
            np.float64 if terms.shape[1] > _LONG_DOCUMENT else term_odds.dtype
        )
        self.terms = terms.astype(np.intp)
        self.counts = counts.astype(self.precision)
        self.odds = (
            term_odds.take(self.terms, axis=0)
            .swapaxes(1, 2)
            .astype(self.precision, "C")
        )

    def settle(self, prior: np.ndarray, tolerance: tuple[float, float]) -> np.ndarray:
        """Iterate to convergence; return each document's expected topic counts plus the prior."""
        prior, entry_odds, counts = prior.astype(self.precision), self.odds, self.counts
        rtol = max(tolerance[1], _ROUNDING_ERRORS * np.finfo(self.precision).eps)
        thresholds = np.maximum(
            tolerance[0] * len(prior), rtol * (counts.sum(axis=1) + prior.sum())
        )

        def step(mixtures: np.ndarray) -> np.ndarray:
            topic_odds, scales = _compute_e_step_factors(mixtures, entry_odds, counts)
            return prior + topic_odds * (entry_odds @ scales[:, :, None])[:, :, 0]

        posterior = np.ones((len(counts), len(prior)), self.precision)
        row_indexes, active = np.arange(len(counts)), np.ones(len(counts), bool)
        start = step(step(posterior))
        for iteration in itertools.count():
            first = step(start)
            second = step(first)
            posterior[row_indexes[active]] = second[active]
            active &= np.abs(second - first).sum(axis=1) > thresholds[row_indexes]
            if not active.any():
                return posterior
            start = (
                step(_squarem_extrapolate(start, first, second, prior))
                if iteration < _LEAPS
                else second
            )
            if 2 * np.count_nonzero(active) <= len(active):
                row_indexes, start, entry_odds, counts, active = (
                    values[active]
                    for values in (row_indexes, start, entry_odds, counts, active)
                )

    def attribute(
        self,
        mixtures: np.ndarray,
        totals: np.ndarray,
        sample_weights: np.ndarray | int = 1,
    ) -> None:
        """Add expected topic-term counts, scaled by ``sample_weights``, to ``totals`` in place."""
        topic_odds, scales = _compute_e_step_factors(mixtures, self.odds, self.counts)
        topic_odds *= sample_weights
        for topic, term_totals in enumerate(totals):
            contributions = self.odds[:, topic] * scales * topic_odds[:, topic, None]
            np.add.at(
                term_totals,
                self.terms.ravel(),
                contributions.ravel().astype(np.float64),
            )


def _compute_e_step_factors(
    mixtures: np.ndarray, entry_odds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's topic odds and the factors that scale joint odds to term counts."""
    topic_odds = odds(np.exp(digamma(mixtures)))
    return topic_odds, counts / (topic_odds[:, None] @ entry_odds)[:, 0]


def _squarem_extrapolate(
    start: np.ndarray, first: np.ndarray, second: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Extrapolate with SQUAREM (Varadhan and Roland, 2008), at most halving any topic's count."""
    first_diff = first - start
    second_diff = second - 2 * first + start
    ratio = (first_diff * first_diff).sum(axis=1) / (
        (second_diff * second_diff).sum(axis=1) + _LEAST_ODDS
    )
    step_size = np.sqrt(ratio).clip(1, _LONGEST_LEAP)[:, None]
    return np.maximum(
        start + step_size * (2 * first_diff + step_size * second_diff),
        (second + prior) / 2,
    )


def compute_sufficient_stats(
    block_rows: Iterable[tuple[pa.Scalar, ...]],
    pass_index: int,
    term_odds: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Return a task's sample size, summed E[log mixture] and topic-term counts as a flat array."""
    header_size = 1 + len(prior)
    stats = np.zeros(header_size + term_odds.size)
    for document_count, *columns in block_rows:
        terms, counts, sample_counts = (
            np.frombuffer(values.as_buffer(), dtype).reshape(document_count.as_py(), -1)
            for values, dtype in zip(columns, (np.int32, np.float32, np.uint8))
        )
        sampled_rows = np.flatnonzero(sample_counts[:, pass_index])
        block = DocumentBlock(terms[sampled_rows], counts[sampled_rows], term_odds)
        mixtures = block.settle(prior, FIT_TOLERANCE)
        sample_weights = sample_counts[sampled_rows, pass_index]
        block.attribute(
            mixtures,
            stats[header_size:].reshape(len(prior), -1),
            sample_weights[:, None],
        )
        stats[0] += sample_weights.sum()
        stats[1:header_size] += sample_weights @ dirichlet_expectation(
            mixtures.astype(np.float64), axis=1
        )
    return stats


def blend(
    weights: np.ndarray, counts: np.ndarray, rate: float, term_prior: float
) -> np.ndarray:
    """Interpolate the weights towards a pass's counts plus the prior, at learning rate ``rate``."""
    return (1 - rate) * weights + rate * (counts + term_prior)


def with_mixtures(
    batch: pa.RecordBatch, term_odds: np.ndarray, prior: np.ndarray
) -> pa.RecordBatch:
    """Replace the count vector columns with a topic ``mixture``, all zeros for empty documents."""
    mixtures = np.zeros((len(batch), len(prior)))
    for row_indexes, terms, counts in blocks(batch):
        posterior = DocumentBlock(terms, counts, term_odds).settle(prior, FIT_TOLERANCE)
        mixtures[row_indexes] = posterior / posterior.sum(axis=1, keepdims=True)
    batch = batch.append_column("mixture", to_arrow_lists(mixtures))
    return batch.drop_columns(["term_indexes", "term_counts"])


def expected_counts(
    batches: Iterable[pa.RecordBatch], exp_elog_beta: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the expected term-topic counts over one partition's count vectors."""
    term_odds = odds(exp_elog_beta)
    totals = np.zeros(exp_elog_beta.shape[::-1])
    prior = np.full(len(totals), 1 / len(totals))
    for batch in batches:
        for _, terms, counts in blocks(batch):
            block = DocumentBlock(terms, counts, term_odds)
            block.attribute(block.settle(prior, _UPDATE_TOLERANCE), totals)
    seen_terms = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        {
            "term_index": pa.array(seen_terms, pa.int32()),
            "weights": to_arrow_lists(totals.T[seen_terms]),
        }
    )
