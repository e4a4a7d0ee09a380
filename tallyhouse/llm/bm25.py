"""A BM25 inverted index (Robertson and Zaragoza, 2009) of one document shard, weighted by corpus-wide statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.ragged import RaggedArray, concat_ranges

_DOCUMENT_BITS = 24
_DOCUMENT_MASK = np.uint64((1 << _DOCUMENT_BITS) - 1)

# Weights quantised to this step sum exactly in any order, so ties are preserved however the index is sharded.
_WEIGHT_STEP = 2.0**-28

FREQUENCY_BITS = 20


@dataclass(frozen=True)
class Postings:
    """Per-document term frequencies, sorted by term and document. A term is the top 40 bits of a word's hash."""

    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray) -> Postings:
        keys, counts = np.unique(
            words.values & ~_DOCUMENT_MASK | words.rows.astype(np.uint64),
            return_counts=True,
        )
        return cls(
            keys & ~_DOCUMENT_MASK, (keys & _DOCUMENT_MASK).astype(np.intp), counts
        )

    @property
    def frequency_buckets(self) -> np.ndarray:
        """Each posting's hash bucket in the corpus's fixed-size document frequency table."""
        return (self.terms >> 64 - FREQUENCY_BITS).astype(np.intp)


@dataclass(frozen=True)
class Bm25Weighting:
    """Corpus-wide BM25 statistics and parameters. Terms that occur in at least half the documents get zero weight."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: float, num_words: float
    ) -> Bm25Weighting:
        odds = (num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        return cls(
            np.log(np.maximum(odds, 1)).astype(np.float32),
            max(num_words, 1) / max(num_docs, 1),
        )


class Bm25Index:
    """An inverted index that scores all documents in a shard, using one of them as the query."""

    def __init__(self, words: RaggedArray, weighting: Bm25Weighting):
        postings = Postings.of(words)
        self.size = len(words)
        idf = weighting.idf[postings.frequency_buckets]
        nonzero_idx = np.flatnonzero(idf > 0)
        self._terms, first_idx, lengths = np.unique(
            postings.terms[nonzero_idx], return_index=True, return_counts=True
        )
        self._documents, self._counts, self._lengths = (
            array.astype(np.min_scalar_type(array.max(initial=0)))
            for array in (
                postings.documents[nonzero_idx],
                postings.counts[nonzero_idx],
                lengths,
            )
        )
        self._idf = idf[nonzero_idx[first_idx]]
        self._saturation = weighting.k1 + 1
        self._damping = weighting.k1 * (
            1 - weighting.b + weighting.b * words.lengths / weighting.mean_length
        )

    def _postings(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting indices and corresponding term indices for the selected documents."""
        posting_idx = np.flatnonzero(doc_mask.take(self._documents))
        return posting_idx, np.repeat(np.arange(len(self._terms)), self._lengths).take(
            posting_idx
        )

    def entries(
        self, doc_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, document and weight of every posting for the selected documents, sorted by term."""
        posting_idx, term_idx = self._postings(doc_mask)
        documents = self._documents[posting_idx]
        counts = self._counts[posting_idx]
        max_weights = self._idf[term_idx].astype(np.float64) * self._saturation
        weights = max_weights * counts / (counts + self._damping.take(documents))
        return (
            self._terms[term_idx],
            documents,
            np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP,
        )

    def queries(self, doc_mask: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return the selected documents' sorted vocabulary, and each document's terms as indices into it."""
        posting_idx, term_idx = self._postings(doc_mask)
        documents = self._documents[posting_idx]
        is_first = np.diff(term_idx, prepend=-1) > 0
        vocab_idx = (np.cumsum(is_first) - 1).astype(np.min_scalar_type(is_first.sum()))
        lengths = np.bincount(documents, minlength=self.size)[doc_mask]
        return self._terms[term_idx[is_first]], RaggedArray.of_lengths(
            vocab_idx[np.argsort(documents, kind="stable")], lengths
        )

    def scores(self, query_document: int) -> np.ndarray:
        terms, documents, weights = self.entries(np.ones(self.size, bool))
        is_query_term = np.isin(terms, terms[documents == query_document])
        return np.bincount(documents[is_query_term], weights[is_query_term], self.size)
