"""Token counts of documents under a unigram tokenizer.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest
total score.  The best cut of a word's first *i* bytes does not depend on what
follows, so words that start alike share that work: distinct words are inserted
in a trie, and each new node computes its best score and piece count once from
the nodes above it.  The count at a word's last node is the word's count; a
document's count is the sum over its words.

Texts are read where they are stored, and one number per document is returned;
nothing is shuffled.  The trie of a task is emptied when it is full, so memory
does not grow with the number of distinct words.  A word of more than
``LONGEST_SHARED`` bytes is scored by itself, in a window as long as the longest
piece.

Defined cases: a null or empty text has no words and no tokens; of equally good
cuts the one with fewer pieces counts; documents of any length are read whole.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import PATTERN, read_ranks


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities for a vocabulary that is ordered by frequency but
    carries none: by Zipf's law a piece's share falls with its rank."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


# Bytes of a word up to which its prefixes are kept in the trie.
LONGEST_SHARED = 1_000


class PieceTrie:
    """Distinct words with the best cut of each of their prefixes."""

    def __init__(self, scores: dict[bytes, float], max_nodes: int = 700_000):
        self.scores, self.max_nodes = scores, max_nodes
        self.longest = max(map(len, scores))
        self._empty()

    def _empty(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces in the best cut of ``word``."""
        known = self.counts.get(word)
        if known is not None:
            return known
        data = word.encode()
        if len(data) > LONGEST_SHARED:
            return self._count_alone(data)
        if len(self.best) > self.max_nodes:
            self._empty()
        path, children, best, pieces = [0], self.children, self.best, self.pieces
        for end in range(1, len(data) + 1):
            key = path[-1] << 8 | data[end - 1]
            node = children.get(key)
            if node is None:
                node = children[key] = len(best)
                top, fewest = self._best_end(data, end, [(best[n], pieces[n]) for n in path[-self.longest:]])
                best.append(top)
                pieces.append(fewest)
            path.append(node)
        count = pieces[path[-1]]
        if len(word) < 64:
            self.counts[word] = count
        return count

    def _best_end(self, data: bytes, end: int, before: Sequence[tuple[float, int]]) -> tuple[float, int]:
        """Score and piece count of the best cut of ``data[:end]``, from those
        of the prefixes ``before`` it."""
        top, fewest = -math.inf, 0
        for start, (best, pieces) in enumerate(before, end - len(before)):
            score = self.scores.get(data[start:end])
            if score is not None:
                score += best
                if score > top or score == top and pieces + 1 < fewest:
                    top, fewest = score, pieces + 1
        if not fewest:
            raise ValueError("the vocabulary does not hold all single bytes")
        return top, fewest

    def _count_alone(self, data: bytes) -> int:
        """The count of a word too long to be worth sharing.  Only the prefixes
        that one piece can reach back to are held."""
        window = deque([(0.0, 0)], self.longest)
        for end in range(1, len(data) + 1):
            window.append(self._best_end(data, end, window))
        return window[-1][1]


@lru_cache(maxsize=2)
def _trie(file_name: str) -> PieceTrie:
    with open(SparkFiles.get(file_name), "rb") as f:
        return PieceTrie(rank_scores(read_ranks(f.read())))


def count_tokens(spark: SparkSession, text: Column, rank_file: str, pattern: str = PATTERN) -> Column:
    """A struct ``n_words`` (pieces of text that the split pattern yields) and
    ``n_tokens`` for each text, with the vocabulary in ``rank_file``."""
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie, words = _trie(name), regex.compile(pattern)
        for texts in batches:
            found = (words.findall(t) if t else [] for t in texts)
            yield pd.DataFrame([(len(w), sum(map(trie.count, w))) for w in found], columns=["n_words", "n_tokens"])

    counts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(counts, "n_words long, n_tokens long")(text)
