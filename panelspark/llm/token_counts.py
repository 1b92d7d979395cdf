"""Token counts of texts under a unigram model over a public vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log-probability of a piece: BASE - ln(rank + 1), rank being its place in the vocabulary
#: file. With 5, words are cut as by the vocabulary's own merges in about 95 % of cases.
BASE = -5.0
SPACE = "▁"
#: Words whose counts a Python worker remembers.
CACHED_WORDS = 400_000


class UnigramTrie:
    """Number of tokens of each word in its most likely segmentation.

    Distinct words are put into a trie. A trie node stands for a prefix; the forward score
    and token count of the best segmentation up to it are computed once for all words
    that share it, and the node where a word ends gives its count. The trie is visited in
    order of its sorted words, so only the nodes of the current path are held."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - 10.0  # for each byte of a character outside the vocabulary
        self.counts: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramTrie:
        """Scores by rank from a sentencepiece model; control and byte pieces are left out."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls({p: BASE - math.log(rank + 1) for rank, p in enumerate(pieces)})

    def add(self, words: Iterable[str]) -> None:
        """Insert words and store the token count of each."""
        if len(self.counts) > CACHED_WORDS:
            self.counts = {}
        scores, longest = self.scores, self.longest
        path, best, tokens = "", [0.0], [0]
        for word in sorted(w for w in set(words) if w not in self.counts):
            text = SPACE + word
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + size * self.unknown, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = text
            self.counts[word] = tokens[-1]


_tries: dict[str, UnigramTrie] = {}


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each whole text: doc_id, n_words (split at white space) and n_tokens.

    `vocabulary` is the path of a sentencepiece model. Null and blank texts have none.
    One row for each row of `docs`, in which other columns are ignored."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if vocabulary not in _tries:
            _tries[vocabulary] = UnigramTrie.from_file(vocabulary)
        trie = _tries[vocabulary]
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                words = [(t or "").split() for t in part["text"]]
                trie.add(w for own in words for w in own)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_words": [len(w) for w in words],
                                    "n_tokens": [sum(map(trie.counts.__getitem__, w)) for w in words]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, n_words long, n_tokens long")
