"""Log-likelihood of whole documents under a gated recurrent language model."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize

#: Words with a probability of their own; the others share one class for each of FORMS word forms.
FREQUENT, CLASSES, FORMS = 2_000, 40, 32
HIDDEN, WINDOW, STREAMS = 32, 32, 256
#: Rounds of training, after each of which the copies of the weights are averaged. All learned tokens are
#: read once; up to PASSES times while that is at most REPEATED_TOKENS.
ROUNDS, PASSES, REPEATED_TOKENS = 8, 4, 2_400_000
#: Learned tokens for each copy of the weights at least, if there are as many, and weights averaged together.
COPY_TOKENS, WEIGHTS_PIECE = 500_000, 1_024
#: Tokens that one chunk of documents holds at most (a single longer document is a chunk).
CHUNK_TOKENS = 4_000_000
END = b""


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def form(word: bytes) -> int:
    """The form class of a word: a hash of its last letters."""
    return crc32(word[-3:]) % FORMS


class Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as numbers of the distinct words of their chunk."""

    def row(known: Numbers, docs: list, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({
            "chunk": [uuid.uuid4().int >> 65], "doc_ids": [[d for d, _, _ in docs]], "learned": [[f for _, f, _ in docs]],
            "lengths": [[len(t) for _, _, t in docs]], "tokens": [np.concatenate([t for _, _, t in docs]).astype("<i4").tobytes()],
            "words": [np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known)).view(np.int64)],
            "counts": [counts], "forms": [np.fromiter(map(form, known), np.int32, len(known))]})

    for batch in batches:
        known, docs, total = Numbers(), [], 0
        for doc_id, learned, text in zip(batch["doc_id"].tolist(), batch["learned"].tolist(), batch["text"], strict=True):
            own = words(text)
            docs.append((None if pd.isna(doc_id) else int(doc_id), bool(learned), np.fromiter(map(known.__getitem__, own), np.int32, len(own))))
            total += len(own)
            if total >= CHUNK_TOKENS:
                yield row(known, docs, _counts(known, docs))
                known, docs, total = Numbers(), [], 0
        if docs:
            yield row(known, docs, _counts(known, docs))


def _counts(known: Numbers, docs: list) -> np.ndarray:
    counts = np.zeros(len(known), np.int64)
    for _, learned, tokens in docs:
        if learned:
            counts += np.bincount(tokens, minlength=len(known)) if len(tokens) > 5_000 else 0
            if len(tokens) <= 5_000:
                np.add.at(counts, tokens, 1)
    return counts


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class LanguageModel:
    """A gated recurrent unit that reads one token after another and gives the probability of
    the next: of its class, times that of the word in the class.

    Tokens are numbered: frequent words by count, then one number for each form class. A word
    class is a run of frequent words with about equal shares of the square roots of counts;
    each form class is a class by itself, in which words have smoothed corpus frequencies."""

    starts: np.ndarray  # first frequent word of each class, and their number
    inputs: np.ndarray
    state: np.ndarray
    bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, form_counts: np.ndarray, seed: int = 7) -> LanguageModel:
        """Starts as the unigram model of the counts (frequent words in falling order)."""
        rng = np.random.default_rng(seed)
        root = np.cumsum(np.sqrt(counts + 0.5))
        number = np.minimum((root / root[-1] * CLASSES).astype(int), CLASSES - 1) if len(counts) else np.empty(0, int)
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        mass = np.add.reduceat(counts + 0.5, starts) if len(counts) else np.empty(0)
        mass = np.concatenate([mass, form_counts])
        n, h = len(counts) + FORMS, HIDDEN
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(np.append(starts, len(counts)), draw(n, 3 * h), draw(h, 3 * h), np.zeros(3 * h, np.float32), draw(h, len(mass)) * 0.1,
                   np.log(mass / mass.sum()).astype(np.float32), draw(len(counts), h) * 0.1, np.log(counts + 0.5).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        """All that training changes, in place."""
        return [self.inputs, self.state, self.bias, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def classes(self) -> np.ndarray:
        """The class of each token number."""
        own = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return np.concatenate([own, len(self.starts) - 1 + np.arange(FORMS)])

    def step(self, token: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        h = HIDDEN
        given, own = self.inputs[token] + self.bias, hidden @ self.state
        gates = _sigmoid(given[:, : 2 * h] + own[:, : 2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h :] + reset * own[:, 2 * h :])
        return new + keep * (hidden - new), keep, reset, new, own[:, 2 * h :]

    def log_probabilities(self, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of each target's probability; of its class, for words that are not frequent."""
        scores = hidden @ self.to_class + self.class_bias
        top = scores.max(axis=1)
        group = self.classes()[target]
        out = scores[np.arange(len(target)), group] - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(len(self.starts)))
        for c in range(len(self.starts) - 1):
            first, last = self.starts[c], self.starts[c + 1]
            rows = order[edges[c] : edges[c + 1]]
            if last - first > 1 and len(rows):
                inner = hidden[rows] @ self.to_word[first:last].T + self.word_bias[first:last]
                top = inner.max(axis=1)
                out[rows] += inner[np.arange(len(rows)), target[rows] - first] - top - np.log(np.exp(inner - top[:, None]).sum(axis=1))
        return out

    def score(self, docs: list[np.ndarray], end: int) -> np.ndarray:
        """Summed log-probabilities of each document's tokens. Documents run side by side, the
        longest first, in windows of tokens; each keeps its state from window to window."""
        out = np.zeros(len(docs))
        order = np.argsort([-len(d) for d in docs], kind="stable")
        for first in range(0, len(order), 512):
            rows = order[first : first + 512]
            lengths = np.array([len(docs[i]) for i in rows])
            hidden, last = np.zeros((len(rows), HIDDEN), np.float32), np.full(len(rows), end)
            for at in range(0, int(lengths.max(initial=0)), WINDOW):
                active = int((lengths > at).sum())
                block = np.full((WINDOW, active), -1)
                for n, i in enumerate(rows[:active]):
                    own = docs[i][at : at + WINDOW]
                    block[: len(own), n] = own
                steps, hidden, last = [], hidden[:active], last[:active]
                for line in block:
                    live = int((line >= 0).sum())
                    if not live:
                        break
                    hidden, last = self.step(last[:live], hidden[:live])[0], line[:live]
                    steps.append(hidden)
                counts = [len(s) for s in steps]
                found = self.log_probabilities(np.concatenate(steps), np.concatenate([line[:n] for line, n in zip(block, counts)]))
                np.add.at(out, rows[np.concatenate([np.arange(n) for n in counts])], found)
        return out


def train(model: LanguageModel, runs: Iterable[np.ndarray], end: int, rate: float) -> int:
    """One pass over runs of whole documents, by truncated backpropagation through time: the tokens of
    a run stand in parallel streams whose state, but not its gradient, is carried from window to
    window. An end token clears it. Returns the number of tokens."""
    h, group, count, total = HIDDEN, model.classes(), 0, 0
    weights = model.weights()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for tokens in runs:
        if not len(tokens):
            continue
        total += len(tokens)
        width = max(1, min(STREAMS, len(tokens) // (8 * WINDOW)))  # at least eight steps, in a long enough run
        length = -(-len(tokens) // width)  # the last stream is filled up from the start of the run
        before_all, wanted_all = (np.resize(t, width * length).reshape(width, length).T for t in (np.append(end, tokens[:-1]), tokens))
        hidden = np.zeros((width, h), np.float32)
        for at in range(0, length, WINDOW):
            given, wanted = before_all[at : at + WINDOW], wanted_all[at : at + WINDOW]
            trace = []
            for token in given:
                before = hidden * (token != end)[:, None].astype(np.float32)
                hidden, *rest = model.step(token, before)
                trace.append((hidden, before, *rest))
            flat, target = np.concatenate([t[0] for t in trace]), wanted.ravel()
            error = _softmax(flat @ model.to_class + model.class_bias)
            error[np.arange(len(target)), group[target]] -= 1
            error /= len(target)
            back = error @ model.to_class.T
            to_word, word_bias = np.zeros_like(model.to_word), np.zeros_like(model.word_bias)
            order = np.argsort(group[target], kind="stable")
            edges = np.searchsorted(group[target][order], np.arange(len(model.starts)))
            for c in range(len(model.starts) - 1):
                first, last = model.starts[c], model.starts[c + 1]
                rows = order[edges[c] : edges[c + 1]]
                if last - first > 1 and len(rows):
                    own = flat[rows]
                    inner = _softmax(own @ model.to_word[first:last].T + model.word_bias[first:last])
                    inner[np.arange(len(rows)), target[rows] - first] -= 1
                    inner /= len(target)
                    to_word[first:last], word_bias[first:last] = inner.T @ own, inner.sum(axis=0)
                    back[rows] += inner @ model.to_word[first:last]
            back, later = back.reshape(len(given), width, h), np.zeros((width, h), np.float32)
            into, inner = np.empty((2, len(given), width, 3 * h), np.float32)
            for t in range(len(given) - 1, -1, -1):
                _, before, keep, reset, new, own = trace[t]
                flow = back[t] + later
                d_new = flow * (1 - keep) * (1 - new * new)
                into[t, :, :h] = flow * (before - new) * keep * (1 - keep)
                into[t, :, h : 2 * h] = d_new * own * reset * (1 - reset)
                into[t, :, 2 * h :] = d_new
                inner[t, :, : 2 * h], inner[t, :, 2 * h :] = into[t, :, : 2 * h], d_new * reset
                later = (flow * keep + inner[t] @ model.state.T) * (given[t] != end)[:, None].astype(np.float32)
            into, inner = into.reshape(-1, 3 * h), inner.reshape(-1, 3 * h)
            order = np.argsort(given.ravel(), kind="stable")
            seen, firsts = np.unique(given.ravel()[order], return_index=True)
            inputs = np.zeros_like(model.inputs)
            inputs[seen] = np.add.reduceat(into[order], firsts)
            slopes = [inputs, np.concatenate([t[1] for t in trace]).T @ inner, into.sum(axis=0), flat.T @ error, error.sum(axis=0), to_word, word_bias]
            count += 1
            norm = np.sqrt(sum(float(np.vdot(s, s)) for s in slopes))
            for weight, slope, (one, two) in zip(weights, slopes, moments, strict=True):
                slope *= np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
                one += np.float32(0.1) * (slope - one)
                two += np.float32(0.01) * (slope * slope - two)
                weight -= np.float32(rate / (1 - 0.9**count)) * one / (np.sqrt(two * np.float32(1 / (1 - 0.99**count))) + np.float32(1e-8))
    return total


def train_on_chunks(model: LanguageModel, chunks: DataFrame, number: Callable, end: int, n: int) -> None:
    """Train on all `n` learned tokens of the stored chunks; `number` gives the token numbers of words and forms.

    In each round every task trains a copy of the weights on the next share of the learned documents of its
    chunks. The copies are averaged by number of tokens, piece by piece, in Spark."""
    passes = int(np.clip(REPEATED_TOKENS // max(n, 1), 1, PASSES))
    chunks = chunks.select("learned", "lengths", "tokens", "words", "forms").coalesce(max(1, n // COPY_TOKENS))

    def documents(batches: Iterable[pd.DataFrame], turn: int) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in batch.itertuples():
                lengths = np.asarray(chunk.lengths, np.int64)
                own = np.where(np.asarray(chunk.learned, bool), lengths, 0)
                share = (np.cumsum(own) - own) * ROUNDS // max(1, own.sum())
                chosen = (own > 0) & ((share - turn * passes) % ROUNDS < passes)
                yield number(np.asarray(chunk.words, np.int64), np.asarray(chunk.forms))[0][
                    np.frombuffer(chunk.tokens, "<i4")[np.repeat(chosen, lengths)]]

    def average(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in batches:
            for piece, size, values in zip(batch["piece"], batch["n"], batch["weights"], strict=True):
                own = sums.setdefault(piece, [0, 0.0])
                own[0] += size
                own[1] = own[1] + size * np.frombuffer(values, "<f4").astype(float)
        yield pd.DataFrame({"piece": list(sums), "weights": [(total / size).astype("<f4").tobytes() for size, total in sums.values()]})

    for turn in range(ROUNDS):
        def copy(batches: Iterable[pd.DataFrame], turn: int = turn) -> Iterator[pd.DataFrame]:
            size = train(model, documents(batches, turn), end, 0.01 * (1 - turn / ROUNDS) + 0.001)
            if size:
                flat = np.concatenate([w.ravel() for w in model.weights()]).astype("<f4")
                pieces = [flat[k : k + WEIGHTS_PIECE].tobytes() for k in range(0, len(flat), WEIGHTS_PIECE)]
                yield pd.DataFrame({"piece": range(len(pieces)), "n": size, "weights": pieces})

        found = (chunks.mapInPandas(copy, "piece int, n long, weights binary").repartition("piece")
                 .mapInPandas(average, "piece int, weights binary").toPandas().sort_values("piece"))
        if len(found):
            flat, at = np.frombuffer(b"".join(found["weights"]), "<f4"), 0
            for weight in model.weights():
                weight[...] = flat[at : at + weight.size].reshape(weight.shape)
                at += weight.size


def document_scores(docs: DataFrame, learned) -> DataFrame:
    """Score whole texts with a model learned from the rows where the condition `learned` holds.

    Returns one row per row of `docs` (doc_id and text are read): doc_id, learned, n_tokens (words
    and the end), n_known (tokens that occur in learned texts), train_tokens, base_score (log10
    under smoothed word frequencies) and score (log10 under the recurrent model).

    1. Each batch of documents is stored as a chunk: its distinct words, how often the learned
       texts in it have them, and its texts as numbers of these words.
    2. Counts are summed over all chunks. The most frequent words and the recurrent network,
       trained on the learned texts of all chunks, are the part of the model that every task gets.
    3. Each chunk gets the totals of its own words and is scored. So the model knows the
       count of every word of the corpus, and no task holds more of them than its chunk has.

    Words outside the learned texts have the share that smoothing keeps for them, so both scores are
    log-probabilities. Null texts are empty: one end token. Null ids stay and are scored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    chunks = materialize(docs.mapInPandas(_chunks, "chunk long, doc_ids array<long>, learned array<boolean>, lengths array<int>, "
                                          "tokens binary, words array<long>, counts array<long>, forms array<int>"), "chunks", rows_per_file=1)
    each = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts", "forms")).alias("at", "w")).select(
        "chunk", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"), F.col("w.forms").alias("form"))
    totals = materialize(each.where("n > 0").groupBy("word", "form").agg(F.sum("n").alias("total")), "word-counts")
    size = totals.agg(F.sum("total"), F.count("*")).first()
    n, distinct = int(size[0] or 0), int(size[1])
    top = totals.orderBy(F.desc("total"), "word").limit(FREQUENT).toPandas()
    by_form = dict(totals.groupBy("form").agg(F.sum(F.col("total") + 0.5)).collect())  # one row for each form
    own = top.groupby("form")["total"].agg(lambda t: float((t + 0.5).sum())).to_dict() if len(top) else {}
    rest = np.array([max(0.0, by_form.get(f, 0.0) - own.get(f, 0.0)) + 0.5 for f in range(FORMS)])

    model = LanguageModel.start(top["total"].to_numpy(float), rest)
    frequent = {int(w): k for k, w in enumerate(top["word"])}
    end_word = int(np.uint64(xxhash.xxh3_64_intdigest(END)).astype(np.int64))
    end = frequent.get(end_word, len(frequent) + form(END))
    keys, places = np.array(sorted(frequent), np.int64), np.array([frequent[w] for w in sorted(frequent)], np.int64)

    def number(word: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token number of each word, and whether it is frequent."""
        if not len(keys):
            return forms.astype(np.int32), np.zeros(len(word), bool)
        place = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
        hit = keys[place] == word
        return np.where(hit, places[place], len(keys) + forms).astype(np.int32), hit

    train_on_chunks(model, chunks, number, end, n)

    known = each.join(totals.select("word", "total"), "word").select(F.col("chunk").alias("of"), "at", "total")

    def run(chunks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        for chunk in chunks.itertuples():
            word, forms = np.asarray(chunk.words, np.int64), np.asarray(chunk.forms)
            count = np.zeros(len(word))
            count[known["at"].to_numpy(np.int64)] = known["total"].to_numpy(float)
            base = np.log10((count + 0.5) / (n + 0.5 * (distinct + 1)))
            numbers, hit = number(word, forms)
            inside = np.where(hit, 0.0, np.log((count + 0.5) / rest[forms]))
            tokens, lengths = np.frombuffer(chunk.tokens, "<i4"), np.asarray(chunk.lengths)
            ends = np.cumsum(lengths)
            ids = pd.array([None if pd.isna(d) else int(d) for d in chunk.doc_ids], "Int64")
            first = 0
            while first < len(lengths):  # about 500,000 tokens at a time
                start = ends[first] - lengths[first]
                last = max(first + 1, int(np.searchsorted(ends, start + 500_000)))
                own, starts = tokens[start : ends[last - 1]], ends[first:last] - lengths[first:last] - start
                score = model.score(np.split(numbers[own], starts[1:]), end) + np.add.reduceat(inside[own], starts)
                found.append(pd.DataFrame({
                    "doc_id": ids[first:last], "learned": np.asarray(chunk.learned, bool)[first:last],
                    "n_tokens": lengths[first:last], "n_known": np.add.reduceat((count > 0)[own].astype(np.int64), starts),
                    "train_tokens": n, "base_score": np.add.reduceat(base[own], starts), "score": score / np.log(10)}))
                first = last
        return pd.concat(found, ignore_index=True)

    # One chunk and the totals of its words at a time, however many chunks a task has.
    return chunks.select("chunk", "doc_ids", "learned", "lengths", "tokens", "words", "forms").groupBy("chunk").cogroup(known.groupBy("of")).applyInPandas(
        run, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
