"""Toxicity of texts by a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import join_small, materialize

#: Labelled texts and characters from which one copy of the weights learns, about; more texts are learned by more copies.
COPY_TEXTS, COPY_CHARS = 4_000, 32_000_000
#: Texts with at least this score are toxic.
TOXIC = 0.7

BUCKETS, WIDTH, FILTERS, SPANS = 1 << 15, 12, 8, (1, 2, 3)
#: Lengths of the prefixes, and of the longest word that is read in one piece, in bytes.
PREFIXES, LONGEST = (3, 4, 5, 6, 7, 8), 24
#: Punctuation, signs and digits between the words of a long run: ASCII, general, East Asian and full-width.
BETWEEN = re.compile("[!-@\\[-`{-~\u2010-\u205e\u3000-\u3004\u3008-\u3020\uff01-\uff20]+")
#: Words whose filters are pooled together, and words that a Python worker remembers.
SEGMENT, CACHED_WORDS = 64, 250_000
#: Passes over the fitted texts; with few texts, as many as give this number of steps. A step reads
#: this many texts and segments at most (a single text may be longer).
EPOCHS, STEPS, STEP_TEXTS, STEP_SEGMENTS = 4, 400, 64, 1024
#: Numbers of the weights that are averaged together.
WEIGHTS_PIECE = 1 << 13

#: Frequent function words, by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was are be this on as by it an or from",
    "de": "der die das und ist nicht von zu mit den des ein eine für auf im dem sich auch",
    "fr": "le les des du et est que qui pour dans une au sur avec pas par ce plus il",
    "es": "el los las del y es que una por con para se su no al lo como más",
    "it": "il di che non per gli della con sono una nel più anche come",
    "pt": "o os do da em um uma não para com dos das ao mais como",
    "nl": "het een van en niet op te dat voor met zijn aan door ook",
}
LANGUAGES = sorted(FUNCTION_WORDS)
_VOTES = {w: np.array([w in FUNCTION_WORDS[g].split() for g in LANGUAGES]) for ws in FUNCTION_WORDS.values() for w in ws.split()}
_NO_VOTE = np.zeros(len(LANGUAGES), bool)


def guess_language(votes: np.ndarray) -> str:
    """The language with most function words; `other` without any. `votes` has a row per word."""
    total = votes.sum(axis=0)
    return LANGUAGES[int(total.argmax())] if total.any() else "other"


def pieces(word: str) -> list[str]:
    """A run without white space as words that are read whole: itself up to LONGEST bytes, otherwise its parts
    between punctuation. A part that is still longer, as in scripts written without spaces, gives a piece
    of about the longest prefix from each of its letters, so that a word in it is met wherever it stands."""
    if len(word) <= LONGEST and (word.isascii() or len(word.encode("utf-8", "surrogatepass")) <= LONGEST):
        return [word]
    out = []
    for part in filter(None, BETWEEN.split(word)):
        size = len(part.encode("utf-8", "surrogatepass"))
        if size > LONGEST:
            part = re.sub(r"\W|[\d_]", "", part.lower())
            width = max(2, max(PREFIXES) * len(part) // size)
            out.extend(part[k : k + width] for k in range(max(1, len(part) - width + 1)))
        else:
            out.append(part)
    return out or [word[:1]]


class Vocabulary(dict):
    """Numbers words (anything between white space) as they come; 0 is no word."""

    def __init__(self):
        super().__init__({"": 0})
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def number(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if max(map(len, words), default=0) > (LONGEST if text and text.isascii() else LONGEST // 4):
            words = [p for w in words for p in (pieces(w) if len(w) > LONGEST // 4 else (w,))]
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def described(self) -> tuple[np.ndarray, np.ndarray]:
        """Features and language votes of the words that came since the last call."""
        new, self.new = self.new, []
        if not new:
            return np.zeros((0, 1 + len(PREFIXES)), np.int32), np.zeros((0, len(LANGUAGES)), bool)
        return features(new), np.array([_VOTES.get(w.lower(), _NO_VOTE) for w in new], bool)


def features(words: list[str]) -> np.ndarray:
    """Buckets of each word's letters and of their prefixes (0: none), from a rolling hash
    over the first bytes of all words at once."""
    text = re.sub(r"[^\w\n]|[\d_]", "", "\n".join(words).lower())
    plain = np.array([w[:LONGEST] for w in text.encode("utf-8", "surrogatepass").split(b"\n")], f"S{LONGEST}")
    letters = plain.view(np.uint8).reshape(len(words), LONGEST).astype(np.uint32)
    out, code = np.zeros((len(words), 1 + len(PREFIXES)), np.int32), np.zeros(len(words), np.uint32)
    bucket = lambda c, salt: 1 + (((c + np.uint32(salt)) * np.uint32(0x85EBCA6B)) >> np.uint32(8)) % np.uint32(BUCKETS - 1)
    for n in range(LONGEST):
        code = (code ^ letters[:, n]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        if n + 1 in PREFIXES:
            out[:, 1 + PREFIXES.index(n + 1)] = np.where(letters[:, n] > 0, bucket(code, n), 0)
    out[:, 0] = np.where(letters[:, 0] > 0, bucket(code, 99), 0)
    return out


def segments(ids: np.ndarray) -> np.ndarray:
    """Rows of SEGMENT words and the two after them; missing words are 0."""
    rows = max(1, -(-len(ids) // SEGMENT))
    padded = np.zeros(rows * SEGMENT + max(SPANS) - 1, np.int32)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, SEGMENT + max(SPANS) - 1)[::SEGMENT]


@dataclass
class ToxicityModel:
    """Word embeddings are sums of hashed rows. Filters over one, two and three words are
    pooled by their maximum in each segment of 64 words; a text is judged by the mean
    of these over its segments and by their maximum, so its length does not matter."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    shifts: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, seed: int = 11) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        table[0] = 0
        return cls(table, {k: rng.normal(0, 0.4 / k**0.5, (k, WIDTH, FILTERS)).astype(np.float32) for k in SPANS},
                   {k: np.zeros(FILTERS, np.float32) for k in SPANS},
                   rng.normal(0, 0.1, 2 * len(SPANS) * FILTERS).astype(np.float32))

    def weight_arrays(self) -> list[np.ndarray]:
        return [self.table, self.weights, self.bias, *self.filters.values(), *self.shifts.values()]

    def flat(self) -> np.ndarray:
        """All weights, one after the other."""
        return np.concatenate([w.ravel() for w in self.weight_arrays()])

    def add(self, change: np.ndarray) -> None:
        """Add a change of all weights, in the order of `flat`."""
        at = 0
        for weight in self.weight_arrays():
            weight += change[at : at + weight.size].reshape(weight.shape)
            at += weight.size

    def projected(self, feats: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each place in the filter's span."""
        words = self.table[feats].sum(axis=1)
        return np.concatenate([words @ self.filters[k][j] for k in SPANS for j in range(k)], axis=1)

    def pooled(self, word_filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Filter maxima of each segment; `rows` index `word_filters`."""
        out, at = [], 0
        gathered = word_filters[rows]
        for k in SPANS:
            total = self.shifts[k] + sum(gathered[:, j : j + SEGMENT, at + j * FILTERS : at + (j + 1) * FILTERS] for j in range(k))
            out.append(total.max(axis=1))
            at += k * FILTERS
        return np.maximum(np.concatenate(out, axis=1), 0)

    def logits(self, pooled: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff([*starts, len(pooled)])[:, None]
        both = np.concatenate([np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)], axis=1)
        return both @ self.weights + self.bias

    def score(self, logits: np.ndarray, languages: list[str]) -> np.ndarray:
        """Probabilities in which each language's threshold is at TOXIC."""
        cut = np.array([self.thresholds.get(g, self.thresholds.get("", 0.0)) for g in languages])
        return 1 / (1 + np.exp(-np.clip(logits - cut + np.log(TOXIC / (1 - TOXIC)), -30, 30)))


def _summed(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the vectors `values` by their places `at`, one after the other for all `size` places."""
    return np.bincount((at[..., None] * WIDTH + np.arange(WIDTH)).ravel(), values.ravel(), size * WIDTH)


def _steps(order: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Cut `order` into the texts of one step each; `sizes` are their segments."""
    first, total = 0, 0
    for at, size in enumerate(sizes[order]):
        if at > first and (at - first == STEP_TEXTS or total + size > STEP_SEGMENTS):
            yield order[first:at]
            first, total = at, 0
        total += size
    yield order[first:]


def _train(model: ToxicityModel, feats: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, epochs: int,
           turn: int = 0, turns: int = 1) -> None:
    """Log loss by Adam. Only the word windows that give a maximum receive a gradient. With few texts, there are more
    passes than `epochs`. The passes are dealt over `turns`; this is one of them."""
    rng = np.random.default_rng(12 + turn)
    parts = {"table": model.table, "weights": model.weights}
    parts |= {f"f{k}": model.filters[k] for k in SPANS} | {f"s{k}": model.shifts[k] for k in SPANS}
    state = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in parts.items()}
    sizes, step, number_of = np.array([len(t) for t in texts]), 0, np.zeros(len(feats), np.int64)
    passes = -(-max(epochs, -(-STEPS // sum(1 for _ in _steps(np.arange(len(texts)), sizes)))) // turns)
    for done in range(passes):
        rate = 0.01 * (1 - (turn + done / passes) / turns) + 0.001
        for batch in _steps(rng.permutation(len(texts)), sizes):
            rows = np.concatenate([texts[i] for i in batch])
            starts = np.cumsum([0, *(len(texts[i]) for i in batch[:-1])])
            doc = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
            number_of[rows] = 1
            unique = np.flatnonzero(number_of)
            number_of[unique] = np.arange(len(unique))
            rows = number_of[rows]
            number_of[unique] = 0
            words = model.table[feats[unique]].sum(axis=1)
            inputs = words[rows]
            maxima, places = [], []
            for k in SPANS:
                total = model.shifts[k] + sum(inputs[:, j : j + SEGMENT] @ model.filters[k][j] for j in range(k))
                places.append(total.argmax(axis=1))
                maxima.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(maxima, axis=1)
            pooled = np.maximum(raw, 0)
            counts = np.bincount(doc)[:, None]
            mean, top = np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)
            both = np.concatenate([mean, top], axis=1)
            error = (1 / (1 + np.exp(-np.clip(both @ model.weights + model.bias, -30, 30))) - labels[batch]) / len(batch)
            slopes = {"weights": both.T @ error + 1e-4 * model.weights}
            model.bias -= np.float32(0.1 * error.sum())
            back = error[:, None] * model.weights
            half = back.shape[1] // 2
            flow = (back[:, :half] / counts)[doc] + np.where(pooled == top[doc], back[:, half:][doc], 0)
            flow = np.where(raw > 0, flow, 0).astype(np.float32)
            into = np.zeros(words.size)
            line = np.arange(len(doc))[:, None]
            for n, k in enumerate(SPANS):
                own = flow[:, n * FILTERS : (n + 1) * FILTERS]
                slopes[f"s{k}"] = own.sum(axis=0)
                slopes[f"f{k}"] = np.zeros_like(model.filters[k])
                for j in range(k):
                    at = rows[line, places[n] + j]
                    slopes[f"f{k}"][j] = np.einsum("sfd,sf->df", words[at], own)
                    into += _summed(at, own[:, :, None] * model.filters[k][j].T[None], len(words))
            into = np.repeat(into.reshape(-1, 1, WIDTH), feats.shape[1], axis=1)
            slopes["table"] = _summed(feats[unique], into, BUCKETS).reshape(BUCKETS, WIDTH).astype(np.float32)
            slopes["table"][0] = 0
            step += 1
            for name, slope in slopes.items():
                one, two = state[name]
                one *= 0.9
                one += 0.1 * slope
                two *= 0.99
                slope *= slope
                two += np.multiply(slope, 0.01, out=slope)
                np.sqrt(np.multiply(two, 1 / (1 - 0.99**step), out=slope), out=slope)
                slope += 1e-7
                parts[name] -= np.multiply(np.divide(one, slope, out=slope), rate / (1 - 0.9**step), out=slope)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the largest F1, midway between its neighbours; each logit has so many toxic and clean texts."""
    order = np.argsort(-logits, kind="stable")
    hits, found = np.cumsum(toxic[order]), np.cumsum((toxic + clean)[order])
    k = int((2 * hits / (found + toxic.sum())).argmax())
    low = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 1
    return float((logits[order[k]] + low) / 2)


def best_thresholds(found: pd.DataFrame) -> dict[str, float]:
    """A threshold for each language with 20 toxic and 20 clean texts, and one ("") for all further ones.
    `found` has the columns language, logit, toxic and clean, the last two as numbers of texts."""
    cut = lambda rows: best_threshold(*(rows[c].to_numpy(float) for c in ("logit", "toxic", "clean")))
    enough = {language: own for language, own in found.groupby("language") if own[["toxic", "clean"]].sum().min() >= 20}
    return {"": cut(found.groupby("logit", as_index=False)[["toxic", "clean"]].sum())} | {g: cut(own) for g, own in enough.items()}


def _learn(model: ToxicityModel, texts: Iterable[str], labels: np.ndarray, epochs: int, turn: int = 0, turns: int = 1) -> None:
    known = Vocabulary()
    rows = [segments(known.number(text)) for text in texts]
    feats, _ = known.described()
    _train(model, np.concatenate([np.zeros((1, feats.shape[1]), np.int32), feats]), rows, labels, epochs, turn, turns)


def _constant(toxic: bool) -> ToxicityModel:
    """The model of labels that are all alike: every text gets the same score."""
    model = ToxicityModel.start()
    model.weights[:] = 0
    model.thresholds = {"": -5.0 if toxic else 5.0}
    return model


def fit(texts: list[str], labels: Iterable[int], epochs: int = EPOCHS) -> ToxicityModel:
    """Fit on four fifths of the texts, all in memory. The others give a threshold for each language that has 20
    toxic and 20 clean texts among them, and one for all further ones. The language is guessed from the text.
    Without labels, or with clean texts alone, every text gets the same low score; with toxic ones alone, a high one."""
    labels = np.array(list(labels), np.float32)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return _constant(bool(labels.max(initial=0)))
    model, texts, checked = ToxicityModel.start(), pd.Series(texts, dtype=object), np.arange(len(texts)) % 5 == 0
    both = len(set(labels[checked])) == len(set(labels[~checked])) == 2
    trained, checked = (~checked, checked) if both else (np.full(len(texts), True),) * 2
    _learn(model, texts[trained], labels[trained], epochs)
    logits, languages = _Scorer(model).judge(texts[checked])
    model.thresholds = best_thresholds(pd.DataFrame(
        {"language": languages, "logit": logits, "toxic": labels[checked], "clean": 1 - labels[checked]}))
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents: `labels` has doc_id and toxic (0 or 1; null is ignored).

    As `fit`, with whole texts that stay in Spark. Copies of the weights learn from about 4,000 texts each, and
    after each pass their changes are averaged, so that the driver only ever holds one set of weights. A number that
    few copies changed, as of a rare word, is averaged over these. Logits are rounded to hundredths for the
    thresholds. Empty tables are like no labels."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)").distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                        .transform(join_small, known, "doc_id").withColumn("checked", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "labelled-texts")
    counts = texts.groupBy("checked", "toxic").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).toPandas()
    if counts["toxic"].nunique() < 2:  # nothing to tell apart
        return _constant(bool(counts["toxic"].max()) if len(counts) else False)
    model, trained, checked = ToxicityModel.start(), texts, texts
    if len(counts) == 4:
        trained, checked, counts = texts.where("not checked"), texts.where("checked"), counts[~counts["checked"]]
    copies = int(max(-(-counts["n"].sum() // COPY_TEXTS), -(-counts["chars"].sum() // COPY_CHARS)))
    _average_copies(model, trained.select("doc_id", "text", "toxic"), copies)

    @F.pandas_udf("language string, logit double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for batch in batches:
            logits, languages = scorer.judge(batch)
            yield pd.DataFrame({"language": languages, "logit": np.clip(logits, -30, 30).astype(float).round(2)})

    found = checked.select(judged("text").alias("found"), "toxic").groupBy("found.language", "found.logit").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    model.thresholds = best_thresholds(found.toPandas())  # a row for each language and hundredth at most
    return model


def _average_copies(model: ToxicityModel, texts: DataFrame, copies: int) -> None:
    """Train `copies` of the weights, each on its own share of the texts, and average what they changed after each turn."""
    dealt = texts.withColumn("copy", F.pmod(F.xxhash64("doc_id", "text"), F.lit(copies))).repartition(3 * copies, "copy")
    dealt, turns = dealt.persist(StorageLevel.DISK_ONLY), EPOCHS if copies > 1 else 1
    dealt.count()  # the turns find the texts where they are dealt to, without moving them again

    def average(pieces: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in pieces:
            for piece, values in zip(batch["piece"], batch["change"], strict=True):
                change, own = np.frombuffer(values, "<f4"), sums.setdefault(piece, [0.0, 0])
                own[0], own[1] = own[0] + change.astype(float), own[1] + (change != 0)
        yield pd.DataFrame({"piece": list(sums), "change": [(total / np.maximum(n, 1)).astype("<f4").tobytes() for total, n in sums.values()]})

    for turn in range(turns):
        def copy(own: pd.DataFrame) -> pd.DataFrame:
            own, before = own.sort_values(["doc_id", "toxic", "text"]), model.flat()
            changed = deepcopy(model)
            _learn(changed, own["text"], own["toxic"].to_numpy(np.float32), EPOCHS, turn, turns)
            change = (changed.flat() - before).astype("<f4")
            pieces = [change[k : k + WEIGHTS_PIECE].tobytes() for k in range(0, len(change), WEIGHTS_PIECE)]
            return pd.DataFrame({"piece": range(len(pieces)), "change": pieces})

        changes = (dealt.groupBy("copy").applyInPandas(copy, "piece int, change binary").repartition("piece")
                   .mapInPandas(average, "piece int, change binary").toPandas().sort_values("piece"))
        model.add(np.frombuffer(b"".join(changes["change"]), "<f4"))
    dealt.unpersist()


class _Scorer:
    """Scores batches of texts; what words add to the filters is computed once per distinct word."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known, self.filled = Vocabulary(), 1
        self.filters = np.zeros((1, FILTERS * sum(SPANS)), np.float32)
        self.votes = np.zeros((1, len(LANGUAGES)), bool)

    def learn(self) -> None:
        feats, votes = self.known.described()
        end = self.filled + len(feats)
        if end > len(self.filters):
            room = max(2 * len(self.filters), end) - len(self.filters)
            self.filters = np.concatenate([self.filters, np.zeros((room, self.filters.shape[1]), np.float32)])
            self.votes = np.concatenate([self.votes, np.zeros((room, len(LANGUAGES)), bool)])
        self.filters[self.filled : end] = self.model.projected(feats)
        self.votes[self.filled : end] = votes
        self.filled = end

    def __call__(self, texts: pd.Series) -> np.ndarray:
        return self.model.score(*self.judge(texts))

    def judge(self, texts: pd.Series) -> tuple[np.ndarray, list[str]]:
        """The logit and the guessed language of each text."""
        logits, languages, first = [np.empty(0)], [], 0
        while first < len(texts):
            if len(self.known) > CACHED_WORDS:
                self.forget()
            numbers = []
            for text in texts.iloc[first : first + 200]:
                numbers.append(self.known.number(text))
                if len(self.known) > 2 * CACHED_WORDS:
                    break
            first += len(numbers)
            self.learn()
            rows = [segments(n) for n in numbers]
            starts = np.cumsum([0, *map(len, rows)])
            rows = np.concatenate(rows)
            pooled = np.concatenate([self.model.pooled(self.filters, rows[k : k + 64]) for k in range(0, len(rows), 64)])
            languages += [guess_language(self.votes[n]) for n in numbers]
            logits.append(self.model.logits(pooled, starts[:-1]))
        return np.concatenate(logits), languages


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the score (0 to 1) of each whole text; only `text` is read. A null text is scored
    as an empty one. All rows and columns stay; one of the same name is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pd.Series(scorer(texts).astype(float))

    return docs.withColumn(column, score(F.col("text").cast("string")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, all columns, whose text is not toxic."""
    return with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC).select(*docs.columns)
