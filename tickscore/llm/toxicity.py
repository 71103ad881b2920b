"""Toxicity scores from compression lengths.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Text compresses better with the dictionary of the kind it belongs to, so the
difference of the two compressed lengths tells toxic from ordinary wording.
The compared window is one word: each different word is compressed once and
its result reused.  What the toxic dictionary saves on a word, relative to the
word's length, tells its kind.  A document's share of words that reach
``saving``, set against a calibrated share, is its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 4000  # labelled documents per class used for training
SAMPLE_BYTES = 50_000  # longest document used for training
DICTIONARY_BYTES = 4096
TELLING = 10  # times as frequent in toxic as in ordinary texts: a word that the toxic dictionary may learn from

# Zstandard stores an input it can hardly shorten as it is, which would hide what a dictionary saves on
# one word.  This phrase, known to both dictionaries, follows each word and keeps compression worthwhile.  It also
# keeps the word away from the last 8 bytes of the input, where zstandard looks for no matches.
_TAIL = b"0123456789-a-phrase-both-dictionaries-hold-9876543210"
_WORD = re.compile(r"\w{3,}")  # shorter words are part of too many others
_REMEMBERED_WORDS = 400_000


@dataclass
class Model:
    """Both dictionaries and the calibrated thresholds; small enough to send to every task."""

    toxic: bytes
    ordinary: bytes
    saving: float = 0.5
    share: float = 0.003
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_compressors")} | {"_known": {}}

    def savings(self, word: str) -> float:
        """Bytes by which the toxic dictionary compresses a word better than the ordinary one, per byte of the word and its two spaces."""
        found = self._known.get(word)
        if found is None:
            if "_compressors" not in self.__dict__:
                self._compressors = [_compressor(self.toxic), _compressor(self.ordinary)]
            written = word.encode()
            toxic, ordinary = (len(c.compress(b" " + written + b" " + _TAIL)) for c in self._compressors)
            found = (ordinary - toxic) / (len(written) + 2)
            if len(self._known) >= _REMEMBERED_WORDS:
                self._known.clear()
            if len(word) <= 64:
                self._known[word] = found
        return found

    def toxic_share(self, text: str, saving: float | None = None) -> float:
        words = Counter(_words(text))
        least = self.saving if saving is None else saving
        return sum(n for w, n in words.items() if self.savings(w) >= least) / max(1, words.total())

    def score(self, text: str | None) -> float:
        """0 to 1, at least 0.5 if the share of toxic words reaches the calibrated one; 0 without text."""
        share = self.toxic_share(text or "")
        return share / (share + self.share) if share else 0.0


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=96, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _surroundings(texts: Iterable[str], words: set[str]) -> Counter:
    """In how many different surroundings (the word before and the one after) each of the given words occurs."""
    seen = set()
    for text in texts:
        around = ["", *_words(text), ""]
        seen.update(t for t in zip(around, around[1:], around[2:]) if t[1] in words)
    return Counter(word for _, word, _ in seen)


def _dictionary(texts: Iterable[str], keep: set[str]) -> bytes:
    """A dictionary trained on the given words as they occur in the texts."""
    kept = ("  ".join(w for w in _words(t) if w in keep) for t in texts)
    samples = [f" {s} ".encode() for s in kept if len(s) > 8]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        return trained[-DICTIONARY_BYTES * 9 // 10:]  # the start holds coding tables, not text
    except zstandard.ZstdError:  # too few samples to train on: the words themselves are the dictionary
        return ("  ".join(["", *sorted(keep), ""])).encode()[-DICTIONARY_BYTES:]


def train(toxic: Sequence[str], ordinary: Sequence[str]) -> Model:
    """A model from labelled texts; three quarters train the dictionaries, the rest sets the thresholds.

    The toxic dictionary is trained on words much more frequent in toxic than
    in ordinary texts, the ordinary one on frequent ordinary words: what both
    kinds share says nothing about either.  Words that mostly come back in the same
    surroundings are frequent only because texts were copied, and are left out.  Without toxic or ordinary texts,
    the model calls nothing toxic.
    """
    split = [(t[:len(t) * 3 // 4 or 1], t[len(t) * 3 // 4:] or t) for t in (toxic, ordinary)]
    (toxic_fit, toxic_test), (ordinary_fit, ordinary_test) = split
    if not toxic_fit or not ordinary_fit:
        return Model(b"", b"", saving=float("inf"))
    in_toxic, in_ordinary = (Counter(w for t in fit for w in set(_words(t))) for fit in (toxic_fit, ordinary_fit))

    def share(counts: Counter, fit: Sequence[str], word: str) -> float:
        return counts[word] / len(fit)

    def frequent(counts: Counter, fit: Sequence[str]) -> set[str]:
        return {w for w, n in counts.items() if n >= max(3, 0.01 * len(fit))}

    telling = {w for w in frequent(in_toxic, toxic_fit)
               if share(in_toxic, toxic_fit, w) >= TELLING * (in_ordinary[w] + 1) / len(ordinary_fit)}
    places = _surroundings(toxic_fit, telling)
    telling = {w for w in telling if 2 * places[w] >= in_toxic[w]}
    if not telling:
        return Model(b"", b"", saving=float("inf"))
    model = Model(_dictionary(toxic_fit, telling), _dictionary(ordinary_fit, frequent(in_ordinary, ordinary_fit)))

    truth = np.array([True] * len(toxic_test) + [False] * len(ordinary_test))
    best = -1.0
    for saving in (0.3, 0.4, 0.5, 0.6, 0.7):
        shares = np.array([model.toxic_share(t, saving) for t in [*toxic_test, *ordinary_test]])
        for limit in np.unique(np.quantile(shares[shares > 0], np.linspace(0, 0.95, 40))) if (shares > 0).any() else []:
            right = float(((shares >= limit) == truth).mean())
            if right > best:
                best, model.saving, model.share = right, saving, float(limit)
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on at most ``SAMPLE_DOCS`` labelled documents of each class, taken in an order made from their keys.

    Only those documents' texts reach the driver; longer ones than
    ``SAMPLE_BYTES`` are passed over.
    """
    def sample(value: int) -> DataFrame:
        chosen = labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(key, label).distinct()
        return chosen.orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCS)

    chosen = F.broadcast(sample(1).unionByName(sample(0)))  # at most two times SAMPLE_DOCS rows
    rows = docs.select(key, text).join(chosen, key).where(F.octet_length(text) <= SAMPLE_BYTES)
    texts = rows.orderBy(F.xxhash64(key), key, text).select(text, label).collect()
    return train([t for t, toxic in texts if toxic == 1], [t for t, toxic in texts if toxic == 0])


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every document; NULL and empty texts score 0."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scored, f"`{key}` {kind}, score double")
