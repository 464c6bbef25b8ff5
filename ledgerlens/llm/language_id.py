"""Languages of whole texts as a mixture, from letter trigrams.

Training counts trigrams for each language. For a new text,
expectation-maximisation estimates which share of its trigrams each language
wrote. The set of languages is the one whose likelihood, less a penalty for
each language, is highest; so a foreign quotation makes a text bilingual, and
a stray name does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.storage import quoted, table
from ledgerlens.llm.words import _LOWER, batches, text_bytes

#: Labelled documents a language is learnt from, about; chosen by a hash of their id.
SAMPLE_DOCS = 4000
GRAMS = 1 << 16
#: Natural log units that a further language must gain for each doubling of a text's trigrams.
PENALTY = 4.0
ROUNDS = 8
#: Bytes of text counted or judged at once, as a task holds several numbers a language for each of its trigrams.
BATCH = 1 << 18

UNKNOWN = "und"
FOUND = "lang_pred string, score double, languages array<string>, shares array<double>"

_LETTER = _LOWER.copy()
_LETTER[[c for c in range(128) if not chr(c).isalpha()]] = 0x20


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each trigram of the letters of each text its number below ``GRAMS``, and its text's index.

    All that is not a letter in ASCII counts as a space, and a trigram has a letter in its middle.
    """
    raw, bounds = text_bytes(texts)
    raw = np.insert(_LETTER[raw], bounds[:-1], 0x20)
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    wide = np.concatenate([raw, np.full(2, 0x20, np.uint8)]).astype(np.uint32)
    first, second, third = wide[:-2], wide[1:-1], wide[2:]
    grams = (((first << 16) | (second << 8) | third) * np.uint32(2654435761)) >> np.uint32(16)
    use = second != 0x20
    owner = np.repeat(np.arange(len(starts)), np.diff(np.concatenate([starts, [len(raw)]])))
    return grams[use], owner[use]


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``doc_id``, ``text``, ``lang``) and the log probability of each trigram in each.

    At most about ``sample_docs`` documents of a language are used. The driver
    gets one table of trigram counts for each language, whatever the input.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.lit(False)
    for lang in languages:
        share = share | ((F.col("lang") == lang) & (part < 1_000_000 * sample_docs / counts[lang]))

    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), GRAMS), np.int64)
        for batch in batches(found, "text", BATCH):
            grams, owner = text_grams(batch.column("text"))
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            seen += np.bincount(lang[owner] * GRAMS + grams, minlength=seen.size).reshape(seen.shape)
        lang, gram = np.nonzero(seen)
        yield pa.RecordBatch.from_pydict({"lang": lang, "gram": gram, "n": seen[lang, gram]})

    rows = docs.where(share).mapInArrow(count, "lang long, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    seen = np.full((max(1, len(languages)), GRAMS), 0.1)
    seen[found["lang"].to_numpy(int), found["gram"].to_numpy(int)] += found["n"].to_numpy(float)
    return languages, np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)


def _fit(chance: np.ndarray, counts: np.ndarray, begin: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares by expectation-maximisation from ``shares`` on, and their log likelihood.

    Columns of ``chance`` are trigrams, those of text k from ``begin[k]`` on; columns of ``shares`` are texts.
    """
    sizes = np.diff(np.append(begin, len(counts)))
    total = np.add.reduceat(counts, begin)
    for _ in range(ROUNDS):
        joint = chance * np.repeat(shares, sizes, axis=1)
        joint *= counts / np.maximum(joint.sum(axis=0), 1e-30)
        shares = np.add.reduceat(joint, begin, axis=1) / total
    given = np.log(np.maximum((chance * np.repeat(shares, sizes, axis=1)).sum(axis=0), 1e-30))
    return shares, np.add.reduceat(given * counts, begin)


def mixtures(grams: np.ndarray, owner: np.ndarray, texts: int, model: np.ndarray) -> np.ndarray:
    """The share of each language in each text; languages outside the chosen set have none."""
    keys, counts = np.unique(owner.astype(np.int64) * GRAMS + grams, return_counts=True)
    owner, logs = keys // GRAMS, model[:, keys % GRAMS]
    counts = counts.astype(np.float32)
    logs -= logs.max(axis=0)
    chance = np.exp(logs)
    filled, begin = np.unique(owner, return_index=True)
    price = PENALTY * np.log2(np.add.reduceat(counts, begin) + 1)

    alone = np.add.reduceat(logs * counts, begin, axis=1)
    best = alone.max(axis=0)
    chosen = np.eye(len(model), dtype=np.float32)[:, alone.argmax(axis=0)]
    everything, limit = _fit(chance, counts, begin, np.full((len(model), len(filled)), 1 / len(model), np.float32))
    # No set is likelier than all languages together, so most texts need no search.
    open_texts = np.flatnonzero(limit - price > best)
    if len(open_texts):
        use = np.isin(owner, filled[open_texts])
        chance, counts = chance[:, use], counts[use]
        begin = np.unique(owner[use], return_index=True)[1]
        rank = np.argsort(np.argsort(-everything[:, open_texts], axis=0, kind="stable"), axis=0)
        for size in range(2, len(model) + 1):
            shares, value = _fit(chance, counts, begin, (rank < size) / np.float32(size))
            value -= (size - 1) * price[open_texts]
            better = value > best[open_texts]
            chosen[:, open_texts[better]], best[open_texts[better]] = shares[:, better], value[better]
    out = np.zeros((texts, len(model)), np.float32)
    out[filled] = chosen.T
    return out


def identify(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with each text's main language, that language's share, and all languages found.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learnt. Rows with the same id are judged alone, and
    columns of ``docs`` with the names of the new ones are replaced.
    """
    send = docs.sparkSession.sparkContext.broadcast(model)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found, text, BATCH):
            grams, owner = text_grams(batch.column(text))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(languages)
            shares = np.zeros((len(batch), len(send.value)), np.float32)
            if len(grams):
                shares = mixtures(grams, owner, len(batch), send.value)
            shares[~known] = 0
            order = np.argsort(-shares, axis=1, kind="stable")
            sizes = (shares > 0).sum(axis=1)
            names = [[languages[k] for k in row[:n]] for row, n in zip(order.tolist(), sizes.tolist())]
            parts = [row[:n] for row, n in zip((-np.sort(-shares, axis=1)).astype(float).tolist(), sizes.tolist())]
            new = [
                pa.array([x[0] if x else UNKNOWN for x in names], pa.string()),
                pa.array([min(1.0, x[0]) if x else 0.0 for x in parts], pa.float64()),
                pa.array(names, pa.list_(pa.string())),
                pa.array(parts, pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + new, names=kept + added)

    added = [field.split()[0] for field in FOUND.split(", ")]
    kept = [c for c in docs.columns if c not in added]
    # Columns go by their place, as Python functions don't take names with dots.
    placed = [F.col(name).alias(f"c{k}") for k, name in enumerate(quoted(kept))]
    text = f"c{kept.index('text')}"
    schema = StructType([docs.schema[c] for c in kept] + StructType.fromDDL(FOUND).fields)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(*placed, has_letter).mapInArrow(run, schema)


def held_out() -> F.Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from labelled documents outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    languages, model = learn(docs.where(~held_out()))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = identify(texts, languages, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "shares")
