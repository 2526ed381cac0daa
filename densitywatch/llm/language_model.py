"""Score texts with a three-word language model that is learnt from the corpus itself.

Counting and scoring happen in shards of the vocabulary. A shard gets all occurrences of its words
with the words before each, builds a compact trie from those of the training texts, and adds up what
its words contribute to each text. The trie goes from a word to the word before it, and on to the one
before that. Its levels are monotone sequences in Elias-Fano form, mapped from a file, beside
quantised smoothed probabilities.

A word is predicted from the word before it, and from the two words before it where the nearer one is
common in the training texts: those are the words that say little by themselves, and their counts are
few enough for every shard to know them all.
"""

from __future__ import annotations

import math
import tempfile
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import map_slices, read_corpus, text_or_empty
from densitywatch.llm.fingerprints import mixed, split_words, word_hashes
from densitywatch.session import checkpointed

# Ends every text; no word has the hash of the empty string.
END = xxhash.xxh3_64_intdigest(b"")
# How many observations of the word before the single-word estimate is worth.
PRIOR = 1000.0
# How many observations of the two words before the estimate from one is worth.
LONG_PRIOR = 30.0
# Stands for a null id.
NO_ID = -(2**63)
# Occurrences in one shard, which a task holds in memory.
SHARD_TOKENS = 3_000_000
# Words with a larger share of all tokens, or of the training tokens, are known to every shard: at most 200,000.
COMMON_SHARE = 1e-5
# In the code of a word that is not common, beside 31 bits of its hash. A common word has its number from 1; 0 is the start of a text.
RARE = 1 << 31
# Values that are looked up at a time; each needs about a hundred bytes meanwhile.
LOOKED_UP = 1 << 17
# Steps of quantised logarithms, and the value of code 0.
STEPS, LOWEST = 1024, -24.0


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in an unnamed file that is mapped into memory and goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Monotone:
    """Increasing 64-bit numbers in Elias-Fano form: low bits in an array, high bits in unary."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.n, self.low_bits = n, np.uint64(max(0, (top // max(1, n)).bit_length() - 1))
        self.mask = np.uint64((1 << int(self.low_bits)) - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if int(self.low_bits) <= 8 * t().itemsize)
        self.low = mapped((values & self.mask).astype(kind))
        high = (values >> self.low_bits).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if n else 0
        bits = np.zeros(-(-(self.buckets + n) // 64) * 64, bool)
        bits[high + np.arange(n)] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.zeros_before = mapped(np.arange(len(words)) * 64 - np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]) if n else bits
        self.high = mapped(words)

    def bucket_starts(self, buckets: np.ndarray) -> np.ndarray:
        """Number of values in lower buckets: the place of the zero that ends the bucket before."""
        word = np.maximum(np.searchsorted(self.zeros_before, buckets, "left") - 1, 0)
        rest, left, place = ~self.high[word], buckets - self.zeros_before[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            lower = rest & np.uint64((1 << half) - 1)
            count = np.bitwise_count(lower).astype(np.int64)
            above = left > count
            left = left - count * above
            rest = np.where(above, rest >> np.uint64(half), lower)
            place = place + half * above
        return np.where(buckets > 0, place - buckets + 1, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        places = np.full(len(values), -1)
        for at in range(0, len(values) if self.n else 0, LOOKED_UP):
            places[at : at + LOOKED_UP] = self.successors(values[at : at + LOOKED_UP])
        return places

    def successors(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number not below each value, looked for in its bucket; -1 if it is another number."""
        bucket = (values >> self.low_bits).astype(np.int64)
        inside = bucket < self.buckets
        bucket = np.where(inside, bucket, 0)
        low = (values & self.mask).astype(self.low.dtype)
        start, end = self.bucket_starts(bucket), self.bucket_starts(bucket + 1)
        stop = end.copy()
        while (open_ := start < end).any():
            middle = (start + end) // 2
            below = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            start, end = np.where(below, middle + 1, start), np.where(open_ & ~below, middle, end)
        return np.where(inside & (start < stop) & (self.low[np.minimum(start, self.n - 1)] == low), start, -1)


def quantised(values: np.ndarray) -> np.ndarray:
    """The logarithms of positive values in 16 bits each, mapped from a file."""
    return mapped(np.round((np.log10(values) - LOWEST) * STEPS).astype(np.uint16))


class Level:
    """The children of a trie's nodes: an increasing sequence in which those of one parent are a run.

    A key is the parent's number followed by the 32-bit code of the child.
    """

    def __init__(self, parents: np.ndarray, children: np.ndarray):
        keys, self.counts = np.unique(self.keys(parents, children), return_counts=True)
        self.parents = (keys >> np.uint64(32)).astype(np.int64)
        self.nodes = Monotone(keys)

    @staticmethod
    def keys(parents: np.ndarray, children: np.ndarray) -> np.ndarray:
        return (parents.astype(np.uint64) << np.uint64(32)) | children.astype(np.uint64)

    def find(self, parents: np.ndarray, children: np.ndarray) -> np.ndarray:
        """The number of each child, or -1; a parent of -1 has none."""
        return np.where(parents >= 0, self.nodes.find(self.keys(np.maximum(parents, 0), children)), -1)


def looked_up(codes: np.ndarray, places: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The logarithm at each place, or ``otherwise`` where the place is -1."""
    return np.where(places >= 0, codes[np.maximum(places, 0)] / STEPS + LOWEST, otherwise) if len(codes) else np.zeros(places.shape) + otherwise


class Trie:
    """Words, below each the words seen before it, and below those the ones before them, with smoothed counts.

    ``words``, ``near`` and ``far`` have an entry for each training token: the number of the word and the
    codes of the two before it. ``single`` is what a word gets without any pair. ``context`` has the count
    of each common word that serves in longer contexts, and 0 for the others. ``priors`` says how many
    observations the estimate from no word before, and from one, is worth.
    """

    def __init__(self, words: np.ndarray, near: np.ndarray, far: np.ndarray, single: np.ndarray, context: np.ndarray, priors: tuple[float, float]):
        self.single, self.context, (self.prior, self.long_prior) = np.log10(single), context, priors
        self.pairs = Level(words, near)
        smoothed = self.pairs.counts + single[self.pairs.parents]
        self.pair_codes, self.context_codes = quantised(smoothed), quantised(self.pairs.counts + self.long_prior)
        long = self.in_context(near) > 0
        pair = self.pairs.find(words[long], near[long])
        self.triples = Level(pair, far[long])
        node = np.zeros(len(smoothed), np.uint32)
        node[pair] = near[long]
        above = self.triples.parents
        self.triple_codes = quantised(self.triples.counts + self.long_prior * smoothed[above] / (self.in_context(node[above]) + self.prior))

    def in_context(self, near: np.ndarray) -> np.ndarray:
        """The count of each word that has longer contexts, else 0."""
        return np.where(near < RARE, self.context[np.where(near < RARE, near, 0)], 0.0)

    def score(self, words: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of each token's smoothed count in its context, and of its own as the context of the next, with the word before it."""
        pair = self.pairs.find(words, near)
        share = looked_up(self.pair_codes, pair, self.single[words])
        count = self.in_context(near)
        long = count > 0
        shorter = share[long] - np.log10(count[long] + self.prior) + math.log10(self.long_prior)
        share[long] = looked_up(self.triple_codes, self.triples.find(pair[long], far[long]), shorter)
        return share, looked_up(self.context_codes, pair, math.log10(self.long_prior))


def text_tokens(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case, and of its end."""
    return np.append(word_hashes([w.lower() for w in split_words(text)]), np.uint64(END))


def count_tokens(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The tokens of some texts, how often the training texts hold them, and how often all do."""
    tokens = [text_tokens(t) for t in rows.column("text").to_pylist()]
    learn = np.repeat(np.array(rows.column("learn").to_pylist(), bool), [len(t) for t in tokens])
    words, number, counts = np.unique(np.concatenate(tokens or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    columns = [words.view(np.int64), np.bincount(number[learn], minlength=len(words)), counts.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "everywhere"])


class Common(NamedTuple):
    """The words that every task knows, in the order of their hashes."""

    words: np.ndarray
    counts: np.ndarray  # in the training texts
    context: np.ndarray  # the same for words that serve in longer contexts, else 0
    spread: np.ndarray  # whether the word's occurrences are dealt to all shards

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are common, and where each of those stands."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.words[at] == words, at


PACKED = "shard int, slice long, ids binary, words binary, counts binary, texts binary, near binary, far binary"


def deal_tokens(shards: int, common: Common, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The occurrences in some texts, one row for each shard.

    A row has the different words and their counts, and for each occurrence its text and the two words
    before. It names only the texts that have a word in the shard, so the rows of all shards together
    grow with the tokens, however many shards there are.
    """
    tokens = [text_tokens(t) for t in rows.column("text").to_pylist()]
    out = []
    if tokens:
        word = np.concatenate(tokens)
        is_common, at = common.places(word)
        code = np.where(is_common, at + 1, (word >> np.uint64(33)).astype(np.int64) | RARE).astype(np.uint32)
        first = np.cumsum([0, *map(len, tokens[:-1])])
        near = np.append(np.uint32(0), code[:-1])
        near[first] = 0
        far = np.append(np.uint32(0), near[:-1])
        far[first] = 0
        sizes = [len(t) for t in tokens]
        text = np.repeat(np.arange(len(tokens)), sizes)
        learn = np.array(rows.column("learn").to_pylist(), bool)
        spread = np.append(common.spread, False)[np.where(is_common, at, -1)]
        shard = (np.where(spread, mixed(word ^ near), word) % np.uint64(shards)).astype(np.int32)
        order = np.lexsort((word, shard))
        word, near, far, text, shard = (a[order] for a in (word, near, far, text, shard))
        ids = np.array(rows.column("id").to_pylist(), np.int64)
        bounds = [*np.flatnonzero(np.diff(shard, prepend=-1)).tolist(), len(shard)]
        for a, b in zip(bounds, bounds[1:]):
            words, counts = np.unique(word[a:b], return_counts=True)
            there, number = np.unique(text[a:b], return_inverse=True)
            texts = (number << 1 | learn[text[a:b]]).astype(np.uint16)
            packed = (ids[there], words, counts.astype(np.uint32), texts, near[a:b], far[a:b])
            out.append((int(shard[a]), int(ids[0]), *(x.tobytes() for x in packed)))
    kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 6)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 8, kinds)], [c.split()[0] for c in PACKED.split(", ")])


def score_shard(common: Common, total: float, priors: tuple[float, float], shard: pa.Table) -> pa.Table:
    """What the words of one shard contribute to each text."""
    join = lambda name, kind: np.concatenate([np.frombuffer(b.as_py(), kind) for b in shard.column(name)])
    lengths = lambda name: pc.binary_length(shard.column(name)).to_numpy()
    ids, sizes = join("ids", np.int64), lengths("ids") // 8
    packed, near, far = join("texts", np.uint16), join("near", np.uint32), join("far", np.uint32)
    text = (packed >> 1) + np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), lengths("texts") // 2)
    different, number = np.unique(join("words", np.uint64), return_inverse=True)
    word = np.repeat(number.astype(np.int32), join("counts", np.uint32))
    learnt = (packed & 1) > 0
    count = np.bincount(word[learnt], minlength=len(different)).astype(float)
    is_common, at = common.places(different)
    count[is_common] = common.counts[at[is_common]]  # its occurrences can lie in several shards
    trie = Trie(word[learnt], near[learnt], far[learnt], priors[0] * (count + 1) / total, np.append(0.0, common.context), priors)
    # As the context of the next word, a word divides that one's share by its own count. Nothing follows an end.
    long = np.zeros(len(different), bool)
    long[is_common] = common.context[at[is_common]] > 0
    share, context = trie.score(word, near, far)
    divides = np.where(long[word], context, np.log10(count + priors[0])[word])
    divides[(different == END)[word]] = 0.0
    sums = [np.bincount(text, w, len(ids)) for w in (None, (count > 0)[word], np.log10(count + 1)[word], share - divides)]
    # One row for each slice of texts, with a list entry for each text that has a word here.
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    columns = [ids, *[x.astype(t) for x, t in zip(sums, (np.int32, np.int32, float, float))]]
    return pa.table([shard.column("slice").combine_chunks(), *[pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]], ["slice", "ids", *SUMS])


SUMS = ["n_tokens", "n_known", "base", "score"]
PARTS = "slice long, ids array<long>, n_tokens array<int>, n_known array<int>, base array<double>, score array<double>"


def add_parts(parts: pa.Table) -> pa.Table:
    """Add up what all shards contribute to the texts of a slice."""
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in parts.column(name).chunks])
    ids, number = np.unique(flat("ids"), return_inverse=True)
    sums = [np.bincount(number, flat(name), len(ids)) for name in SUMS]
    return pa.table([pa.array(ids), *[pa.array(x.astype(t)) for x, t in zip(sums, (np.int64, np.int64, float, float))]], ["id", *SUMS])


def score_texts(df: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", priors: tuple[float, float] = (PRIOR, LONG_PRIOR)) -> DataFrame:
    """Score every text with a model learnt from the rows where ``learn`` holds.

    Returns for each id: ``n_tokens`` (words and one end), ``n_known`` (tokens of the training texts),
    ``train_tokens``, ``base_score`` (single words with add-one counts) and ``score`` (given the words
    before), as log10 probabilities. Null texts have no words. Rows with equal ids are scored as one;
    null ids are one id.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = map_slices(docs.select("text", "learn"), count_tokens, "word long, n long, everywhere long")
    vocabulary = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")), "vocabulary")
    end = int(np.uint64(END).view(np.int64))
    sizes = vocabulary.agg(
        F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("words"), F.sum("everywhere").alias("everywhere"), F.sum(F.when(F.col("word") == end, F.col("n"))).alias("texts")
    ).first()
    tokens, words, everywhere, texts = (n or 0 for n in sizes)
    often = vocabulary.where((F.col("n") > COMMON_SHARE * tokens) | (F.col("everywhere") > COMMON_SHARE * everywhere)).toArrow()
    known = often.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(known)
    n, n_everywhere = (often.column(c).to_numpy()[order] for c in ("n", "everywhere"))
    common = Common(known[order], n.astype(float), np.where(n > COMMON_SHARE * tokens, n, 0).astype(float), n_everywhere > SHARD_TOKENS // 8)
    total = float(tokens + words + 1)

    dealt = map_slices(docs, partial(deal_tokens, everywhere // SHARD_TOKENS + 1, common), PACKED)
    parts = dealt.groupBy("shard").applyInArrow(lambda shard: score_shard(common, total, priors, shard), PARTS)
    added = parts.groupBy("slice").applyInArrow(lambda part: add_parts(part), "id long, n_tokens long, n_known long, base double, score double")
    sums = added.groupBy("id").agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(doc_id),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total)).alias("base_score"),
        # The start of a text comes before its first token, as often as there are training texts.
        (F.col("score") - math.log10(texts + priors[0])).alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, drawn by the checksum of their ids, is held out of training."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
