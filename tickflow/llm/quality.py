"""Quality classifier: perplexity under a Kneser-Ney model of the word pairs of trusted text.

A pair is one 64-bit number of two 32-bit word hashes. The counts of all pairs
live in a table packed by ranges of pairs. Tasks hold a bounded model of single words:
the commonest have counts of their own, and all rarer and unknown ones share
theirs by their spelling, for which a small letter model says how likely their
letters follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.packed import PACKED, RANGE_BITS, add_up, entries, key_bits, maybe_known, pack, packed_rows, range_cuts, summed, unpack, unpacked_row
from tickflow.llm.shared import checkpointed, fold, likely_among, read_documents, read_labels, small_batches, stored

START = 1  # stands before the first word; no word has this hash or 0
COMMON_WORDS = 1 << 19  # so many words at most have counts of their own
# Tasks look up the commonest pairs in a table of at most this many; all others
# meet their counts by ranges, whatever their number.
COMMON_PAIRS = 1 << 18
PAIR_BITS = 26  # size of the bit table that spares most unknown pairs the way to a join
CHANCE_STEPS = 1024  # logarithms of chances travel as whole numbers of such parts
SAVED_STEPS = 1 << 16  # and what known pairs save a text of such
SPELLING_ORDER = 4
SPELLING_BITS = 20  # letter runs of each length share so many counters
LETTER_SHIFT = 41  # counters of the letter model are keys above so many zeros; no pair has its lower half 0
SPELLING_WEIGHT = 2.0  # how many letters the estimate from a shorter run counts as
KEPT_SHARE = 0.995  # quantile of trusted texts up to which others are accepted
# So many letters of each text count as free, since a few words say little about quality.
FREE_LETTERS = 20
TEACHING_PARTS = 3  # one part of the trusted texts sets the limits, the others teach the model
ENOUGH_TEXTS = 50  # a language with fewer texts to set its limit takes that of all languages if it is higher
COUNTED, ASKED, TEXTS = 0, 1, 2  # rows on their way: counts of a range, pairs asked of it, and what is known of a group of texts
ROUTED = "range int, kind int, group bigint, n int, data array<binary>"
_SLICE = 1 << 20
_IS_BLANK = np.array([chr(c).isspace() for c in range(0x110000)])
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _B
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts in order; each word's letters end with one blank."""

    letters: np.ndarray
    starts: np.ndarray  # where each word's letters begin
    sizes: np.ndarray  # how many letters it has
    hashes: np.ndarray
    before: np.ndarray  # hash of the word before it in its text
    rows: np.ndarray  # which text it belongs to

    def pairs(self) -> np.ndarray:
        return (self.hashes << np.int64(32)) | self.before


def split_words(texts: list[str]) -> Iterator[Words]:
    """All words of the texts, long texts in slices. A text of blanks is one empty word, an empty one has none."""
    group, length = [], 0
    for row, text in enumerate(texts):
        text = text and (text.strip() or " ")
        if length + len(text) > _SLICE and group:
            yield _words(group, START)
            group, length = [], 0
        before = START
        while len(text) > _SLICE:
            cut = max(text.rfind(" ", 0, _SLICE), text.rfind("\n", 0, _SLICE)) + 1 or _SLICE
            if not text[:cut].isspace():
                part = _words([(row, text[:cut])], before)
                before = part.hashes[-1]
                yield part
            text = text[cut:]
        if before != START:
            yield _words([(row, text)], before)
        elif text:
            group.append((row, text))
            length += len(text)
    if group:
        yield _words(group, START)


def _words(group: list[tuple[int, str]], before: int) -> Words:
    points = np.frombuffer("\n".join([*[t for _, t in group], ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for _, t in group])
    blank = _IS_BLANK[points]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[[e - 1 for e, (_, t) in zip(ends, group, strict=True) if t == " "]] = True
    letters = np.where(blank, 32, points)[keep].astype(np.uint64)
    last = np.flatnonzero(letters == 32)
    starts = np.concatenate([[0], last[:-1] + 1])
    sizes = last + 1 - starts
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), _A))
    sums = np.add.reduceat(_mix((letters + np.uint64(1)) * _A) * powers[place], starts)
    hashes = np.maximum(_mix(sums) >> np.uint64(32), np.uint64(2)).astype(np.int64)
    rows = np.searchsorted(ends, np.flatnonzero(keep)[starts], side="right")
    previous = np.concatenate([[before], hashes[:-1]])
    previous[1:][rows[1:] != rows[:-1]] = START
    return Words(letters, starts, sizes, hashes, previous, np.array([r for r, _ in group])[rows])


def _letter_runs(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes of the chosen words, the place of each of their letters, and counters of the runs that end there."""
    sizes = words.sizes[chosen]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = words.letters[np.repeat(words.starts[chosen], sizes) + place]
    run, runs = np.zeros(len(letters), np.uint64), []
    for k in range(SPELLING_ORDER):
        earlier = np.full(len(letters), 32, np.uint64)  # blanks stand before a word
        earlier[k:] = np.where(place[k:] >= k, letters[: len(letters) - k], np.uint64(32))
        run = run * _A + earlier + np.uint64(1)
        runs.append((_mix(run) >> np.uint64(64 - SPELLING_BITS)).astype(np.int64))
    return sizes, place, runs


def _contexts(place: np.ndarray, runs: list[np.ndarray]) -> list[np.ndarray]:
    """Counters of the runs that end just before each letter, by length from 1."""
    blanks, run = [], np.zeros(1, np.uint64)
    for _ in runs[:-1]:
        run = run * _A + np.uint64(33)
        blanks.append((_mix(run) >> np.uint64(64 - SPELLING_BITS)).astype(np.int64)[0])
    return [np.where(place == 0, b, np.concatenate([[b], r[:-1]])) for b, r in zip(blanks, runs[:-1], strict=True)]


def _spelled(words: Words, spelling: np.ndarray) -> np.ndarray:
    """Negative log probability of the letters of each word; equal words are spelled once."""
    _, first, same = np.unique(words.hashes, return_index=True, return_inverse=True)
    sizes, place, runs = _letter_runs(words, first)
    p = np.full(len(place), 1 / (1 << 16))
    totals = [spelling[0].sum(dtype=np.float64), *[spelling[SPELLING_ORDER + k][c] for k, c in enumerate(_contexts(place, runs))]]
    for counts, run, total in zip(spelling[:SPELLING_ORDER], runs, totals, strict=True):
        p = (np.minimum(counts[run], total) + SPELLING_WEIGHT * p) / (total + SPELLING_WEIGHT)
    return np.add.reduceat(-np.log(p), np.cumsum(sizes) - sizes)[same]


def chosen_texts(docs: DataFrame, chosen: DataFrame, broadcast_rows: int = 1 << 20) -> DataFrame:
    """The ``text`` of the rows whose ``doc_id`` is among ``chosen``.

    Texts stay where they are while there are at most ``broadcast_rows`` ids.
    Beyond that a bit table of the ids keeps most other texts from being
    shuffled, and a join decides.
    """
    ids = stored(chosen.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct())
    texts = docs.where("text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ids.count() <= broadcast_rows:
        return texts.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return likely_among(texts, ids).join(ids.hint("merge"), "doc_id").select("text")


def count_pairs(texts: DataFrame) -> DataFrame:
    """How often the texts have each key, as a packed table.

    A key is a word pair, or a counter of the letter model: the runs of each
    length, then the runs before a letter.
    """
    width = 1 << SPELLING_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((2 * SPELLING_ORDER - 1) * width, np.int64)
        for batch in small_batches(batches, 0, 16 << 20):
            pairs = [np.empty(0, np.int64)]
            for words in split_words(batch.column(0).to_pylist()):
                pairs.append(words.pairs())
                _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                sizes, place, runs = _letter_runs(words, first)
                weights = np.repeat(times, sizes)
                for k, run in enumerate([*runs, *_contexts(place, runs)]):
                    tally[k * width : (k + 1) * width] += np.bincount(run, weights, width).astype(np.int64)
            yield packed_rows(*np.unique(np.concatenate(pairs), return_counts=True))
        at = np.flatnonzero(tally)
        keys = at << np.int64(LETTER_SHIFT)
        order = np.argsort(keys)
        yield packed_rows(keys[order], tally[at[order]])

    return summed(texts.mapInArrow(count, PACKED))


def count_words(counts: DataFrame) -> DataFrame:
    """A packed table of the words in the upper half of its keys.

    Values are how many different words stand before it, how often others
    follow it, and how many different pairs it begins that occur once, twice
    and more often.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                table = np.stack(unpacked_row(data.as_py()))
                table = table[:, table[0] & 0xFFFFFFFF != 0]
                for start in range(0, table.shape[1], _SLICE):
                    keys, n = table[:, start : start + _SLICE]
                    none = np.zeros(len(keys), np.int64)
                    second = [keys >> np.int64(32) << np.int64(32), none + 1, none, none, none, none]
                    first = [keys << np.int64(32), none, n, *((np.minimum(n, 3) == k).astype(np.int64) for k in (1, 2, 3))]
                    yield packed_rows(*add_up([second, first]))

    return summed(counts.select("data").mapInArrow(count, PACKED))


def _level(n: Column) -> Column:
    """Rises with ``n``; counts below 46 have levels of their own."""
    return F.floor(32 * F.log2(n)).cast("int")


def _lowest_level(sizes: dict[int, int], limit: int) -> int:
    """The lowest level from which on at most ``limit`` rows lie."""
    lowest = max(sizes, default=0) + 1
    for level in sorted(sizes, reverse=True):
        limit -= sizes[level]
        if limit < 0:
            break
        lowest = level
    return lowest


def _discounts(tally: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more, by how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(1, n) for n in tally)
    y = n1 / (n1 + 2 * n2)
    wanted = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0.0, *[min(max(d, 0.1), k - 0.1) for k, d in enumerate(wanted, 1)]])


@dataclass
class WordModel:
    """What tasks know of single words and of the commonest pairs. Tables are sorted by hash."""

    letters: np.ndarray  # which counters of the letter model are not 0
    letter_counts: np.ndarray
    words: np.ndarray
    own: np.ndarray  # probability of each word after an unknown one, without its share by spelling
    left: np.ndarray  # which part of the probability after each word goes to pairs by their second word alone
    free: np.ndarray  # the same as a count; the last entries of these three are those of all rarer words
    shared: float  # probability that words share by their spelling
    pairs: np.ndarray
    gains: np.ndarray  # logarithm of each pair's count after the discount
    discounts: np.ndarray
    common_from: int  # level of count from which on pairs are in the table
    known: np.ndarray  # bit table of all pairs

    def spelling(self) -> np.ndarray:
        """All counters of the letter model: a row for each length of runs, then for each length before a letter."""
        counters = np.zeros((2 * SPELLING_ORDER - 1) << SPELLING_BITS, np.float32)
        counters[self.letters] = self.letter_counts
        return counters.reshape(-1, 1 << SPELLING_BITS)


def fit_words(counts: DataFrame, common_words: int = COMMON_WORDS, common_pairs: int = COMMON_PAIRS) -> WordModel:
    """Interpolated modified Kneser-Ney statistics from the counts of pairs and letters.

    Pairs count how often trusted text has them, words the different words before them.
    """
    is_pair = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)) != 0
    letters = entries(counts, "n").where(~is_pair).select(F.shiftrightunsigned("key", LETTER_SHIFT).alias("key"), "n").toArrow().to_pandas()
    pairs = entries(counts, "n").where(is_pair)
    sizes = {r["level"]: r["count"] for r in pairs.groupBy(_level("n").alias("level")).count().collect()}
    levels = [int(32 * np.log2(n)) for n in range(1, 5)]
    discounts = _discounts([sizes.get(level, 0) for level in levels])
    common_from = _lowest_level(sizes, common_pairs)
    common = pairs.where(_level("n") >= common_from).toArrow().to_pandas().sort_values("key")

    words = entries(stored(count_words(counts)), "firsts", "total", "once", "twice", "more").select(
        F.shiftrightunsigned("key", 32).alias("word"),
        "firsts",
        "total",
        (F.col("once") * discounts[1] + F.col("twice") * discounts[2] + F.col("more") * discounts[3]).alias("free"),
        _level(F.col("firsts") + F.col("total")).alias("level"),
    )
    few = [F.count_if(F.col("firsts") == k).alias(f"n{k}") for k in range(1, 5)]
    added = [F.sum(c).alias(c) for c in ("firsts", "total", "free")]
    sums = words.groupBy("level").agg(F.count("word").alias("words"), *added, *few).toArrow().to_pandas()
    lowest = _lowest_level(dict(zip(sums["level"], sums["words"], strict=True)), common_words)
    by_count = _discounts([int(sums[f"n{k}"].sum()) for k in range(1, 5)])
    table = words.where(F.col("level") >= lowest).toArrow().to_pandas().sort_values("word")
    firsts, everything = table["firsts"].to_numpy(np.int64), max(1, int(sums["firsts"].sum()))
    own = (firsts - by_count[np.minimum(firsts, 3)]) / everything
    total, free = table["total"].to_numpy(np.float64), table["free"].to_numpy(np.float64)
    rest = sums[sums["level"] < lowest].sum()
    return WordModel(
        letters["key"].to_numpy(np.int32),
        letters["n"].to_numpy(np.float32),
        table["word"].to_numpy(np.int64),
        np.append(own, 0.0).astype(np.float32),
        np.append(np.where(total > 0, free / np.maximum(total, 1), 1.0), rest["free"] / rest["total"] if rest["total"] else 1.0).astype(np.float32),
        np.append(np.where(total > 0, free, 1.0), rest["free"] / rest["words"] if rest["free"] else 1.0).astype(np.float32),
        float(1 - own.sum()),
        common["key"].to_numpy(np.int64),
        np.log(common["n"] - discounts[np.minimum(common["n"].to_numpy(np.int64), 3)]).to_numpy(np.float32),
        discounts,
        common_from,
        key_bits(counts, PAIR_BITS),
    )


def _places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted table; its length for a missing one."""
    at = np.searchsorted(table, keys)
    return np.where(np.append(table, -1)[at] == keys, at, len(table))


def perplexities(docs: DataFrame, counts: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id``, ``perplexity`` (per letter) and ``size`` (letters) of every row's whole text; an empty one has a null perplexity.

    Texts are rated where they lie, as if all their pairs were new. A known pair
    makes its text less surprising: common ones at once, others in the task that
    has the counts of their range. Its answers return to the group of texts that
    asked. Pairs that no range knows mostly stay behind.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    discounts = model.discounts

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        spelling = model.spelling()
        for batch in small_batches(batches, 2, 16 << 20):
            n = batch.num_rows
            sums, sizes, asked = np.zeros(n), np.zeros(n, np.int64), [np.empty((3, 0), np.int64)]
            for words in split_words(batch.column(2).to_pylist()):
                before = _places(model.words, words.before)
                with np.errstate(divide="ignore"):
                    alone = np.logaddexp(np.log(model.own[_places(model.words, words.hashes)]), np.log(model.shared) - _spelled(words, spelling))
                costs, chances = -alone - np.log(model.left[before]), np.round(CHANCE_STEPS * (alone + np.log(model.free[before])))
                keys = words.pairs()
                at = _places(model.pairs, keys)
                common = at < len(model.pairs)
                costs[common] -= np.logaddexp(0, model.gains[at[common]] - chances[common] / CHANCE_STEPS)
                sums += np.bincount(words.rows, costs, n)
                sizes += np.bincount(words.rows, words.sizes, n).astype(np.int64)
                rest = np.flatnonzero(~common & maybe_known(model.known, keys))
                asked.append(np.stack([keys[rest], chances[rest].astype(np.int64), words.rows[rest]]))
            keys, chances, texts = np.concatenate(asked, axis=1)
            order = np.argsort(keys, kind="stable")
            keys, chances, texts = keys[order], chances[order], texts[order]
            group, ids = batch.column(0)[0].as_py(), batch.column(1)
            known = np.asarray(ids.is_valid()).astype(np.int64)
            about = [pack(c) for c in (np.asarray(ids.fill_null(0)), known, sums.view(np.int64), sizes)]
            rows = [(group % (1 << RANGE_BITS), TEXTS, group, n, about)]
            for at, cut in range_cuts(keys):
                first = np.flatnonzero(np.diff(keys[cut], prepend=~keys[cut.start]))
                times = np.diff(np.append(first, cut.stop - cut.start))
                columns = (np.diff(keys[cut][first], prepend=0), chances[cut][first], times, texts[cut])
                rows.append((at, ASKED, group, n, [pack(c) for c in columns]))
            yield _routed(rows)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, table = None, [], None
        for batch in batches:
            rows = []
            for at, kind, group, n, data in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4), strict=True):
                if at != now:
                    now, parts, table = at, [], None
                if kind == COUNTED:
                    parts.append(unpacked_row(data.as_py()))
                elif kind == TEXTS:
                    rows.append((at, kind, group, n, data.as_py()))
                elif parts:
                    if table is None:
                        table = add_up(parts)
                        gains = np.append(np.log(table[1] - discounts[np.minimum(table[1], 3)]), -np.inf)
                    keys, chances, times, texts = unpacked_row(data.as_py())
                    saved = np.logaddexp(0, gains[_places(table[0], keys)] - chances / CHANCE_STEPS)
                    saved = np.bincount(texts, np.repeat(saved, times), n)
                    rows.append((at, kind, group, n, [pack(np.round(SAVED_STEPS * saved))]))
            yield _routed(rows)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for kind, group, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(4), strict=True):
                columns = [unpack(c) for c in data.as_py()]
                if group != now:
                    if now is not None:
                        yield _rated(*about, saved)
                    now, saved = group, 0
                if kind == TEXTS:
                    about = columns
                else:
                    saved = saved + columns[0]
        if now is not None:
            yield _rated(*about, saved)

    # every row has its own number; a group of texts has that of its first row
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = counts.select("range", F.lit(COUNTED).alias("kind"), F.lit(0).cast("long").alias("group"), F.lit(0).alias("n"), "data")
    met = counted.union(rows.mapInArrow(rate, ROUTED)).repartition("range").sortWithinPartitions("range", "kind")
    answered = met.mapInArrow(answer, ROUTED).repartition("group").sortWithinPartitions("group")
    return answered.mapInArrow(settle, "doc_id bigint, perplexity double, size bigint")


def _routed(rows: list[tuple]) -> pa.RecordBatch:
    types = {"range": pa.int32(), "kind": pa.int32(), "group": pa.int64(), "n": pa.int32(), "data": pa.list_(pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _rated(ids: np.ndarray, known: np.ndarray, sums: np.ndarray, sizes: np.ndarray, saved: np.ndarray | int) -> pa.RecordBatch:
    perplexity = np.exp((sums.view(np.float64) - saved / SAVED_STEPS) / np.maximum(sizes, 1))
    columns = [pa.array(ids, mask=known == 0), pa.array(perplexity, mask=sizes == 0), pa.array(sizes)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "perplexity", "size"])


def rate_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document, and whether it reads like trusted text of its language.

    ``trusted`` lists the ``doc_id`` of trusted rows. A document is ``accepted``
    when its perplexity, with its first letters free, stays within the quantile
    ``KEPT_SHARE`` of the trusted texts of its language. The model learns from
    two thirds of the trusted texts, and the quantiles come from the others,
    which are as new to it as the texts to be judged. A language without
    trusted text (a null one included) uses the quantile of all languages;
    without any trusted text everything is accepted. Empty and null texts have
    no perplexity and are not accepted.
    """
    teaches = fold(F.col("doc_id"), TEACHING_PARTS) != 0
    trusted = trusted.select("doc_id", teaches.alias("trusted")).distinct()
    counts = stored(count_pairs(chosen_texts(docs, trusted.where("trusted"))))
    rated = perplexities(docs, counts, fit_words(counts))
    facts = docs.select("doc_id", "lang").dropDuplicates(["doc_id"]).join(trusted, "doc_id", "left")
    strangeness = F.ln("perplexity") * F.col("size") / (F.col("size") + FREE_LETTERS)
    rated = checkpointed(rated.withColumn("strangeness", strangeness).join(facts, "doc_id", "left"))
    limit = F.percentile_approx("strangeness", F.lit(KEPT_SHARE), F.lit(10000))
    known = rated.where("not trusted")
    overall = known.agg(limit.alias("overall"))
    own = known.where("lang is not null").groupBy("lang").agg(limit.alias("own"), F.count("strangeness").alias("texts"))
    limit = F.when(F.col("texts") >= ENOUGH_TEXTS, F.col("own")).otherwise(F.greatest("own", "overall"))
    within = F.col("strangeness") <= F.coalesce(limit, F.col("strangeness"))
    return (
        rated.join(own, "lang", "left")
        .join(F.broadcast(overall))
        .select("doc_id", "lang", "perplexity", F.coalesce(within, F.lit(False)).alias("accepted"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every document; texts labelled good are the trusted ones."""
    trusted = read_labels(spark, data_dir).where("quality = 1")
    return rate_quality(read_documents(spark, data_dir), trusted)
