"""Score texts with a hierarchical Pitman-Yor language model.

A text is a sequence of words and one end. Each word has a restaurant for what follows it, in
which each training token after it is a customer and each table serves one word; the first word
of a text follows an end. New tables ask the restaurant of all words, where the tables of the
others are the customers. A new table there serves any word seen in training, or the one kind
of all other words, with the same chance. So contexts share what they have in common.

Who sits where is sampled by Gibbs sweeps: given the tables of all other dishes of a restaurant,
the tables of a dish are drawn anew, customer by customer. Predictive probabilities are averaged
over the sweeps. Draws come from hashes, so another run gives the same model.

Texts are read once, and kept as numbers in slices of bounded size. Restaurants are dealt out
over shares, also of bounded size. A slice asks each share for what it needs with one packed
list of its word pairs, and gets the values back in the same order. That takes a few bytes for a
pair, and no task holds the vocabulary of the corpus. Words that follow on very many tokens have
their restaurant in several rooms, each with a random part of the dishes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.llm.tables import stage
from vistaflow.plans.tables import table

#: Strengths of the restaurants after a word and of all words. Discounts come from the counts.
CONTEXT_STRENGTH, WORD_STRENGTH = 1.0, 10.0

#: Sweeps whose seating is thrown away, and sweeps that are averaged.
BURN_IN, SWEEPS = 1, 3

#: Tokens in a slice of texts and, on average, in a share of the restaurants. A text is never cut.
SLICE_TOKENS, SHARE_TOKENS = 4_000_000, 4_000_000

#: A word with this part of a slice's tokens may be frequent; frequent words have so many rooms.
FREQUENT, ROOMS = 0.01, 64

#: In place of a share: tables of frequent words' restaurants, by room.
ROOMS_OF_FREQUENT = -1

#: The end of a text, which no word is like.
END = b""

SLICES = "slice long, keys array<{key}>, sizes array<int>, learned array<boolean>, words binary, tokens binary"
ASKED = "share int, slice long, before binary, after binary, pairs binary, guests binary"
ANSWERS = "slice long, share int, seen binary, other binary, guests double, tables double, tokens long, kinds long"


def draws(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the seeds and the step alone."""
    x = seeds.astype(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def seat(customers: np.ndarray, parent: np.ndarray, tables: np.ndarray | float, discount: float, strength: float, seeds: np.ndarray) -> np.ndarray:
    """Draw the number of tables of each dish.

    ``customers`` is how many guests have the dish, ``parent`` its probability at a new table,
    and ``tables`` the tables in its restaurant. A guest opens a table or joins one by the
    usual chances. Once a dish has many guests these hardly change from one to the next, and a
    sixteenth as many guests as there are come in together.
    """
    found = (customers > 0).astype(np.int64)
    seated, step = found.copy(), 0
    opening = np.broadcast_to((strength + discount * tables) * parent, customers.shape)
    rows = np.flatnonzero(customers > seated)
    while len(rows):
        step += 1
        group = np.minimum(customers[rows] - seated[rows], 1 + seated[rows] // 16)
        chance = opening[rows] / (opening[rows] + seated[rows] - discount * found[rows])
        found[rows] += np.minimum(group, np.floor(group * chance + draws(seeds[rows], step)).astype(np.int64))
        seated[rows] += group
        rows = rows[customers[rows] > seated[rows]]
    return found


def pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.as_py()), kind)


def digest(word: bytes) -> bytes:
    return blake2b(word, digest_size=8).digest()


def cut_slices(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """The texts in slices, a row each: keys, sizes, which to learn from, the digests of the
    slice's words, and its tokens as numbers of these, frequent words first."""
    kind = dict(docs.dtypes)[key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = count(TaskContext.get().partitionId() << 32)
        keys, learned, rows, numbers, tokens = [], [], [], defaultdict(count().__next__), 0

        def packed() -> pa.RecordBatch:
            every = np.concatenate(rows)
            order = np.argsort(-np.bincount(every), kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            words = np.frombuffer(b"".join(map(digest, numbers)), np.uint64)[order]
            columns = [[next(slices)], [pa.array(keys, key_type)], [[len(r) for r in rows]], [learned], [pack(words)], [pack(place[every].astype(np.uint32))]]
            types = [pa.int64(), pa.list_(key_type), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["slice", "keys", "sizes", "learned", "words", "tokens"])

        for batch in batches:
            key_type = batch.column(0).type
            for name, content, train in zip(*batch.columns):
                words = content.as_py().encode().lower().split()
                words.append(END)
                rows.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                keys.append(name.as_py())
                learned.append(train.as_py())
                tokens += len(words)
                if tokens >= SLICE_TOKENS:
                    yield packed()
                    keys, learned, rows, numbers, tokens = [], [], [], defaultdict(count().__next__), 0
        if rows:
            yield packed()

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")), F.coalesce(learn, F.lit(False)))
    return rows.mapInArrow(cut, SLICES.format(key=kind))


def split(digests: np.ndarray, shares: int) -> list[tuple[int, np.ndarray]]:
    """Each share that holds some of ``digests``, with their places."""
    share = (digests % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(share[order])) + 1)
    return [(int(share[part[0]]), part) for part in parts if len(part)]


class Slice:
    """A slice's words, tokens and pairs of neighbours, and the shares that its questions go to."""

    def __init__(self, row: dict, shares: int, frequent: np.ndarray):
        self.words, self.tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.uint32).astype(np.int64)
        self.sizes = row["sizes"].values.to_numpy().astype(np.int64)
        self.learned = np.repeat(row["learned"].values.to_numpy(zero_copy_only=False), self.sizes)
        end = np.flatnonzero(self.words == np.frombuffer(digest(END), np.uint64))[0]
        before = np.concatenate([[end], self.tokens[:-1]])
        before[np.cumsum(self.sizes) - self.sizes] = end
        pairs, self.place = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.before, self.after = pairs >> 32, pairs & 0xFFFFFFFF
        self.guests = np.bincount(self.place, self.learned, len(pairs)).astype(np.uint32)
        self.counts = np.bincount(self.tokens, self.learned, len(self.words)).astype(np.uint32)
        rooms = np.where(np.isin(self.words, frequent)[self.before], self.words[self.after] % np.uint64(ROOMS) + np.uint64(1), 0)
        self.pair_share = split(self.words[self.before] + rooms.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), shares)
        self.word_share = split(self.words, shares)


def gibbs(restaurant: np.ndarray, guests: np.ndarray, parent: np.ndarray, parts: np.ndarray | int, strength: float, seeds: np.ndarray) -> tuple[np.ndarray, float]:
    """Tables of each dish, averaged over the sweeps, and the discount.

    ``restaurant`` numbers the restaurants of the dishes; ``parts`` is how many parts like the
    one at hand a restaurant has. The discount is estimated from how many dishes have one guest
    and two.
    """
    once, twice = ((guests == n).sum() for n in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    tables, mean = (guests > 0).astype(np.int64), np.zeros(len(guests))
    several = np.flatnonzero(guests > 1)
    for sweep in range(BURN_IN + SWEEPS):
        others = (np.bincount(restaurant, tables)[restaurant] * parts - tables)[several]
        tables[several] = seat(guests[several], parent[several], others, discount, strength, seeds[several] + np.uint64(sweep * 0x1000003))
        mean += tables * (sweep >= BURN_IN) / SWEEPS
    return mean, discount


def _answers(rows: list[tuple], guests: float = 0.0, tables: float = 0.0, tokens: int = 0, kinds: int = 0) -> pa.Table:
    """Answers to slices and others, with the sums of a share in the first row."""
    sums = [[v, *[0] * (len(rows) - 1)] for v in (guests, tables, tokens, kinds)]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    names = ["slice", "share", "seen", "other", "guests", "tables", "tokens", "kinds"]
    return pa.table([pa.array(c, t) for c, t in zip([*map(list, zip(*rows)), *sums], types)], names)


def seat_followers(shares: int, frequent: np.ndarray):
    """Seats the restaurants of a share; tells the slices, and the restaurant of all words."""

    def seated(key: tuple[pa.Scalar], asked: pa.Table) -> pa.Table:
        parts, sizes = [], []
        for row in zip(*(asked[c] for c in ("before", "after", "pairs", "guests"))):
            before, after = unpack(row[0], np.uint64), unpack(row[1], np.uint64)
            at = unpack(row[2], np.uint32).reshape(2, -1)
            parts.append((before[at[0]], after[at[1]], unpack(row[3], np.uint32)))
            sizes.append(len(at[0]))
        before, after, guests = map(np.concatenate, zip(*parts))
        rooms, room = np.unique(before, return_inverse=True)
        dishes, dish = np.unique(after, return_inverse=True)
        pairs, place = np.unique(room << 32 | dish, return_inverse=True)
        guests = np.bincount(place, guests, len(pairs)).astype(np.int64)
        room, dish = pairs >> 32, pairs & 0xFFFFFFFF
        # Restaurants are dealt out at random, so the guests of one share stand for those of all.
        parent = (np.bincount(dish, guests) / max(guests.sum(), 1))[dish]
        tables, discount = gibbs(room, guests, parent, np.where(np.isin(rooms, frequent), ROOMS, 1)[room], CONTEXT_STRENGTH, rooms[room] * np.uint64(3) + dishes[dish])
        seen, held = guests - discount * tables, discount * np.bincount(room, tables)
        share, rows = key[0].as_py(), []
        for number, part, at in zip(asked["slice"].to_pylist(), parts, np.split(place, np.cumsum(sizes)[:-1])):
            rows.append((number, share, pack(seen[at].astype(np.float32)), pack(held[np.searchsorted(rooms, np.unique(part[0]))].astype(np.float32))))
        # Whole tables go on as guests; a dish with guests has one at least.
        tables = np.round(np.bincount(dish, tables)).astype(np.uint32)
        rows += [(None, to, pack(dishes[part]), pack(tables[part])) for to, part in split(dishes, shares)]
        some = np.isin(rooms, frequent)
        rows.append((None, ROOMS_OF_FREQUENT, pack(rooms[some]), pack(held[some])))
        return _answers(rows)

    return seated


def seat_words(shares: int):
    """Seats the restaurant of all words, as far as it is in a share, and tells the slices."""

    def seated(key: tuple[pa.Scalar], asked: pa.Table) -> pa.Table:
        parts = [(unpack(words, np.uint64), unpack(n, np.uint32)) for words, n in zip(asked["before"], asked["guests"])]
        words, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        numbers, own = np.concatenate([n for _, n in parts]), np.repeat(asked["slice"].is_valid().to_numpy(), [len(w) for w, _ in parts])
        tokens, guests = (np.bincount(place, numbers * mine, len(words)).astype(np.int64) for mine in (own, ~own))
        kinds = int((tokens > 0).sum())
        tables, discount = gibbs(np.zeros(len(words), np.int64), guests, np.full(len(words), 1 / (kinds * shares + 1)), shares, WORD_STRENGTH, words)
        seen, rows = guests - discount * tables, []
        for number, (asked_for, _) in zip(asked["slice"].to_pylist(), parts):
            if number is not None:
                at = np.searchsorted(words, asked_for)
                rows.append((number, key[0].as_py(), pack(tokens[at]), pack(seen[at].astype(np.float32))))
        return _answers(rows, float(guests.sum()), float(discount * tables.sum()), int(tokens.sum()), kinds)

    return seated


def _rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for i in range(len(batch)):
        yield {name: batch[name][i] for name in batch.schema.names}


def frequent_words(slices: DataFrame, total: int) -> np.ndarray:
    """Digests of the words with a hundredth of all tokens or more, and of at most 200 words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows_of(batch)):
            words, n = unpack(row["words"], np.uint64), np.bincount(unpack(row["tokens"], np.uint32))
            some = n >= FREQUENT / 2 * n.sum()
            yield pa.record_batch([words[some].view(np.int64), n[some]], ["word", "n"])

    # Half of a frequent word's tokens at least are in slices where it has half of that part.
    found = slices.select("words", "tokens").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r.word for r in found.where(F.col("n") >= FREQUENT / 2 * total).collect()], np.int64).view(np.uint64)


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts by a model of those that ``learn`` marks.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with one added to every count) and
    ``score`` (log10 probability by the model). In both, all words that training lacks are one
    kind of token. A text's perplexity is 10 to the power of
    ``-score / n_tokens``. Null and empty texts are an end alone. Repeated rows are scored, and
    learned from, as often as they are there; keys may be null.
    """
    slices = stage(cut_slices(docs, key, text, learn), "text-slices")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, m: n + m)
    total = slices.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    shares, frequent = 1 + total // SHARE_TOKENS, frequent_words(slices, total)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One packed question a slice and share."""
        for row in (row for batch in batches for row in _rows_of(batch)):
            own = Slice(row, shares, frequent)
            for share, part in own.pair_share:
                before, at = np.unique(own.words[own.before[part]], return_inverse=True)
                after, to = np.unique(own.words[own.after[part]], return_inverse=True)
                yield asked(share, row, before, after, np.stack([at, to]).astype(np.uint32), own.guests[part])

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows_of(batch)):
            own = Slice(row, shares, frequent)
            for share, part in own.word_share:
                yield asked(share, row, own.words[part], np.empty(0), np.empty(0), own.counts[part])

    def asked(share: int, row: dict, *columns: np.ndarray) -> pa.RecordBatch:
        values = [pa.array([share], pa.int32()), pa.array([row["slice"].as_py()]), *[pa.array([pack(c)]) for c in columns]]
        return pa.record_batch(values, ["share", "slice", "before", "after", "pairs", "guests"])

    followers = slices.mapInArrow(ask, ASKED).groupBy("share").applyInArrow(seat_followers(shares, frequent), ANSWERS)
    followers = stage(followers, "seated-followers")
    none = F.lit(None).cast("binary")
    tables = followers.where(f"slice is null and share != {ROOMS_OF_FREQUENT}").select("share", "slice", F.col("seen").alias("before"), none, none, F.col("other").alias("guests"))
    words = stage(slices.mapInArrow(ask_words, ASKED).union(tables).groupBy("share").applyInArrow(seat_words(shares), ANSWERS), "seated-words")
    guests, held, tokens, kinds = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("guests", "tables", "tokens", "kinds")]).first()

    rooms = defaultdict(float)
    for row in followers.where(f"share = {ROOMS_OF_FREQUENT}").select("seen", "other").toArrow().to_batches():
        for seen, other in zip(*row.columns):
            for word, n in zip(unpack(seen, np.uint64).tolist(), unpack(other, np.float64).tolist()):
                rooms[word] += n

    def add(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = next(_rows_of(texts))
        own, told = Slice(row, shares, frequent), {(a["pairs"].as_py(), a["share"].as_py()): a for a in _rows_of(answers)}
        learned, seen_words, left = (np.zeros(len(own.words)) for _ in range(3))
        for share, part in own.word_share:
            learned[part], seen_words[part] = unpack(told[False, share]["seen"], np.int64), unpack(told[False, share]["other"], np.float32)
        seen = np.zeros(len(own.before))
        for share, part in own.pair_share:
            seen[part] = unpack(told[True, share]["seen"], np.float32)
            _, first = np.unique(own.words[own.before[part]], return_index=True)
            left[own.before[part][first]] = unpack(told[True, share]["other"], np.float32)
        for at in np.flatnonzero(np.isin(own.words, frequent)):
            left[at] = rooms[int(own.words[at])]
        chance = (seen_words + (WORD_STRENGTH + held) / (kinds + 1)) / (WORD_STRENGTH + guests)
        chance = (seen + (CONTEXT_STRENGTH + left[own.before]) * chance[own.after]) / (CONTEXT_STRENGTH + learned[own.before])
        base = np.log10((learned + 1) / (tokens + kinds + 1))
        starts = np.cumsum(own.sizes) - own.sizes
        sums = [np.add.reduceat(v, starts) for v in ((learned > 0).astype(np.int64)[own.tokens], base[own.tokens], np.log10(chance)[own.place])]
        return pa.table([row["keys"].values, own.sizes, *sums], ["key", "n_tokens", "n_known", "base_score", "score"])

    answers = followers.withColumn("pairs", F.lit(True)).union(words.withColumn("pairs", F.lit(False))).where("slice is not null")
    kind = dict(docs.dtypes)[key]
    found = slices.groupBy("slice").cogroup(answers.select("slice", "share", "pairs", "seen", "other").groupBy("slice"))
    scored = found.applyInArrow(add, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every stored document by a model that a seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score(table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
