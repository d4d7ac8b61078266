"""A Katz backoff language model over words, counted and applied block by block.

A token's probability after the tokens before it is its Good-Turing discounted count there, if
the sequence occurs in the training texts. Otherwise it is its probability after one token
less, times the weight that makes everything unseen after the longer context add up to what
the discounts have freed. Single words back off to one event for all unknown words, so each
distribution over the known words, the end of a text and the unknown word adds up to 1.

Words are lower-cased (A to Z) and identified by 64-bit hashes; a text's last token is its end.

Documents are held in blocks of a few million tokens. For each level of the model a block
sends every distinct key once, with what it adds to the key's sum, and gets the sum over all
blocks back. So a very common word or sequence costs one entry per block, and the model is
stored in tables that hold for each block the part of it that its texts need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrow import list_array, packed, text_pieces, unpacked
from claimlens.llm.features import MIX, Texts
from claimlens.storage import stored
from claimlens.llm.training import held_out
from claimlens.tables import read_table

# Counts up to this one are discounted.
DISCOUNTED = 5
# The hash of a text's end; as the least one it is word 0 of every block.
END = 0
# Tokens at which a block is closed.
BLOCK_TOKENS = 1 << 21
# Tokens that the model looks at together, the judged one included.
ORDER = 2
# Up to 2 ** FAN_BITS blocks exchange their sums directly.
FAN_BITS = 8


def token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' tokens in a row, and each text's number of tokens."""
    own = Texts([t.lower() for t in texts])
    lengths = own.n_words + 1
    stream = np.full(int(lengths.sum()), END, np.uint64)
    inside = np.ones(len(stream), bool)
    inside[np.cumsum(lengths) - 1] = False
    stream[inside] = own.hashes
    return stream, lengths


def token_blocks(docs: DataFrame, size: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` as one row per block: its documents, its distinct ``words`` and its ``tokens`` as places among them.

    Long lists of numbers are ``packed``, so Spark moves each as one value.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts: list[tuple] = []

        def closed() -> pa.RecordBatch:
            ids, held, streams, lengths = zip(*parts)
            words, tokens = np.unique(np.concatenate(streams), return_inverse=True)
            one_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            lists = map(one_list, [pa.concat_arrays(ids), pa.concat_arrays(held), pa.array(np.concatenate(lengths), pa.int32())])
            numbers = [pa.array([packed(x)], pa.binary()) for x in (words, tokens.astype(np.int32))]
            return pa.RecordBatch.from_arrays([pa.array([number]), *lists, *numbers], ["block", "doc_ids", "held", "lengths", "words", "tokens"])

        for batch in batches:
            at = 0
            for piece in text_pieces(batch["text"]):
                own = (batch[c].slice(at, len(piece)) for c in ("doc_id", "held_out"))
                parts.append((*own, *token_stream(piece)))
                at += len(piece)
                if sum(len(p[2]) for p in parts) >= size:
                    yield closed()
                    parts, number = [], number + 1
        if parts:
            yield closed()

    schema = f"block long, doc_ids array<{key}>, held array<boolean>, lengths array<int>, words binary, tokens binary"
    return docs.select("doc_id", "held_out", "text").mapInArrow(blocks, schema)


def shortened(x: np.ndarray) -> np.ndarray:
    """``x`` to 32 significant bits, which pack shorter."""
    part, exponent = np.frexp(x)
    return np.ldexp(np.round(part * 2**32), exponent - 32)


def scrambled(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(32))) * MIX


@dataclass
class Grams:
    """A block's distinct token sequences of one length, each a token after its context.

    ``hashes`` ascend; ``which`` has each text token's sequence and ``own`` the occurrences in the
    training texts. ``shorter`` is the sequence without its first token, among those one token
    shorter, and ``context`` the place of its context among the distinct ``contexts``.
    """

    hashes: np.ndarray
    which: np.ndarray
    own: np.ndarray
    shorter: np.ndarray | None = None
    contexts: np.ndarray | None = None
    context: np.ndarray | None = None


class Block:
    """A row of ``token_blocks``, perhaps with sums joined to it."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.row = row
        self.words, self.tokens = unpacked(row["words"].as_py(), np.uint64), unpacked(row["tokens"].as_py(), np.int32)
        self.lengths = row["lengths"].values.to_numpy()
        self.trained = np.repeat(row["held"].values.to_numpy(zero_copy_only=False) == 0, self.lengths)

    def sums(self, column: str) -> np.ndarray:
        """The sums that ``summed`` has stored in a column."""
        return np.concatenate([unpacked(x, np.float64) for x in self.row[column].as_py()])

    def grams(self, order: int) -> list[Grams]:
        """The sequences of 1 to ``order`` tokens. In front of its first token a text has nothing but ends."""
        found = [Grams(self.words, self.tokens, np.bincount(self.tokens, self.trained, len(self.words)))]
        starts = np.cumsum(self.lengths) - self.lengths
        history = np.zeros(len(self.tokens), np.uint64)
        for back in range(1, order):
            before = np.concatenate([np.zeros(back, np.int32), self.tokens])[: len(self.tokens)]
            for k in range(back):
                before[(starts + k)[self.lengths > k]] = END
            history = scrambled(history + self.words[before])
            hashes, which = np.unique(scrambled(history + (self.words * np.uint64(3))[self.tokens]), return_inverse=True)
            place = np.empty(len(hashes), np.int64)
            place[which] = np.arange(len(which))
            contexts, context = np.unique(history[place], return_inverse=True)
            found.append(Grams(hashes, which, np.bincount(which, self.trained, len(hashes)), found[-1].which[place], contexts, context))
        return found


def per_block(blocks: DataFrame, use: Callable[[Block], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from use(Block({c: batch[c][k] for c in batch.schema.names}))

    return blocks.mapInArrow(apply, schema)


PIECE = "zone long, sender long, part int, keys binary, values binary"


def pieces_of(zone: int, sender: int, keys: np.ndarray, values: np.ndarray, parts: int, used: int) -> Iterator[pa.RecordBatch]:
    """Ascending ``keys`` and their values cut into equal ranges of the bits after the first ``used``."""
    place = ((keys << np.uint64(used)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    edges = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            row = [pa.array([zone]), pa.array([sender]), pa.array([k], pa.int32()), *(pa.array([packed(x)], pa.binary()) for x in (keys[a:b], values[a:b].ravel()))]
            yield pa.RecordBatch.from_arrays(row, ["zone", "sender", "part", "keys", "values"])


def added(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of some pieces, the sums of their values, and the places of each piece's keys."""
    keys = [unpacked(x.as_py(), np.uint64) for x in rows["keys"]]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.concatenate([unpacked(x.as_py(), np.float64) for x in rows["values"]]).reshape(len(which), -1)
    sums = np.column_stack([np.bincount(which, v, len(distinct)) for v in values.T])
    return distinct, sums, np.split(which, np.cumsum([len(x) for x in keys])[:-1])


def returned(rows: pa.Table, sums: np.ndarray, places: list[np.ndarray], kinds: np.ndarray) -> pa.Table:
    """Each piece's sums; the first piece also carries ``kinds``."""
    back = pa.array([packed(sums[x].ravel()) for x in places], pa.binary())
    all_kinds = np.concatenate([kinds, np.zeros((len(places) - 1) * len(kinds))])
    columns = [rows["zone"], rows["sender"], rows["part"], back, list_array(all_kinds, [len(kinds)] * len(places), pa.float64())]
    return pa.Table.from_arrays(columns, ["zone", "sender", "part", "sums", "kinds"])


SUMS = "zone long, sender long, part int, sums binary, kinds array<double>"


def exchanged(sent: Callable[[int], DataFrame], senders: int, fan_bits: int, used: int = 0) -> DataFrame:
    """The sums over all senders of a zone, for each piece that ``sent(parts)`` has of them.

    Up to 2 ** ``fan_bits`` senders exchange pieces with as many tasks as they are. More of
    them form teams of about that size, which first add up what they have in each of so many
    zones; then the teams exchange their sums within the zone. So the number of pieces grows
    with the senders times their logarithm, and no task gets more than about one sender holds.
    """
    fan = 1 << fan_bits
    if senders <= fan:

        def add(rows: pa.Table) -> pa.Table:
            _, sums, places = added(rows)
            n = sums[:, 0]
            sums[:, 1:] = shortened(sums[:, 1:])
            kinds = np.array([n.sum(), (n > 0).sum(), *((n == r).sum() for r in range(1, DISCOUNTED + 2))], np.float64)
            return returned(rows, sums, places, kinds)

        return sent(senders).groupBy("zone", "part").applyInArrow(add, SUMS)

    teams = -(-senders // fan)
    team = F.pmod(F.xxhash64("sender"), F.lit(teams))
    inner = F.col("zone") * fan + F.col("part")
    pieces = stored(sent(fan).withColumns({"team": team, "inner": inner}), "team_pieces")

    def merge(rows: pa.Table) -> pa.Table:
        keys, sums, _ = added(rows)
        columns = [rows["inner"][:1], rows["team"][:1], *(pa.array([packed(x)], pa.binary()) for x in (keys, sums.ravel()))]
        return pa.Table.from_arrays(columns, ["zone", "sender", "keys", "values"])

    merged = stored(pieces.groupBy("inner", "team").applyInArrow(merge, "zone long, sender long, keys binary, values binary"), "team_sums")

    def again(parts: int) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys = unpacked(row["keys"], np.uint64)
                    values = unpacked(row["values"], np.float64).reshape(len(keys), -1)
                    yield from pieces_of(row["zone"], row["sender"], keys, values, parts, used + fan_bits)

        return merged.mapInArrow(cut, PIECE)

    def hand_back(rows: pa.Table, totals: pa.Table) -> pa.Table:
        keys, _, places = added(rows)
        in_order = totals.sort_by("part")
        sums = np.concatenate([unpacked(x.as_py(), np.float64) for x in in_order["sums"]]).reshape(len(keys), -1)
        return returned(rows, sums, places, np.sum(totals["kinds"].to_pylist(), axis=0))

    totals = exchanged(again, teams, fan_bits, used + fan_bits)
    return pieces.groupBy("inner", "team").cogroup(totals.groupBy("zone", "sender")).applyInArrow(hand_back, SUMS)


def summed(blocks: DataFrame, entries: Callable[[Block], tuple[np.ndarray, np.ndarray]], name: str, count: int, fan_bits: int) -> DataFrame:
    """For each of ``count`` blocks the sums over all blocks, in column ``name``, of the values of its keys.

    ``entries`` gives a block's distinct keys in ascending order, and a row of values for each. Sums
    of the first value are exact, those of others ``shortened``.
    ``kinds`` holds, for the keys first summed up in the row, the sum of their first values, the
    number of those above 0, and how many are 1, 2 and so on to DISCOUNTED + 1.
    """

    def sent(parts: int) -> DataFrame:
        return per_block(blocks, lambda block: pieces_of(0, block.row["block"].as_py(), *entries(block), parts, 0), PIECE)

    found = exchanged(sent, count, fan_bits)
    in_order = F.array_sort(F.collect_list(F.struct("part", "sums")))
    kinds = F.array(*(F.sum(F.col("kinds")[k]) for k in range(DISCOUNTED + 3)))
    return stored(found.groupBy(F.col("sender").alias("block")).agg(in_order["sums"].alias(name), kinds.alias("kinds")), name)


def kinds_of(sums: DataFrame) -> list[float]:
    """The total of the counts in ``sums``, the number of counted keys, and how many have a count of 1, 2 and so on."""
    return [x or 0.0 for x in sums.agg(*(F.sum(F.col("kinds")[k]) for k in range(DISCOUNTED + 3))).first()]


def discounts(kinds: list[float]) -> np.ndarray:
    """What Good-Turing estimates leave of the counts 0 to DISCOUNTED; ``kinds`` has how many keys have 1, 2 and so on.

    Where too few counts of counts give no factor between 0 and 1, half a count is taken off.
    """
    beyond = (DISCOUNTED + 1) * kinds[DISCOUNTED] / max(kinds[0], 1)
    left = [0.0]
    for r in range(1, DISCOUNTED + 1):
        turned = (r + 1) * kinds[r] / (r * kinds[r - 1]) if kinds[r - 1] else 0
        factor = (turned - beyond) / (1 - beyond) if beyond < 1 else 0
        left.append(r * factor if 0 < factor < 1 else r - 0.5)
    return np.array(left)


def discounted(n: np.ndarray, left: np.ndarray) -> np.ndarray:
    return np.where(n <= DISCOUNTED, left[np.minimum(n, DISCOUNTED).astype(np.int64)], n)


def with_room(total: np.ndarray, freed: np.ndarray) -> np.ndarray:
    """``total``, and one token more where discounts have freed nothing, to leave room for unseen ones."""
    return total + (freed < 1e-9 * np.maximum(total, 1))


def language_scores(docs: DataFrame, order: int = ORDER, block_tokens: int = BLOCK_TOKENS, fan_bits: int = FAN_BITS) -> DataFrame:
    """The base-10 log probability of every text, learnt from the rows not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (null: false); each row gets a row, repeated
    ones too. A null or empty text consists of its end alone. A token is judged by up to
    ``order`` - 1 tokens before it. ``base_score`` is that of a model of single words with half a
    count added to each; without training texts every token is unknown. Larger blocks exchange
    less and take more memory.
    """
    blocks = stored(token_blocks(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False))), block_tokens), "token_blocks")
    count = max(blocks.count(), 1)

    def counts_of(length: int) -> Callable[[Block], tuple[np.ndarray, np.ndarray]]:
        def entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
            grams = block.grams(length)[-1]
            return grams.hashes, grams.own[:, None]

        return entries

    word_counts = summed(blocks, counts_of(1), "counts_1", count, fan_bits)
    total, distinct, *kinds = kinds_of(word_counts)
    left = [discounts(kinds)]
    freed_words = sum(n * (r + 1 - left[0][r + 1]) for r, n in enumerate(kinds[:DISCOUNTED]))
    room = float(with_room(np.array(total), np.array(freed_words)))
    unknown = (room - total + freed_words) / room

    def probabilities(block: Block, levels: list[Grams]) -> np.ndarray:
        """The probability of each sequence's last token after the others, from the shortest sequences up."""
        c = block.sums("counts_1")
        p = np.where(c > 0, discounted(c, left[0]) / room, unknown)
        for k, grams in enumerate(levels[1:], 2):
            n = block.sums(f"counts_{k}")
            after, freed, lower = block.sums(f"contexts_{k}").reshape(-1, 3).T
            rooms = with_room(after, freed)
            backoff = np.where(after > 0, (rooms - after + freed) / rooms / (1 - lower), 1.0)
            p = np.where(n > 0, discounted(n, left[k - 1]) / rooms[grams.context], backoff[grams.context] * p[grams.shorter])
        return p

    def contexts_of(length: int) -> Callable[[Block], tuple[np.ndarray, np.ndarray]]:
        def entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
            """What follows each context: its count, what discounts take off it, and its probability after the shorter context.

            Blocks share a sequence by its count.
            """
            *shorter, grams = block.grams(length)
            n = block.sums(f"counts_{length}")
            share = grams.own / np.maximum(n, 1)
            values = (grams.own, share * (n - discounted(n, left[length - 1])), share * probabilities(block, shorter)[grams.shorter])
            after, freed, lower = (np.bincount(grams.context, v, len(grams.contexts)) for v in values)
            return grams.contexts, np.column_stack([after, shortened(freed), shortened(lower)])

        return entries

    counted = blocks.join(word_counts.drop("kinds"), "block")
    for length in range(2, order + 1):
        counts = summed(blocks, counts_of(length), f"counts_{length}", count, fan_bits)
        left.append(discounts(kinds_of(counts)[2:]))
        counted = counted.join(counts.drop("kinds"), "block")
        contexts = summed(counted, contexts_of(length), f"contexts_{length}", count, fan_bits)
        counted = counted.join(contexts.drop("kinds"), "block")

    def score(block: Block) -> Iterator[pa.RecordBatch]:
        levels = block.grams(order)
        p, c = probabilities(block, levels), block.sums("counts_1")
        base = np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
        starts = np.cumsum(block.lengths) - block.lengths
        per_text = lambda values: pa.array(np.add.reduceat(values, starts))
        known = per_text((c > 0)[block.tokens].astype(np.int64))
        trained = pa.array(np.full(len(starts), int(total)))
        ids, held = block.row["doc_ids"].values, block.row["held"].values
        columns = [ids, held, pa.array(block.lengths, pa.int64()), known, trained, per_text(base[block.tokens]), per_text(np.log10(p)[levels[-1].which])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return stored(per_block(counted, score, schema), "language_scores")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that leaves out a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 1).alias("held_out"))
    return language_scores(docs)
