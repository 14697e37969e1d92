"""Subword encoding with seeded merge-dropout, and its exact decoding.

Encodes with the pieces and merge order of a SentencePiece BPE model.  Every candidate
merge is put on an agenda by rank; when its turn comes, chance decides whether it is
skipped.  Texts are so cut in varied ways, which makes a language model robust, and
every cut decodes to the same text.  With ``dropout`` 0 the pieces are those of the
model itself.

Chance is a hash of the seed, the document, its turn and the word's place in the text, so
every occurrence of a word is cut anew, also where a document is repeated.  A cut follows
from the word and the turns at which a merge was skipped; each worker remembers cuts by
these.  Cuts not seen before are made together, all taking their next merge at the same time.

Odd input: a NULL text gives NULL and an empty one no pieces.  Characters without a
piece are encoded as bytes.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, compress, count, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

DROPOUT = 0.1
SEED = 7
REMEMBERED = 100_000  # cuts kept before a worker starts afresh

SLICE = 1 << 20  # bytes of text whose pieces are returned at a time
STRETCH = 1 << 19  # characters whose words are held at a time
SHORT = 40  # longest word that is cut together with others
SKIPS = 8  # skipped merges drawn at first for a word
TOGETHER = 4096  # words cut together, so that their tables stay in the processor's cache
NONE = np.iinfo(np.int32).max
SLOTS = 20  # bits; far more slots than pairs, so that few share one
FIRST = np.uint64(0x9E3779B97F4A7C15)

WORD_START = re.compile(r"(?<! ) ")
WORD = re.compile(r" *[^ \n]+| +|\n")
NEVER = 1 << 31  # above every turn

ENCODED = StructType([StructField("doc_id", LongType()), StructField("ids", ArrayType(IntegerType())),
                      StructField("n_pieces", IntegerType()), StructField("lossless", BooleanType())])


def stretches(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """Non-empty texts, each after a space, in blocks of about ``STRETCH`` characters.

    A long text is parted where a word starts: (number of the text, part).
    """
    block, size = [], 0
    for i, text in enumerate(texts):
        text, at = " " + text if text else "", 0
        while at < len(text):
            later = WORD_START.search(text, at + STRETCH)
            end = later.start() if later else len(text)
            block.append((i, text[at:end]))
            size, at = size + end - at, end
            if size >= STRETCH:
                yield block
                block, size = [], 0
    if block:
        yield block


def packed(ids: list[int]) -> bytes:
    """Piece ids as four bytes each."""
    return np.array(ids, dtype="<i4").tobytes()


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number."""
    h = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def slot(pairs: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Slot of each pair among 2 ** ``SLOTS``."""
    return (pairs.view(np.uint64) * factor >> np.uint64(64 - SLOTS)).view(np.int64)


def gaps(keys: np.ndarray, n: int | np.ndarray, dropout: float) -> np.ndarray:
    """Merges taken between the skipped merges ``n`` - 1 and ``n`` (from 0), if each is skipped with chance ``dropout``."""
    if not 0 < dropout < 1:
        return np.full(np.broadcast(keys, n).shape, 0 if dropout else NEVER)
    chance = (mixed(keys + np.asarray(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) * 2.0 ** -53
    return np.minimum(np.log1p(-chance) / np.log1p(-dropout), NEVER).astype(np.int64)


@dataclass
class Cuts:
    """Cuts by number: packed pieces and turns taken, -1 for a word too long to remember.

    ``numbers`` finds the cut without skipped merges by its word, and any other by the
    cut with one skipped merge less and the turn of the last one.
    """

    numbers: dict[str | int, int] = field(default_factory=dict)
    pieces: list[bytes] = field(default_factory=list)
    turns: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))

    def add(self, names: list[str] | list[int], pieces: list[bytes], turns: np.ndarray) -> None:
        self.numbers.update(zip(names, count(len(self.pieces)), strict=False))
        self.pieces += pieces
        self.turns = np.r_[self.turns, turns]


@dataclass
class Vocabulary:
    """Pieces by text (spaces as spaces) with id and rank, and the bytes of every id."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    content: list[bytes]
    seen: Cuts = field(default_factory=Cuts, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece BPE model with byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        ids, ranks, byte_ids, content = {}, {}, [0] * 256, [b""] * len(model)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece[3:5], 16)
                byte_ids[byte], content[i] = i, bytes([byte])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace("▁", " ")
                ids[text], ranks[text], content[i] = i, -model.get_score(i), text.encode()
        return cls(ids, ranks, byte_ids, content)

    @cached_property
    def by_word(self) -> bool:
        """True if no piece reaches past a word's end, so that words can be cut one by one."""
        return not any(" " in p.lstrip(" ") or len(p) > 1 and "\n" in p for p in self.ids)

    def cut(self, word: str, key: int, dropout: float) -> list[int]:
        """Piece ids of one word; ``key`` decides which merges are skipped."""
        most = 3 * len(word)  # turns: one for each pair at first, and two more after a merge
        skipped = np.cumsum(gaps(np.array([key], dtype=np.uint64), np.arange(most), dropout) + 1) - 1
        return self.cut_skipping(word, skipped.tolist())[0]

    def cut_skipping(self, word: str, skipped: list[int]) -> tuple[list[int], int]:
        """Piece ids of one word if the merges at the turns ``skipped`` are left out, and the turns taken."""
        ranks, ids = self.ranks, self.ids
        parts: list[str] = list(word)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(ranks[pair], i, i + 1, pair) for i in range(n - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
        heapq.heapify(agenda)
        turn, left_out = -1, set(skipped)
        while agenda:
            _, i, j, pair = heapq.heappop(agenda)
            if not parts[i] or not parts[j] or len(parts[i]) + len(parts[j]) != len(pair):
                continue
            turn += 1
            if turn in left_out:
                continue
            parts[i], parts[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := pair + parts[k]) in ranks:
                    heapq.heappush(agenda, (ranks[new], i, k, new))
            k = before[i]
            if k >= 0 and (new := parts[k] + pair) in ranks:
                heapq.heappush(agenda, (ranks[new], k, i, new))
        out = []
        for part in parts:
            if part in ids:
                out.append(ids[part])
            elif part:
                out += [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
        return out, turn + 1

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of pieces that joins to a piece, as one sorted number, with rank and joint piece."""
        found = {}
        for piece, i in self.ids.items():
            for at in range(1, len(piece)):
                left, right = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if left is not None and right is not None:
                    found[left * self.base + right] = i
        order = {rank: place for place, rank in enumerate(sorted(set(self.ranks.values())))}
        place = {i: order[self.ranks[piece]] for piece, i in self.ids.items()}
        pairs = np.array(sorted(found), dtype=np.int64)
        joint = np.array([found[p] for p in pairs.tolist()], dtype=np.int64)
        return (np.r_[pairs, np.iinfo(np.int64).max], np.r_[[place[i] for i in joint.tolist()], NONE].astype(np.int32),
                np.r_[joint, 0].astype(np.int32))

    @property
    def base(self) -> int:
        """Above every id; itself stands for a character without a piece."""
        return len(self.content) + 1

    @cached_property
    def characters(self) -> np.ndarray:
        """Piece of each character."""
        table = np.full(0x110000, self.base - 1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                table[ord(piece)] = i
        return table

    @cached_property
    def slots(self) -> tuple[np.ndarray, tuple[np.ndarray, np.uint64]]:
        """Places in ``merges`` by a hash of the pair, and by another hash for pairs whose slot another one took."""
        pairs = self.merges[0]
        first = np.full(1 << SLOTS, len(pairs) - 1, dtype=np.int32)
        first[slot(pairs, FIRST)] = np.arange(len(pairs))
        rest = np.nonzero(first[slot(pairs, FIRST)] != np.arange(len(pairs)))[0]
        second, factor = np.full(1 << SLOTS, len(pairs) - 1, dtype=np.int32), FIRST
        while True:
            factor = np.uint64(int(factor) * int(FIRST) % (1 << 64))
            if len(np.unique(slot(pairs[rest], factor))) == len(rest):
                second[slot(pairs[rest], factor)] = rest
                return first, (second, factor)

    def joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joint piece of neighbouring pieces; rank ``NONE`` if they do not join."""
        (pairs, ranks, joint), (first, (second, factor)) = self.merges, self.slots
        wanted = left.astype(np.int64) * self.base + right
        at = first[slot(wanted, FIRST)]
        missed = np.nonzero(pairs[at] != wanted)[0]
        at[missed] = second[slot(wanted[missed], factor)]
        return np.where(pairs[at] == wanted, ranks[at], NONE), joint[at]

    def cut_rows(self, words: list[str], skipped: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """``cut_skipping``, ``packed``, for many short words: in each turn every word takes its best merge.

        ``skipped`` has a row for each word.  The words lie one after another in rows, each
        closed by an unknown character, which joins with nothing.  A part stays in the cell
        of its first character.
        """
        lengths = np.array(list(map(len, words)))
        width, unknown = int(lengths.max()) + 1, self.base - 1
        part = np.full((len(words), width), unknown, dtype=np.int32)
        held = np.arange(width) < lengths[:, None]
        part[held] = self.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        odd = np.nonzero((held & (part == unknown)).any(axis=1))[0]
        part = part.reshape(-1)
        ranks, joint = self.joined(part, np.roll(part, -1))
        rank, after = ranks.reshape(-1, width), np.arange(1, len(part) + 1, dtype=np.int32)
        before = after - 2
        rows, turns = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
        for turn in count():
            at = rows * width + rank[rows].argmin(axis=1)
            going = ranks[at] < NONE
            turns[rows[~going]] = turn
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            if skipped.shape[1]:
                left_out = (skipped[rows] == turn).any(axis=1)
                ranks[at[left_out]] = NONE
                at = at[~left_out]
            gone = after[at]
            follows, leads = after[gone], before[at]
            part[at], part[gone], ranks[gone] = joint[at], -1, NONE
            after[at], before[follows] = follows, at
            ranks[at], joint[at] = self.joined(part[at], part[follows])
            ranks[leads], joint[leads] = self.joined(part[leads], part[at])
        kept = held & (part.reshape(-1, width) >= 0)
        ids = part.reshape(-1, width)[kept].astype("<i4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        out = [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        for i in odd.tolist():
            ids, turns[i] = self.cut_skipping(words[i], skipped[i].tolist())
            out[i] = packed(ids)
        return out, turns

    def learn_cuts(self, names: list[str] | list[int], words: list[str], skipped: np.ndarray) -> None:
        """Remember the cut of each word that leaves out the merges at its turns ``skipped``."""
        lengths = np.array(list(map(len, words)), dtype=np.int64)
        by_length = np.argsort(lengths, kind="stable")
        short = int((lengths <= SHORT).sum())
        for at in range(0, short, TOGETHER):
            some = by_length[at:min(at + TOGETHER, short)]
            self.seen.add([names[i] for i in some], *self.cut_rows([words[i] for i in some], skipped[some]))
        long = by_length[short:]
        self.seen.add([names[i] for i in long], [b""] * len(long), np.full(len(long), -1))

    def cut_together(self, words: list[str], key: int | np.ndarray, dropout: float) -> list[bytes]:
        """``cut``, ``packed``, for many words; ``key`` is one for all or one for each.

        A new word that occurs once among them is cut straight away with its own skipped
        merges.  The others are cut by what is remembered.
        """
        if len(self.seen.pieces) > REMEMBERED:
            self.seen = Cuts()
        keys = np.broadcast_to(np.asarray(key, dtype=np.uint64), len(words))
        numbers = np.fromiter(map(self.seen.numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        new = np.nonzero(numbers < 0)[0].tolist()
        counts = Counter(map(words.__getitem__, new))
        alone = [i for i in new if counts[words[i]] == 1 and len(words[i]) <= SHORT]
        others = np.ones(len(words), dtype=bool)
        others[alone] = False
        out = np.empty(len(words), dtype=object)
        out[alone] = self.cut_once([words[i] for i in alone], keys[alone], dropout)
        out[others] = self.cut_again(list(compress(words, others.tolist())), numbers[others], keys[others], dropout)
        return out.tolist()

    def cut_once(self, words: list[str], keys: np.ndarray, dropout: float) -> list[bytes]:
        """Cuts of short words that differ; those without a skipped merge are remembered."""
        out = [b""] * len(words)
        by_length = np.argsort(np.array(list(map(len, words)), dtype=np.int64), kind="stable")
        for at in range(0, len(words), TOGETHER):
            some = by_length[at:at + TOGETHER]
            named = [words[i] for i in some.tolist()]
            skipped = np.cumsum(gaps(keys[some, None], np.arange(SKIPS), dropout) + 1, axis=1) - 1
            cuts, turns = self.cut_rows(named, skipped)
            for i in np.nonzero(turns > skipped[:, -1])[0].tolist():  # more merges may have been skipped than were drawn
                cuts[i] = packed(self.cut(named[i], int(keys[some[i]]), dropout))
            for i, cut in zip(some.tolist(), cuts, strict=True):
                out[i] = cut
            whole = np.nonzero(turns <= skipped[:, 0])[0]
            self.seen.add([named[i] for i in whole.tolist()], [cuts[i] for i in whole.tolist()], turns[whole])
        return out

    def cut_again(self, words: list[str], cut: np.ndarray, keys: np.ndarray, dropout: float) -> list[bytes]:
        """Cuts of words that repeat: each is made once for every way in which merges are skipped.

        ``cut`` numbers the remembered cut of each word without skipped merges, -1 if there is none.
        """
        seen, unseen = self.seen, np.nonzero(cut < 0)[0]
        names = [words[i] for i in unseen.tolist()]
        new = list(set(names))
        self.learn_cuts(new, new, np.empty((len(new), 0), dtype=np.int64))
        cut[unseen] = [seen.numbers[name] for name in names]
        last = gaps(keys, 0, dropout)
        rest = np.nonzero(last < seen.turns[cut])[0]  # words with one more skipped merge
        skipped = last[rest, None]
        while len(rest):
            names, first, place = np.unique(cut[rest] << 32 | skipped[:, -1], return_index=True, return_inverse=True)
            names = names.tolist()
            new = [i for i, name in enumerate(names) if name not in seen.numbers]
            self.learn_cuts([names[i] for i in new], [words[i] for i in rest[first[new]]], skipped[first[new]])
            cut[rest] = np.array([seen.numbers[name] for name in names])[place]
            following = skipped[:, -1] + 1 + gaps(keys[rest], skipped.shape[1], dropout)
            more = following < seen.turns[cut[rest]]
            rest, skipped = rest[more], np.c_[skipped, following][more]
        out = list(map(seen.pieces.__getitem__, cut.tolist()))
        for i in np.nonzero(seen.turns[cut] < 0)[0].tolist():
            out[i] = packed(self.cut(words[i], int(keys[i]), dropout))
        return out

    def encode(self, text: str, key: int = 0, dropout: float = DROPOUT, seed: int = SEED) -> np.ndarray:
        """Piece ids of a text."""
        return self.encode_all([text], [key], dropout, seed)[0]

    def encode_all(self, texts: list[str], keys: list[int], dropout: float = DROPOUT, seed: int = SEED) -> list[np.ndarray]:
        """Piece ids of each text; its key, the seed and a word's place decide how the word is cut."""
        out: list[list[bytes]] = [[] for _ in texts]
        drawn = mixed(np.array(keys, dtype=np.int64).astype(np.uint64) ^ mixed(np.array([seed], dtype=np.uint64)))
        places = [0] * len(texts)
        for block in stretches(texts):
            parts = [(i, WORD.findall(part) if self.by_word else [part]) for i, part in block]
            at = []
            for i, words in parts:
                at.append(mixed(drawn[i] + np.arange(places[i], places[i] + len(words), dtype=np.uint64)))
                places[i] += len(words)
            cuts = iter(self.cut_together([w for _, words in parts for w in words], np.concatenate(at), dropout))
            for i, words in parts:
                out[i].append(b"".join(islice(cuts, len(words))))
        return [np.frombuffer(b"".join(ids), dtype="<i4") for ids in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def shared(spark: SparkSession, model: str) -> Broadcast:
    """The vocabulary of a model file (half a megabyte or so), read once and sent to every worker."""
    return spark.sparkContext.broadcast(Vocabulary.load(model))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE`` bytes of text, so that results never pile up."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    ends = [*np.nonzero(np.diff(reached // SLICE))[0] + 1, len(batch)]
    for start, end in zip([0, *ends], ends, strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def encoded(documents: DataFrame, vocabulary: Broadcast, turn: Column | None = None, dropout: float = DROPOUT,
            seed: int = SEED) -> DataFrame:
    """(doc_id, ids, n_pieces, lossless) of documents: their pieces, and whether these decode to the text.

    The document's id and ``turn`` decide the cuts; ``turn`` tells apart rows that repeat an id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value
        for part in chain.from_iterable(map(slices, batches)):
            texts = part["text"].to_pylist()
            ids = pieces.encode_all([t or "" for t in texts], part["key"].to_pylist(), dropout, seed)
            lossless = [t is None or pieces.decode(i) == t for t, i in zip(texts, ids, strict=True)]
            counts = np.array([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(
                np.cumsum(counts, dtype=np.int32), np.concatenate(ids), mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(counts[1:]), pa.array(lossless)], names=ENCODED.names)
        pieces.seen = Cuts()  # a worker outlives its tasks

    return documents.select("doc_id", "text", F.xxhash64("doc_id", F.lit(0) if turn is None else turn).alias("key")) \
        .mapInArrow(encode, StructType([documents.schema["doc_id"], *ENCODED.fields[1:]]))


def decoded(ids: Column | str, vocabulary: Broadcast) -> Column:
    """The text of a column of piece ids."""

    @F.pandas_udf(StringType())
    def of(batch: pd.Series) -> pd.Series:
        decode = vocabulary.value.decode
        return pd.Series([None if i is None else decode(i) for i in batch], dtype=object)

    return of(ids)
